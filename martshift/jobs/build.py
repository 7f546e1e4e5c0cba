"""Full build jobs. Each validates its input, overwrites its output, and returns control totals for that output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, expr

from martshift.errors import BuildError, SourceError
from martshift.functions.money import MONEY
from martshift.operators.cutoff import Cutoff
from martshift.operators.joins import join_aggregates, union_by_name
from martshift.operators.profile import (
    CHECKSUM,
    control_totals,
    decimal_checksum,
    row_sum,
)
from martshift.plans.events import FeedEvents
from martshift.plans.feed import FeedWarehouse
from martshift.plans.legacy import (
    LegacyWarehouse,
    build_legacy_extract,
    build_operational_snapshot,
)
from martshift.plans.marts import MARTS, find_floating_point_columns
from martshift.sources.folders import SourceFolder, Tables, publish
from martshift.sources.schemas import FEED, LEGACY, OPERATIONAL
from martshift.sources.workspace import Workspace

MART_SOURCES = {kind.name: kind for kind in (FEED, LEGACY)}

_ID_COLUMNS = ("customer_id", "order_id")
_EUR_COLUMNS = ("total_eur", "net_eur", "amount_eur")
_REVOCATION_COLUMNS = ("deleted_at", "removed_at", "cancelled_at")


def build_marts(
    spark: SparkSession, source: str, data: str, out: str, cutoff: Cutoff | None = None
) -> DataFrame:
    """Publish the fifteen marts from a ``feed`` or ``legacy`` folder. Only a feed supports overriding the cutoff."""
    if source not in MART_SOURCES:
        raise SourceError(
            f"source must be one of {', '.join(MART_SOURCES)}, not {source!r}"
        )
    if cutoff and source != FEED.name:
        raise SourceError("a legacy extract holds one state only, and takes no cutoff")
    tables = SourceFolder(spark, data, MART_SOURCES[source]).verified()
    with Workspace(spark) as workspace:
        if source == FEED.name:
            warehouse = FeedWarehouse(FeedEvents(spark, tables, cutoff, workspace))
        else:
            warehouse = LegacyWarehouse(tables, workspace=workspace)

        def build_mart(name: str) -> DataFrame:
            mart_df = MARTS[name](warehouse)
            if float_columns := find_floating_point_columns(mart_df):
                raise BuildError(
                    f"{name} has floating-point columns: {', '.join(float_columns)}"
                )
            return mart_df

        return _mart_control_totals(publish(tables, out, MARTS, build_mart))


def rebuild_snapshot(
    spark: SparkSession, data: str, out: str, cutoff: Cutoff | None = None
) -> DataFrame:
    """Rebuild and write the nine operational database tables as of the cutoff from a feed folder."""
    feed = SourceFolder(spark, data).verified()
    snapshot = build_operational_snapshot(
        FeedWarehouse(FeedEvents(spark, feed, cutoff))
    )

    def build_metrics(_name: str, df: DataFrame) -> dict[str, Column]:
        predicates = [
            f"{name} IS NOT NULL" for name in df.columns if name in _REVOCATION_COLUMNS
        ]
        is_revoked = expr(" OR ".join(predicates) or "false")
        return {
            "eur_total": row_sum(df, _EUR_COLUMNS, MONEY),
            "revoked_count": is_revoked.cast("int"),
        }

    totals_df = control_totals(
        publish(feed, out, snapshot, snapshot.__getitem__), "table_name", build_metrics
    )
    return totals_df.withColumn("eur_total", col("eur_total").cast(MONEY))


def run_extract(spark: SparkSession, data: str, out: str) -> DataFrame:
    """Write the nine legacy extract tables from an operational snapshot folder."""
    snapshot = SourceFolder(spark, data, OPERATIONAL).verified()
    extract = build_legacy_extract(snapshot)
    published = publish(snapshot, out, extract, extract.__getitem__)

    totals_df = control_totals(
        published,
        "table_name",
        lambda _name, df: {"eur": row_sum(df, _EUR_COLUMNS, MONEY)},
    )
    customers_df = union_by_name(
        published["customers"].selectExpr("'customers' AS table_name", "id"),
        published["orders"].selectExpr("'orders' AS table_name", "customer_id AS id"),
    )
    return join_aggregates(
        totals_df, customers_df, ["table_name"], {"customers": count_distinct("id")}
    ).selectExpr(
        "table_name",
        "row_count",
        "coalesce(customers, 0) AS customer_count",
        f"CAST(eur AS {MONEY}) AS eur_total",
    )


def _mart_control_totals(marts: Tables) -> DataFrame:
    def build_metrics(_name: str, mart_df: DataFrame) -> dict[str, Column]:
        count_columns = [
            name
            for name, dtype in mart_df.dtypes
            if dtype == "bigint" and name not in _ID_COLUMNS
        ]
        return {
            "decimal_total": decimal_checksum(mart_df),
            "count_total": row_sum(mart_df, count_columns, "bigint"),
        }

    return control_totals(marts, "mart", build_metrics).withColumn(
        "decimal_total", col("decimal_total").cast(CHECKSUM)
    )
