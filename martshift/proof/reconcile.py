"""Row-level reconciliation of a legacy database snapshot against the state rebuilt from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat_ws,
    count,
    expr,
    first,
    isnull,
    lit,
    struct,
    when,
)

from martshift.errors import SourceError
from martshift.functions.money import MONEY, coalesce_zero
from martshift.operators.cutoff import Cutoff
from martshift.operators.joins import aggregate_by_key
from martshift.operators.partitioning import Partitioning
from martshift.plans.events import FeedEvents
from martshift.plans.feed import FeedWarehouse
from martshift.plans.legacy import build_operational_snapshot
from martshift.proof.parity import ONE_SIDED_COLUMNS
from martshift.sources.folders import Tables, replace_tables
from martshift.sources.workspace import Workspace, build_and_union_reports

# Tables keyed by id, mapped to their EUR amount column, if any.
_TABLES = {
    "customers": None,
    "orders": "total_eur",
    "order_lines": "net_eur",
    "payments": "amount_eur",
    "order_lifecycle": None,
    "shipments": None,
}

# Tables that are deduplicated feed logs. Deduplication and the join share a single shuffle by id.
_LOG_TABLES = {
    "order_lifecycle": ("order_lifecycle_events", "event_id"),
    "shipments": ("shipments", "shipment_id"),
}


def reconcile_snapshot(
    spark: SparkSession, feed: Tables, snapshot: Tables, cutoff: Cutoff | None = None
) -> DataFrame:
    """Return one row per ``table_name`` and ``id`` that differs between the feed and the snapshot.

    ``verdict`` is only_feed, only_snapshot or different; ``changed_columns`` is set only for the last of these.
    ``eur_difference`` is the snapshot amount minus the feed amount, treating missing amounts as 0. Raises
    ``SourceError`` if a snapshot table contains duplicate ids.
    """
    with Workspace(spark) as workspace:
        events = FeedEvents(spark, feed, cutoff, workspace)
        diff_df = build_and_union_reports(
            spark,
            _TABLES,
            lambda name: _find_differences(
                name, *_get_rebuilt_and_stored(name, events, snapshot[name])
            ),
        )
    if duplicate := diff_df.where("copies > 1").first():
        raise SourceError(
            f"snapshot table {duplicate.table_name} repeats the id {duplicate.id}"
        )
    return diff_df.drop("copies")


def _get_rebuilt_and_stored(
    table_name: str, events: FeedEvents, snapshot_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the table rebuilt from the feed and its snapshot counterpart."""
    if table_name in _LOG_TABLES:
        log_name, id_col = _LOG_TABLES[table_name]
        log_df = events.feed[log_name].withColumnRenamed(id_col, "id")
        partitioning = Partitioning.measured("id", log_df, snapshot_df)
        feed = replace_tables(
            events.feed,
            {log_name: partitioning.deal(log_df).withColumnRenamed("id", id_col)},
        )
        events = FeedEvents(events.spark, feed, events.cutoff)
        snapshot_df = partitioning.deal(snapshot_df)
    return (
        build_operational_snapshot(FeedWarehouse(events, stored=()))[table_name],
        snapshot_df,
    )


def _find_differences(
    table_name: str, rebuilt_df: DataFrame, snapshot_df: DataFrame
) -> DataFrame:
    """Return the ids that differ or are duplicated in the snapshot. The count and the join share one shuffle."""
    columns = sorted(set(rebuilt_df.columns) - {"id", *ONE_SIDED_COLUMNS})
    row_struct = struct(*columns)
    snapshot_by_id = aggregate_by_key(
        snapshot_df, ["id"], {"snapshot": first(row_struct), "copies": count("*")}
    )
    joined_df = rebuilt_df.select("id", row_struct.alias("feed")).join(
        snapshot_by_id, "id", "full"
    )
    diff_type = (
        when(isnull("snapshot"), "only_feed")
        .when(isnull("feed"), "only_snapshot")
        .otherwise("different")
    )
    changed_cols = [
        expr(f"IF(feed.{name} <=> snapshot.{name}, NULL, '{name}')") for name in columns
    ]
    eur_col = _TABLES[table_name]
    return joined_df.where("NOT (feed <=> snapshot) OR copies > 1").select(
        lit(table_name).alias("table_name"),
        "id",
        "copies",
        diff_type.alias("verdict"),
        when(diff_type == "different", concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
        (
            coalesce_zero(f"snapshot.{eur_col}") - coalesce_zero(f"feed.{eur_col}")
            if eur_col
            else lit(0)
        )
        .cast(MONEY)
        .alias("eur_difference"),
    )
