"""Check that shuffled and materialized data stays small regardless of view count and table size."""

import re
from pathlib import Path
from urllib.parse import urlparse

from martshift.jobs import deliveries
from martshift.operators import partitioning
from martshift.operators.joins import scoped_join
from martshift.plans.events import FeedEvents, get_delivery_cutoff
from martshift.plans.feed import FeedWarehouse
from martshift.sources.folders import replace_tables
from martshift.sources.workspace import Workspace
from tests.support.results import row_multiset


def test_task_count_scales_with_row_count_unless_key_is_skewed(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 4)
    assert [
        partitioning.Partitioning.measured("id", spark.range(row_count)).tasks
        for row_count in (0, 40, 400)
    ] == [2, 10, 100]
    skewed_df = spark.range(40).selectExpr("least(id, 30) AS id")
    assert (
        partitioning.Partitioning.measured("id", skewed_df).deal(skewed_df) is skewed_df
    )


def test_scoped_join_matches_join_on_key_and_view(spark):
    left = spark.createDataFrame(
        [(1, 1), (1, 1), (1, 2), (1, None), (None, 1), (2, 1)], "id int, view int"
    )
    right = left.where("view IS DISTINCT FROM 2").selectExpr("*", "7 AS value")
    for how in ("left", "inner"):
        assert row_multiset(
            scoped_join(left, right, "id", ["view"], how)
        ) == row_multiset(left.join(right, ["id", "view"], how))


def stored_bytes(df):
    return sum(Path(urlparse(file).path).stat().st_size for file in df.inputFiles())


def test_line_valuation_bounds_rows_per_task(spark, awkward_tables, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 100)
    committed_at_expr = "TIMESTAMP '2025-06-01 00:00:00Z' AS committed_at"
    orders = spark.range(1000).selectExpr(
        "id AS order_id",
        "id AS customer_id",
        "string(NULL) AS guest_email",
        committed_at_expr,
    )

    def build_order_lines(order_id):
        lines = spark.range(3000).selectExpr(
            *(
                "id AS order_line_id",
                f"{order_id} AS order_id",
                "'A' AS sku",
                "1 AS quantity",
            ),
            *(
                "100L AS unit_price_minor",
                "0L AS discount_minor",
                "'EUR' AS currency",
                committed_at_expr,
            ),
        )
        feed = replace_tables(
            awkward_tables,
            {"platform_orders": orders, "order_lines": lines.union(lines.limit(50))},
        )
        return FeedWarehouse(FeedEvents(spark, feed)).order_lines

    rows_per_partition = row_multiset(
        build_order_lines("id div 3").selectExpr("spark_partition_id()", "net_eur")
    )
    assert rows_per_partition.total() == 3000
    assert max(rows_per_partition.values()) <= 200
    assert row_multiset(build_order_lines("0L").select("net_eur")) == {(1,): 3000}


def test_single_cutoff_lines_are_materialized_without_committed_at(
    spark, awkward_tables
):
    with Workspace(spark) as workspace:
        lines = FeedWarehouse(
            FeedEvents(spark, awkward_tables, workspace=workspace)
        ).order_lines
        assert "committed_at" not in spark.read.parquet(*lines.inputFiles()).columns


def test_mart_store_materializes_only_required_order_columns(
    spark, awkward_tables, monkeypatch, tmp_path
):
    def read_materialized_orders(warehouse):
        return spark.read.parquet(
            *deliveries.operational_orders(warehouse).inputFiles()
        )

    monkeypatch.setattr(deliveries, "_TABLES", {"orders": read_materialized_orders})
    store = deliveries.MartStore(spark, str(tmp_path))
    store.take_in(awkward_tables.path, get_delivery_cutoff(awkward_tables))
    columns = set(store.tables()["orders"].columns)
    assert columns & {
        "operational_status",
        "captured_eur",
        "refunded_eur",
        "placed_at_utc",
    } == {"operational_status"}
