"""The number of lines and orders per task stays bounded regardless of feed size or key skew."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from martshift.analytics.margins import gross_to_net
from martshift.operators import partitioning
from martshift.plans import marts
from martshift.plans.currency import Valuation
from martshift.plans.events import FeedEvents
from martshift.plans.feed import FeedWarehouse
from martshift.plans.models import sales
from martshift.sources.folders import replace_tables
from martshift.sources.workspace import Workspace
from tests.support.results import row_multiset, index_by_key, executed_plan

TASK_ROWS = 200


@pytest.fixture
def shop(spark, awkward_tables, monkeypatch):
    """Return a factory for a synthetic feed of 1,000 orders, each with three 1 EUR lines and a 2 EUR refund.

    The data is skewed: one customer has half of the orders and one SKU has half of the lines. Some rows are duplicated.
    """
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", TASK_ROWS)

    def generate_rows(count, *columns):
        ids_df = spark.range(-5, count, numPartitions=2).selectExpr("abs(id) AS id")
        return ids_df.selectExpr(
            *columns, "TIMESTAMP '2025-06-01 00:00:00Z' AS committed_at"
        )

    def build_events(extra_hot_order_lines=0, workspace=None):
        tables = {
            "platform_orders": generate_rows(
                1000,
                "id AS order_id",
                "IF(id % 2 = 0, 1L, id) AS customer_id",
                "string(NULL) AS guest_email",
            ),
            "order_lines": generate_rows(
                3000 + extra_hot_order_lines,
                *(
                    "id AS order_line_id",
                    "IF(id < 3000, id div 3, 1L) AS order_id",
                    "string(id % 2 * id) AS sku",
                ),
                *(
                    "1 AS quantity",
                    "125L AS unit_price_minor",
                    "25L AS discount_minor",
                    "'EUR' AS currency",
                ),
            ),
            "payment_events": generate_rows(
                1000,
                *(
                    "id AS payment_id",
                    "id AS order_id",
                    "'refund' AS kind",
                    "200L AS amount_minor",
                ),
                *("'EUR' AS currency", "timestamp_seconds(0) AS occurred_at"),
            ),
            "products": spark.range(100).selectExpr(
                "string(id) AS sku", "'ball' AS name", "'toys' AS category"
            ),
        }
        return FeedEvents(
            spark, replace_tables(awkward_tables, tables), workspace=workspace
        )

    return build_events


def rows_per_file(df):
    return row_multiset(df.selectExpr("input_file_name()"))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_distributes_hot_keys_and_matches_plain_join(spark, monkeypatch, how):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", TASK_ROWS)
    fact_df = spark.range(3000).selectExpr(
        "array(7, NULL, id)[id % 3] AS key", "id % 2 AS view", "id"
    )
    dim_df = spark.range(100).selectExpr(
        "nullif(int(id), 0) AS key", "1L AS view", "-id AS value"
    )
    joined_df = partitioning.Partitioning.measured("key", fact_df).lookup(
        fact_df, dim_df, "id", ["view"], how
    )
    assert row_multiset(joined_df) == row_multiset(
        fact_df.join(dim_df, ["key", "view"], how)
    )
    assert (
        max(row_multiset(joined_df.selectExpr("spark_partition_id()")).values())
        <= 4 * TASK_ROWS
    )


def test_refund_join_bounds_task_size(shop, monkeypatch):
    original_keep = Workspace.keep
    file_row_counts = {}

    def keep_spy(workspace, df, label):
        materialized_df = original_keep(workspace, df, label)
        file_row_counts[label] = rows_per_file(materialized_df)
        return materialized_df

    monkeypatch.setattr(Workspace, "keep", keep_spy)
    report_df = gross_to_net(FeedWarehouse(shop()))
    assert row_multiset(
        report_df.selectExpr("sum(gross_eur)", "sum(refunded_eur)", "sum(kept_eur)")
    ) == {(3750, 2000, 1000): 1}
    assert max(file_row_counts["refunded"].values()) <= 1.5 * TASK_ROWS


LINE_MODELS = {
    "discount_rates": lambda warehouse: sales.discount_rates(warehouse.order_lines),
    "order_sku_summary": sales.order_sku_summary,
    "line_revenue": sales.line_revenue,
    "product_performance": lambda warehouse: sales.product_sales(
        warehouse, warehouse.order_lines
    ),
    "category_summary": sales.category_summary,
    "two_valuations": lambda warehouse: warehouse.events.lines(
        {
            "at_placement": Valuation("placed_at_utc"),
            "at_commit": Valuation("committed_at"),
        }
    ),
}


@pytest.mark.parametrize("name", LINE_MODELS)
def test_line_models_bound_task_size_for_non_hot_orders(shop, monkeypatch, name):
    result_df = LINE_MODELS[name](FeedWarehouse(shop(extra_hot_order_lines=600)))
    partition_counts = re.findall(
        r"hashpartitioning\(order_id#\w+, (\d+)\)", executed_plan(result_df)
    )
    # One shuffle for the lines and one for their orders.
    assert sum(int(count) >= 3000 / TASK_ROWS for count in partition_counts) == 2
    monkeypatch.undo()
    assert row_multiset(result_df) == row_multiset(
        LINE_MODELS[name](FeedWarehouse(shop(extra_hot_order_lines=600)))
    )


def test_hot_order_lines_are_valued_once_and_partitioned_separately(shop):
    lines_df = FeedWarehouse(shop(extra_hot_order_lines=600)).order_lines
    assert row_multiset(lines_df.select("order_line_id", "net_eur")) == {
        (line_id, 1): 1 for line_id in range(3600)
    }
    task_sizes = row_multiset(
        lines_df.selectExpr("spark_partition_id()", "order_id = 1")
    )
    assert (
        max(count for (_, is_hot), count in task_sizes.items() if not is_hot)
        <= TASK_ROWS
    )


def test_large_catalog_join_bounds_task_size(shop, monkeypatch, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        }
    )
    expected = row_multiset(sales.product_lines(FeedWarehouse(shop())))
    monkeypatch.setattr(sales, "MAX_BROADCAST_CATALOG_BYTES", 0, raising=False)
    lines_df = sales.product_lines(FeedWarehouse(shop()))
    assert row_multiset(lines_df) == expected
    assert (
        max(
            row_multiset(
                lines_df.selectExpr("spark_partition_id()", "category")
            ).values()
        )
        <= 3 * TASK_ROWS
    )


def test_order_sku_summary_bounds_task_size_for_non_hot_orders(shop):
    summary_df = sales.order_sku_summary(FeedWarehouse(shop(extra_hot_order_lines=600)))
    line_counts = Counter(
        (line_id // 3 if line_id < 3000 else 1, str(line_id % 2 * line_id))
        for line_id in range(3600)
    )
    assert row_multiset(summary_df) == {
        (*key, count, count): 1 for key, count in line_counts.items()
    }
    task_sizes = row_multiset(
        summary_df.selectExpr("spark_partition_id()", "order_id = 1")
    )
    assert (
        max(count for (_, is_hot), count in task_sizes.items() if not is_hot)
        <= TASK_ROWS
    )


def rows_per_task(df):
    return row_multiset(df.selectExpr("spark_partition_id()"))


def test_line_valuation_bounds_task_size_for_hot_order(shop):
    task_sizes = rows_per_task(
        FeedWarehouse(shop(extra_hot_order_lines=4000)).order_lines
    )
    assert task_sizes.total() == 7000
    assert max(task_sizes.values()) <= 1.5 * TASK_ROWS


def test_deduplicates_line_when_duplicates_exceed_task_size(spark, shop):
    feed = shop().feed
    line_df = feed["order_lines"].where("order_line_id = 9")
    duplicates_df = line_df.selectExpr(
        "*", f"explode(sequence(1, {5 * TASK_ROWS})) AS copy"
    ).drop("copy")
    events = FeedEvents(
        spark,
        replace_tables(feed, {"order_lines": feed["order_lines"].union(duplicates_df)}),
    )
    result_df = FeedWarehouse(events).order_lines
    assert row_multiset(result_df.select("order_line_id", "net_eur")) == {
        (line_id, 1): 1 for line_id in range(3000)
    }


def test_line_revenue_bounds_task_size_for_hot_order(shop):
    task_sizes = rows_per_task(
        sales.line_revenue(FeedWarehouse(shop(extra_hot_order_lines=4000)))
    )
    assert task_sizes.total() == 7000
    assert max(task_sizes.values()) <= 1.5 * TASK_ROWS


def count_line_shuffle_partitions(df):
    return sum(
        map(
            int,
            re.findall(
                r"hashpartitioning\(order_line_id#\w+, (\d+)\)", executed_plan(df)
            ),
        )
    )


def test_product_sales_bounds_task_size_for_hot_order(shop):
    warehouse = FeedWarehouse(shop(extra_hot_order_lines=4000))
    sales_df = sales.product_sales(warehouse, warehouse.order_lines)
    units = Counter(str(line_id % 2 * line_id) for line_id in range(7000))
    assert row_multiset(sales_df) == {
        (sku, "toys" if int(sku) < 100 else None, count, count): 1
        for sku, count in units.items()
    }
    assert count_line_shuffle_partitions(sales_df) >= 4000 / TASK_ROWS


def test_category_summary_bounds_task_size_for_hot_order(shop):
    summary_df = sales.category_summary(FeedWarehouse(shop(extra_hot_order_lines=4000)))
    assert row_multiset(summary_df) == {("toys", 3550, 3550): 1}
    assert count_line_shuffle_partitions(summary_df) >= 4000 / TASK_ROWS


def test_product_sales_bounds_task_size_for_high_sku_cardinality(shop, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    warehouse = FeedWarehouse(shop(extra_hot_order_lines=4000))
    sales_df = sales.product_sales(warehouse, warehouse.order_lines)
    units = Counter(str(line_id % 2 * line_id) for line_id in range(7000))
    assert row_multiset(sales_df) == {
        (sku, "toys" if int(sku) < 100 else None, count, count): 1
        for sku, count in units.items()
    }
    assert max(rows_per_task(sales_df).values()) <= TASK_ROWS


def test_category_summary_bounds_task_size_for_high_sku_cardinality(shop, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    summary_df = sales.category_summary(FeedWarehouse(shop(extra_hot_order_lines=4000)))
    assert row_multiset(summary_df) == {("toys", 3550, 3550): 1}
    partition_counts = re.findall(
        r"hashpartitioning\(sku#[^)]*, (\d+)\)", executed_plan(summary_df)
    )
    assert min(map(int, partition_counts)) >= 7000 / TASK_ROWS


def test_large_table_scan_bounds_task_size_with_low_parallelism(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.minPartitionNum": "1"})
    path = str(tmp_path / "lines")
    spark.range(6_000_000, numPartitions=6).selectExpr(
        "xxhash64(id) AS order_line_id"
    ).write.parquet(path)
    task_sizes = index_by_key(
        spark.read.parquet(path).groupBy(spark_partition_id()).count()
    )
    assert sum(task_sizes.values()) == 6_000_000
    assert max(task_sizes.values()) <= 4_000_000
