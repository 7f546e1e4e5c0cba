"""Tests for the physical plan properties that queries need in order to scale on a large cluster."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from martshift.operators import joins, slices
from martshift.operators.cutoff import Cutoff
from martshift.plans import identity
from martshift.plans.currency import ExchangeRates
from martshift.plans.events import FeedEvents
from martshift.plans.feed import FeedWarehouse
from martshift.plans.marts import MARTS
from martshift.plans.models import sales
from martshift.queries import analytics, oracle, staging, streams
from martshift.session import BATCH_SETTINGS
from martshift.sources.folders import SourceFolder, replace_tables
from martshift.sources.workspace import materialize
from tests.support.feeds import CUTOFF
from tests.support.results import assert_matches_sql, row_multiset, executed_plan

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}
LOW_SKEW_THRESHOLD_SETTINGS = NO_BROADCAST_SETTINGS | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    # AQE splits a skewed partition by map task, so small inputs must not be coalesced into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
}


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def warehouse(spark, small_folder):
    return FeedWarehouse.open(spark, small_folder)


def test_marts_avoid_python_udfs_and_nested_loop_joins(warehouse):
    for name, mart in MARTS.items():
        assert not re.search(
            "Python|CartesianProduct|NestedLoop", physical_plan(mart(warehouse))
        ), name


def test_mart_reads_only_required_tables_and_columns(warehouse, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = physical_plan(MARTS["mart_fx_exposure"](warehouse))
    assert warehouse.events.feed.used == {
        "payment_events",
        "currencies",
        "fx_daily",
        "extract_meta",
    }
    assert "LessThan(committed_at" in plan
    assert "occurred_at" not in plan


def test_lines_are_shuffled_once_for_join_deduplication_and_totals(
    warehouse, configure
):
    configure(NO_BROADCAST_SETTINGS)
    plan = physical_plan(warehouse.orders("total_eur"))
    assert not re.search(r"hashpartitioning\([^)]*order_line_id", plan)
    # One shuffle for the lines and three for the narrow orders table: deduplication, lookup and result.
    assert plan.count("Exchange hashpartitioning(order_id") <= 4


@pytest.mark.parametrize(
    ("table", "key", "hot", "column"),
    [
        ("order_lines", "order_line_id", "order_id", "total_eur"),
        ("platform_orders", "order_id", "customer_id", "customer_id"),
        ("platform_orders", "order_id", "customer_id", "status"),
    ],
)
def test_hot_key_triggers_skew_join(
    spark, medium_folder, configure, tmp_path, table, key, hot, column
):
    feed = SourceFolder(spark, medium_folder)
    configure(LOW_SKEW_THRESHOLD_SETTINGS)
    (hot_value,) = feed[table].agg(F.min(hot)).first()
    skewed_df = feed[table].withColumn(
        hot, when(col(key) % 2 == 0, hot_value).otherwise(col(hot))
    )
    tables = replace_tables(
        feed, {table: materialize(skewed_df.repartition(8), str(tmp_path / table))}
    )
    assert "skew=true" in executed_plan(
        FeedWarehouse(FeedEvents(spark, tables)).orders(column)
    )


def test_email_shared_by_most_accounts_triggers_skew_join(
    spark, awkward_tables, configure
):
    configure(LOW_SKEW_THRESHOLD_SETTINGS)
    accounts = spark.range(30_000, numPartitions=8).selectExpr(
        "id AS customer_id",
        "IF(id % 3 > 0, 'none', CAST(id AS STRING)) AS email",
        "CAST(NULL AS DATE) AS deleted_at",
    )
    assert "skew=true" in executed_plan(identity.dedupe_map(accounts))


@pytest.mark.parametrize(
    "query",
    [
        staging.order_status_history,
        staging.customer_history_build,
        analytics.segment_revenue_asof,
    ],
)
def test_slicing_skewed_histories_preserves_results(
    spark, awkward_folder, monkeypatch, query
):
    monkeypatch.setattr(slices, "SLICE_ROWS", 2)
    assert_matches_sql(
        query(spark, awkward_folder),
        oracle.load_statement(query.__name__),
        awkward_folder,
    )


def test_input_validation_and_deletion_planning_trigger_no_spark_jobs(
    spark, awkward_folder
):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids(), default=-1)
    assert FeedEvents(
        spark, SourceFolder(spark, awkward_folder).verified(), Cutoff(CUTOFF)
    ).next_deletions.columns
    assert max(get_job_ids(), default=-1) == last_job_id


def test_typical_product_catalog_is_broadcast(spark, small_folder, tmp_path):
    spark.range(50_000).selectExpr(
        "concat('S', id) AS sku", "sku AS name", "'toys' AS category"
    ).write.parquet(str(tmp_path / "products"))
    feed = replace_tables(
        SourceFolder(spark, small_folder),
        {"products": SourceFolder(spark, str(tmp_path))["products"]},
    )
    assert "BroadcastHashJoin [sku" in physical_plan(
        sales.product_lines(FeedWarehouse(FeedEvents(spark, feed)))
    )


@pytest.mark.parametrize("query", [staging.stg_payments, streams.stream_customer_state])
def test_query_preserves_session_config(spark, small_folder, query):
    session = spark.newSession()
    for setting in BATCH_SETTINGS:
        session.conf.unset(setting)
    original_conf = session.conf.getAll
    query(session, small_folder).collect()
    assert session.conf.getAll == original_conf


def test_rates_are_broadcast_only_within_row_limit(awkward_tables, configure):
    configure(NO_BROADCAST_SETTINGS)
    tables = awkward_tables["fx_daily"], awkward_tables["currencies"]
    broadcast_df, shuffled_df = (
        rates.with_rate(awkward_tables["payment_events"], lit(date(2025, 9, 7)))
        for rates in (
            ExchangeRates(*tables),
            ExchangeRates(*tables, max_broadcast_rows=100),
        )
    )
    assert "Broadcast" in physical_plan(broadcast_df)
    assert "hashpartitioning" not in physical_plan(broadcast_df)
    assert "Broadcast" not in physical_plan(shuffled_df)
    assert row_multiset(broadcast_df) == row_multiset(shuffled_df)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(4, True), (3, False)])
def test_key_set_is_broadcast_only_within_key_limit(
    spark, configure, monkeypatch, limit, is_broadcast
):
    configure(NO_BROADCAST_SETTINGS)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    keys = joins.KeySet(spark.createDataFrame([(1,), (1,), (2,), (9,)], "id long"))
    df = spark.range(4)
    assert ("Broadcast" in physical_plan(keys.within(df))) == is_broadcast
    assert (row_multiset(keys.within(df)), row_multiset(keys.outside(df))) == (
        {(1,): 1, (2,): 1},
        {(0,): 1, (3,): 1},
    )
