"""The batch jobs as queries. Each writes to a new folder below ``spark.checkpoint.dir`` and describes what it wrote."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from martshift.jobs import build, export, incremental, ingest
from martshift.operators.changes import label_changes
from martshift.operators.cutoff import Cutoff
from martshift.plans.events import FeedEvents, get_delivery_cutoff
from martshift.proof.parity import BACKTEST_DAYS
from martshift.sources.folders import SourceFolder
from martshift.sources.keyed_table import KeyedTable
from martshift.sources.workspace import make_temp_path

# Lookback window for the restatement reports.
RESTATEMENT_WINDOW = timedelta(hours=240)


def feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row counts of the delivered tables."""
    return ingest.describe_delivery(spark, folder)


def feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid rows and return violation counts per table and rule."""
    return ingest.validate_feed(spark, folder, make_temp_path(spark, "quarantine"))


def feed_marts_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish all fifteen marts in one run and return their control totals."""
    return build.build_marts(spark, "feed", folder, make_temp_path(spark, "marts"))


def operational_snapshot_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the operational database snapshot from the feed, write it and return its control totals."""
    return build.rebuild_snapshot(spark, folder, make_temp_path(spark, "snapshot"))


def feed_window_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export a sealed feed snapshot as of each of the nine historical cutoffs and return the row counts."""
    return export.export_windows(
        SourceFolder(spark, folder), BACKTEST_DAYS, make_temp_path(spark, "windows")
    )


def operational_orders_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Load the order table as of ten days before the cutoff, upsert up to the cutoff and label each row's change."""
    return _run_restatement(spark, folder, incremental.advance_orders)


def refund_rate_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load the refund mart as of ten days before the cutoff, refresh it up to the cutoff and label restated days."""
    return _run_restatement(
        spark, folder, incremental.advance_refund_rate, previous=["refund_rate"]
    )


def customer_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge deletions and restores into the stored customer profile history and label each row's change."""
    events = FeedEvents.open(spark, folder)
    history = incremental.StoredCustomerHistory(
        spark, make_temp_path(spark, "customer-history")
    )
    history.create(events.visible("customer_versions"))
    before_df = history.periods.read()
    history.merge(events.visible("customer_status_events"), batch=1)
    return label_changes(before_df, history.periods.read(), history.periods.keys)


def _run_restatement(
    spark: SparkSession,
    folder: str,
    refresh_table: Callable[..., KeyedTable],
    previous: Sequence[str] = (),
) -> DataFrame:
    feed = SourceFolder(spark, folder)
    path = make_temp_path(spark, "table")
    cutoff = get_delivery_cutoff(feed)
    before_df = refresh_table(
        spark, feed, path, Cutoff(cutoff.instant - RESTATEMENT_WINDOW)
    ).read()
    table = refresh_table(spark, feed, path, cutoff)
    return label_changes(before_df, table.read(), table.keys, previous)
