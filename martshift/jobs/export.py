"""Export checksummed snapshots of the feed as of shortly after past cutoffs, so that proof runs are reproducible."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc_nulls_first,
    isnotnull,
    lit,
    row_number,
    when,
)

from martshift.functions.clock import local_midnight
from martshift.operators.cutoff import Cutoff, single_view
from martshift.operators.profile import control_totals
from martshift.proof.manifest import hash_files, write_manifest
from martshift.sources.files import Folder
from martshift.sources.folders import LazyTables, SourceFolder, Tables, publish
from martshift.sources.schemas import FEED_EVENT_TIME
from martshift.sources.workspace import (
    COMPACT_WRITE_OPTIONS,
    Workspace,
    build_and_union_reports,
)

MANIFEST_NAME = "manifest.json"
# How far a delivery's data extends past its cutoff.
LOOKAHEAD_WINDOW = timedelta(hours=6)

# End timestamp column, populated by a later event, for each table that has one.
_END_TIME_COLUMNS = {
    "customer_versions": "valid_to",
    "order_promo_applications": "removed_at",
    "shipments": "cancelled_at",
}


def export_windows(
    feed: SourceFolder,
    days: Iterable[date],
    out: str,
    lookahead: timedelta = LOOKAHEAD_WINDOW,
) -> DataFrame:
    """Write a feed folder ``out/YYYY-MM-DD`` and its manifest for each day, using the start of the day as the cutoff.

    Each folder contains the distinct rows as of ``lookahead`` after the cutoff. The feed is deduplicated once for all
    windows. Returns row counts per day and table: total, at or after the cutoff, and closed, removed or cancelled.
    """
    spark = feed.verified(without=["extract_meta"]).spark
    with Workspace(spark) as workspace:
        deduplicated = LazyTables(
            feed,
            lambda name: workspace.keep(
                _deduplicate_and_sort(feed[name], name), name, **COMPACT_WRITE_OPTIONS
            ),
        )

        def export_day(day: str) -> DataFrame:
            cutoff = Cutoff(local_midnight(date.fromisoformat(day)))
            folder = f"{out}/{day}"
            published = publish(
                feed,
                folder,
                feed,
                lambda name: _window(deduplicated, name, cutoff, lookahead),
            )
            files = [
                f"{name}/{file}"
                for name in published
                for file in Folder(spark, f"{folder}/{name}").names()
            ]
            write_manifest(
                hash_files(spark, folder, files), f"{folder}/{MANIFEST_NAME}"
            )
            return _summarise_export(published, cutoff).select(
                lit(day).cast("date").alias("cutoff_date"), "*"
            )

        return build_and_union_reports(
            spark, dict.fromkeys(map(date.isoformat, days)), export_day
        )


def _deduplicate_and_sort(df: DataFrame, name: str) -> DataFrame:
    """Deduplicate rows and sort them by event time within each partition for better compression.

    Rows that differ only in their end time are duplicates while still open. ``_is_last`` flags the one with the latest
    end time as the row to keep in that case.
    """
    distinct_df = df.distinct()
    if end_time_col := _END_TIME_COLUMNS.get(name):
        dedup_window = Window.partitionBy(*df.drop(end_time_col).columns).orderBy(
            desc_nulls_first(end_time_col)
        )
        distinct_df = distinct_df.withColumn(
            "_is_last", row_number().over(dedup_window) == 1
        )
    return (
        distinct_df.sortWithinPartitions(FEED_EVENT_TIME[name])
        if name in FEED_EVENT_TIME
        else distinct_df
    )


def _window(
    tables: Tables, name: str, cutoff: Cutoff, lookahead: timedelta
) -> DataFrame:
    if name == "extract_meta":
        return single_view(tables["currencies"].sparkSession).select(
            cutoff.literal.alias("as_of_utc")
        )
    df = tables[name]
    window_end = Cutoff(cutoff.instant + lookahead).literal
    if name in FEED_EVENT_TIME:
        df = df.where(col(FEED_EVENT_TIME[name]) <= window_end)
    if end_time_col := _END_TIME_COLUMNS.get(name):
        is_closed = col(end_time_col) <= window_end
        df = df.where(is_closed | col("_is_last")).drop("_is_last")
        df = df.withColumn(end_time_col, when(is_closed, col(end_time_col)))
    return df


def _summarise_export(published: Tables, cutoff: Cutoff) -> DataFrame:
    def build_metrics(name: str, _df: DataFrame) -> dict[str, Column]:
        is_tail = (
            col(FEED_EVENT_TIME[name]) >= cutoff.literal
            if name in FEED_EVENT_TIME
            else lit(False)
        )
        is_closed = (
            isnotnull(_END_TIME_COLUMNS[name])
            if name in _END_TIME_COLUMNS
            else lit(False)
        )
        return {"tail_rows": is_tail.cast("int"), "closed_rows": is_closed.cast("int")}

    has_event_time = col("table_name").isin(*FEED_EVENT_TIME)
    return control_totals(published, "table_name", build_metrics).withColumn(
        "tail_rows", when(has_event_time, col("tail_rows"))
    )
