"""Update stored tables incrementally by recomputing and writing only the rows that new events may affect.

All jobs are idempotent: they can be interrupted at any point and rerun with the same result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from martshift.errors import MartshiftError
from martshift.functions.clock import local_date, local_midnight
from martshift.operators.changes import changed_rows
from martshift.operators.cutoff import Cutoff, single_view
from martshift.operators.joins import KeySet, union_by_name
from martshift.plans import marts
from martshift.plans.events import FeedEvents
from martshift.plans.feed import FeedWarehouse
from martshift.plans.history import customer_history
from martshift.plans.legacy import operational_orders
from martshift.sources.folders import SourceFolder, Tables, replace_tables
from martshift.sources.keyed_table import KeyedTable
from martshift.sources.workspace import Workspace

# Order-related feed tables, mapped to the timestamp columns that mark when a row can change an order.
_ORDER_EVENT_TIMES = {
    "platform_orders": ("committed_at",),
    "order_lines": ("committed_at",),
    "payment_events": ("committed_at",),
    "order_lifecycle_events": ("committed_at",),
    "order_promo_applications": ("applied_at", "removed_at"),
}

_ORDER_INPUTS = (
    *_ORDER_EVENT_TIMES,
    "customer_status_events",
    "fx_daily",
    "currencies",
)
_REFUND_INPUTS = ("platform_orders", "payment_events", "fx_daily", "currencies")

_FILE_METADATA_COLUMNS = ("file_path", "file_size", "file_modification_time")


def get_committed_cutoff(table: KeyedTable) -> Cutoff | None:
    """Return the last cutoff committed by ``advance_orders`` or ``advance_refund_rate``, or None for a new table."""
    return (
        None
        if table.version is None
        else Cutoff.from_micros(table.note().first().cutoff_micros)
    )


def advance_orders(
    spark: SparkSession, feed: SourceFolder, path: str, cutoff: Cutoff
) -> KeyedTable:
    """Create or incrementally update the operational order table at ``path`` to match a full build at ``cutoff``.

    Only orders with an event since the last committed cutoff, or with a row in a newly arrived file, are rebuilt,
    regardless of their age.
    """

    def build(tables: Tables) -> DataFrame:
        return operational_orders(FeedWarehouse(FeedEvents(spark, tables, cutoff)))

    def get_rebuild_scope(
        orders_df: DataFrame, _workspace: Workspace
    ) -> tuple[DataFrame, DataFrame]:
        return orders_df, orders_df.toDF("id")

    return _update_incrementally(
        KeyedTable(spark, path, ["id"]),
        feed,
        _ORDER_INPUTS,
        cutoff,
        build,
        get_rebuild_scope,
    )


def advance_refund_rate(
    spark: SparkSession, feed: SourceFolder, path: str, cutoff: Cutoff
) -> KeyedTable:
    """Create or incrementally update the refund mart at ``path`` to match a full build at ``cutoff``.

    Every day with an order that ``advance_orders`` would rebuild is re-aggregated. Adding to the stored totals instead
    would double-count redelivered payments.
    """

    def build(tables: Tables) -> DataFrame:
        return marts.refund_rate(FeedWarehouse(FeedEvents(spark, tables, cutoff)))

    def get_rebuild_scope(
        orders_df: DataFrame, workspace: Workspace
    ) -> tuple[DataFrame, DataFrame]:
        order_dates_df = feed["platform_orders"].select(
            "order_id", local_date("committed_at").alias("day")
        )
        days_df = workspace.keep(
            KeySet(orders_df).within(order_dates_df).select("day").distinct(), "days"
        )
        return (
            workspace.keep(
                KeySet(days_df).within(order_dates_df).select("order_id"), "orders"
            ),
            days_df,
        )

    return _update_incrementally(
        KeyedTable(spark, path, ["day"]),
        feed,
        _REFUND_INPUTS,
        cutoff,
        build,
        get_rebuild_scope,
    )


def _update_incrementally(
    table: KeyedTable,
    feed: SourceFolder,
    input_names: Sequence[str],
    cutoff: Cutoff,
    build: Callable[[Tables], DataFrame],
    get_rebuild_scope: Callable[[DataFrame, Workspace], tuple[DataFrame, DataFrame]],
) -> KeyedTable:
    """Update ``table`` to ``cutoff``, committing the rows atomically with the cutoff and the list of processed files.

    ``get_rebuild_scope`` maps the affected orders to the orders to rebuild from and the keys of the resulting rows.
    Falls back to a full rebuild if the currencies changed, or if a previously processed file was modified or deleted.
    """
    version = table.version
    last_cutoff = get_committed_cutoff(table)
    if last_cutoff and last_cutoff.instant > cutoff.instant:
        raise MartshiftError(
            f"the table has reached {last_cutoff.instant} and cannot go back to {cutoff.instant}"
        )
    with Workspace(table.spark) as workspace:
        files = [
            _with_file_metadata(feed[name]).select(
                lit(name).alias("table_name"), *_FILE_METADATA_COLUMNS
            )
            for name in input_names
        ]
        files = workspace.keep(union_by_name(*files).distinct(), "files")
        # Add a placeholder row so the cutoff is recorded even if all files are empty.
        metadata_df = union_by_name(files, single_view(table.spark)).withColumn(
            "cutoff_micros", lit(cutoff.micros)
        )
        if last_cutoff is None:
            table.upsert(0, build(feed), note=metadata_df)
            return table

        processed_files_df = table.note().select(*files.columns).dropna()
        new_files_df = workspace.keep(files.exceptAll(processed_files_df), "arrived")
        if not union_by_name(
            processed_files_df.exceptAll(files),
            new_files_df.where("table_name = 'currencies'"),
        ).isEmpty():
            before_df, after_df = table.read(), build(feed)
        elif last_cutoff.instant < cutoff.instant or not new_files_df.isEmpty():
            affected_df = _find_affected_orders(
                {name: feed[name] for name in input_names},
                new_files_df,
                last_cutoff,
                cutoff,
            )
            order_keys, target_keys = map(
                KeySet,
                get_rebuild_scope(workspace.keep(affected_df, "touched"), workspace),
            )
            filtered_tables = {
                name: order_keys.within(feed[name])
                for name in input_names
                if name in _ORDER_EVENT_TIMES
            }
            before_df, after_df = table.read(target_keys), build(
                replace_tables(feed, filtered_tables)
            )
        else:
            return table
        after_df = workspace.keep(after_df, "after")
        deleted_df = before_df.join(after_df, table.keys, "left_anti")
        table.upsert(
            version + 1,
            changed_rows(before_df, after_df, table.keys),
            deleted_df,
            metadata_df,
        )
    return table


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.select("*", *[f"_metadata.{name}" for name in _FILE_METADATA_COLUMNS])


def _find_affected_orders(
    inputs: Tables, new_files_df: DataFrame, since: Cutoff, until: Cutoff
) -> DataFrame:
    """Return the IDs of orders affected by a new or late-arriving order event or account deletion.

    A late-arriving FX rate revalues all events from its date onwards, so those events are also treated as new.
    """
    new_file_keys = KeySet(new_files_df.select("file_path"))

    def read_new_files(table: str) -> DataFrame:
        return new_file_keys.within(_with_file_metadata(inputs[table]))

    def get_new_events(table: str, *time_cols: str) -> DataFrame:
        df = inputs[table]
        return union_by_name(
            read_new_files(table),
            *[
                df.where((df[col] >= start) & (df[col] < until.literal))
                for col in time_cols
            ],
        )

    (min_fx_date,) = read_new_files("fx_daily").agg(F.min("date")).first()
    start = (
        Cutoff(min(since.instant, local_midnight(min_fx_date))).literal
        if min_fx_date
        else since.literal
    )
    affected_dfs = [
        get_new_events(table, *time_cols)
        for table, time_cols in _ORDER_EVENT_TIMES.items()
        if table in inputs
    ]
    if "customer_status_events" in inputs:
        deletions_df = get_new_events("customer_status_events", "committed_at").where(
            "event_type = 'deleted'"
        )
        affected_dfs.append(
            KeySet(deletions_df.select("customer_id")).within(inputs["platform_orders"])
        )
    return union_by_name(*[df.select("order_id") for df in affected_dfs]).distinct()


class StoredCustomerHistory:
    """An SCD Type 2 customer history that supports merging arbitrarily late delete and restore events.

    Merged events are stored alongside the periods. A no-op event, such as a second deletion, is not reflected in the
    periods, but takes effect if a restore with an earlier timestamp arrives later.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.periods = KeyedTable(
            spark, f"{path}/periods", ["customer_id", "valid_from"]
        )
        self._events = KeyedTable(
            spark,
            f"{path}/status_events",
            ["customer_id", "event_type", "committed_at"],
        )

    def create(self, versions_df: DataFrame) -> None:
        """Write the initial history as batch 0, from profile versions only."""
        empty_events_df = versions_df.limit(0).selectExpr(
            "customer_id", "'deleted' AS event_type", "valid_from AS committed_at"
        )
        self.periods.upsert(0, customer_history(versions_df, empty_events_df))

    def merge(self, status_events_df: DataFrame, batch: int) -> None:
        """Merge status events and recompute the affected accounts' validity periods. Batch numbers increase from 1."""
        if self.periods.has_reached(batch):
            return
        self._events.upsert(
            batch, status_events_df.select(*self._events.keys).distinct()
        )
        account_keys = KeySet(status_events_df.select("customer_id"))
        key_cols = self.periods.keys
        with Workspace(self.periods.spark) as workspace:
            before_df = workspace.keep(self.periods.read(account_keys), "before")
            # Every profile change starts a stored period, so the periods can be used in place of the versions.
            after_df = workspace.keep(
                customer_history(before_df, self._events.read(account_keys)), "after"
            )
            self.periods.upsert(
                batch,
                changed_rows(before_df, after_df, key_cols),
                before_df.join(after_df, key_cols, "left_anti"),
            )
