"""Streaming job that maintains each order's settlement totals and status, regardless of event arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martshift.functions.money import coalesce_zero
from martshift.operators.joins import KeySet, union_by_name, aggregate_by_key
from martshift.plans import order_rules
from martshift.plans.events import FeedEvents, select_order_placements
from martshift.plans.history import status_contributions
from martshift.sources.keyed_table import KeyedTable
from martshift.sources.workspace import Workspace
from martshift.streaming.job import FeedJob, UpsertingJob


class OrderStatusJob(FeedJob, UpsertingJob):
    """Aggregates order, payment and fulfilment events. State holds one row per order and one key per payment.

    Deletions apply to accounts, not orders. They pass through the same aggregation under a separate grouping key,
    are stored in a side table, and are joined to orders when each micro-batch is merged. This avoids keying order
    state by account, which would cause skew for accounts with many orders.
    """

    streamed = (
        "platform_orders",
        "payment_events",
        "order_lifecycle_events",
        "customer_status_events",
    )
    keys = ("order_id",)
    looked_up_by = ("account_id",)

    def __init__(self, spark: SparkSession, home: str, every: str | None = None):
        super().__init__(spark, home, every)
        self._deletions = KeyedTable(
            spark, f"{home}/deletions", ["customer_id", "committed_at"]
        )

    def start(self, events: FeedEvents) -> StreamingQuery:
        events_df = union_by_name(
            select_order_placements(events.visible("platform_orders")),
            status_contributions(events),
            events.deletions.selectExpr(
                "customer_id AS deleted_account", "committed_at AS deleted_at"
            ),
        )
        agg_funcs = {
            "account_id": F.min,
            "placed_at_utc": F.min,
        } | order_rules.STATUS_MEASURES
        measures = {
            name: agg_func(name)
            for name, agg_func in agg_funcs.items()
            if name in events_df.columns
        }
        return self._start_upserts(
            aggregate_by_key(
                events_df, ["order_id", "deleted_account", "deleted_at"], measures
            ),
            self._merge,
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            "order_id", "captured_eur", "refunded_eur", "status"
        )

    def _merge(self, batch_df: DataFrame, batch_id: int, workspace: Workspace) -> None:
        deletions = (
            batch_df.where("order_id IS NULL")
            .select("deleted_account", "deleted_at")
            .toDF(*self._deletions.keys)
        )
        self._deletions.upsert(batch_id, deletions)

        totals = {
            name: coalesce_zero(name) for name in ("captured_eur", "refunded_eur")
        }
        orders = (
            batch_df.where("placed_at_utc IS NOT NULL")
            .drop("deleted_account", "deleted_at")
            .withColumns(totals)
        )
        if self.table.version is not None and not deletions.isEmpty():
            deleted_accounts = KeySet(deletions.selectExpr("customer_id AS account_id"))
            affected_orders = self.table.read(deleted_accounts).drop("status")
            orders = workspace.keep(
                union_by_name(
                    orders, affected_orders.join(orders, "order_id", "left_anti")
                ),
                "revised",
            )

        placements = orders.select("order_id", "account_id", "placed_at_utc")
        orders = orders.join(
            order_rules.next_deletions(placements, self._deletions.read()),
            "order_id",
            "left",
        )
        self.table.upsert(
            batch_id,
            orders.withColumn("status", order_rules.order_status()).drop(
                "next_deletion_at"
            ),
        )
