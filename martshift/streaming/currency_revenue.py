"""Revenue per day and currency from separate streams of orders and lines, which may arrive arbitrarily far apart."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from martshift.functions.money import money_sum
from martshift.operators.changes import changed_rows
from martshift.operators.joins import KeySet, lookup, union_by_name, aggregate_by_key
from martshift.plans.currency import ExchangeRates
from martshift.plans.events import FeedEvents
from martshift.plans.order_rules import net_amount_minor
from martshift.plans.rules import Rules
from martshift.sources.keyed_table import KeyedTable
from martshift.sources.workspace import Workspace
from martshift.streaming.job import FeedJob, UpsertingJob


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives. Requires update output mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so frequent rows cause no skew.
    The batch timestamp is stored in the checkpoint, so it stays the same when a batch is replayed.
    """
    timestamped_df = stream_df.withColumn("_batch", current_timestamp())
    flagged_df = aggregate_by_key(
        timestamped_df,
        stream_df.columns,
        {"_is_first": F.min("_batch") == F.max("_batch")},
    )
    return flagged_df.where("_is_first").drop("_is_first")


class CurrencyRevenueJob(FeedJob, UpsertingJob):
    """Adds each order line to the stored totals once its order has arrived. State is one key per order and line.

    Lines are joined to orders when a micro-batch is merged, as Spark cannot split skewed keys in a stream-stream join.
    Besides the totals, the job therefore stores each order's placement time and buffers lines with no order yet.
    """

    streamed = ("platform_orders", "order_lines")
    keys = ("day", "currency")

    def __init__(self, spark: SparkSession, job_dir: str, every: str | None = None):
        super().__init__(spark, job_dir, every)
        self._orders = KeyedTable(spark, f"{job_dir}/orders", ["order_id"])
        self._waiting = KeyedTable(
            spark,
            f"{job_dir}/waiting",
            ["order_id", "currency", "is_line", "order_line_id"],
        )

    def start(self, events: FeedEvents) -> StreamingQuery:
        lines_df = events.rates.with_exponent(events.visible("order_lines"))
        # Each line also emits a marker row for its order and currency. Deduplication keeps only the first marker, so a
        # plain count of markers gives the distinct order count.
        entries_df = lines_df.withColumn("minor", net_amount_minor()).selectExpr(
            "order_id",
            "currency",
            "exponent",
            "stack(2, true, order_line_id, minor, false, 0L, NULL) AS (is_line, order_line_id, minor)",
        )
        orders_df = events.visible("platform_orders").selectExpr(
            "order_id", "committed_at AS placed_at_utc"
        )
        return self._start_upserts(
            deduplicate_stream(union_by_name(entries_df, orders_df)),
            partial(self._merge, events.rates),
        )

    def _merge(
        self,
        rates: ExchangeRates,
        batch_df: DataFrame,
        batch_id: int,
        workspace: Workspace,
    ) -> None:
        """Merge a micro-batch. Buffered lines are updated last, so a replay after a failure sees them unchanged."""
        orders_df = batch_df.where("placed_at_utc IS NOT NULL").select(
            "order_id", "placed_at_utc"
        )
        self._orders.upsert(batch_id, orders_df)
        entries_df = batch_df.where("placed_at_utc IS NULL").drop("placed_at_utc")
        resolved_df = entries_df.limit(0)
        if self._waiting.version is not None:
            resolved_df = self._waiting.read(KeySet(orders_df.select("order_id")))
        known_orders_df = workspace.keep(
            self._orders.read(KeySet(batch_df.select("order_id"))), "known"
        )
        joined_df = lookup(
            union_by_name(entries_df, resolved_df), known_orders_df, "order_id"
        )

        rules = Rules()
        matched_df = joined_df.where("placed_at_utc IS NOT NULL")
        converted_df = rates.convert(
            matched_df, col("minor"), {"eur": rules.lines.valuation}
        )
        measures = {
            "revenue_eur": money_sum("eur"),
            "order_count": expr("count_if(NOT is_line)"),
        }
        self._add(
            batch_id,
            aggregate_by_key(
                converted_df, [rules.placement.day().alias("day"), "currency"], measures
            ),
        )
        self._waiting.upsert(
            batch_id,
            joined_df.where("placed_at_utc IS NULL").drop("placed_at_utc"),
            resolved_df,
        )

    def _add(self, batch_id: int, delta_df: DataFrame) -> None:
        totals_df = delta_df
        if self.table.version is not None:
            stored_df = self.table.read()
            sums = {
                "revenue_eur": money_sum("revenue_eur"),
                "order_count": F.sum("order_count"),
            }
            totals_df = changed_rows(
                stored_df,
                aggregate_by_key(union_by_name(stored_df, delta_df), self.keys, sums),
                self.keys,
            )
        self.table.upsert(batch_id, totals_df)
