"""The event feed as of a cutoff: deduplicated, with later events filtered out and amounts converted to EUR."""

import operator
from collections.abc import Callable, Mapping
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from martshift.concurrency import compute_once, shared
from martshift.errors import SourceError
from martshift.operators.cutoff import Cutoff, Visibility
from martshift.operators.joins import lookup, union_by_name, deduplicate_within_batches
from martshift.operators.partitioning import Partitioning
from martshift.plans.currency import ExchangeRates, Valuation
from martshift.plans.identity import account_events, account_state
from martshift.plans.order_rules import net_amount_minor, next_deletions
from martshift.sources.folders import SourceFolder, Tables
from martshift.sources.schemas import FEED_EVENT_TIME
from martshift.sources.workspace import COMPACT_WRITE_OPTIONS, Workspace

_ACCOUNT_TABLES = ("customer_versions", "customer_status_events")
_ORDER_TABLES = (
    "platform_orders",
    "order_lines",
    "payment_events",
    "order_lifecycle_events",
    "order_promo_applications",
    "shipments",
)


def get_delivery_cutoff(feed: Tables) -> Cutoff:
    """Read the delivery's cutoff from ``extract_meta``."""
    rows = feed["extract_meta"].selectExpr("unix_micros(as_of_utc)").take(2)
    if len(rows) != 1 or rows[0][0] is None:
        raise SourceError("extract_meta must hold exactly one as_of_utc")
    return Cutoff.from_micros(rows[0][0])


def select_order_placements(platform_orders: DataFrame) -> DataFrame:
    """Select the order placement columns, aliased to avoid collisions with event and reporting customer columns."""
    return platform_orders.selectExpr(
        "order_id",
        "customer_id AS account_id",
        "guest_email",
        "committed_at AS placed_at_utc",
    )


class FeedEvents:
    """The base tables of a feed, shared by all sets of business rules.

    ``cutoff`` defaults to the delivery's cutoff. With a ``workspace``, tables that have several consumers are
    materialized once; without one, everything stays a lazy plan.

    Callers that aggregate per order and view should set ``by_order``. With a workspace, rows are then repartitioned
    by order before being replicated per view, so aggregating all views needs no further shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: Tables,
        cutoff: Cutoff | None = None,
        workspace: Workspace | None = None,
    ):
        self.spark = spark
        self.feed = feed
        self.cutoff = cutoff or get_delivery_cutoff(feed)
        self.scope = self.cutoff.scope
        self.views = self.cutoff.views(spark)
        self.workspace = workspace
        self._valued: dict[tuple, Future] = {}

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "FeedEvents":
        """Open a feed folder as lazy plans at its delivery cutoff."""
        return cls(spark, SourceFolder(spark, folder))

    def keep(self, table: DataFrame, label: str) -> DataFrame:
        """Materialize ``table`` if there is a workspace; otherwise return it unchanged."""
        return (
            self.workspace.keep(table, label, **COMPACT_WRITE_OPTIONS)
            if self.workspace
            else table
        )

    def visible(
        self, table: str, is_visible: Visibility = operator.lt, by_order: bool = False
    ) -> DataFrame:
        """Return the rows of an event table that took effect before the cutoff, including duplicates."""
        return self.cutoff.visible(
            self._dealt(self.feed[table], by_order), FEED_EVENT_TIME[table], is_visible
        )

    def visible_once(self, table: str, by_order: bool = False) -> DataFrame:
        """Return the deduplicated rows of an event table that took effect before the cutoff.

        For a series of cutoffs, the rows are materialized so that each cutoff can also be read individually.
        """
        time_col = FEED_EVENT_TIME[table]
        deduped = self.cutoff.drop_tail(self.feed[table], time_col).distinct()
        rows = (
            compute_once(self._valued, (table,), lambda: self.keep(deduped, table))
            if self.scope
            else deduped
        )
        return self.cutoff.spread(self._dealt(rows, by_order), time_col)

    @shared
    def rates(self) -> ExchangeRates:
        """The feed's exchange rates. No cutoff filter is needed, since a fixing never applies retroactively."""
        return ExchangeRates(self.feed["fx_daily"], self.feed["currencies"])

    @shared
    def accounts(self) -> DataFrame:
        """Every account's profile and deletion time as of the cutoff."""
        log = self.cutoff.drop_tail(
            account_events(*[self.feed[table] for table in _ACCOUNT_TABLES]),
            "changed_at",
        )
        if self.scope and self.workspace:
            log = Partitioning.measured("customer_id", log).deal(log)
        return self.keep(
            account_state(self.cutoff.spread(log, "changed_at"), self.scope), "accounts"
        )

    @shared
    def all_orders(self) -> DataFrame:
        """All deduplicated order placements, regardless of the cutoff."""
        return self._placements.dropDuplicates(["order_id"])

    def orders(
        self, is_visible: Visibility = operator.lt, by_order: bool = False
    ) -> DataFrame:
        """Return the deduplicated orders placed before the cutoff."""
        placements = self._dealt(
            self.cutoff.drop_tail(self._placements, "placed_at_utc", is_visible),
            by_order,
        )
        deduped = self.per_order(
            placements, lambda rows: rows.dropDuplicates(["order_id"]), by_order
        )
        return self.cutoff.spread(deduped, "placed_at_utc", is_visible)

    def per_order(
        self,
        rows: DataFrame,
        reduce_fn: Callable[[DataFrame], DataFrame],
        by_order: bool,
    ) -> DataFrame:
        """Apply ``reduce_fn``, which must return one row per order and view, to rows read with the same ``by_order``.

        A hot order prevents repartitioning up front. It is then reduced separately, and the result is repartitioned.
        """
        if by_order and self.workspace and self._order_partitioning.hot:
            return self._order_partitioning.reduced(rows, reduce_fn)
        return reduce_fn(rows)

    @shared
    def deletions(self) -> DataFrame:
        """The account deletions visible at one or more cutoffs."""
        return self.cutoff.drop_tail(self.feed["customer_status_events"]).where(
            "event_type = 'deleted'"
        )

    @shared
    def next_deletions(self) -> DataFrame:
        """``next_deletion_at`` for orders whose own account was deleted between placement and the cutoff."""
        order_deletions = next_deletions(
            self._placements.drop("guest_email"), self.deletions
        )
        return self.cutoff.spread(
            self.keep(order_deletions, "deletions"), "next_deletion_at"
        )

    def lines(
        self, valuations: Mapping[str, Valuation], by_order: bool = False
    ) -> DataFrame:
        """Return the visible order lines, with ``placed_at_utc`` and one column per valuation.

        Lines with an unknown order or an unlisted currency are dropped.

        Deduplication runs after the join, on a key that starts with the order ID. The feed's largest table is thus
        shuffled only once for the join, the deduplication and any per-order aggregation. String columns are part of
        that key because Spark would otherwise use a sort aggregate instead of a hash aggregate. Each task buffers its
        lines in a sort and two hash tables, so the task count scales with the line count. The few hot orders use a
        broadcast join instead, and their lines are partitioned by line ID.
        """
        deduped = union_by_name(*self._distinct_lines(valuations))
        return self._kept_once(deduped, "lines", valuations, by_order)

    def line_parts(
        self, valuations: Mapping[str, Valuation], by_order: bool = False
    ) -> list[DataFrame]:
        """Return ``lines`` as DataFrames with disjoint orders. A union would add a shuffle to per-order aggregation."""
        if self.workspace:
            return [self.lines(valuations, by_order)]
        return [self.cutoff.spread(part) for part in self._distinct_lines(valuations)]

    def line_values(self, valuations: Mapping[str, Valuation]) -> DataFrame:
        """Return ``lines`` without string columns or materialization, for callers that only aggregate per order."""
        joined = lookup(
            self._early_lines,
            self.all_orders.select("order_id", "placed_at_utc"),
            "order_id",
            "inner",
        )
        converted = self._valued_lines(joined, valuations).drop("sku", "currency")
        return self.cutoff.spread(
            converted.dropDuplicates(["order_id", "order_line_id"])
        )

    def payments(
        self, valuations: Mapping[str, Valuation], by_order: bool = False
    ) -> DataFrame:
        """Return the visible payments with one column per valuation. ``exponent`` is null for unlisted currencies."""
        events = self.cutoff.drop_tail(self.feed["payment_events"])
        if events.isStreaming:
            events = deduplicate_within_batches(events, "payment_id")
        amounts = self.rates.with_exponent(
            events.dropDuplicates(["payment_id", "kind", "currency"]),
            keep_unlisted=True,
        )
        converted = self.rates.convert(amounts, col("amount_minor"), valuations)
        return self._kept_once(converted, "payments", valuations, by_order)

    def _kept_once(
        self,
        rows: DataFrame,
        label: str,
        valuations: Mapping[str, Valuation],
        by_order: bool,
    ) -> DataFrame:
        """Memoize ``rows`` by label and valuations, so that callers requesting the same valuations share one table."""
        memoized = compute_once(
            self._valued, (label, *valuations.items()), lambda: self.keep(rows, label)
        )
        return self.cutoff.spread(self._dealt(memoized, by_order))

    def _dealt(self, rows: DataFrame, by_order: bool) -> DataFrame:
        return (
            self._order_partitioning.deal(rows) if by_order and self.workspace else rows
        )

    @shared
    def _order_partitioning(self) -> Partitioning:
        return Partitioning.measured(
            "order_id", *[self.feed[table] for table in _ORDER_TABLES]
        )

    @shared
    def _line_partitioning(self) -> Partitioning:
        return Partitioning.measured(
            "order_id", self.feed["order_lines"], self._placements
        )

    @shared
    def _hot_line_partitioning(self) -> Partitioning:
        return Partitioning.measured(
            "order_line_id",
            self.feed["order_lines"].where(self._line_partitioning.is_hot),
        )

    @property
    def _early_lines(self) -> DataFrame:
        return self.rates.with_exponent(self.cutoff.drop_tail(self.feed["order_lines"]))

    def _distinct_lines(self, valuations: Mapping[str, Valuation]) -> list[DataFrame]:
        partitioning = self._line_partitioning
        visible_lines = self._early_lines
        orders = self._placements.select("order_id", "placed_at_utc")
        non_hot_orders = partitioning.deal_ordinary(orders).dropDuplicates(["order_id"])
        joined_parts = [
            partitioning.deal_ordinary(visible_lines).join(non_hot_orders, "order_id")
        ]
        if partitioning.hot:
            hot_orders = orders.where(partitioning.is_hot).dropDuplicates(["order_id"])
            hot_lines = self._hot_line_partitioning.split(
                visible_lines.where(partitioning.is_hot)
            )
            joined_parts += [
                part.join(broadcast(hot_orders), "order_id") for part in hot_lines
            ]
        dedup_keys = ["order_id", "order_line_id", "sku", "currency"]
        parts = [
            self._valued_lines(part, valuations).dropDuplicates(dedup_keys)
            for part in joined_parts
        ]
        return parts if self.scope else [part.drop("committed_at") for part in parts]

    def _valued_lines(
        self, lines: DataFrame, valuations: Mapping[str, Valuation]
    ) -> DataFrame:
        return self.rates.convert(lines, net_amount_minor(), valuations).drop(
            "exponent"
        )

    @shared
    def _placements(self) -> DataFrame:
        return select_order_placements(self.feed["platform_orders"])
