"""The feed pipeline, which rebuilds the legacy database's state as of a cutoff from events."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, col, lit

from martshift.concurrency import run_concurrently, shared
from martshift.functions.clock import local_time
from martshift.functions.money import coalesce_zero
from martshift.operators.joins import scoped_join, union_by_name
from martshift.plans import order_rules
from martshift.plans.events import FeedEvents
from martshift.plans.identity import build_customer_dimension
from martshift.plans.rules import Rules
from martshift.plans.warehouse import COMMON_ORDER_COLUMNS, StagedWarehouse

# Order columns that depend only on the placement record.
_PLACEMENT_COLUMNS = (
    "account_id",
    "guest_email",
    "channel",
    "placed_at_utc",
    "placed_at",
    "ranked_at",
)

# Maps each remaining order column to the inputs it is derived from.
_COLUMN_DEPENDENCIES = {
    "customer_id": ("accounts",),
    "line_count": ("lines",),
    "net_eur": ("lines",),
    "total_eur": ("lines",),
    "promo_id": ("lines", "promotions"),
    "captured_eur": ("payments",),
    "refunded_eur": ("payments",),
    "status": ("payments", "lifecycle", "deletions"),
    "operational_status": ("payments", "lifecycle", "deletions"),
    "shipped_at": ("shipments",),
}

ALL_ORDER_COLUMNS = (*_PLACEMENT_COLUMNS, *_COLUMN_DEPENDENCIES)


class FeedWarehouse(StagedWarehouse):
    """Staging tables derived from an event feed under one set of rules.

    Besides the common order columns, it provides ``account_id`` and ``guest_email`` as given at checkout, ``channel``,
    ``placed_at_utc``, ``captured_eur``, ``refunded_eur``, and ``operational_status``, the status that the operational
    database would have stored. If ``events`` has a workspace, the order columns in ``stored`` are materialized once
    for all models; any others are computed on demand.
    """

    def __init__(
        self,
        events: FeedEvents,
        rules: Rules = Rules(),
        stored: Sequence[str] = COMMON_ORDER_COLUMNS,
    ):
        super().__init__(events.views, events.workspace)
        self.events = events
        self.rules = rules
        self._stored = stored
        self._cutoff = events.cutoff.column
        self._by_order = bool(self.scope)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "FeedWarehouse":
        """Open a feed folder as a lazily evaluated warehouse at its delivery cutoff."""
        return cls(FeedEvents.open(spark, folder))

    def orders(self, *columns: str) -> DataFrame:
        # Placement columns are cheap to compute, so models that need only those do not wait for the materialized table.
        use_stored = (
            self.workspace
            and set(columns) <= set(self._stored)
            and not _COLUMN_DEPENDENCIES.keys().isdisjoint(columns)
        )
        table = self._stored_orders if use_stored else self._assemble_orders(columns)
        return table.select(*self.scope, "order_id", *columns)

    @property
    def accounts(self) -> DataFrame:
        """Every account's profile and deletion time, including duplicate accounts."""
        return self.events.accounts

    @shared
    def customers(self) -> DataFrame:
        return build_customer_dimension(self.rules.directory(self.events), self.views)

    @shared
    def order_lines(self) -> DataFrame:
        columns = (
            "order_line_id",
            "order_id",
            "sku",
            "quantity",
            "unit_price_minor",
            "discount_minor",
            "currency",
        )
        return self._lines.select(*self.scope, *columns, "net_eur")

    @property
    def line_skus(self) -> DataFrame:
        return self.events.visible("order_lines").select("sku")

    @shared
    def sku_count(self) -> int:
        skus = union_by_name(
            self.events.feed["order_lines"].select("sku"), self.products.select("sku")
        )
        return skus.agg(approx_count_distinct("sku", rsd=0.1)).first()[0]

    @shared
    def dated_lines(self) -> DataFrame:
        return self.rules.placement.dated(self._lines_by_order, self._cutoff)

    @shared
    def dated_line_parts(self) -> list[DataFrame]:
        parts = self.events.line_parts(
            {"net_eur": self.rules.lines.valuation}, self._by_order
        )
        return [self.rules.placement.dated(part, self._cutoff) for part in parts]

    @shared
    def payments(self) -> DataFrame:
        columns = (
            "payment_id",
            "order_id",
            "kind",
            "amount_minor",
            "currency",
            "amount_eur",
        )
        local_times = [
            local_time(name).alias(name) for name in ("occurred_at", "committed_at")
        ]
        return self._payments.where("exponent IS NOT NULL").select(
            *self.scope, *columns, *local_times
        )

    @shared
    def order_lifecycle(self) -> DataFrame:
        log = self.events.visible_once("order_lifecycle_events")
        return log.select(
            *self.scope,
            "event_id",
            "order_id",
            "state",
            local_time("committed_at").alias("changed_at")
        )

    @shared
    def promo_applications(self) -> DataFrame:
        removed_at = self.rules.promotions.reported_removal(
            col("removed_at"), self._cutoff
        )
        local_times = {
            "applied_at": local_time("applied_at"),
            "removed_at": local_time(removed_at),
        }
        return self.events.visible_once(
            "order_promo_applications", self._by_order
        ).withColumns(local_times)

    @shared
    def shipments(self) -> DataFrame:
        measures = order_rules.dispatch_measures(
            self.rules.shipment_cancellation, self._cutoff
        )
        log = self.events.visible("shipments", by_order=self._by_order)
        return self.rollup(log, "order_id", **measures).where("shipped_at IS NOT NULL")

    @property
    def products(self) -> DataFrame:
        return self.events.feed["products"]

    @property
    def fx_rates(self) -> DataFrame:
        return self.events.feed["fx_daily"].distinct()

    @shared
    def _lines(self) -> DataFrame:
        return self.events.lines({"net_eur": self.rules.lines.valuation})

    @shared
    def _lines_by_order(self) -> DataFrame:
        return self.events.lines(
            {"net_eur": self.rules.lines.valuation}, self._by_order
        )

    @shared
    def _payments(self) -> DataFrame:
        return self.events.payments({"amount_eur": self.rules.payments})

    @shared
    def _stored_orders(self) -> DataFrame:
        orders = self._assemble_orders(self._stored)
        return self.events.keep(
            orders.select(*self.keys("order_id"), *self._stored), "orders"
        )

    def _assemble_orders(self, columns: Collection[str]) -> DataFrame:
        """Aggregate the event tables that ``columns`` require per order, join them to the orders, and apply the rules.

        Each aggregate is already partitioned by order, so the joins add no shuffle. Attribution uses a different join
        key and runs last, after the rules have reduced the aggregates to a few columns.
        """
        rules = self.rules
        builders = {
            "lines": self._line_sums,
            "payments": self._settlements,
            "lifecycle": self._fulfilments,
            "deletions": lambda: rules.deletions(self.events),
            "promotions": self._promo_offers,
            "shipments": lambda: self.shipments,
            "accounts": lambda: rules.attribution.links(
                self.events.accounts, self.scope
            ),
        }
        required = [
            name
            for name in builders
            if any(name in _COLUMN_DEPENDENCIES.get(column, ()) for column in columns)
        ]
        orders = self.events.orders(rules.placement.is_visible, self._by_order)
        inputs = run_concurrently(self.spark, required, lambda name: builders[name]())
        account_links = inputs.pop("accounts", None)
        for table in inputs.values():
            orders = scoped_join(orders, table, "order_id", self.scope)

        column_builders = {
            "channel": lambda: lit(None).cast("string"),
            "placed_at": rules.placement.placed_at,
            "ranked_at": rules.placement.ranked_at,
            "total_eur": lambda: coalesce_zero("total_eur"),
            "captured_eur": lambda: coalesce_zero("captured_eur"),
            "refunded_eur": lambda: coalesce_zero("refunded_eur"),
            "status": lambda: order_rules.order_status(rules.status),
            "operational_status": lambda: order_rules.order_status(
                order_rules.OPERATIONAL_PRECEDENCE
            ),
            "promo_id": lambda: rules.promotions.winner(),
        }
        orders = orders.withColumns(
            {
                name: column_builders[name]()
                for name in columns
                if name in column_builders
            }
        )
        return (
            orders
            if account_links is None
            else rules.attribution.apply(orders, account_links)
        )

    def _line_sums(self) -> DataFrame:
        rule = self.rules.lines
        lines = (
            self._lines_by_order
            if self.workspace
            else self.events.line_values({"net_eur": rule.valuation})
        )
        return self.rollup(lines, "order_id", **rule.measures())

    def _settlements(self) -> DataFrame:
        payments = self.events.payments(
            {"amount_eur": self.rules.payments}, self._by_order
        )
        return self.rollup(payments, "order_id", **order_rules.settlement_measures())

    def _fulfilments(self) -> DataFrame:
        log = self.events.visible(
            "order_lifecycle_events", self.rules.lifecycle, self._by_order
        )
        return self.rollup(log, "order_id", **order_rules.lifecycle_measures())

    def _promo_offers(self) -> DataFrame:
        applications = self.events.visible(
            "order_promo_applications", by_order=self._by_order
        )
        return self.rollup(
            applications, "order_id", **self.rules.promotions.measures(self._cutoff)
        )
