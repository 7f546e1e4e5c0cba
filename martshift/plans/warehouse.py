"""Source-agnostic interface to the staging layer, used by all models."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from martshift.concurrency import shared
from martshift.functions.clock import hours_between
from martshift.functions.labels import GUEST_ID
from martshift.functions.money import money_sum
from martshift.operators.joins import scoped_lookup, union_by_name, aggregate_by_key
from martshift.sources.workspace import COMPACT_WRITE_OPTIONS, Workspace

# The order columns that every warehouse provides. ``ranked_at`` is the sort key that determines a customer's first
# order. ``line_count`` and ``net_eur`` are null for an order without lines.
COMMON_ORDER_COLUMNS = (
    "customer_id",
    "placed_at",
    "ranked_at",
    "total_eur",
    "line_count",
    "net_eur",
    "status",
    "promo_id",
    "shipped_at",
)


def order_day() -> Column:
    """Return the reporting date for an order and its related records."""
    return expr("CAST(placed_at AS DATE) AS day")


def lead_time_hours() -> Column:
    """Return the hours from placement to dispatch, or null if the order has not shipped."""
    return hours_between(col("placed_at"), col("shipped_at"))


class Measure(NamedTuple):
    """An aggregate over orders: its function (``merge``), input ``columns`` and per-order expression (``term``)."""

    merge: Callable[[Column], Column]
    columns: tuple[str, ...]
    term: Callable[..., Column] = lambda value: value

    def over(
        self, source_cols: Sequence[str], condition: Column | None = None
    ) -> Column:
        """Build the aggregate with ``source_cols`` in place of ``columns``, optionally filtered by ``condition``."""
        input_expr = self.term(
            *[
                col(source).alias(name)
                for source, name in zip(source_cols, self.columns)
            ]
        )
        return self.merge(
            input_expr if condition is None else when(condition, input_expr)
        )


# The available per-customer order aggregates.
ACTIVITY_MEASURES = {
    "order_count": Measure(count, (), lambda: lit(1)),
    "spend_eur": Measure(money_sum, ("total_eur",)),
    "first_order": Measure(
        F.min, ("ranked_at", "order_id", "placed_at", "total_eur"), struct
    ),
    "first_placed_at": Measure(F.min, ("placed_at",)),
    "last_placed_at": Measure(F.max, ("placed_at",)),
    "orders_with_lines": Measure(count, ("line_count",)),
    "line_revenue_eur": Measure(money_sum, ("net_eur",)),
    "shipped_count": Measure(count, ("shipped_at",)),
    "lead_time_hours": Measure(money_sum, ("placed_at", "shipped_at"), hours_between),
}


class Warehouse(ABC):
    """The shop's state as of a cutoff, in local time and EUR.

    A warehouse can hold several views of that state, such as one per cutoff. ``views`` has one row per view, and its
    columns form the ``scope``. The tables also include the scope columns, so a model that builds its grouping and join
    keys with ``keys`` computes all views in one query plan. With a single view the scope is empty.
    """

    def __init__(self, views: DataFrame, workspace: Workspace | None = None):
        self.spark = views.sparkSession
        self.views = views
        self.scope = tuple(views.columns)
        self.workspace = workspace

    @abstractmethod
    def orders(self, *columns: str) -> DataFrame:
        """Return one row per order with ``order_id`` and ``columns``. Only the requested columns are computed."""

    @property
    @abstractmethod
    def customers(self) -> DataFrame:
        """The customer dimension: active accounts deduplicated by email, plus the guest record."""

    @property
    @abstractmethod
    def order_lines(self) -> DataFrame:
        """Order lines with ``net_eur``, including those with no match in ``orders``."""

    @property
    @abstractmethod
    def payments(self) -> DataFrame:
        """Captures and refunds with ``amount_eur``, including those with no match in ``orders``."""

    @property
    @abstractmethod
    def promo_applications(self) -> DataFrame:
        """Promo codes applied to orders; ``removed_at`` is null for active applications."""

    @property
    @abstractmethod
    def products(self) -> DataFrame:
        """The product catalog."""

    @property
    def line_skus(self) -> DataFrame:
        """The ``sku`` column of ``order_lines`` or a superset, read from the cheapest source, for partition sizing."""
        return self.order_lines.select("sku")

    @shared
    def sku_count(self) -> int:
        """The approximate SKU count for partition sizing, computed eagerly where that is cheap."""
        return self.products.count()

    @shared
    def dated_lines(self) -> DataFrame:
        """Order lines that match ``orders``, with the order's reporting ``day``."""
        return self._dated(self.order_lines)

    @property
    def dated_line_parts(self) -> list[DataFrame]:
        """``dated_lines`` split into DataFrames with disjoint sets of orders."""
        return [self.dated_lines]

    @shared
    def dated_payments(self) -> DataFrame:
        """Payments that match ``orders``, with the order's reporting ``day``."""
        return self._dated(self.payments)

    def keys(self, *keys: Column | str) -> list:
        """Append the scope columns to ``keys`` so that joins and aggregations stay within each view."""
        return [*keys, *self.scope]

    @property
    def product_key(self) -> list[str]:
        """The join key for ``products``. This is just the SKU in the usual case where all views share one catalog."""
        return [name for name in self.keys("sku") if name in self.products.columns]

    def rollup(
        self, table: DataFrame, *keys: Column | str, **measures: Column
    ) -> DataFrame:
        """Aggregate ``table`` by ``keys`` within each view."""
        return aggregate_by_key(table, self.keys(*keys), measures)

    def lines_per_order(self, *keys: str, **measures: Column) -> DataFrame:
        """Aggregate ``dated_lines`` by order and ``keys``, each part separately to reuse its existing partitioning."""
        return union_by_name(
            *[
                self.rollup(part, "order_id", *keys, **measures)
                for part in self.dated_line_parts
            ]
        )

    def customer_activity(self, *measures: str) -> DataFrame:
        """Return ``order_count``, ``measures`` and the profile of each customer in the dimension or with orders.

        ``is_active`` is true for customers in the dimension, and false for the guest and for deleted or unknown
        accounts. Measures are null for customers without orders. Orders are aggregated before the dimension join, so
        neither the guest nor a reseller becomes a hot key, and all customer marts can share one scan of the orders.
        """
        return (
            self.whole_activity
            if self.workspace
            else self._activity(("order_count", *measures))
        )

    @shared
    def whole_activity(self) -> DataFrame:
        """``customer_activity`` with all measures, materialized if a workspace is available."""
        activity = self._activity(tuple(ACTIVITY_MEASURES))
        return (
            self.workspace.keep(activity, "activity", **COMPACT_WRITE_OPTIONS)
            if self.workspace
            else activity
        )

    def possible_duplicates(self, customers: DataFrame) -> DataFrame:
        """Return duplicate candidates from ``customers``, which must have a ``customer_id`` column.

        The result includes every row whose trimmed email matches another customer's, and may include false positives.
        """
        return customers

    def _dated(self, df: DataFrame) -> DataFrame:
        order_days = self.orders("placed_at").select(
            *self.keys("order_id"), order_day()
        )
        return scoped_lookup(
            df,
            order_days,
            "order_id",
            [name for name in self.scope if name in df.columns],
            "inner",
        )

    def _activity(self, measures: tuple[str, ...]) -> DataFrame:
        columns = sorted(
            {column for name in measures for column in ACTIVITY_MEASURES[name].columns}
            - {"order_id"}
        )
        aggregates = {
            name: ACTIVITY_MEASURES[name].over(ACTIVITY_MEASURES[name].columns)
            for name in measures
        }
        order_stats = self.rollup(
            self.orders("customer_id", *columns), "customer_id", **aggregates
        )
        profiles = self.customers.selectExpr(
            *self.keys("customer_id"),
            "email",
            "segment",
            "region",
            f"customer_id != {GUEST_ID} AS is_active",
        )
        activity = order_stats.join(profiles, self.keys("customer_id"), "full")
        return activity.withColumn("is_active", expr("is_active IS TRUE"))


class StagedWarehouse(Warehouse):
    """A warehouse that also exposes the staging tables that no mart reads directly."""

    @property
    @abstractmethod
    def order_lifecycle(self) -> DataFrame:
        """The fulfilment event log in local time."""

    @property
    @abstractmethod
    def shipments(self) -> DataFrame:
        """The earliest non-cancelled shipment per order."""

    @property
    @abstractmethod
    def fx_rates(self) -> DataFrame:
        """The published exchange rates."""

    @property
    def order_facts(self) -> DataFrame:
        """The order table with the same columns as the legacy extract."""
        return self.orders(
            "customer_id",
            "channel",
            "placed_at",
            "placed_at_utc",
            "total_eur",
            "status",
            "promo_id",
        )

    def staging_table(self, name: str) -> DataFrame:
        """Return one of the nine staging tables by its legacy table name."""
        return self.order_facts if name == "orders" else getattr(self, name)
