"""The legacy pipeline: operational snapshot, nightly extract, and the staging layer over the extract's tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from martshift.concurrency import shared
from martshift.functions.clock import local_time
from martshift.operators.cutoff import mask_future, single_view
from martshift.operators.joins import join_aggregates, aggregate_by_key
from martshift.plans.events import FeedEvents
from martshift.plans.feed import FeedWarehouse
from martshift.plans.identity import Attribution, build_customer_dimension
from martshift.plans.warehouse import StagedWarehouse
from martshift.sources.folders import LazyTables, Tables, replace_tables
from martshift.sources.schemas import LEGACY
from martshift.sources.workspace import COMPACT_WRITE_OPTIONS, Workspace

# Legacy-to-staging column name mappings, by table.
STAGING_COLUMN_RENAMES = {
    "customers": {"id": "customer_id"},
    "orders": {"id": "order_id"},
    "order_lines": {"id": "order_line_id"},
    "payments": {"id": "payment_id", "recorded_at": "committed_at"},
    "order_lifecycle": {"id": "event_id"},
}

_LINE_AGGREGATE_COLUMNS = ("line_count", "net_eur")


def operational_customers(warehouse: FeedWarehouse) -> DataFrame:
    """Return every account with its current profile and deletion time, including duplicate accounts."""
    return warehouse.events.accounts.withColumnRenamed("customer_id", "id")


def operational_orders(warehouse: FeedWarehouse, *more: str) -> DataFrame:
    """Return every order with its stored total, status and promotion, before accounts are merged and guests linked."""
    columns = (
        "account_id",
        "guest_email",
        "channel",
        "placed_at",
        "total_eur",
        "operational_status",
        "promo_id",
    )
    renames = {
        "order_id": "id",
        "account_id": "customer_id",
        "operational_status": "status",
    }
    return warehouse.orders(*columns, *more).withColumnsRenamed(renames)


def operational_shipments(warehouse: FeedWarehouse) -> DataFrame:
    """Return shipments recorded before the cutoff. ``cancelled_at`` is null unless they were cancelled by then."""
    cutoff = warehouse.events.cutoff
    return warehouse.events.visible_once("shipments").select(
        *warehouse.scope,
        col("shipment_id").alias("id"),
        "order_id",
        local_time("shipped_at").alias("shipped_at"),
        local_time(mask_future(col("cancelled_at"), cutoff.column)).alias(
            "cancelled_at"
        ),
    )


def build_operational_snapshot(warehouse: FeedWarehouse) -> Tables:
    """Rebuild the nine operational database tables as of the cutoff."""
    builders = {
        "customers": operational_customers,
        "orders": operational_orders,
        "shipments": operational_shipments,
    }

    def build_table(name: str) -> DataFrame:
        if name in builders:
            return builders[name](warehouse)
        legacy_names = {
            staged: legacy
            for legacy, staged in STAGING_COLUMN_RENAMES.get(name, {}).items()
        }
        return warehouse.staging_table(name).withColumnsRenamed(legacy_names)

    return LazyTables(LEGACY.schemas, build_table)


def build_legacy_extract(
    snapshot: Tables, views: DataFrame | None = None, workspace: Workspace | None = None
) -> Tables:
    """Build the nine warehouse tables from an operational snapshot.

    Accounts are deduplicated, orders are attributed to customers, and each order keeps its first non-cancelled
    shipment. The other tables pass through unchanged.

    ``views`` is needed only for a snapshot with multiple cutoffs. If ``workspace`` is given, the attributed orders
    are materialized for callers that read them several times.
    """
    views = single_view(snapshot["customers"].sparkSession) if views is None else views
    scope = views.columns

    def get_accounts() -> DataFrame:
        return snapshot["customers"].withColumnRenamed("id", "customer_id")

    def build_customers() -> DataFrame:
        return build_customer_dimension(get_accounts(), views).withColumnRenamed(
            "customer_id", "id"
        )

    def build_orders() -> DataFrame:
        source_orders = snapshot["orders"].withColumnRenamed(
            "customer_id", "account_id"
        )
        columns = [name for name in snapshot["orders"].columns if name != "guest_email"]
        attribution = Attribution()
        attributed = attribution.apply(
            source_orders, attribution.links(get_accounts(), scope)
        ).select(*columns)
        return (
            workspace.keep(attributed, "extracted-orders", **COMPACT_WRITE_OPTIONS)
            if workspace
            else attributed
        )

    def build_shipments() -> DataFrame:
        active_shipments = snapshot["shipments"].where("cancelled_at IS NULL")
        return aggregate_by_key(
            active_shipments, ["order_id", *scope], {"shipped_at": F.min("shipped_at")}
        )

    builders = {
        "customers": build_customers,
        "orders": build_orders,
        "shipments": build_shipments,
    }
    return LazyTables(
        LEGACY.schemas,
        lambda name: builders[name]() if name in builders else snapshot[name],
    )


class LegacyWarehouse(StagedWarehouse):
    """Staging tables over a legacy extract. Stored totals, statuses and timestamps are used as is.

    ``common`` holds tables that are identical across views, without scope columns. Orders join to that single copy.
    """

    def __init__(
        self,
        extract: Tables,
        views: DataFrame | None = None,
        workspace: Workspace | None = None,
        common: Tables | None = None,
    ):
        super().__init__(
            single_view(extract["products"].sparkSession) if views is None else views,
            workspace,
        )
        self.extract = extract
        self._joined = replace_tables(extract, common or {})

    def orders(self, *columns: str) -> DataFrame:
        # The extract has no UTC timestamps, so placed_at is also used for ranked_at and placed_at_utc.
        orders = self._staged("orders").selectExpr(
            "*", "placed_at AS ranked_at", "placed_at AS placed_at_utc"
        )
        if set(_LINE_AGGREGATE_COLUMNS) & (set(columns) - set(orders.columns)):
            line_aggs = {"line_count": count("*"), "net_eur": F.sum("net_eur")}
            lines = self._to_join("order_lines")
            orders = join_aggregates(orders, lines, self._order_key(lines), line_aggs)
        if "shipped_at" in columns:
            shipments = self._to_join("shipments")
            orders = orders.join(shipments, self._order_key(shipments), "left")
        return orders.select(*self.scope, "order_id", *columns)

    @shared
    def dated_lines(self) -> DataFrame:
        return self._dated(self._to_join("order_lines"))

    @shared
    def dated_payments(self) -> DataFrame:
        return self._dated(self._to_join("payments"))

    @shared
    def customers(self) -> DataFrame:
        return self._staged("customers")

    @shared
    def order_lines(self) -> DataFrame:
        return self._staged("order_lines")

    @shared
    def payments(self) -> DataFrame:
        return self._staged("payments")

    @shared
    def order_lifecycle(self) -> DataFrame:
        return self._staged("order_lifecycle")

    @property
    def promo_applications(self) -> DataFrame:
        return self.extract["promo_applications"]

    @property
    def shipments(self) -> DataFrame:
        return self.extract["shipments"]

    @property
    def products(self) -> DataFrame:
        return self.extract["products"]

    @property
    def fx_rates(self) -> DataFrame:
        return self.extract["fx_rates"]

    def _staged(self, name: str) -> DataFrame:
        return self.extract[name].withColumnsRenamed(STAGING_COLUMN_RENAMES[name])

    def _to_join(self, name: str) -> DataFrame:
        return self._joined[name].withColumnsRenamed(
            STAGING_COLUMN_RENAMES.get(name, {})
        )

    def _order_key(self, df: DataFrame) -> list[str]:
        return [name for name in self.keys("order_id") if name in df.columns]


class RebuiltWarehouse(LegacyWarehouse):
    """Alternative pipeline from the feed to the marts, via the operational snapshot and its extract.

    It deduplicates the feed, computes amounts and aggregates them itself. Given a separate ``FeedEvents`` instance,
    it shares no intermediate results with the direct pipeline. The rebuild has already joined lines to their orders,
    so their order dates and aggregates are reused.
    """

    def __init__(self, events: FeedEvents):
        self._rebuild = FeedWarehouse(events, stored=())
        orders = LazyTables(
            ["orders"],
            lambda _name: operational_orders(self._rebuild, *_LINE_AGGREGATE_COLUMNS),
        )
        snapshot = replace_tables(build_operational_snapshot(self._rebuild), orders)
        super().__init__(
            build_legacy_extract(snapshot, events.views, events.workspace),
            events.views,
            events.workspace,
        )

    @property
    def dated_lines(self) -> DataFrame:
        return self._rebuild.dated_lines
