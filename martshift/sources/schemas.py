"""Declared schemas of the three kinds of source folder."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class SourceKind:
    """A set of tables delivered together, with each table's schema as a DDL string.

    Extra columns are ignored, except for ``foreign_columns``, which indicate a different kind of source.
    """

    name: str
    schemas: Mapping[str, str]
    foreign_columns: tuple[str, ...] = ()


_PRODUCTS_SCHEMA = "sku string, name string, category string"
_FX_RATES_SCHEMA = "date date, currency string, rate_to_eur decimal(14,8)"

# The immutable change feed. Every timestamp is an instant, and delivery is at-least-once.
FEED = SourceKind(
    "feed",
    {
        "customer_versions": (
            "customer_id bigint, email string, segment string, region string, valid_from timestamp, valid_to timestamp"
        ),
        "customer_status_events": "customer_id bigint, event_type string, committed_at timestamp",
        "platform_orders": "order_id bigint, customer_id bigint, guest_email string, committed_at timestamp",
        "order_lines": (
            "order_line_id bigint, order_id bigint, sku string, quantity int, unit_price_minor bigint, "
            "discount_minor bigint, currency string, committed_at timestamp"
        ),
        "payment_events": (
            "payment_id bigint, order_id bigint, kind string, amount_minor bigint, currency string, "
            "occurred_at timestamp, committed_at timestamp"
        ),
        "order_lifecycle_events": "event_id bigint, order_id bigint, state string, committed_at timestamp",
        "order_promo_applications": (
            "order_id bigint, seq int, promo_code string, applied_at timestamp, removed_at timestamp"
        ),
        "shipments": (
            "shipment_id bigint, order_id bigint, shipped_at timestamp, cancelled_at timestamp, committed_at timestamp"
        ),
        "products": _PRODUCTS_SCHEMA,
        "currencies": "code string, exponent int",
        "fx_daily": _FX_RATES_SCHEMA,
        "extract_meta": "as_of_utc timestamp",
    },
)

# The only nullable feed columns.
FEED_NULLABLE_COLUMNS = {
    "customer_versions": ("valid_to",),
    "platform_orders": ("customer_id", "guest_email"),
    "order_promo_applications": ("removed_at",),
    "shipments": ("cancelled_at",),
}

# Feed columns whose values must be unique.
FEED_UNIQUE_KEYS = {"products": "sku", "currencies": "code"}

# Feed columns restricted to a fixed set of values.
FEED_ACCEPTED_VALUES = {
    "customer_status_events": ("event_type", ("deleted", "restored")),
    "payment_events": ("kind", ("capture", "refund")),
    "order_lifecycle_events": ("state", ("open", "fulfilled", "cancelled")),
}

# The event-time column of each event table: when a row took effect.
FEED_EVENT_TIME = {
    "customer_versions": "valid_from",
    "customer_status_events": "committed_at",
    "platform_orders": "committed_at",
    "order_lines": "committed_at",
    "payment_events": "committed_at",
    "order_lifecycle_events": "committed_at",
    "order_promo_applications": "applied_at",
    "shipments": "committed_at",
}

# A snapshot of the mutable operational database. All timestamps are local wall-clock time.
OPERATIONAL = SourceKind(
    "operational",
    {
        "customers": (
            "id bigint, email string, segment string, region string, deleted_at timestamp_ntz, last_login_ip string"
        ),
        "orders": (
            "id bigint, customer_id bigint, guest_email string, channel string, placed_at timestamp_ntz, "
            "total_eur decimal(18,2), status string, promo_id string"
        ),
        "order_lines": (
            "id bigint, order_id bigint, sku string, quantity int, unit_price_minor bigint, discount_minor bigint, "
            "currency string, net_eur decimal(18,2)"
        ),
        "payments": (
            "id bigint, order_id bigint, kind string, amount_minor bigint, currency string, "
            "amount_eur decimal(18,2), occurred_at timestamp_ntz, recorded_at timestamp_ntz"
        ),
        "order_lifecycle": "id bigint, order_id bigint, state string, changed_at timestamp_ntz",
        "promo_applications": (
            "order_id bigint, seq int, promo_code string, applied_at timestamp_ntz, removed_at timestamp_ntz"
        ),
        "shipments": "id bigint, order_id bigint, shipped_at timestamp_ntz, cancelled_at timestamp_ntz",
        "products": _PRODUCTS_SCHEMA,
        "fx_rates": _FX_RATES_SCHEMA,
    },
)

# The nightly extract of the operational snapshot: merged accounts, attributed orders and first shipments.
LEGACY = SourceKind(
    "legacy",
    {
        **OPERATIONAL.schemas,
        "customers": "id bigint, email string, segment string, region string, last_login_ip string",
        "orders": (
            "id bigint, customer_id bigint, channel string, placed_at timestamp_ntz, total_eur decimal(18,2), "
            "status string, promo_id string"
        ),
        "shipments": "order_id bigint, shipped_at timestamp_ntz",
    },
    # A snapshot's columns are a superset of the extract's, so passing one would silently produce incorrect marts.
    foreign_columns=(
        "customers.deleted_at",
        "orders.guest_email",
        "shipments.cancelled_at",
    ),
)
