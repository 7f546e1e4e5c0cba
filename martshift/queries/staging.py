"""Queries for the shop's state as of the delivery cutoff, and for the intermediate steps that rebuild it."""

from pyspark.sql import DataFrame, SparkSession

from martshift.plans import currency, history, identity, legacy
from martshift.plans.events import FeedEvents
from martshift.plans.feed import FeedWarehouse
from martshift.plans.models import promotions
from martshift.sources.folders import SourceFolder


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return active accounts deduplicated by email, plus the guest record."""
    return FeedWarehouse.open(spark, folder).customers


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order with its attributed customer, local time, EUR total, status and promotion."""
    return FeedWarehouse.open(spark, folder).order_facts


def stg_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines converted to EUR at the exchange rate as of order placement."""
    return FeedWarehouse.open(spark, folder).order_lines


def stg_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return captures and refunds converted to EUR at the exchange rate as of their commit time."""
    return FeedWarehouse.open(spark, folder).payments


def stg_order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fulfilment event log in local time."""
    return FeedWarehouse.open(spark, folder).order_lifecycle


def stg_promo_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Return applied promo codes, ignoring removals after the cutoff."""
    return FeedWarehouse.open(spark, folder).promo_applications


def stg_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest non-cancelled shipment per order."""
    return FeedWarehouse.open(spark, folder).shipments


def operational_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the operational database's customers table, with one row per account."""
    return legacy.operational_customers(FeedWarehouse.open(spark, folder))


def operational_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the operational database's orders table."""
    return legacy.operational_orders(FeedWarehouse.open(spark, folder))


def operational_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the operational database's shipments table, including cancelled shipments."""
    return legacy.operational_shipments(FeedWarehouse.open(spark, folder))


def customer_dedupe_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map each account to its canonical account."""
    return identity.dedupe_map(FeedEvents.open(spark, folder).accounts)


def order_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each order to a customer, merging duplicate accounts and linking guests by email."""
    return FeedWarehouse.open(spark, folder).orders("customer_id")


def order_settlement_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's total, captured and refunded amounts."""
    return FeedWarehouse.open(spark, folder).orders(
        "total_eur", "captured_eur", "refunded_eur"
    )


def order_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's first capture, fulfilment and cancellation timestamps."""
    return history.order_milestones(FeedEvents.open(spark, folder))


def winning_promo(spark: SparkSession, folder: str) -> DataFrame:
    """Return the winning promo code for each order that has one."""
    return promotions.orders_with_winning_promo(FeedWarehouse.open(spark, folder))


def deletion_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders cancelled by an account deletion."""
    return history.deletion_cascade(FeedEvents.open(spark, folder))


def order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's status."""
    return FeedWarehouse.open(spark, folder).orders("status")


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return all status transitions for each order."""
    return history.order_status_history(FeedEvents.open(spark, folder))


def customer_history_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history of each account's profile and deletion state."""
    events = FeedEvents.open(spark, folder)
    return history.customer_history(
        events.visible("customer_versions"), events.visible("customer_status_events")
    )


def fx_forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Build a daily exchange rate calendar, forward-filling days without a published rate."""
    return currency.build_rate_calendar(SourceFolder(spark, folder)["fx_daily"])
