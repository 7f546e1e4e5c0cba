"""Intermediate models between staging and the marts, for analysts who need more detail than the marts provide."""

from pyspark.sql import DataFrame, SparkSession

from martshift.plans.events import FeedEvents
from martshift.plans.feed import FeedWarehouse
from martshift.plans.models import customers, orders, payments, promotions, sales


def orders_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders enriched with the customer's segment and region."""
    return orders.enriched_orders(FeedWarehouse.open(spark, folder))


def order_shipping(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's shipping status and lead time."""
    return orders.shipping(FeedWarehouse.open(spark, folder))


def order_lifecycle_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's latest fulfilment state by local time."""
    return orders.latest_lifecycle(FeedWarehouse.open(spark, folder))


def daily_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count and value per day, including days with no order lines."""
    return orders.daily_totals(FeedWarehouse.open(spark, folder))


def daily_settled_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the settled share of each day's order value."""
    return orders.daily_settled_share(FeedWarehouse.open(spark, folder))


def customer_cohort_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each buyer's first order and cohort month."""
    return customers.cohort_assignments(FeedWarehouse.open(spark, folder))


def cohort_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders tagged with the customer's cohort."""
    return customers.cohort_orders(FeedWarehouse.open(spark, folder))


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count, spend, and first and last order timestamps per buyer."""
    return customers.order_summary(FeedWarehouse.open(spark, folder))


def customer_recency_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Return profile, order count, spend, and first and last order timestamps per active customer."""
    return customers.recency_frequency(FeedWarehouse.open(spark, folder))


def customer_spend_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Return active customer count and spend per segment and region."""
    return customers.spend_aggregates(FeedWarehouse.open(spark, folder))


def duplicate_account_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers grouped by trimmed email, with the orders of each group's primary account."""
    return customers.normalized_email_groups(FeedWarehouse.open(spark, folder))


def guest_order_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each order as placed by an unmatched guest, a former customer, or neither."""
    return customers.guest_order_flags(FeedWarehouse.open(spark, folder))


def order_line_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines with their EUR amount and order date."""
    return sales.line_revenue(FeedWarehouse.open(spark, folder))


def daily_line_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return net line revenue per local day."""
    return sales.daily_line_revenue(FeedWarehouse.open(spark, folder))


def line_discount_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's discount as a share of its gross value."""
    return sales.discount_rates(FeedEvents.open(spark, folder).lines(valuations={}))


def order_sku_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return units and value per order and product."""
    return sales.order_sku_summary(FeedWarehouse.open(spark, folder))


def product_line_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines with their EUR amount, product name and category."""
    return sales.product_lines(FeedWarehouse.open(spark, folder))


def product_category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return units and revenue per product category."""
    return sales.category_summary(FeedWarehouse.open(spark, folder))


def product_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return units and revenue per product and local day."""
    return sales.product_daily_sales(FeedWarehouse.open(spark, folder))


def payment_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments with their EUR amount and order date."""
    return payments.dated_payments(FeedWarehouse.open(spark, folder))


def daily_currency_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return payment volume per order date, currency and payment kind."""
    return payments.daily_currency_exposure(FeedWarehouse.open(spark, folder))


def order_settlement_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the placement time, reporting date and largest capture of each order with a capture."""
    return payments.settlement_timing(FeedWarehouse.open(spark, folder))


def promo_winner_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count and value per winning promo code."""
    return promotions.promo_revenue(FeedWarehouse.open(spark, folder))
