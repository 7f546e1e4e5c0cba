"""The fifteen marts, built directly from the feed. Each mart reads only the tables and columns that it needs."""

from pyspark.sql import DataFrame, SparkSession

from martshift.plans import marts
from martshift.plans.feed import FeedWarehouse


def mart_order_status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count and value per status."""
    return marts.order_status_distribution(FeedWarehouse.open(spark, folder))


def mart_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and order volume per local day."""
    return marts.daily_revenue(FeedWarehouse.open(spark, folder))


def mart_revenue_by_day_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per local day and billing currency."""
    return marts.revenue_by_day_currency(FeedWarehouse.open(spark, folder))


def mart_product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return units sold and revenue per product."""
    return marts.product_performance(FeedWarehouse.open(spark, folder))


def mart_refund_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return captured EUR, refunded EUR and the refund rate per order date."""
    return marts.refund_rate(FeedWarehouse.open(spark, folder))


def mart_fx_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and value of captures and refunds per currency."""
    return marts.fx_exposure(FeedWarehouse.open(spark, folder))


def mart_promo_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return usage and attributed revenue per promo code."""
    return marts.promo_performance(FeedWarehouse.open(spark, folder))


def mart_revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count and revenue per customer region."""
    return marts.revenue_by_region(FeedWarehouse.open(spark, folder))


def mart_customer_segment_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return line revenue and order count per customer segment."""
    return marts.customer_segment_revenue(FeedWarehouse.open(spark, folder))


def mart_shipping_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return average hours to dispatch per customer segment."""
    return marts.shipping_lead_times(FeedWarehouse.open(spark, folder))


def mart_customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count, spend and average order value per active customer."""
    return marts.customer_lifetime_value(FeedWarehouse.open(spark, folder))


def mart_customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer count, order count and spend per first-order month."""
    return marts.customer_cohorts(FeedWarehouse.open(spark, folder))


def mart_first_order_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's first order."""
    return marts.first_order_analysis(FeedWarehouse.open(spark, folder))


def mart_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return a one-row summary of accounts missed by deduplication because their emails differ only by spaces."""
    return marts.duplicate_customers(FeedWarehouse.open(spark, folder))


def mart_guest_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count and revenue for guests, former customers and active customers."""
    return marts.guest_conversion(FeedWarehouse.open(spark, folder))
