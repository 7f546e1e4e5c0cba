"""Analytics reports and models that are not part of the legacy marts."""

from pyspark.sql import DataFrame, SparkSession

from martshift.analytics import (
    customers,
    margins,
    operations,
    refund_risk,
    value_clusters,
)
from martshift.plans.events import FeedEvents
from martshift.plans.feed import FeedWarehouse


def cohort_retention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the returning customers of each monthly first-order cohort in each subsequent month."""
    return customers.cohort_retention(FeedWarehouse.open(spark, folder))


def segment_revenue_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Compare revenue by customer segment as of order placement versus as of the cutoff."""
    return customers.segment_drift(FeedWarehouse.open(spark, folder))


def monthly_buyers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct buyer counts per region, monthly and cumulative."""
    return customers.monthly_buyers(FeedWarehouse.open(spark, folder))


def account_link_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return clusters of accounts linked by a shared current or historical email address."""
    return customers.linked_accounts(FeedEvents.open(spark, folder))


def guest_signup_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return signup counts and time to signup for each monthly guest cohort."""
    return customers.guest_signups(FeedEvents.open(spark, folder))


def product_gross_to_net(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each product's sales into list value, discounts, refunds and net EUR revenue."""
    return margins.gross_to_net(FeedWarehouse.open(spark, folder))


def daily_status_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the end-of-day order backlog by status."""
    return operations.status_backlog(FeedEvents.open(spark, folder))


def open_fx_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running balance in each foreign currency, as booked and revalued."""
    return operations.open_fx_balance(FeedWarehouse.open(spark, folder))


def lead_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate median and tail percentiles of hours to dispatch per month and segment."""
    return operations.lead_time_percentiles(FeedWarehouse.open(spark, folder))


def refund_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the refund probability of later orders with a model trained on earlier orders."""
    return refund_risk.refund_risk_scores(FeedEvents.open(spark, folder))


def customer_value_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five groups by recency, frequency and monetary value (RFM)."""
    return value_clusters.value_clusters(FeedWarehouse.open(spark, folder))
