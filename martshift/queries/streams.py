"""The streaming jobs as queries. Each works off a feed folder in a new home below ``spark.checkpoint.dir``."""

from pyspark.sql import DataFrame, SparkSession

from martshift.sources.folders import SourceFolder
from martshift.sources.workspace import make_temp_path
from martshift.streaming.currency_revenue import CurrencyRevenueJob
from martshift.streaming.customer_state import CustomerStateJob
from martshift.streaming.order_status import OrderStatusJob
from martshift.streaming.payment_ledger import PaymentLedgerJob


def stream_customer_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's profile and deletion time."""
    job = CustomerStateJob(spark, make_temp_path(spark, "customer-state"))
    job.follow(SourceFolder(spark, folder)).awaitTermination()
    return job.read()


def stream_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's status and its captured and refunded amounts in EUR."""
    job = OrderStatusJob(spark, make_temp_path(spark, "order-status"))
    job.follow(SourceFolder(spark, folder)).awaitTermination()
    return job.read()


def stream_payment_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily totals from the ledger of currency-converted payments."""
    job = PaymentLedgerJob(spark, make_temp_path(spark, "payment-ledger"))
    job.follow(SourceFolder(spark, folder)).awaitTermination()
    return job.daily_totals()


def stream_currency_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and order count per day and currency."""
    job = CurrencyRevenueJob(spark, make_temp_path(spark, "currency-revenue"))
    job.follow(SourceFolder(spark, folder)).awaitTermination()
    return job.read()
