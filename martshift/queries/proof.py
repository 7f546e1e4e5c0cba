"""Parity checks, rule impact reports and risk audits that require only a feed folder."""

from pyspark.sql import DataFrame, SparkSession

from martshift.plans.events import FeedEvents
from martshift.plans.feed import FeedWarehouse
from martshift.proof import audits, impact, parity, variants
from martshift.sources.folders import SourceFolder


def rebuild_route_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each mart built directly from the feed with the same mart built via the legacy extract."""
    return parity.route_parity(spark, SourceFolder(spark, folder).verified()).drop(
        "decimal_total"
    )


def staging_route_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the nine staging tables built directly from the feed with those built via the legacy extract."""
    return parity.staging_parity(spark, SourceFolder(spark, folder).verified())


def migration_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Check mart parity at nine historical cutoffs around DST transitions and bank holidays."""
    return parity.backtest(
        spark, SourceFolder(spark, folder).verified(without=["extract_meta"])
    )


def rule_impact_time(spark: SparkSession, folder: str) -> DataFrame:
    """Report the mart rows affected by incorrect cutoff and time zone rules."""
    return impact.rule_impact(spark, SourceFolder(spark, folder), variants.TIME)


def rule_impact_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Report the mart rows affected by incorrect customer identity resolution rules."""
    return impact.rule_impact(spark, SourceFolder(spark, folder), variants.IDENTITY)


def rule_impact_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Report the mart rows affected by incorrect currency valuation rules."""
    return impact.rule_impact(spark, SourceFolder(spark, folder), variants.CURRENCY)


def rule_impact_promo_shipping(spark: SparkSession, folder: str) -> DataFrame:
    """Report the mart rows affected by incorrect promotion and shipment rules."""
    return impact.rule_impact(
        spark, SourceFolder(spark, folder), variants.PROMO_SHIPPING
    )


def rule_impact_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report the orders whose status changes under incorrect status rules."""
    return impact.status_impact(FeedEvents.open(spark, folder), variants.STATUS)


def rule_regression_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Report which of 38 rule mutations the parity check detects at the nine historical cutoffs, and in which marts."""
    return impact.regression_matrix(
        spark, SourceFolder(spark, folder), variants.ALL, parity.midnights()
    )


def audit_cutoff_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Find changes exactly at the cutoff and revocations after it."""
    return audits.cutoff_edges(FeedWarehouse.open(spark, folder))


def audit_fx_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders at risk of being converted at the wrong exchange rate."""
    return audits.fx_timing(SourceFolder(spark, folder))


def audit_refund_risks(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders with refund edge cases that can affect their status."""
    return audits.refund_risks(FeedWarehouse.open(spark, folder))


def audit_identity_risks(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts and orders at risk of being attributed to the wrong customer."""
    return audits.identity_risks(FeedWarehouse.open(spark, folder))


def audit_cancellation_risks(spark: SparkSession, folder: str) -> DataFrame:
    """Find cancelled orders that a naive rebuild would reopen."""
    return audits.cancellation_risks(FeedWarehouse.open(spark, folder))


def audit_discount_risks(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders with edge cases in their promotion or total."""
    return audits.discount_risks(FeedWarehouse.open(spark, folder))


def migration_risk_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the findings of each of the 22 audits."""
    return audits.risk_summary(spark, SourceFolder(spark, folder))
