"""The fifteen reporting marts. Each is built from a ``Warehouse``, so the logic is the same for every source.

The marts reproduce the legacy reports, including their quirks: revenue includes orders of every status, and refunds
are never subtracted from it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from martshift.functions.labels import coalesce_unknown
from martshift.functions.money import (
    divide_and_round,
    money_sum,
    coalesce_zero,
    round_half_away,
)
from martshift.operators.joins import union_by_name
from martshift.plans.models import customers, payments, promotions, sales
from martshift.plans.warehouse import Warehouse, order_day


def order_status_distribution(warehouse: Warehouse) -> DataFrame:
    """Aggregate order count and value by status."""
    orders = warehouse.orders("status", "total_eur")
    return warehouse.rollup(
        orders, "status", order_count=count("*"), total_eur=money_sum("total_eur")
    )


def daily_revenue(warehouse: Warehouse) -> DataFrame:
    """Aggregate daily gross revenue from order totals and net revenue from lines, excluding days with no lines."""
    daily_totals = warehouse.rollup(
        warehouse.orders("placed_at", "total_eur", "net_eur", "line_count"),
        order_day(),
        gross_revenue_eur=money_sum("total_eur"),
        net_revenue_eur=money_sum("net_eur"),
        order_count=count("*"),
        line_count=F.sum("line_count"),
    )
    return daily_totals.where("line_count > 0").drop("line_count")


def revenue_by_day_currency(warehouse: Warehouse) -> DataFrame:
    """Aggregate revenue by day and billing currency. A multi-currency order is counted once per currency."""
    return sales.revenue_and_orders(warehouse, "day", "currency")


def product_performance(warehouse: Warehouse) -> DataFrame:
    """Aggregate units sold and revenue by product."""
    return sales.product_sales(warehouse, warehouse.order_lines)


def with_refund_rate(daily_payments: DataFrame) -> DataFrame:
    """Add ``refund_rate``, the ratio of refunded to captured EUR. It is null if nothing was captured."""
    return daily_payments.withColumn(
        "refund_rate", divide_and_round(col("refunded_eur"), col("captured_eur"), 4)
    )


def refund_rate(warehouse: Warehouse) -> DataFrame:
    """Return captured EUR, refunded EUR and the refund rate by order date."""
    return with_refund_rate(payments.daily_payments(warehouse))


def fx_exposure(warehouse: Warehouse) -> DataFrame:
    """Aggregate capture and refund count and value by currency, including payments with no matching order."""
    return warehouse.rollup(
        warehouse.payments,
        "currency",
        "kind",
        payment_count=count("*"),
        amount_eur=money_sum("amount_eur"),
    )


def promo_performance(warehouse: Warehouse) -> DataFrame:
    """Return each promo code's usage and the revenue from orders where it is the winning promotion."""
    revenue = promotions.promo_revenue(warehouse).drop("order_count")
    promo_metrics = promotions.promo_usage(warehouse).join(
        revenue, warehouse.keys("promo_code"), "left"
    )
    return promo_metrics.withColumn(
        "promo_revenue_eur", coalesce_zero("promo_revenue_eur")
    )


def revenue_by_region(warehouse: Warehouse) -> DataFrame:
    """Aggregate order count and revenue by customer region as of the cutoff."""
    return warehouse.rollup(
        warehouse.customer_activity("spend_eur").where("order_count > 0"),
        coalesce_unknown("region").alias("region"),
        order_count=F.sum("order_count"),
        revenue_eur=money_sum("spend_eur"),
    )


def customer_segment_revenue(warehouse: Warehouse) -> DataFrame:
    """Aggregate line revenue by segment.

    Null segments are labelled after grouping, so they stay in a separate row from a literal ``UNKNOWN`` segment.
    """
    activity = warehouse.customer_activity(
        "line_revenue_eur", "orders_with_lines"
    ).where("orders_with_lines > 0")
    segment_totals = warehouse.rollup(
        activity,
        "segment",
        revenue_eur=money_sum("line_revenue_eur"),
        order_count=F.sum("orders_with_lines"),
    )
    return segment_totals.withColumn("segment", coalesce_unknown("segment"))


def shipping_lead_times(warehouse: Warehouse) -> DataFrame:
    """Compute average hours to ship by segment. This is the only metric rounded half away from zero."""
    segment_totals = warehouse.rollup(
        warehouse.customer_activity("shipped_count", "lead_time_hours").where(
            "order_count > 0"
        ),
        coalesce_unknown("segment").alias("segment"),
        order_count=F.sum("order_count"),
        shipped_count=F.sum("shipped_count"),
        hours=F.sum("lead_time_hours"),
    )
    avg_hours = divide_and_round(col("hours"), col("shipped_count"), 2, round_half_away)
    return segment_totals.withColumn(
        "avg_hours_to_ship", coalesce_zero(avg_hours)
    ).drop("hours")


def customer_lifetime_value(warehouse: Warehouse) -> DataFrame:
    """Return order count, lifetime spend and average order value for each active customer."""
    avg_order_value = divide_and_round(col("total_spend_eur"), col("order_count"), 2)
    return customers.recency_frequency(warehouse).select(
        *warehouse.keys("customer_id"),
        "segment",
        "order_count",
        col("total_spend_eur").alias("lifetime_spend_eur"),
        coalesce_zero(avg_order_value).alias("avg_order_value_eur"),
    )


def customer_cohorts(warehouse: Warehouse) -> DataFrame:
    """Aggregate customer count, order count and spend by month of first order."""
    return warehouse.rollup(
        customers.buyer_activity(warehouse, "first_order", "spend_eur"),
        customers.cohort_month(),
        customer_count=count("*"),
        total_orders=F.sum("order_count"),
        total_spend_eur=money_sum("spend_eur"),
    )


def first_order_analysis(warehouse: Warehouse) -> DataFrame:
    """Return each customer's first order with its timestamp and value, and the customer's segment."""
    return customers.buyer_activity(warehouse, "first_order").select(
        *warehouse.keys("customer_id"),
        "first_order.order_id",
        "first_order.placed_at",
        coalesce_unknown("segment").alias("segment"),
        "first_order.total_eur",
    )


def duplicate_customers(warehouse: Warehouse) -> DataFrame:
    """Return one summary row of the accounts that were not merged because their emails differ by surrounding spaces."""
    # Union one null row per view so views without duplicates still get a row. Nulls do not affect the aggregates.
    return warehouse.rollup(
        union_by_name(customers.duplicate_groups(warehouse), warehouse.views),
        duplicate_group_count=count("account_count"),
        total_merged_accounts=F.sum("account_count"),
        remapped_order_count=F.sum("mapped_order_count"),
        remapped_revenue_eur=money_sum("mapped_revenue_eur"),
    )


def guest_conversion(warehouse: Warehouse) -> DataFrame:
    """Aggregate order count and revenue for unmatched guests, inactive or unknown accounts, and active customers."""
    return warehouse.rollup(
        warehouse.customer_activity("spend_eur").where("order_count > 0"),
        *customers.guest_flags(),
        order_count=F.sum("order_count"),
        revenue_eur=money_sum("spend_eur"),
    )


def find_floating_point_columns(mart: DataFrame) -> list[str]:
    """List a mart's floating-point columns. Marts must have none, or two correct builds could differ."""
    return [name for name, dtype in mart.dtypes if dtype in ("float", "double")]


MARTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "mart_order_status_distribution": order_status_distribution,
    "mart_daily_revenue": daily_revenue,
    "mart_revenue_by_day_currency": revenue_by_day_currency,
    "mart_product_performance": product_performance,
    "mart_refund_rate": refund_rate,
    "mart_fx_exposure": fx_exposure,
    "mart_promo_performance": promo_performance,
    "mart_revenue_by_region": revenue_by_region,
    "mart_customer_segment_revenue": customer_segment_revenue,
    "mart_shipping_lead_times": shipping_lead_times,
    "mart_customer_lifetime_value": customer_lifetime_value,
    "mart_customer_cohorts": customer_cohorts,
    "mart_first_order_analysis": first_order_analysis,
    "mart_duplicate_customers": duplicate_customers,
    "mart_guest_conversion": guest_conversion,
}
