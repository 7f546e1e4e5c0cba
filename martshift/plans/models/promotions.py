"""Promotion models: promo code usage and the revenue attributed to each code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull

from martshift.functions.money import money_sum
from martshift.plans.warehouse import Warehouse


def applications(warehouse: Warehouse) -> DataFrame:
    """Return promo applications with ``is_active``: true unless removed, even if the minimum spend is not met."""
    return warehouse.promo_applications.withColumn("is_active", isnull("removed_at"))


def promo_usage(warehouse: Warehouse) -> DataFrame:
    """Count distinct orders and active applications per promo code."""
    per_order = warehouse.rollup(
        applications(warehouse), "order_id", "promo_code", active=count_if("is_active")
    )
    return warehouse.rollup(
        per_order,
        "promo_code",
        total_applications=count("*"),
        active_applications=F.sum("active"),
    )


def orders_with_winning_promo(warehouse: Warehouse, *columns: str) -> DataFrame:
    """Return orders that have a winning promotion, with its ``promo_code`` and the given order columns."""
    promo_orders = warehouse.orders("promo_id", *columns).where("promo_id IS NOT NULL")
    return promo_orders.withColumnRenamed("promo_id", "promo_code")


def promo_revenue(warehouse: Warehouse) -> DataFrame:
    """Aggregate order count and revenue by winning promo code."""
    return warehouse.rollup(
        orders_with_winning_promo(warehouse, "total_eur"),
        "promo_code",
        order_count=count("*"),
        promo_revenue_eur=money_sum("total_eur"),
    )
