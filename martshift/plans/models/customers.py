"""Customer models: first purchases, cohorts, spend, near-duplicate accounts and guest orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from martshift.functions.clock import start_of_month
from martshift.functions.labels import GUEST_ID, clean_string
from martshift.functions.money import coalesce_zero
from martshift.operators.joins import lookup
from martshift.plans.warehouse import Warehouse

NOT_GUEST = f"customer_id != {GUEST_ID}"


def active_customers(warehouse: Warehouse) -> DataFrame:
    """Return the customer dimension without the guest placeholder."""
    return warehouse.customers.where(NOT_GUEST).drop("last_login_ip")


def buyer_activity(warehouse: Warehouse, *measures: str) -> DataFrame:
    """Return activity for non-guest customers with at least one order, including deleted and unknown accounts."""
    return warehouse.customer_activity(*measures).where(
        f"order_count > 0 AND {NOT_GUEST}"
    )


def cohort_month() -> Column:
    """Return the month of a buyer's ``first_order``."""
    return start_of_month(col("first_order.placed_at")).alias("cohort_month")


def cohort_assignments(warehouse: Warehouse) -> DataFrame:
    """Return each buyer's first order by local time and the resulting cohort month."""
    return buyer_activity(warehouse, "first_order").select(
        *warehouse.keys("customer_id"),
        cohort_month(),
        col("first_order.order_id").alias("first_order_id"),
        col("first_order.placed_at").alias("first_placed_at"),
    )


def cohort_orders(warehouse: Warehouse) -> DataFrame:
    """Return each buyer's orders with the buyer's cohort month."""
    orders = warehouse.orders("customer_id", "total_eur").where(NOT_GUEST)
    orders_with_cohort = lookup(
        orders, cohort_assignments(warehouse), warehouse.keys("customer_id"), "inner"
    )
    return orders_with_cohort.select(
        *warehouse.keys("cohort_month"), "order_id", "customer_id", "total_eur"
    )


def order_summary(warehouse: Warehouse) -> DataFrame:
    """Return order count, total spend, and first and last order timestamps for each buyer."""
    return buyer_activity(
        warehouse, "spend_eur", "first_placed_at", "last_placed_at"
    ).select(
        *warehouse.keys("customer_id"),
        col("order_count").alias("total_orders"),
        coalesce_zero("spend_eur").alias("total_spend_eur"),
        "first_placed_at",
        "last_placed_at",
    )


def recency_frequency(warehouse: Warehouse) -> DataFrame:
    """Return each active customer's profile and order summary. Count and spend are zero if they never ordered."""
    activity = warehouse.customer_activity(
        "spend_eur", "first_placed_at", "last_placed_at"
    )
    return activity.where("is_active").select(
        *warehouse.keys("customer_id"),
        "segment",
        "region",
        expr("coalesce(order_count, 0) AS order_count"),
        coalesce_zero("spend_eur").alias("total_spend_eur"),
        "first_placed_at",
        "last_placed_at",
    )


def spend_aggregates(warehouse: Warehouse) -> DataFrame:
    """Aggregate active customer count and spend by segment and region."""
    active = warehouse.customer_activity("spend_eur").where("is_active")
    return warehouse.rollup(
        active,
        "segment",
        "region",
        customer_count=count("*"),
        segment_spend_eur=coalesce_zero(F.sum("spend_eur")),
    )


def normalized_email_groups(warehouse: Warehouse) -> DataFrame:
    """Group active customers by trimmed, case-insensitive email, with the canonical account's order count and revenue.

    Staging has already merged emails that differ by case, so any remaining duplicates differ by surrounding spaces.
    """
    return _group_by_email(warehouse, warehouse.customer_activity("spend_eur"))


def _group_by_email(warehouse: Warehouse, activity: DataFrame) -> DataFrame:
    groups = warehouse.rollup(
        activity.where("is_active"),
        clean_string("email").alias("email_key"),
        account_count=count("*"),
        head=F.min(struct("customer_id", "order_count", "spend_eur")),
    )
    return groups.select(
        *warehouse.keys("email_key"),
        "account_count",
        col("head.customer_id").alias("canonical_id"),
        expr("coalesce(head.order_count, 0) AS mapped_order_count"),
        coalesce_zero("head.spend_eur").alias("mapped_revenue_eur"),
    )


def duplicate_groups(warehouse: Warehouse) -> DataFrame:
    """Return email groups that have multiple customers and whose canonical account has at least one order."""
    candidates = warehouse.possible_duplicates(warehouse.customer_activity("spend_eur"))
    return _group_by_email(warehouse, candidates).where(
        "account_count > 1 AND mapped_order_count > 0"
    )


def guest_flags() -> list[Column]:
    """Return flags marking a ``customer_id`` as the unmatched guest or as an account that is not an active customer.

    ``is_guest_attributed`` keeps its legacy name. It does not mark guest orders that were linked to an account.
    """
    return [
        expr(f"customer_id <=> {GUEST_ID} AS is_unmatched_guest"),
        expr(
            f"(customer_id > {GUEST_ID}) IS TRUE AND is_active IS NOT TRUE AS is_guest_attributed"
        ),
    ]


def guest_order_flags(warehouse: Warehouse) -> DataFrame:
    """Return every order with its customer's ``guest_flags``."""
    join_keys = warehouse.keys("customer_id")
    active = active_customers(warehouse).selectExpr(*join_keys, "true AS is_active")
    orders = lookup(warehouse.orders("customer_id", "total_eur"), active, join_keys)
    return orders.select("order_id", *join_keys, *guest_flags(), "total_eur")
