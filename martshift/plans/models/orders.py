"""Order models: customer enrichment, fulfilment, shipping and daily totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct, when

from martshift.functions.labels import is_settled, coalesce_unknown
from martshift.functions.money import (
    divide_and_round,
    money_sum,
    coalesce_zero,
    ratio_pct,
)
from martshift.operators.joins import lookup
from martshift.plans.warehouse import (
    StagedWarehouse,
    Warehouse,
    lead_time_hours,
    order_day,
)


def orders_with_profile(warehouse: Warehouse, *columns: str) -> DataFrame:
    """Return orders with ``customer_id``, the given columns, and the customer's segment and region as of the cutoff."""
    join_keys = warehouse.keys("customer_id")
    return lookup(
        warehouse.orders("customer_id", *columns),
        warehouse.customers.select(*join_keys, "segment", "region"),
        join_keys,
    )


def enriched_orders(warehouse: Warehouse) -> DataFrame:
    """Build the denormalized order table, with segment and region as both raw values and null-filled labels."""
    fact_columns = ("placed_at", "total_eur", "status", "promo_id")
    label_columns = [
        coalesce_unknown(name).alias(f"{name}_label") for name in ("segment", "region")
    ]
    orders = orders_with_profile(warehouse, *fact_columns)
    return orders.select(
        *warehouse.keys("order_id"),
        "customer_id",
        "segment",
        "region",
        *label_columns,
        *fact_columns,
    )


def shipping(warehouse: Warehouse) -> DataFrame:
    """Return each order's shipping status, lead time and customer segment."""
    return orders_with_profile(warehouse, "placed_at", "shipped_at").select(
        *warehouse.keys("order_id"),
        "customer_id",
        coalesce_unknown("segment").alias("segment"),
        "placed_at",
        "shipped_at",
        isnotnull("shipped_at").alias("is_shipped"),
        lead_time_hours().alias("lead_time_hours"),
    )


def latest_lifecycle(warehouse: StagedWarehouse) -> DataFrame:
    """Return each order's latest fulfilment event by local time."""
    latest_event = F.max(struct("changed_at", "event_id", "state"))
    per_order = warehouse.rollup(
        warehouse.order_lifecycle, "order_id", last=latest_event
    )
    return per_order.select(
        *warehouse.keys("order_id"), "last.state", "last.changed_at"
    )


def daily_totals(warehouse: Warehouse) -> DataFrame:
    """Aggregate order count and value by order date."""
    orders = warehouse.orders("placed_at", "total_eur")
    return warehouse.rollup(
        orders, order_day(), order_count=count("*"), total_eur=money_sum("total_eur")
    )


def daily_settled_share(warehouse: Warehouse) -> DataFrame:
    """Compute the settled percentage of order value and the average settled order value per day."""
    per_day = warehouse.rollup(
        warehouse.orders("placed_at", "total_eur", "status"),
        order_day(),
        order_count=count("*"),
        settled_count=count_if(is_settled()),
        total_eur=money_sum("total_eur"),
        settled_eur=coalesce_zero(F.sum(when(is_settled(), col("total_eur")))),
    )
    settled_eur = col("settled_eur")
    return per_day.withColumns(
        {
            "settled_pct": ratio_pct(settled_eur, col("total_eur")),
            "avg_settled_eur": divide_and_round(settled_eur, col("settled_count"), 2),
        }
    )
