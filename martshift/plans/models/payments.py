"""Payment models. Captures and refunds are reported by order date, so a late refund restates an earlier day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from martshift.functions.labels import is_capture, is_refund
from martshift.functions.money import MONEY, money_sum
from martshift.plans.warehouse import Warehouse


def dated_payments(warehouse: Warehouse) -> DataFrame:
    """Return payments for orders visible at the cutoff, with the order date as ``day``."""
    columns = ("order_id", "day", "currency", "kind", "amount_eur")
    return warehouse.dated_payments.select(*warehouse.keys("payment_id"), *columns)


def captures(warehouse: Warehouse) -> DataFrame:
    """Filter ``dated_payments`` to captures."""
    return dated_payments(warehouse).where(is_capture()).drop("kind")


def refunds(warehouse: Warehouse) -> DataFrame:
    """Filter ``dated_payments`` to refunds."""
    return dated_payments(warehouse).where(is_refund()).drop("kind")


def sums_by_kind() -> dict[str, Column]:
    """Return conditional sums for ``captured_eur`` and ``refunded_eur``. Non-matching payments count as 0.00."""
    conditions = {"captured_eur": is_capture(), "refunded_eur": is_refund()}
    return {
        name: money_sum(when(condition, col("amount_eur")).otherwise(0))
        for name, condition in conditions.items()
    }


def daily_payments(warehouse: Warehouse) -> DataFrame:
    """Aggregate captured and refunded EUR by order date."""
    return warehouse.rollup(warehouse.dated_payments, "day", **sums_by_kind())


def daily_currency_exposure(warehouse: Warehouse) -> DataFrame:
    """Aggregate payment volume by day, currency and kind, with each currency's daily total of captures plus refunds."""
    volumes = warehouse.rollup(
        warehouse.dated_payments, "day", "currency", "kind", volume=F.sum("amount_eur")
    )
    day_currency_window = Window.partitionBy(*warehouse.keys("day", "currency"))
    exposures = {
        "exposure_eur": col("volume"),
        "total_exposure_eur": F.sum("volume").over(day_currency_window),
    }
    return volumes.withColumns(
        {name: expr.cast(MONEY) for name, expr in exposures.items()}
    ).drop("volume")


def settlement_timing(warehouse: Warehouse) -> DataFrame:
    """Return the placement time, capture reporting date and largest capture amount for each order with a capture."""
    max_captures = warehouse.rollup(
        warehouse.payments.where(is_capture()), "order_id", largest=F.max("amount_eur")
    )
    join_keys = warehouse.keys("order_id")
    captured_orders = warehouse.orders("placed_at").join(max_captures, join_keys)
    return captured_orders.selectExpr(
        *join_keys,
        "placed_at",
        "CAST(placed_at AS DATE) AS first_capture_day",
        "largest AS max_capture_amount"
    )
