"""Operational reports: daily order backlog, open currency positions and dispatch lead times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    expr,
    lead,
    percentile_approx,
    when,
)

from martshift.functions.clock import local_date, start_of_month
from martshift.functions.labels import is_refund
from martshift.functions.money import BASE_CURRENCY, MONEY, eur_amount, coalesce_zero
from martshift.operators.cutoff import Cutoff
from martshift.operators.joins import aggregate_by_key
from martshift.plans.events import FeedEvents
from martshift.plans.feed import FeedWarehouse
from martshift.plans.history import order_status_history
from martshift.plans.models import orders
from martshift.plans.warehouse import Warehouse

QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
# The relative rank error of a reported quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def _daily_balances(deltas: DataFrame, key: str, cutoff: Cutoff) -> DataFrame:
    """Compute running totals of the value columns per key, for every ``day`` from the key's first up to the cutoff.

    Deltas are pre-aggregated by day, so each window partition holds at most one row per calendar day.
    """
    value_cols = [name for name in deltas.columns if name not in (key, "day")]
    window = Window.partitionBy(key).orderBy("day")
    final_day = local_date(Cutoff.from_micros(cutoff.micros - 1).literal)
    intervals = aggregate_by_key(
        deltas, [key, "day"], {name: F.sum(name) for name in value_cols}
    ).withColumns(
        {name: F.sum(name).over(window) for name in value_cols}
        | {"last_day": coalesce(date_sub(lead("day").over(window), 1), final_day)}
    )
    return intervals.selectExpr(
        key, "explode(sequence(day, last_day)) AS day", *value_cols
    )


def status_backlog(events: FeedEvents) -> DataFrame:
    """Count orders per status at the end of each day. A transition is -1 for the old status and +1 for the new."""
    deltas = order_status_history(events).select(
        local_date("changed_at").alias("day"),
        expr("stack(2, from_status, -1, to_status, 1) AS (status, order_count)"),
    )
    balances = _daily_balances(
        deltas.where("status IS NOT NULL"), "status", events.cutoff
    )
    return balances.where("order_count > 0").select("day", "status", "order_count")


def open_fx_balance(warehouse: FeedWarehouse) -> DataFrame:
    """Compute daily FX balances (captures minus refunds) in minor units, as booked, and revalued at the day's rate."""
    sign = when(is_refund(), -1).otherwise(1)
    deltas = warehouse.payments.where(col("currency") != BASE_CURRENCY).select(
        "currency",
        col("committed_at").cast("date").alias("day"),
        (col("amount_minor").cast("decimal(19,0)") * sign).alias("balance"),
        (col("amount_eur") * sign).alias("booked"),
    )
    rates = warehouse.events.rates
    balances = rates.with_exponent(
        _daily_balances(deltas, "currency", warehouse.events.cutoff)
    )
    return rates.with_rate(balances, col("day")).select(
        "currency",
        "day",
        col("balance").cast("bigint").alias("balance_minor"),
        coalesce_zero("booked").alias("booked_eur"),
        eur_amount(col("balance"), col("exponent"), col("rate_to_eur")).alias(
            "revalued_eur"
        ),
    )


def lead_time_percentiles(warehouse: Warehouse) -> DataFrame:
    """Compute approximate percentiles of hours to dispatch by month and segment, without interpolation."""
    hundredths = (col("lead_time_hours") * 100).cast("bigint")
    stats = warehouse.rollup(
        orders.shipping(warehouse).where("is_shipped"),
        start_of_month(col("placed_at")).alias("month"),
        "segment",
        shipped_count=count("*"),
        quantiles=percentile_approx(
            hundredths, list(QUANTILES.values()), QUANTILE_ACCURACY
        ),
    )
    in_hours = {
        name: expr(f"CAST(quantiles[{i}] * 0.01 AS {MONEY})")
        for i, name in enumerate(QUANTILES)
    }
    return stats.withColumns(in_hours).drop("quantiles")
