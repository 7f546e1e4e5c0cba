"""Currency conversion to EUR using point-in-time exchange rates."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    datediff,
    lead,
    least,
    lit,
    when,
)

from martshift.functions import clock
from martshift.functions.money import (
    BASE_CURRENCY,
    Rounding,
    eur_amount,
    round_half_even,
)
from martshift.operators.joins import union_by_name

# About 30 years of daily rates for every world currency, or a few tens of megabytes.
MAX_BROADCAST_RATES = 2_000_000


@dataclass(frozen=True)
class Valuation:
    """Rate lookup and rounding rules for a currency conversion.

    ``priced_at`` is the timestamp column that selects the fixing. ``max_age_days`` limits how long before the fixing
    day a rate may have been published; by default there is no limit.
    """

    priced_at: str
    fixing_day: Callable[[str], Column] = clock.fixing_day
    max_age_days: int | None = None
    rounding: Rounding = round_half_even


def forward_fill(fixings: DataFrame, end_date: date | None) -> DataFrame:
    """Forward-fill each currency's daily rate from its first fixing through ``end_date``, keeping the fixing date."""
    next_fixing = lead("date").over(Window.partitionBy("currency").orderBy("date"))
    last_day = coalesce(date_sub(next_fixing, 1), lit(end_date).cast("date"))
    ranges = fixings.select(
        "currency",
        col("date").alias("fixing_date"),
        "rate_to_eur",
        last_day.alias("last_day"),
    )
    # This filter also deduplicates fixings: all but one copy are followed by the same date, so their range is empty.
    return ranges.where("fixing_date <= last_day").selectExpr(
        "currency",
        "explode(sequence(fixing_date, last_day)) AS date",
        "fixing_date",
        "rate_to_eur",
    )


def build_rate_calendar(fixings: DataFrame) -> DataFrame:
    """Build daily rates for every currency through the latest fixing date overall, with a business-day flag."""
    (latest_date,) = fixings.agg(F.max("date")).first()
    is_business_day = clock.is_business_day(col("date")).alias("is_business_day")
    return forward_fill(fixings, latest_date).select(
        "currency", "date", is_business_day, "fixing_date", "rate_to_eur"
    )


class ExchangeRates:
    """Exchange rate lookups for the listed currencies.

    Forward-filling the fixings turns "latest rate on or before a day" into an equi-join. The filled calendar has at
    most one row per listed currency and day. That bound is computed eagerly, and only a calendar within
    ``max_broadcast_rows`` is built in a single task and broadcast; a larger one is built and joined with a shuffle.
    """

    def __init__(
        self,
        fixings: DataFrame,
        currencies: DataFrame,
        max_broadcast_rows: int = MAX_BROADCAST_RATES,
    ):
        stats = union_by_name(
            fixings.select("date"), currencies.select("code")
        ).selectExpr(
            "max(date)",
            "count(date)",
            "count(code) * coalesce(datediff(max(date), min(date)) + 1, 1)",
        )
        latest_date, fixing_rows, calendar_rows = stats.first()
        can_broadcast = calendar_rows <= max_broadcast_rows
        maybe_broadcast = broadcast if can_broadcast else lambda df: df
        if can_broadcast and fixing_rows <= max_broadcast_rows:
            fixings = fixings.coalesce(1)
        self._latest = lit(latest_date).cast("date")
        self._exponents = maybe_broadcast(
            currencies.selectExpr("code AS currency", "exponent")
        )
        rates = forward_fill(fixings, latest_date).join(self._exponents, "currency")
        self._calendar = maybe_broadcast(
            rates.selectExpr(
                "currency", "date AS _rate_day", "fixing_date", "rate_to_eur"
            )
        )

    def with_exponent(
        self, amounts: DataFrame, keep_unlisted: bool = False
    ) -> DataFrame:
        """Add each row's currency ``exponent``. Unlisted currencies are dropped, or get a null if ``keep_unlisted``."""
        return amounts.join(
            self._exponents, "currency", "left" if keep_unlisted else "inner"
        )

    def with_rate(self, amounts: DataFrame, day: Column) -> DataFrame:
        """Add ``rate_to_eur`` and ``fixing_date`` from the currency's latest fixing on or before ``day``, or nulls."""
        with_rate_day = amounts.withColumn("_rate_day", least(day, self._latest))
        return with_rate_day.join(
            self._calendar, ["currency", "_rate_day"], "left"
        ).drop("_rate_day")

    def convert(
        self,
        amounts: DataFrame,
        amount_minor: Column,
        valuations: Mapping[str, Valuation],
    ) -> DataFrame:
        """Convert ``amount_minor`` to EUR, adding one column per valuation. Requires an ``exponent`` column."""
        amounts = amounts.withColumn("_minor", amount_minor)
        for name, valuation in valuations.items():
            day = valuation.fixing_day(valuation.priced_at)
            published_rate = col("rate_to_eur")
            if valuation.max_age_days is not None:
                published_rate = when(
                    datediff(day, "fixing_date") <= valuation.max_age_days,
                    published_rate,
                )
            rate = when(col("currency") == BASE_CURRENCY, 1).otherwise(published_rate)
            amount_eur = eur_amount(
                col("_minor"), col("exponent"), rate, valuation.rounding
            )
            amounts = (
                self.with_rate(amounts, day)
                .withColumn(name, amount_eur)
                .drop("fixing_date", "rate_to_eur")
            )
        return amounts.drop("_minor")
