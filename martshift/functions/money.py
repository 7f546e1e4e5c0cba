"""Exact money arithmetic. Every result is rounded once, and amounts are never converted to floating point.

Spark silently reduces the scale of a decimal product or quotient to six places when the precision would exceed 38
digits. To avoid double rounding, these formulas keep all intermediate values at a scale that Spark never reduces.
"""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, lit, signum, try_divide

MONEY = "decimal(18,2)"
BASE_CURRENCY = "EUR"

RATE_PLACES = 8
MAX_EXPONENT = 4

Rounding = Callable[[Column, int], Column]


def round_half_even(value: Column, places: int) -> Column:
    """Round a decimal with ties to even (banker's rounding)."""
    return bround(value, places)


def round_half_away(value: Column, places: int) -> Column:
    """Round a decimal with ties away from zero."""
    return F.round(value, places)


def round_to_cents(value: Column) -> Column:
    """Round a decimal half-even to two places and cast it to ``MONEY``."""
    return round_half_even(value, 2).cast(MONEY)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0.00 and cast the result to ``MONEY``."""
    return coalesce(amount, lit(0)).cast(MONEY)


def money_sum(amount: Column | str) -> Column:
    """Sum amounts with two decimal places, ignoring nulls. The result is null if all inputs are null.

    Amounts are summed as integer cents. Summing the decimals directly takes twice as long, as it needs over 64 bits.
    """
    cents = ((col(amount) if isinstance(amount, str) else amount) * 100).cast("long")
    return (F.sum(cents) * _decimal_step(2)).cast(MONEY)


def gross_minor(unit_price: Column, quantity: Column) -> Column:
    """Return price times quantity in minor units, as a decimal wide enough to prevent overflow."""
    return unit_price.cast("decimal(19,0)") * quantity


def eur_amount(
    amount_minor: Column,
    exponent: Column,
    rate: Column,
    rounding: Rounding = round_half_even,
) -> Column:
    """Convert to EUR as ``amount_minor / 10^exponent * rate``, rounded to cents. Return null if the rate is null.

    The product is computed in integer units of 1e-12 EUR, the smallest step that a rate and an exponent can produce.
    """
    places = RATE_PLACES + MAX_EXPONENT
    factor_by_exponent = lit(
        [10 ** (MAX_EXPONENT - power) for power in range(MAX_EXPONENT + 1)]
    )
    units_per_minor = (rate * 10**RATE_PLACES).cast("long") * factor_by_exponent[
        exponent
    ]
    units = amount_minor.cast("decimal(31,0)") * units_per_minor
    return (rounding(units, 2 - places) * _decimal_step(places)).cast(MONEY)


def divide_and_round(
    numerator: Column,
    denominator: Column,
    places: int,
    rounding: Rounding = round_half_even,
) -> Column:
    """Divide two integers or amounts and round once to ``places``. Return null if the denominator is zero.

    Dividing to one extra digit can produce a false tie when the exact quotient is only close to one. The sign of the
    residual shows on which side the exact value lies, and the estimate is adjusted in that direction before rounding.
    """
    scaled = numerator.cast("decimal(30,2)") * 10**places
    estimate = try_divide(scaled, denominator).cast("decimal(20,1)")
    error_sign = (signum(scaled - estimate * denominator) * signum(denominator)).cast(
        "int"
    )
    return (
        rounding(estimate + error_sign * _decimal_step(2), 0) * _decimal_step(places)
    ).cast(f"decimal(18,{places})")


def ratio_pct(numerator: Column, denominator: Column) -> Column:
    """Return a percentage rounded to two places, or null if the denominator is 0 or null."""
    return divide_and_round(numerator.cast("decimal(26,2)") * 100, denominator, 2)


def discount_ratio(discount: Column, unit_price: Column, quantity: Column) -> Column:
    """Return the ratio of discount to gross value, to four places. It is 0 for a free line and may exceed 1."""
    return coalesce(
        divide_and_round(discount, gross_minor(unit_price, quantity), 4), lit(0)
    )


def _decimal_step(places: int) -> Column:
    return lit(Decimal(1).scaleb(-places))
