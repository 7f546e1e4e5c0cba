import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import col, struct

from martshift.functions import clock, labels, money
from tests.support.brute_force import half_away, round_decimal, to_wall_clock
from tests.support.feeds import MICRO, utc

LONG_MAX = 2**63 - 1


def evaluate(spark, schema, rows, column):
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def eur(spark, rows):
    amount_col = money.eur_amount(col("minor"), col("exponent"), col("rate"))
    typed_rows = [
        (Decimal(minor), exponent, rate and Decimal(rate))
        for minor, exponent, rate in rows
    ]
    return evaluate(
        spark,
        "minor decimal(30,0), exponent int, rate decimal(14,8)",
        typed_rows,
        amount_col,
    )


def test_eur_amount_rounds_once_and_half_even(spark):
    cases = {
        (100, 3, "3.05"): Decimal("0.30"),
        (300, 3, "3.05"): Decimal("0.92"),
        (-100, 3, "3.05"): Decimal("-0.30"),
        (1, 4, "50.00000001"): Decimal("0.01"),
        (1, 4, "149.99999999"): Decimal("0.01"),
        (10**25, 4, "0.00000001"): Decimal(10**13),
        (100, 2, None): None,
    }
    assert eur(spark, cases) == list(cases.values())


def test_eur_amount_equals_exact_fractions_at_every_magnitude(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.randrange(-(10**amount_digits), 10**amount_digits),
            rng.randrange(5),
            Decimal(rng.randrange(10**rate_digits)).scaleb(-8),
        )
        for amount_digits in range(1, 24)
        for rate_digits in range(1, min(15, 25 - amount_digits))
        for _ in range(5)
    ]
    rows += [
        (minor, 3, Decimal("0.5"))
        for start in (-40, 10**17)
        for minor in range(start, start + 80)
    ]
    expected = [
        round_decimal(Fraction(minor, 10**exponent) * Fraction(rate), 2)
        for minor, exponent, rate in rows
    ]
    assert eur(spark, rows) == expected


def test_eur_amount_raises_on_decimal_overflow(spark):
    with pytest.raises(ArithmeticException):
        eur(spark, [(10**16, 0, "1")])


@pytest.mark.parametrize(
    ("rounding", "tie_rule"),
    [(money.round_half_even, round), (money.round_half_away, half_away)],
)
@pytest.mark.parametrize("places", [2, 4])
def test_divide_and_round_is_exact_at_and_near_ties(spark, places, rounding, tie_rule):
    large_denominator = 2 * 10**15
    cent = Decimal("0.01")
    near_ties = [
        (odd * large_denominator // (2 * 10**places) + offset, large_denominator)
        for odd in (1, 3, 5)
        for offset in (-cent, 0, cent)
    ]
    small_cases = [
        (Decimal(n) / 100, d) for n in range(40) for d in (1, 2, 3, 8, 16, 7)
    ]
    rows = [
        (n_sign * Decimal(n), d_sign * Decimal(d))
        for n, d in near_ties + small_cases
        for n_sign in (1, -1)
        for d_sign in (1, -1)
    ]
    quotient = money.divide_and_round(col("n"), col("d"), places, rounding)
    expected = [
        round_decimal(Fraction(n) / Fraction(d), places, tie_rule) for n, d in rows
    ]
    assert (
        evaluate(spark, "n decimal(18,2), d decimal(18,2)", rows, quotient) == expected
    )


def test_ratio_pct_is_null_for_zero_or_null_denominator(spark):
    rows = [(1, 8), (1, 0), (1, None), (1, 20_000), (3, 20_000)]
    expected = [Decimal("12.50"), None, None, Decimal("0.00"), Decimal("0.02")]
    assert (
        evaluate(spark, "n long, d long", rows, money.ratio_pct(col("n"), col("d")))
        == expected
    )


def test_discount_ratio_is_zero_for_zero_gross_and_can_exceed_one(spark):
    rows = [
        (5, 0, 3),
        (5, 3, 0),
        (2500, 1500, 1),
        (LONG_MAX, LONG_MAX, 4),
        (1, LONG_MAX, 2**31 - 1),
    ]
    ratio = money.discount_ratio(col("discount"), col("price"), col("quantity"))
    expected = [0, 0, Decimal("1.6667"), Decimal("0.25"), 0]
    assert (
        evaluate(spark, "discount long, price long, quantity int", rows, ratio)
        == expected
    )


def test_round_to_cents_uses_half_even(spark):
    rows = [(Decimal(text),) for text in ("0.125", "0.135", "-0.125")]
    expected = [Decimal(text) for text in ("0.12", "0.14", "-0.12")]
    assert (
        evaluate(spark, "x decimal(9,3)", rows, money.round_to_cents(col("x")))
        == expected
    )


def test_local_time_around_dst_transitions(spark):
    transitions = (
        "2025-03-30 01:00",
        "2025-10-26 01:00",
        "2025-03-09 01:30",
        "2025-11-02 00:30",
        "1969-12-31 22:59",
    )
    instants = [
        utc(transition) + offset
        for transition in transitions
        for offset in (-MICRO, 0 * MICRO, MICRO)
    ]
    assert evaluate(spark, "at timestamp", zip(instants), clock.local_time("at")) == [
        to_wall_clock(instant) for instant in instants
    ]


def test_local_date_rolls_over_at_midnight_and_fixing_day_at_4pm(spark):
    cases = {
        "2025-06-20 21:59:59.999999": (date(2025, 6, 20), date(2025, 6, 20)),
        "2025-06-20 22:00": (date(2025, 6, 21), date(2025, 6, 20)),
        "2025-03-30 13:59:59.999999": (date(2025, 3, 30), date(2025, 3, 29)),
        "2025-03-30 14:00": (date(2025, 3, 30), date(2025, 3, 30)),
        "2025-10-26 14:30": (date(2025, 10, 26), date(2025, 10, 25)),
    }
    days = struct(clock.local_date("at"), clock.fixing_day("at"))
    assert evaluate(spark, "at timestamp", zip(map(utc, cases)), days) == list(
        cases.values()
    )


def test_hours_between_counts_wall_clock_minute_boundaries(spark):
    cases = {
        ("2025-05-05 10:00:59", "2025-05-05 10:01:00"): "0.02",
        ("2025-05-05 10:00:00", "2025-05-05 10:00:59"): "0.00",
        ("2025-05-05 10:20:00", "2025-05-04 10:00:30"): "-24.33",
        ("2025-05-05 10:01:00", "2025-05-05 10:00:59"): "-0.02",
        ("1969-12-31 23:58:30", "1970-01-01 00:00:30"): "0.03",
        ("2025-03-09 01:30:00", "2025-03-09 02:30:00"): "1.00",
        ("2025-03-30 01:30:00", "2025-03-30 03:30:00"): "2.00",
    }
    rows = [tuple(map(datetime.fromisoformat, pair)) for pair in cases]
    hours = clock.hours_between(col("a"), col("b"))
    assert evaluate(spark, "a timestamp_ntz, b timestamp_ntz", rows, hours) == list(
        map(Decimal, cases.values())
    )


def test_clean_string_strips_spaces_but_not_tabs(spark):
    assert evaluate(
        spark, "s string", [("  ZOË ",), ("\tA",)], labels.clean_string("s")
    ) == ["zoë", "\ta"]
