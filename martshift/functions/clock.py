"""Date and time helpers for UTC instants and local wall-clock time.

Instants (``timestamp``) determine event order. Wall-clock times (``timestamp_ntz``) are used in reports and are not
monotonic, as an hour repeats when daylight saving time ends. Nothing here depends on the session time zone.
"""

from datetime import UTC, date, datetime, time
from decimal import Decimal
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_add,
    trunc,
    unix_micros,
    weekday,
)

LOCAL_ZONE = "Europe/Berlin"

# Local hour at which the daily FX fixing takes effect.
FIXING_HOUR = 16

# Weekdays in the dual-write period on which no FX fixing is published.
BANK_HOLIDAYS = (
    date(2025, 4, 18),
    date(2025, 4, 21),
    date(2025, 5, 1),
    date(2025, 12, 25),
    date(2025, 12, 26),
    date(2026, 1, 1),
)

_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 24 * _HOUR_MICROS
_DAYS_BEFORE_EPOCH = (date(1970, 1, 1) - date.min).days + 2


def local_micros(instant: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the time in ``zone`` as microseconds since 1970-01-01 00:00 local time, for ordering and arithmetic."""
    return unix_micros(from_utc_timestamp(instant, zone))


def local_time(instant: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert an instant to wall-clock time in ``zone``. A plain cast would use the session time zone instead."""
    return timestamp_add(
        "MICROSECOND", local_micros(instant, zone), expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def local_date(instant: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert an instant to its calendar date in ``zone``."""
    return _micros_to_date(local_micros(instant, zone))


def is_before_fixing(instant: Column | str) -> Column:
    """Check whether the instant is before the FX fixing hour of its local day."""
    return pmod(local_micros(instant), _DAY_MICROS) < FIXING_HOUR * _HOUR_MICROS


def fixing_day(
    instant: Column | str, zone: str = LOCAL_ZONE, hour: int = FIXING_HOUR
) -> Column:
    """Return the latest possible FX fixing date for an instant: its local date from ``hour`` on, else the day before."""
    return _micros_to_date(local_micros(instant, zone), starts_at_hour=hour)


def is_business_day(day: Column, holidays: tuple[date, ...] = BANK_HOLIDAYS) -> Column:
    """Check whether ``day`` falls on Monday to Friday and is not a bank holiday."""
    return (weekday(day) < 5) & ~day.isin(*holidays)


def start_of_month(day: Column) -> Column:
    """Truncate a date or wall-clock time to the first day of its month."""
    return trunc(day.cast("date"), "month")


def hours_between(start: Column, end: Column) -> Column:
    """Return the hours between two wall-clock times, to two decimal places, after truncating both to the minute.

    A minute is 5/3 hundredths of an hour, so rounding never ties and integer arithmetic replaces slow decimal division.
    """

    def to_minutes(timestamp: Column) -> Column:
        return (
            (timestamp - expr("TIMESTAMP_NTZ '0001-01-01'"))
            .cast("interval minute")
            .cast("long")
        )

    numerator = (to_minutes(end) - to_minutes(start)) * 5 + 1
    hundredths = call_function("div", numerator - pmod(numerator, 3), lit(3))
    return (hundredths * lit(Decimal("0.01"))).cast("decimal(18,2)")


def local_midnight(day: date, zone: str = LOCAL_ZONE) -> datetime:
    """Return the start of ``day`` in ``zone`` as a UTC datetime."""
    return datetime.combine(day, time.min, ZoneInfo(zone)).astimezone(UTC)


def _micros_to_date(micros: Column, starts_at_hour: int = 0) -> Column:
    """Convert epoch microseconds to a date using integer division, which is several times faster than a cast.

    Shifting the origin to before year 1 keeps the dividend positive, so the division rounds down.
    """
    since_origin = micros + (
        _DAYS_BEFORE_EPOCH * _DAY_MICROS - starts_at_hour * _HOUR_MICROS
    )
    days = call_function("div", since_origin, lit(_DAY_MICROS)) - _DAYS_BEFORE_EPOCH
    return date_from_unix_date(days.cast("int"))
