"""Column helpers for emails, payment kinds, order statuses and the default label for missing attributes."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower, trim

UNKNOWN = "UNKNOWN"

# Placeholder customer that unmatched guest orders are attributed to.
GUEST_ID = 0
GUEST_EMAIL = "guest"

SETTLED_STATUSES = ("paid", "shipped", "partially_refunded", "refunded")


def address(email: Column | str) -> Column:
    """Normalise an email for customer matching by lowercasing it. Whitespace is preserved."""
    return lower(email)


def clean_string(text: Column | str) -> Column:
    """Lowercase a string and trim leading and trailing spaces. Tabs are preserved."""
    return trim(lower(text))


def coalesce_unknown(label: Column | str) -> Column:
    """Replace a null segment or region with ``UNKNOWN``."""
    return coalesce(label, lit(UNKNOWN))


def is_capture(kind_col: str = "kind") -> Column:
    """Return whether a payment is a capture."""
    return col(kind_col) == "capture"


def is_refund(kind_col: str = "kind") -> Column:
    """Return whether a payment is a refund."""
    return col(kind_col) == "refund"


def is_settled(status_col: str = "status") -> Column:
    """Return whether an order is settled, i.e. past pending and not cancelled."""
    return col(status_col).isin(*SETTLED_STATUSES)
