"""Check the analytics tables against hand-calculated values for a synthetic feed with five orders."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from martshift.concurrency import run_concurrently
from martshift.queries import analytics, models, staging
from tests.support.feeds import DAY, HOUR, make_feed, utc, write_feed
from tests.support.results import row_multiset

OPENED = utc("2025-10-01")
NOVEMBER = utc("2025-11-10 09:00")
# Monday before and after the FX fixing, and a timestamp that is Monday in UTC but Tuesday in Berlin.
MORNING = utc("2026-01-12 09:00")
EVENING = utc("2026-01-12 17:00")
NIGHT = utc("2026-01-12 23:30")
NOV_1 = date(2025, 11, 1)
NOV_10 = date(2025, 11, 10)
JAN_1 = date(2026, 1, 1)
FRI, SAT, SUN, MON, TUE, WED = (date(2026, 1, day) for day in range(9, 15))

SHOP = make_feed(
    customer_versions=[
        (1, "ann@shop.test", "basic", "north", OPENED, None),
        (1, "ann@shop.test", "vip", "north", MORNING, None),
        (2, "ANN@shop.test", "basic", "south", OPENED, None),
        (3, "gone@shop.test", "basic", "south", OPENED, None),
        (4, " ann@shop.test", "basic", "south", OPENED, None),
    ],
    customer_status_events=[(3, "deleted", NIGHT + HOUR)],
    platform_orders=[
        (10, 1, None, NOVEMBER),
        (11, 1, None, MORNING),
        (12, None, "Ann@shop.test", EVENING),
        (13, None, "new@shop.test", NIGHT),
        (14, 3, None, NIGHT),
    ],
    order_lines=[
        (1, 10, "A", 1, 1000, 0, "EUR", NOVEMBER),
        (2, 11, "A", 3, 1000, 1000, "USD", MORNING),
        (2, 11, "A", 3, 1000, 1000, "USD", MORNING),
        (3, 11, "A", 1, 400, 0, "EUR", NIGHT),
        (4, 12, "B", 2, 500, 0, "USD", EVENING),
        (5, 14, "C", 0, 700, 100, "EUR", NIGHT),
    ],
    payment_events=[
        (1, 10, "capture", 1000, "EUR", NOVEMBER, NOVEMBER),
        (2, 11, "capture", 2500, "USD", MORNING, MORNING),
        (3, 11, "refund", 500, "USD", MORNING + 2 * DAY, MORNING + 2 * DAY),
    ],
    order_lifecycle_events=[
        (1, 10, "open", NOVEMBER),
        (2, 10, "fulfilled", NOVEMBER + DAY),
    ],
    order_promo_applications=[
        (11, 1, "WELCOME", MORNING, None),
        (12, 1, "WELCOME", EVENING, NIGHT),
    ],
    shipments=[(1, 10, NOVEMBER + 25.5 * HOUR, None, NOVEMBER + 26 * HOUR)],
    products=[("A", "Kite", "toys"), ("B", "Saw", "tools")],
    fx_daily=[(FRI, "USD", Decimal("0.8")), (MON, "USD", Decimal("0.9"))],
)

# Maps each query to the columns to compare and the expected rows. Order totals are 10, 16 + 4, 9, 0 and -1 EUR.
EXPECTED = {
    staging.fx_forward_fill: (
        "date is_business_day fixing_date",
        [(FRI, True, FRI), (SAT, False, FRI), (SUN, False, FRI), (MON, True, MON)],
    ),
    models.orders_enriched: (
        "order_id customer_id segment region_label total_eur status",
        [
            (10, 1, "vip", "north", 10, "shipped"),
            (11, 1, "vip", "north", 20, "partially_refunded"),
            (12, 1, "vip", "north", 9, "pending"),
            (13, 0, None, "UNKNOWN", 0, "pending"),
            (14, 3, None, "UNKNOWN", -1, "cancelled"),
        ],
    ),
    models.order_shipping: (
        "order_id is_shipped lead_time_hours",
        [
            (10, True, Decimal("25.5")),
            *((order_id, False, None) for order_id in range(11, 15)),
        ],
    ),
    models.order_lifecycle_latest: (
        "*",
        [(10, "fulfilled", datetime(2025, 11, 11, 10))],
    ),
    models.daily_order_totals: ("*", [(NOV_10, 1, 10), (MON, 2, 29), (TUE, 2, -1)]),
    models.daily_settled_share: (
        "day settled_count settled_pct avg_settled_eur",
        [(NOV_10, 1, 100, 10), (MON, 1, Decimal("68.97"), 20), (TUE, 0, 0, None)],
    ),
    models.customer_cohort_assignments: (
        "customer_id cohort_month first_order_id",
        [(1, NOV_1, 10), (3, JAN_1, 14)],
    ),
    models.cohort_orders: (
        "order_id cohort_month",
        [(10, NOV_1), (11, NOV_1), (12, NOV_1), (14, JAN_1)],
    ),
    models.customer_order_summary: (
        "customer_id total_orders total_spend_eur last_placed_at",
        [
            (1, 3, 39, datetime(2026, 1, 12, 18)),
            (3, 1, -1, datetime(2026, 1, 13, 0, 30)),
        ],
    ),
    models.customer_recency_frequency: (
        "customer_id order_count total_spend_eur",
        [(1, 3, 39), (4, 0, 0)],
    ),
    models.customer_spend_aggregates: (
        "*",
        [("vip", "north", 1, 39), ("basic", "south", 1, 0)],
    ),
    models.duplicate_account_groups: ("*", [("ann@shop.test", 2, 1, 3, 39)]),
    models.guest_order_flags: (
        "order_id is_unmatched_guest is_guest_attributed",
        [
            *((order_id, False, False) for order_id in range(10, 13)),
            (13, True, False),
            (14, False, True),
        ],
    ),
    models.order_line_revenue: (
        "order_line_id day net_eur",
        [(1, NOV_10, 10), (2, MON, 16), (3, MON, 4), (4, MON, 9), (5, TUE, -1)],
    ),
    models.daily_line_revenue: (
        "day net_revenue_eur order_count",
        [(NOV_10, 10, 1), (MON, 29, 2), (TUE, -1, 1)],
    ),
    models.line_discount_rates: (
        "order_line_id discount_rate",
        [(1, 0), (2, Decimal("0.3333")), (3, 0), (4, 0), (5, 0)],
    ),
    models.order_sku_summary: (
        "*",
        [(10, "A", 1, 10), (11, "A", 4, 20), (12, "B", 2, 9), (14, "C", 0, -1)],
    ),
    models.product_line_sales: (
        "order_line_id product_name",
        [(1, "Kite"), (2, "Kite"), (3, "Kite"), (4, "Saw"), (5, None)],
    ),
    models.product_category_summary: ("*", [("toys", 5, 30), ("tools", 2, 9)]),
    models.product_daily_sales: (
        "*",
        [
            (NOV_10, "A", "toys", 1, 10),
            (MON, "A", "toys", 4, 20),
            (MON, "B", "tools", 2, 9),
            (TUE, "C", None, 0, -1),
        ],
    ),
    models.payment_flows: (
        "payment_id day amount_eur",
        [(1, NOV_10, 10), (2, MON, 20), (3, MON, Decimal("4.5"))],
    ),
    models.daily_currency_exposure: (
        "day currency kind exposure_eur total_exposure_eur",
        [
            (NOV_10, "EUR", "capture", 10, 10),
            (MON, "USD", "capture", 20, Decimal("24.5")),
            (MON, "USD", "refund", Decimal("4.5"), Decimal("24.5")),
        ],
    ),
    models.order_settlement_timing: (
        "order_id first_capture_day max_capture_amount",
        [(10, NOV_10, 10), (11, MON, 20)],
    ),
    models.promo_winner_revenue: ("*", [("WELCOME", 1, 20)]),
    analytics.cohort_retention_matrix: (
        "*",
        [
            (NOV_1, 0, 1, 1, 10, 100),
            (NOV_1, 2, 1, 2, 29, 100),
            (JAN_1, 0, 1, 1, -1, 100),
        ],
    ),
    analytics.segment_revenue_asof: (
        "*",
        [("basic", "vip", 1, 10), ("vip", "vip", 1, 20), ("basic", "basic", 1, -1)],
    ),
    analytics.open_fx_balance: (
        "day balance_minor booked_eur revalued_eur",
        [
            (MON, 2500, 20, Decimal("22.5")),
            (TUE, 2500, 20, Decimal("22.5")),
            (WED, 2000, Decimal("15.5"), 18),
        ],
    ),
}
QUERIES = {query.__name__: query for query in EXPECTED}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, Counter]:
    folder = write_feed(SHOP, tmp_path_factory.mktemp("shop"))

    def collect_rows(name: str) -> Counter:
        columns, _ = EXPECTED[QUERIES[name]]
        return row_multiset(QUERIES[name](spark, folder).select(*columns.split()))

    return run_concurrently(spark, QUERIES, collect_rows)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_rows(results, name):
    _, expected_rows = EXPECTED[QUERIES[name]]
    assert results[name] == Counter(expected_rows)
