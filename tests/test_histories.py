"""Check the histories of one synthetic order and one synthetic account against hand-calculated results."""

from martshift.queries import analytics, staging
from tests.support.feeds import CUTOFF, DAY, make_feed, write_feed
from tests.support.results import row_multiset

DAYS = [CUTOFF - (7 - offset) * DAY for offset in range(8)]


def test_order_status_history_tracks_transitions(spark, tmp_path):
    payments = [
        ("capture", 1000, 0),
        ("capture", 500, 2),
        ("refund", 600, 4),
        ("refund", 900, 6),
        ("capture", 1, 7),
    ]
    feed = make_feed(
        platform_orders=[(1, None, None, DAYS[1])],
        payment_events=[
            (day, 1, kind, amount_minor, "EUR", DAYS[day], DAYS[day])
            for kind, amount_minor, day in payments
        ],
        order_lifecycle_events=[
            (1, 1, "fulfilled", DAYS[3]),
            (2, 1, "cancelled", DAYS[5]),
        ],
    )
    folder = write_feed(feed, tmp_path)
    assert sorted(
        row_multiset(staging.order_status_history(spark, folder)).elements()
    ) == [
        (1, DAYS[1], None, "paid"),
        (1, DAYS[3], "paid", "shipped"),
        (1, DAYS[4], "shipped", "partially_refunded"),
        (1, DAYS[6], "partially_refunded", "refunded"),
    ]
    backlog = [
        (day.day, status)
        for day, status, _ in sorted(
            row_multiset(analytics.daily_status_backlog(spark, folder))
        )
    ]
    assert backlog == list(
        enumerate(
            ["paid", "paid", "shipped", *["partially_refunded"] * 2, "refunded"], 9
        )
    )


def test_customer_history_builds_scd2_intervals(spark, tmp_path):
    versions = [("basic", 1), ("basic", 2), ("vip", 4), ("basic", 7)]
    events = [
        ("restored", 0),
        ("deleted", 3),
        ("deleted", 5),
        ("restored", 5),
        ("restored", 6),
    ]
    feed = make_feed(
        customer_versions=[
            (1, "a@shop.test", segment, "north", DAYS[day], None)
            for segment, day in versions
        ],
        customer_status_events=[(1, kind, DAYS[day]) for kind, day in events],
    )
    history = staging.customer_history_build(spark, write_feed(feed, tmp_path))
    assert sorted(
        row_multiset(
            history.select("valid_from", "valid_to", "segment", "is_deleted")
        ).elements()
    ) == [
        (DAYS[1], DAYS[3], "basic", False),
        (DAYS[3], DAYS[4], "basic", True),
        (DAYS[4], DAYS[6], "vip", True),
        (DAYS[6], None, "vip", False),
    ]
