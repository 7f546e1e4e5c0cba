"""One small scenario per business rule, with hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal
from itertools import count

import pytest

from martshift.plans import marts
from martshift.plans.feed import FeedWarehouse
from martshift.plans.models import payments
from martshift.plans.order_rules import PromoRule
from martshift.plans.rules import Rules
from tests.support.feeds import CUTOFF, DAY, HOUR, MICRO, make_feed, utc, write_feed
from tests.support.results import row_multiset, index_by_key

START = utc("2025-06-02 08:00")
IDS = count()


def day(offset):
    return START + offset * DAY


def account(customer_id, email, segment="basic", since=START - DAY):
    return customer_id, email, segment, "north", since, None


def make_order(order_id, owner=None, email=None, at=START):
    return order_id, owner, email, at


def make_line(order_id, unit_price_minor, currency="EUR", discount=0, at=START):
    return next(IDS), order_id, "S1", 1, unit_price_minor, discount, currency, at


def make_payment(order_id, kind, amount_minor, at, currency="EUR", occurred=None):
    return next(IDS), order_id, kind, amount_minor, currency, occurred or at, at


def make_event(order_id, state, at):
    return next(IDS), order_id, state, at


@pytest.fixture
def shop(spark, tmp_path):
    return lambda **tables: FeedWarehouse.open(
        spark, write_feed(make_feed(**tables), tmp_path)
    )


def test_excludes_events_at_or_after_cutoff(shop):
    warehouse = shop(
        platform_orders=[
            make_order(1, at=CUTOFF - MICRO),
            make_order(2, at=CUTOFF),
            make_order(3, at=CUTOFF + HOUR),
        ],
        customer_versions=[
            account(1, "a@x.test"),
            account(1, "a@x.test", "vip", CUTOFF),
            account(2, "b@x.test"),
        ],
        customer_status_events=[(2, "deleted", START), (2, "restored", CUTOFF)],
        order_promo_applications=[
            (1, 1, "FIRST", START, CUTOFF),
            (1, 2, "SECOND", START, None),
        ],
        shipments=[
            (1, 1, day(1), CUTOFF, day(1)),
            (2, 1, day(2), None, day(2)),
            (3, 1, START, day(1), START),
        ],
    )
    assert index_by_key(warehouse.orders("promo_id", "shipped_at")) == {
        1: ("FIRST", datetime(2025, 6, 3, 10))
    }
    assert index_by_key(warehouse.customers.select("customer_id", "segment")) == {
        0: None,
        1: "basic",
    }


def test_converts_amounts_at_effective_fx_rate(shop):
    before_fixing = utc("2025-04-22 13:59:45")
    after_fixing = utc("2025-04-22 14:00:15")
    warehouse = shop(
        fx_daily=[
            (date(2025, 4, 17), "USD", Decimal("0.90")),
            (date(2025, 4, 22), "USD", Decimal("0.95")),
        ],
        platform_orders=[
            make_order(1, at=before_fixing),
            make_order(2, at=utc("2025-04-17 13:00")),
            make_order(3, at=utc("2025-12-01")),
        ],
        order_lines=[
            make_line(1, 10_000, "USD", at=after_fixing),
            make_line(2, 10_000, "USD"),
            make_line(3, 10_000, "USD"),
            make_line(3, 1, "usd"),
        ],
        payment_events=[
            make_payment(
                1, "capture", 10_000, after_fixing, "USD", occurred=before_fixing
            )
        ],
    )
    assert index_by_key(warehouse.orders("net_eur", "line_count", "captured_eur")) == {
        1: (90, 1, 95),
        2: (None, 1, 0),
        3: (95, 1, 0),
    }


def test_order_totals_sum_rounded_line_amounts(shop):
    duplicate_line = make_line(2, 5000)
    warehouse = shop(
        fx_daily=[(date(2025, 5, 1), "GBP", Decimal("0.84"))],
        platform_orders=[make_order(1), make_order(2), make_order(2), make_order(3)],
        order_lines=[
            make_line(1, 1001, "GBP"),
            make_line(1, 1003, "GBP"),
            make_line(2, 1500, discount=2500),
            duplicate_line,
            duplicate_line,
        ],
    )
    assert index_by_key(warehouse.orders("total_eur")) == {
        1: Decimal("16.84"),
        2: 40,
        3: 0,
    }


def test_attributes_orders_to_lowest_active_customer_id_per_email(shop):
    warehouse = shop(
        customer_versions=[
            account(1, "Zoë@x.test"),
            account(2, "ZOË@x.test"),
            account(3, "zoë@x.test"),
            account(4, "gone@x.test"),
            account(5, "old@x.test", since=START - 2 * DAY),
            account(5, "new@x.test"),
        ],
        customer_status_events=[
            (1, "deleted", START),
            (4, "restored", START),
            (4, "deleted", START),
        ],
        platform_orders=[
            make_order(1, owner=1),
            make_order(2, owner=3),
            make_order(3, owner=4, email="new@x.test"),
            make_order(4, owner=99),
            make_order(5, email="zOë@X.test"),
            make_order(6, email=" zoë@x.test"),
            make_order(7, email="gone@x.test"),
            make_order(8, email="old@x.test"),
            make_order(9),
        ],
    )
    assert index_by_key(warehouse.orders("customer_id")) == {
        1: 2,
        2: 2,
        3: 4,
        4: 99,
        5: 2,
        6: 0,
        7: 0,
        8: 0,
        9: 0,
    }


def test_account_deletion_permanently_cancels_open_orders(shop):
    warehouse = shop(
        customer_status_events=[
            (1, "deleted", day(5)),
            (1, "restored", day(6)),
            (1, "deleted", day(9)),
        ],
        platform_orders=[
            *[make_order(order_id, owner=1) for order_id in range(1, 6)],
            make_order(6, 1, at=day(7)),
            make_order(7, 1, at=day(9)),
        ],
        payment_events=[
            make_payment(2, "capture", 100, day(1)),
            make_payment(3, "capture", 100, day(7)),
            make_payment(4, "capture", 100, day(5), "unlisted"),
        ],
        order_lifecycle_events=[make_event(5, "fulfilled", day(8))],
    )
    cancelled = dict.fromkeys([1, 3, 5, 6], "cancelled")
    assert index_by_key(warehouse.orders("status")) == cancelled | {
        2: "paid",
        4: "pending",
        7: "pending",
    }


def test_refund_status_overrides_cancellation_and_uses_eur_amounts(shop):
    warehouse = shop(
        fx_daily=[
            (date(2025, 6, 1), "USD", Decimal("0.921")),
            (date(2025, 6, 4), "USD", Decimal("0.919")),
        ],
        platform_orders=[make_order(order_id) for order_id in range(1, 6)],
        payment_events=[
            make_payment(1, "capture", 10_000, day(0), "USD"),
            make_payment(1, "refund", 10_000, day(5), "USD"),
            make_payment(2, "capture", 6000, day(0)),
            make_payment(2, "refund", 6000, day(1)),
            make_payment(3, "refund", 1, day(1)),
        ],
        order_lifecycle_events=[
            make_event(2, "cancelled", day(2)),
            make_event(4, "cancelled", day(1)),
            make_event(4, "fulfilled", day(2)),
            make_event(5, "fulfilled", day(1)),
            make_event(5, "open", day(1)),
        ],
    )
    expected = {
        1: "partially_refunded",
        2: "refunded",
        3: "partially_refunded",
        4: "cancelled",
        5: "pending",
    }
    assert index_by_key(warehouse.orders("status")) == expected


def test_late_refund_is_reported_on_order_date(shop):
    capture = make_payment(1, "capture", 6000, day(1))
    refund = make_payment(1, "refund", 2000, day(40))
    warehouse = shop(
        platform_orders=[make_order(1)],
        payment_events=[capture, refund, make_payment(404, "refund", 1, day(1))],
    )
    assert row_multiset(payments.captures(warehouse)) == {
        (capture[0], 1, START.date(), "EUR", 60): 1
    }
    assert row_multiset(payments.refunds(warehouse)) == {
        (refund[0], 1, START.date(), "EUR", 20): 1
    }
    assert index_by_key(marts.refund_rate(warehouse)) == {
        START.date(): (60, 20, Decimal("0.3333"))
    }


def test_promo_below_minimum_spend_falls_back_to_next_code(shop):
    promos = [
        (1, "PROMO-SAVE10", START),
        (2, "GOLD", START),
        (3, "LATER", START + HOUR),
        (3, "SOONER", START),
    ]
    warehouse = shop(
        platform_orders=[make_order(1), make_order(2), make_order(3)],
        order_lines=[make_line(1, 3999), make_line(2, 4000)],
        order_promo_applications=[
            (order_id, *promo, None) for order_id in (1, 2, 3) for promo in promos
        ],
    )
    assert index_by_key(warehouse.orders("promo_id")) == {
        1: "GOLD",
        2: "PROMO-SAVE10",
        3: "GOLD",
    }

    two_threshold_rule = PromoRule(
        minimum_spend=(("PROMO-SAVE", Decimal(40)), ("GOLD", Decimal(20)))
    )
    strict_warehouse = FeedWarehouse(
        warehouse.events, Rules(promotions=two_threshold_rule)
    )
    assert index_by_key(strict_warehouse.orders("promo_id")) == {
        1: "GOLD",
        2: "PROMO-SAVE10",
        3: "SOONER",
    }


def test_local_time_ordering_reverses_during_dst_overlap(shop):
    earlier = utc("2025-10-26 00:45")
    later = utc("2025-10-26 01:15")
    warehouse = shop(
        platform_orders=[
            make_order(1, owner=1, at=earlier),
            make_order(2, owner=1, at=later),
        ],
        order_lifecycle_events=[
            make_event(1, "open", earlier),
            make_event(1, "fulfilled", later),
        ],
    )
    assert row_multiset(marts.first_order_analysis(warehouse)) == {
        (1, 2, datetime(2025, 10, 26, 2, 15), "UNKNOWN", 0): 1
    }
    assert index_by_key(warehouse.orders("status", "operational_status"))[1] == (
        "shipped",
        "pending",
    )
