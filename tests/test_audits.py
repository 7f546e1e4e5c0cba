"""Hand-computed cases on synthetic data. For each audit, the odd id is flagged and the next id is a near miss."""

from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal
from itertools import count

import pytest
from pyspark.sql.functions import col, lit, when
from martshift.errors import SourceError
from martshift.jobs.build import rebuild_snapshot
from martshift.proof.reconcile import reconcile_snapshot
from martshift.sources.folders import SourceFolder, replace_tables
from martshift.sources.schemas import OPERATIONAL
from tests.support.feeds import CUTOFF, DAY, MICRO, Feed, make_feed, utc, write_feed
from tests.support.results import row_multiset

# A Tuesday evening, and that day's FX fixing time (16:00 in Berlin).
EVENING = utc("2025-06-03 17:00")
FIXING = utc("2025-06-03 14:00")
LATER, LAST_MOMENT = EVENING + DAY, CUTOFF - MICRO

EXPECTED_FINDINGS = {
    "version_at_cutoff": {11: 1},
    "restore_at_cutoff": {21: 1},
    "tail_promo_removal": {31: 1, 191: 1},
    "tail_shipment_cancel": {41: 1},
    "holiday_payment": {51: 1},
    "before_fixing": {61: 2},
    "line_straddles_fixing": {71: 1},
    "multi_refund": {81: 1},
    "refund_fx_drift": {91: 1},
    "refund_over_cancel": {101: 1},
    "deleted_group_root": {111: 1},
    "guest_case_mismatch": {121: 1},
    "duplicate_deletion": {131: 2},
    "guest_matches_deleted": {141: 1},
    "deleted_owner_cancelled": {131: 1, 132: 1, 151: 1, 161: 1},
    "capture_on_cancelled": {161: 1},
    "tail_fulfilment": {171: 1},
    "fulfilled_but_cancelled": {172: 1, 181: 1},
    "promo_shadowing": {191: 1},
    "promo_below_threshold": {201: 1},
    "promo_seq_tie": {211: 1},
    "negative_lines": {221: 1},
}


def make_audit_feed() -> Feed:
    rows, event_ids = defaultdict(list), count(1)

    def add_account(
        account_id, email=None, start=EVENING - DAY, deleted_at=None, restored_at=None
    ):
        rows["customer_versions"].append(
            (
                account_id,
                email or f"{account_id}@shop.test",
                "basic",
                "north",
                start,
                None,
            )
        )
        events = {"deleted": deleted_at, "restored": restored_at}
        rows["customer_status_events"] += [
            (account_id, event_type, at) for event_type, at in events.items() if at
        ]

    def add_order(order_id, customer_id=None, guest_email=None, at=EVENING, **states):
        rows["platform_orders"].append((order_id, customer_id, guest_email, at))
        rows["order_lifecycle_events"] += [
            (next(event_ids), order_id, state, ts) for state, ts in states.items()
        ]

    def add_line(order_id, price, discount=0, at=EVENING):
        rows["order_lines"].append(
            (order_id, order_id, "S1", 1, price, discount, "EUR", at)
        )

    def add_payment(order_id, kind, amount_minor=1000, currency="USD", at=EVENING):
        rows["payment_events"].append(
            (next(event_ids), order_id, kind, amount_minor, currency, at, at)
        )

    def add_promo(order_id, seq=1, code="WELCOME", removed_at=None):
        rows["order_promo_applications"].append(
            (order_id, seq, code, EVENING, removed_at)
        )

    for offset, boundary in enumerate([CUTOFF, LAST_MOMENT]):
        add_account(11 + offset, start=boundary)
        add_account(21 + offset, restored_at=boundary)
        add_promo(31 + offset, removed_at=boundary)
        rows["shipments"].append((41 + offset, 41 + offset, EVENING, boundary, EVENING))
        add_payment(51 + offset, "capture", at=utc("2025-05-01 21:59") - offset * DAY)
        for _ in range(2):
            add_payment(61 + offset, "capture", at=[FIXING - MICRO, FIXING][offset])
        add_order(71 + offset, at=[FIXING - MICRO, FIXING][offset])
        add_line(71 + offset, 100, at=FIXING)
        for currency in ("USD", ["GBP", "EUR"][offset]):
            add_payment(81 + offset, "refund", currency=currency)
        add_order(91 + offset)
        add_payment(91 + offset, "capture")
        add_payment(91 + offset, "refund", 1000 - offset, at=LATER)
        add_order(101 + offset, cancelled=LATER)
        add_payment(101 + offset, "capture", currency="EUR")
        add_payment(101 + offset, "refund", 999 + offset, "EUR")
        add_account(
            111 + offset, f"pair{offset}@shop.test", deleted_at=[LATER, None][offset]
        )
        add_account(
            115 + offset, f"PAIR{offset}@shop.test", deleted_at=[None, LATER][offset]
        )
        add_account(121 + offset)
        add_order(121 + offset, guest_email=["121@SHOP.test", "122@shop.test"][offset])
        add_account(128 + offset, "trio@shop.test")
        add_account(
            131 + offset,
            ["trio@shop.test", " trio@shop.test"][offset],
            deleted_at=LATER,
        )
        add_order(131 + offset, customer_id=131 + offset)
        add_account(141 + offset, deleted_at=EVENING, restored_at=[None, LATER][offset])
        add_order(141 + offset, guest_email=f"{141 + offset}@shop.test")
        add_account(151 + offset, deleted_at=[EVENING + MICRO, EVENING][offset])
        add_order(151 + offset, customer_id=151 + offset)
        add_account(161 + offset, deleted_at=[LATER, None][offset])
        add_order(161 + offset, customer_id=161 + offset, cancelled=LATER)
        add_payment(161 + offset, "capture")
        add_order(171 + offset, cancelled=LATER, fulfilled=boundary)
        add_order(
            181 + offset, fulfilled=LATER, cancelled=[LAST_MOMENT, CUTOFF][offset]
        )
        add_promo(191 + offset, removed_at=boundary)
        add_promo(191 + offset, seq=2)
        add_order(201 + offset)
        add_line(201 + offset, 3999 + offset)
        add_promo(201 + offset, code="PROMO-SAVE10")
        add_promo(211 + offset)
        add_promo(211 + offset, code="SPRING", removed_at=[None, LATER][offset])
        add_order(221 + offset)
        add_line(221 + offset, 100, discount=101 - offset)
    fixings = [
        (date(2025, 6, 3), "USD", Decimal("0.9")),
        (date(2025, 6, 4), "USD", Decimal("0.8")),
    ]
    return make_feed(
        **{table: table_rows * 2 for table, table_rows in rows.items()},
        fx_daily=fixings,
    )


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory) -> SourceFolder:
    return SourceFolder(
        spark, write_feed(make_audit_feed(), tmp_path_factory.mktemp("planted"))
    )


@pytest.fixture(scope="module")
def snapshot(spark, feed, tmp_path_factory):
    """Build a snapshot with order 151 missing, order 92 cancelled with a different total, and one extra account."""
    folder = str(tmp_path_factory.mktemp("snapshot"))
    rebuild_snapshot(spark, feed.path, folder)
    tables = SourceFolder(spark, folder, OPERATIONAL)
    is_altered = col("id") == 92
    orders = tables["orders"].where("id != 151").withColumn("channel", lit("web"))
    for name, value in {"status": "cancelled", "total_eur": Decimal("2.50")}.items():
        orders = orders.withColumn(name, when(is_altered, value).otherwise(col(name)))
    extra_df = spark.createDataFrame(
        [(1, "x", "", "", datetime(2025, 1, 1), None)], OPERATIONAL.schemas["customers"]
    )
    return replace_tables(
        tables, {"orders": orders, "customers": tables["customers"].union(extra_df)}
    )


def test_reconciliation_reports_mismatched_records(spark, feed, snapshot):
    assert row_multiset(reconcile_snapshot(spark, feed, snapshot)) == Counter(
        [
            ("orders", 151, "only_feed", None, 0),
            ("orders", 92, "different", "status,total_eur", Decimal("2.50")),
            ("customers", 1, "only_snapshot", None, 0),
        ]
    )
    with_duplicates = replace_tables(
        snapshot, {"payments": snapshot["payments"].union(snapshot["payments"])}
    )
    with pytest.raises(SourceError, match="payments repeats the id"):
        reconcile_snapshot(spark, feed, with_duplicates)
