from collections import Counter
from decimal import Decimal

import pytest

from martshift.operators import slices
from martshift.queries.analytics import product_gross_to_net
from tests.support.brute_force import ReferenceWarehouse, group_by
from tests.support.feeds import make_feed, utc, write_feed
from tests.support.results import index_by_key


def test_allocates_leftover_cents_by_largest_remainder_then_line_id(spark, tmp_path):
    timestamp = utc("2025-06-03 10:00")
    feed = make_feed(
        platform_orders=[(1, None, None, timestamp)],
        order_lines=[
            (line_id, 1, sku, 1, price, discount, "EUR", timestamp)
            for line_id, sku, price, discount in [
                (4, "A", 100, 0),
                (3, "B", 150, 50),
                (2, "C", 200, 0),
                (1, "D", 10, 30),
            ]
        ],
        payment_events=[(1, 1, "refund", 102, "EUR", timestamp, timestamp)] * 2,
        products=[("A", "Made-up item", "toys")],
    )
    expected_cents = {
        "A": (100, 0, 25, 75),
        "B": (150, 50, 26, 74),
        "C": (200, 0, 51, 149),
        "D": (10, 30, 0, -20),
    }
    expected = {
        sku: ({"A": "toys"}.get(sku), *(Decimal(n) / 100 for n in row))
        for sku, row in expected_cents.items()
    }
    assert (
        index_by_key(product_gross_to_net(spark, write_feed(feed, tmp_path)))
        == expected
    )


@pytest.mark.parametrize("slice_rows", [slices.SLICE_ROWS, 1])
def test_refund_allocation_matches_reference(
    spark, awkward, awkward_folder, monkeypatch, slice_rows
):
    monkeypatch.setattr(slices, "SLICE_ROWS", slice_rows)
    reference = ReferenceWarehouse(awkward)
    undiscounted = ReferenceWarehouse(
        awkward
        | {
            "order_lines": [
                line._replace(discount_minor=0) for line in awkward["order_lines"]
            ]
        }
    )
    gross_by_line = {line.order_line_id: line.eur for line in undiscounted.lines}
    order_ids = {order.id for order in reference.orders}
    lines = [
        line
        for line in reference.lines
        if line.eur is not None and line.order_id in order_ids
    ]
    allocated_cents = Counter()
    for order_id, group in group_by(
        [line for line in lines if line.eur > 0], lambda line: line.order_id
    ).items():
        refunds = [
            payment.eur or 0
            for payment in reference.payments
            if (payment.order_id, payment.kind) == (order_id, "refund")
        ]
        refund_cents, total_eur = max(0, int(100 * sum(refunds))), sum(
            line.eur for line in group
        )
        prorated = {
            line.order_line_id: divmod(
                refund_cents * int(100 * line.eur), int(100 * total_eur)
            )
            for line in group
        }
        ranked_line_ids = sorted(
            prorated, key=lambda line_id: (-prorated[line_id][1], line_id)
        )
        allocated_cents.update(
            {line_id: share for line_id, (share, _) in prorated.items()}
        )
        allocated_cents.update(
            ranked_line_ids[
                : refund_cents - sum(share for share, _ in prorated.values())
            ]
        )
    expected = {}
    for sku, group in group_by(lines, lambda line: line.sku).items():
        gross = sum(gross_by_line[line.order_line_id] for line in group)
        net = sum(line.eur for line in group)
        refunded = (
            Decimal(sum(allocated_cents[line.order_line_id] for line in group)) / 100
        )
        expected[sku] = (
            reference.categories.get(sku),
            gross,
            gross - net,
            refunded,
            net - refunded,
        )
    assert index_by_key(product_gross_to_net(spark, awkward_folder)) == expected
