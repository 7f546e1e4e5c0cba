"""Compare sketches with exact results, and ML models with simple baselines."""

from collections import Counter
from statistics import fmean

import numpy as np
import pandas as pd

from martshift.analytics.refund_risk import TRAIN_BEFORE
from martshift.queries import analytics
from tests.support.brute_force import (
    ReferenceWarehouse,
    group_by,
    label_or_unknown,
    lead_time,
    to_wall_clock,
)
from tests.support.feeds import CUTOFF, DAY, make_feed, read_feed, utc, write_feed
from tests.support.results import row_multiset, index_by_key


def order_month(order):
    return order.placed_at.date().replace(day=1)


def roc_auc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    positives = labels.sum()
    return (ranks[labels].mean() - (positives + 1) / 2) / (len(labels) - positives)


def test_lead_time_percentiles_are_observed_values_within_rank_tolerance(
    spark, medium_folder
):
    reference = ReferenceWarehouse(read_feed(medium_folder))
    shipped = [order for order in reference.orders if order.shipped_at]
    groups = group_by(
        shipped,
        lambda order: (
            order_month(order),
            label_or_unknown(reference.profile(order, "segment")),
        ),
    )
    rows = row_multiset(analytics.lead_time_percentiles(spark, medium_folder))
    assert Counter(row[:3] for row in rows.elements()) == Counter(
        (*key, len(orders)) for key, orders in groups.items()
    )
    for row in rows:
        hours = [lead_time(order) for order in groups[row[:2]]]
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            assert value in hours
            assert fmean(other < value for other in hours) <= quantile + 0.005
            assert fmean(other <= value for other in hours) >= quantile - 0.005


def test_buyer_estimates_are_within_five_percent(spark, medium_folder):
    reference = ReferenceWarehouse(read_feed(medium_folder))
    attributed = [order for order in reference.orders if order.customer]
    orders_by_region = group_by(
        attributed, lambda order: label_or_unknown(reference.profile(order, "region"))
    )
    rows = row_multiset(analytics.monthly_buyers_approx(spark, medium_folder))
    order_counts = Counter(
        (name, order_month(order))
        for name in orders_by_region
        for order in orders_by_region[name]
    )
    assert {row[:2]: row[2] for row in rows} == order_counts
    for region, month_start, _, approx_monthly, approx_cumulative in rows:
        exact_monthly = len(
            {
                order.customer
                for order in orders_by_region[region]
                if order_month(order) == month_start
            }
        )
        exact_cumulative = len(
            {
                order.customer
                for order in orders_by_region[region]
                if order_month(order) <= month_start
            }
        )
        assert abs(approx_monthly - exact_monthly) <= max(2, 0.05 * exact_monthly)
        assert abs(approx_cumulative - exact_cumulative) <= max(
            2, 0.05 * exact_cumulative
        )


def test_refund_score_holdout_auc_is_comparable_to_category_baseline(
    spark, medium_folder
):
    feed = read_feed(medium_folder)
    placed_at = {
        row.order_id: row.committed_at
        for row in feed["platform_orders"]
        if row.committed_at < CUTOFF - 30 * DAY
    }
    refunded_ids = {
        row.order_id
        for row in feed["payment_events"]
        if row.kind == "refund"
        and row.order_id in placed_at
        and row.committed_at <= placed_at[row.order_id] + 30 * DAY
    }
    category_by_sku = {product.sku: product.category for product in feed["products"]}
    lines = [
        line
        for line in set(feed["order_lines"])
        if line.order_id in placed_at and line.sku in category_by_sku
    ]
    train_lines = [line for line in lines if placed_at[line.order_id] < TRAIN_BEFORE]
    train_by_category = group_by(train_lines, lambda line: category_by_sku[line.sku])
    refund_rates = Counter(
        {
            name: fmean(line.order_id in refunded_ids for line in group)
            for name, group in train_by_category.items()
        }
    )
    lines_by_order = group_by(lines, lambda line: line.order_id)

    scored = index_by_key(analytics.refund_risk_scores(spark, medium_folder))
    labels, scores = zip(*scored.values())
    assert dict(zip(scored, labels)) == {
        order_id: order_id in refunded_ids
        for order_id, timestamp in placed_at.items()
        if timestamp >= TRAIN_BEFORE
    }
    assert all(0 <= score <= 1 for score in scores)
    baseline_scores = [
        fmean(
            [
                refund_rates[category_by_sku[line.sku]]
                for line in lines_by_order[order_id]
            ]
            or [0]
        )
        for order_id in scored
    ]
    assert roc_auc(scores, labels) >= roc_auc(baseline_scores, labels) - 0.02 > 0.5


def test_refund_scores_default_to_half_without_training_data(spark, tmp_path):
    folder = write_feed(
        make_feed(platform_orders=[(1, None, None, utc("2025-11-01"))]), tmp_path
    )
    assert index_by_key(analytics.refund_risk_scores(spark, folder)) == {
        1: (False, 0.5)
    }


def test_refund_scores_stay_in_range_on_edge_case_feed(spark, awkward_folder):
    assert all(
        0 <= score <= 1
        for _, score in index_by_key(
            analytics.refund_risk_scores(spark, awkward_folder)
        ).values()
    )


def test_value_clusters_are_tighter_than_spend_quintiles(spark, medium_folder):
    reference = ReferenceWarehouse(read_feed(medium_folder))
    orders_by_customer = group_by(
        [order for order in reference.orders if order.customer in reference.customers],
        lambda order: order.customer,
    )
    clustered = index_by_key(analytics.customer_value_clusters(spark, medium_folder))
    assert set(clustered) == set(orders_by_customer)
    for customer_id, orders in orders_by_customer.items():
        recency = (
            to_wall_clock(CUTOFF).date()
            - max(order.placed_at for order in orders).date()
        )
        assert clustered[customer_id][:3] == (
            recency.days,
            len(orders),
            sum(order.total for order in orders),
        )

    table = np.array(sorted(clustered.values(), key=lambda row: row[2]), dtype=float)
    features, labels = np.log1p(table[:, :3].clip(0)), table[:, 3].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    quintile_inertia = sum(
        len(quintile) * quintile.var(axis=0).sum()
        for quintile in np.array_split(features, 5)
    )
    assert ((features - centroids[labels]) ** 2).sum() <= quintile_inertia
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_identical_customers_share_one_cluster(spark, tmp_path):
    timestamp = utc("2025-05-01")
    feed = make_feed(
        customer_versions=[
            (key, f"{key}@shop.test", "basic", "north", timestamp, None)
            for key in (1, 2, 3)
        ],
        platform_orders=[(key, key, None, timestamp) for key in (1, 2, 3)],
    )
    assert row_multiset(
        analytics.customer_value_clusters(spark, write_feed(feed, tmp_path)).select(
            "cluster_id"
        )
    ) == {(0,): 3}
