"""Customer analytics: cohort retention, distinct buyers, segment drift and account linkage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    struct,
    when,
)

from martshift.functions.clock import local_date, start_of_month
from martshift.functions.labels import address, clean_string, coalesce_unknown
from martshift.functions.money import divide_and_round, money_sum, ratio_pct
from martshift.operators.components import connected_components
from martshift.operators.joins import lookup, union_by_name, aggregate_by_key
from martshift.operators.timeline import Timeline
from martshift.plans.events import FeedEvents
from martshift.plans.feed import FeedWarehouse
from martshift.plans.identity import PROFILE_COLUMNS
from martshift.plans.models.customers import NOT_GUEST
from martshift.plans.warehouse import Warehouse
from martshift.sources.workspace import Workspace, make_temp_path, materialize

# 2^14 registers: a standard error of 0.8% for 8 kB per sketch.
HLL_LG_CONFIG_K = 14


def _aggregate_customer_months(warehouse: Warehouse, *amount_cols: str) -> DataFrame:
    """Aggregate non-guest orders by customer and month into ``order_count`` and the sums of ``amount_cols``."""
    orders = warehouse.orders("customer_id", "placed_at", *amount_cols).where(NOT_GUEST)
    month = start_of_month(col("placed_at")).alias("month")
    totals = {name: money_sum(name) for name in amount_cols}
    return warehouse.rollup(
        orders, "customer_id", month, order_count=count("*"), **totals
    )


def cohort_retention(warehouse: Warehouse) -> DataFrame:
    """Compute active customers, retention, orders and spend by first-order month and months elapsed since then.

    Each window partition holds at most one row per calendar month, regardless of how many orders a customer has.
    """
    first_month = F.min("month").over(
        Window.partitionBy(*warehouse.keys("customer_id"))
    )
    cohorts = warehouse.rollup(
        _aggregate_customer_months(warehouse, "total_eur").withColumn(
            "cohort_month", first_month
        ),
        "cohort_month",
        expr(
            "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month) AS months_since"
        ),
        active_customers=count("*"),
        order_count=F.sum("order_count"),
        spend_eur=money_sum("total_eur"),
    )
    cohort_size = F.max("active_customers").over(
        Window.partitionBy(*warehouse.keys("cohort_month"))
    )
    retention = ratio_pct(col("active_customers"), col("cohort_size"))
    return (
        cohorts.withColumn("cohort_size", cohort_size)
        .withColumn("retention_pct", retention)
        .drop("cohort_size")
    )


def monthly_buyers(warehouse: Warehouse) -> DataFrame:
    """Compute order counts and approximate distinct buyers, both monthly and cumulative, by region and month."""
    join_keys = warehouse.keys("customer_id")
    monthly = warehouse.rollup(
        _aggregate_customer_months(warehouse).join(
            warehouse.customers, join_keys, "left"
        ),
        coalesce_unknown("region").alias("region"),
        "month",
        order_count=F.sum("order_count"),
        sketch=hll_sketch_agg("customer_id", HLL_LG_CONFIG_K),
    )
    cumulative = hll_union_agg("sketch").over(
        Window.partitionBy(*warehouse.keys("region")).orderBy("month")
    )
    estimates = {
        "buyers": hll_sketch_estimate("sketch"),
        "buyers_to_date": hll_sketch_estimate(cumulative),
    }
    return monthly.withColumns(estimates).drop("sketch")


def guest_signups(events: FeedEvents) -> DataFrame:
    """Compute guest counts, existing accounts, conversion rate and average days to signup by first-order month.

    Guests are identified by email address. The signup time is the earliest version of any account with that address.
    """
    guest_orders = events.visible("platform_orders").where(
        "customer_id IS NULL AND guest_email != ''"
    )
    versions = events.visible("customer_versions")
    email_events = union_by_name(
        guest_orders.select(
            address("guest_email").alias("address"), col("committed_at").alias("start")
        ),
        versions.select(
            address("email").alias("address"), col("valid_from").alias("signup")
        ),
    )
    guests = aggregate_by_key(
        email_events, ["address"], {name: F.min(name) for name in ("start", "signup")}
    )
    days_to_signup = when(
        expr("signup > start"), datediff(local_date("signup"), local_date("start"))
    )
    counts = {
        "guest_count": count("*"),
        "known_count": expr("count_if(signup <= start)"),
        "converted_count": count(days_to_signup),
    }
    first_month = start_of_month(local_date("start")).alias("first_month")
    monthly = aggregate_by_key(
        guests.where("start IS NOT NULL"),
        [first_month],
        counts | {"days": F.sum(days_to_signup)},
    )
    converted = col("converted_count")
    ratios = {
        "conversion_rate": divide_and_round(
            converted, expr("guest_count - known_count"), 4
        ),
        "avg_days_to_signup": divide_and_round(col("days"), converted, 2),
    }
    return monthly.withColumns(ratios).drop("days")


def with_profile_at_placement(events: FeedEvents, orders: DataFrame) -> DataFrame:
    """Add ``profile``, the version of ``account_id`` as of ``placed_at_utc``, or null if none existed yet."""
    key_col, time_col = "account_id", "placed_at_utc"
    versions = events.visible("customer_versions").withColumnsRenamed(
        {"customer_id": key_col, "valid_from": time_col}
    )
    order_times = events.feed["platform_orders"].selectExpr(
        f"customer_id AS {key_col}", f"committed_at AS {time_col}"
    )
    timeline = Timeline.measured(
        key_col,
        time_col,
        census=union_by_name(versions, order_times.where(isnotnull(key_col))),
    )
    profiles = aggregate_by_key(
        versions, [key_col, time_col], {"profile": F.min(struct(*PROFILE_COLUMNS))}
    )
    return timeline.asof_join(orders, profiles, "version").selectExpr(
        "* EXCEPT (version)", "version.profile"
    )


def segment_drift(warehouse: FeedWarehouse) -> DataFrame:
    """Aggregate orders and revenue by account segment at order time and at the cutoff. The marts use the latter."""
    account_orders = warehouse.orders("account_id", "placed_at_utc", "total_eur").where(
        "account_id IS NOT NULL"
    )
    account_totals = aggregate_by_key(
        with_profile_at_placement(warehouse.events, account_orders),
        [
            col("account_id").alias("customer_id"),
            coalesce_unknown("profile.segment").alias("segment_at_order"),
        ],
        {"orders": count("*"), "revenue": F.sum("total_eur")},
    )
    return aggregate_by_key(
        account_totals.join(warehouse.events.accounts, "customer_id", "left"),
        ["segment_at_order", coalesce_unknown("segment").alias("segment_at_cutoff")],
        {"order_count": F.sum("orders"), "revenue_eur": money_sum("revenue")},
    )


def linked_accounts(events: FeedEvents) -> DataFrame:
    """Cluster accounts that are transitively linked by a shared email address, current or historical.

    ``cluster_id`` is the smallest account id in the cluster, and ``surviving_id`` is the smallest non-deleted one.
    """
    emails = events.visible("customer_versions").select(
        "customer_id", clean_string("email").alias("address")
    )
    emails = emails.where("address != ''").distinct()
    # Linking each account to the smallest id with the same address connects them all without a pairwise self-join.
    min_ids = aggregate_by_key(
        emails, ["address"], {"first_user": F.min("customer_id")}
    )
    with Workspace(events.spark) as workspace:
        roots = connected_components(
            lookup(emails, min_ids, "address", "inner").drop("address"), workspace
        )
        accounts = events.accounts.join(
            roots.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        members = materialize(
            accounts.selectExpr(
                "customer_id", "coalesce(root, customer_id) AS cluster_id", "deleted_at"
            ),
            make_temp_path(events.spark, "clusters"),
        )
    aggs = {
        "cluster_size": count("*"),
        "surviving_id": expr("min(customer_id) FILTER (WHERE deleted_at IS NULL)"),
    }
    clustered = lookup(
        members, aggregate_by_key(members, ["cluster_id"], aggs), "cluster_id"
    )
    return clustered.select("customer_id", "cluster_id", *aggs)
