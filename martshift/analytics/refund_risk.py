"""Predict the probability that an order is refunded, using a model trained on historical orders."""

from datetime import date, datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, unix_micros

from martshift.analytics.customers import with_profile_at_placement
from martshift.functions.clock import local_midnight
from martshift.functions.labels import is_refund
from martshift.operators.cutoff import Cutoff
from martshift.operators.joins import (
    join_aggregates,
    lookup,
    union_by_name,
    aggregate_by_key,
)
from martshift.plans.events import FeedEvents
from martshift.sources.workspace import Workspace, make_temp_path, materialize

# An order is labelled as refunded if a refund occurs within this window; more recent orders have no label yet.
OUTCOME_HORIZON = timedelta(hours=720)
TRAIN_BEFORE = local_midnight(date(2025, 10, 1))

_FEATURES = {
    "mean_category_risk": "coalesce(mean_risk, 0)",
    "max_category_risk": "coalesce(max_risk, 0)",
    "has_catalogued_line": "mean_risk IS NOT NULL",
    "log_lines": "ln(1 + coalesce(lines, 0))",
    "log_units": "ln(1 + greatest(units, 0))",
    "discounted_share": "coalesce(discounted, 0)",
    "is_guest": "account_id IS NULL",
}
_PROFILE_FEATURES = ["segment", "region"]
_PROFILE_HASH_BUCKETS = 64
_REGULARISATION = 0.01
_MAX_ITERATIONS = 25
_TOLERANCE = 1e-4


def refund_risk_scores(
    events: FeedEvents, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Fit a logistic regression to the orders placed before ``train_before``, and score the later ones.

    Features come from the order's lines, the refund rates of their categories in the training set, and the account's
    profile at order time. The output includes ``was_refunded`` and ``score`` for evaluation on held-out data.
    """
    with Workspace(events.spark) as workspace:
        orders = workspace.keep(
            _labelled_orders(events, Cutoff(train_before)), "orders"
        )
        examples = workspace.keep(_with_features(events, orders, workspace), "examples")
        scored = _fit_and_score(
            examples.where("is_training"), examples.where("NOT is_training")
        )
        return materialize(
            scored.select("order_id", "was_refunded", "score"),
            make_temp_path(events.spark, "scores"),
        )


def _labelled_orders(events: FeedEvents, train_before: Cutoff) -> DataFrame:
    eligible_orders = Cutoff(events.cutoff.instant - OUTCOME_HORIZON).visible(
        events.all_orders, "placed_at_utc"
    )
    refunds = events.feed["payment_events"].where(is_refund())
    orders = join_aggregates(
        eligible_orders,
        refunds,
        ["order_id"],
        {"first_refund_at": F.min("committed_at")},
    )
    micros_to_refund = unix_micros("first_refund_at") - unix_micros("placed_at_utc")
    return orders.select(
        "order_id",
        "account_id",
        "placed_at_utc",
        coalesce(
            micros_to_refund <= OUTCOME_HORIZON // timedelta(microseconds=1), lit(False)
        ).alias("was_refunded"),
        (col("placed_at_utc") < train_before.literal).alias("is_training"),
    )


def _with_features(
    events: FeedEvents, orders: DataFrame, workspace: Workspace
) -> DataFrame:
    lines = lookup(
        events.feed["order_lines"],
        events.feed["products"].select("sku", "category"),
        "sku",
    )
    lines = lookup(lines, orders, "order_id", "inner").dropDuplicates(
        ["order_id", "order_line_id", "category"]
    )
    lines = workspace.keep(
        lines.select(
            "order_id",
            "category",
            "quantity",
            "discount_minor",
            "was_refunded",
            "is_training",
        ),
        "lines",
    )
    risks = aggregate_by_key(
        lines.where("is_training"),
        ["category"],
        {"risk": F.expr("avg(CAST(was_refunded AS INT))")},
    )
    basket_aggs = {
        "mean_risk": avg("risk"),
        "max_risk": F.max("risk"),
        "lines": count("*"),
        "units": F.sum("quantity"),
        "discounted": F.expr("avg(CAST(discount_minor > 0 AS INT))"),
    }
    orders_with_profile = union_by_name(
        with_profile_at_placement(events, orders.where("account_id IS NOT NULL")),
        orders.where("account_id IS NULL"),
    )
    # Materialize the category risks so Spark knows their size and can broadcast them without shuffling the lines.
    lines_with_risk = lookup(lines, workspace.keep(risks, "risks"), "category")
    return join_aggregates(
        orders_with_profile, lines_with_risk, ["order_id"], basket_aggs
    ).selectExpr(
        "order_id",
        "was_refunded",
        "is_training",
        *[f"profile.{name}" for name in _PROFILE_FEATURES],
        *[f"CAST({expr} AS DOUBLE) AS {name}" for name, expr in _FEATURES.items()],
    )


def _fit_and_score(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    total_count, refunded_count = train_df.selectExpr(
        "count(*)", "count_if(was_refunded)"
    ).first()
    if refunded_count in (0, total_count):
        # A classifier needs both classes; fall back to the Laplace-smoothed base rate.
        return test_df.withColumn(
            "score", lit((refunded_count + 1) / (total_count + 2))
        )

    stages = [
        FeatureHasher(
            numFeatures=_PROFILE_HASH_BUCKETS,
            inputCols=_PROFILE_FEATURES,
            outputCol="hashed",
        ),
        VectorAssembler(inputCols=[*_FEATURES, "hashed"], outputCol="features"),
        LogisticRegression(
            regParam=_REGULARISATION, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
        ),
    ]
    model = Pipeline(stages=stages).fit(
        train_df.withColumn("label", col("was_refunded").cast("double"))
    )
    return model.transform(test_df).withColumn(
        "score", vector_to_array("probability")[1]
    )
