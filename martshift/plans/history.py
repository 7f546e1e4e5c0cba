"""Order and customer history, built by replaying the event feed up to the cutoff."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from martshift.operators.joins import join_aggregates, union_by_name
from martshift.operators.timeline import Timeline
from martshift.plans import identity, order_rules
from martshift.plans.events import FeedEvents
from martshift.plans.rules import Rules


def order_milestones(events: FeedEvents) -> DataFrame:
    """Return each order's first capture, fulfilment and cancellation timestamps, and its latest fulfilment state."""
    milestone_columns = ("first_capture_at", "first_fulfilled_at", "first_cancelled_at")
    return _with_milestones(events).selectExpr(
        *events.scope,
        "order_id",
        *milestone_columns,
        "latest_event.state AS latest_state",
    )


def deletion_cascade(events: FeedEvents) -> DataFrame:
    """Return orders cancelled because their account was deleted while they were unpaid and unfulfilled."""
    orders_with_deletion = _with_milestones(events).join(
        events.next_deletions, ["order_id", *events.scope]
    )
    return orders_with_deletion.where(order_rules.DELETED_WHILE_OPEN).selectExpr(
        *events.scope,
        "order_id",
        "account_id AS customer_id",
        "next_deletion_at AS deleted_at",
    )


def _with_milestones(events: FeedEvents) -> DataFrame:
    """Join payment and fulfilment milestones to orders.

    The min/max aggregates are unaffected by duplicates and amounts, so no deduplication or FX conversion is needed.
    """
    join_keys = ["order_id", *events.scope]
    capture_aggs = order_rules.aggregate_measures(
        {"first_capture_at": order_rules.payment_measure_inputs()["first_capture_at"]}
    )
    orders = join_aggregates(
        events.orders(), events.visible("payment_events"), join_keys, capture_aggs
    )
    lifecycle_aggs = order_rules.aggregate_measures(
        order_rules.lifecycle_measure_inputs()
    )
    return join_aggregates(
        orders, events.visible("order_lifecycle_events"), join_keys, lifecycle_aggs
    )


def status_contributions(events: FeedEvents, rules: Rules = Rules()) -> DataFrame:
    """Union payment and fulfilment events into one log of inputs to each order's ``STATUS_MEASURES``."""

    def select_measure_inputs(df: DataFrame, inputs: dict[str, Column]) -> DataFrame:
        return df.select(
            "order_id",
            "committed_at",
            *[expr.alias(name) for name, expr in inputs.items()],
        )

    return union_by_name(
        select_measure_inputs(
            events.payments({"amount_eur": rules.payments}),
            order_rules.payment_measure_inputs(),
        ),
        select_measure_inputs(
            events.visible("order_lifecycle_events"),
            order_rules.lifecycle_measure_inputs(),
        ),
    )


def order_status_history(events: FeedEvents, rules: Rules = Rules()) -> DataFrame:
    """Return all order status transitions up to a single cutoff.

    Events that predate their order take effect when the order is placed.
    """
    timeline_columns = ("order_id", "committed_at")
    event_tables = ("payment_events", "order_lifecycle_events")
    timeline = Timeline.measured(
        *timeline_columns,
        census=union_by_name(
            *[events.visible(name).select(*timeline_columns) for name in event_tables]
        ),
    )
    order_events = union_by_name(
        events.orders().selectExpr(
            "order_id", "placed_at_utc AS committed_at", "true AS is_placed"
        ),
        status_contributions(events, rules),
        events.next_deletions.selectExpr("*", "next_deletion_at AS committed_at"),
    )
    status = when(col("is_placed"), order_rules.order_status(rules.status))
    transitions = timeline.transitions(
        order_events, order_rules.STATUS_MEASURES | {"is_placed": F.max}, status
    )
    return transitions.toDF("order_id", "changed_at", "from_status", "to_status")


def customer_history(versions: DataFrame, status_events: DataFrame) -> DataFrame:
    """Build a gapless SCD Type 2 history per account, with a new row whenever the profile or deletion state changes."""
    events = identity.account_events(versions, status_events)
    timeline = Timeline.measured("customer_id", "changed_at", census=events)
    profile_fields = ", ".join(f"profile.{name}" for name in identity.PROFILE_COLUMNS)
    state = F.expr(
        f"IF(profile IS NULL, NULL, struct({profile_fields}, {identity.IS_DELETED} AS is_deleted))"
    )
    transitions = timeline.transitions(events, identity.ACCOUNT_MEASURES, state).drop(
        "previous"
    )
    intervals = timeline.with_next_time(transitions, "valid_to")
    return intervals.selectExpr(
        "customer_id", "changed_at AS valid_from", "valid_to", "state.*"
    )
