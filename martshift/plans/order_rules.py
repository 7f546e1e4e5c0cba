"""Business rules that derive an order's total, settlement, fulfilment, status, promotion and dispatch from its events.

Each rule is a set of *measures* (aggregates over one event type) and, where needed, an expression over those measures.
All measures support partial aggregation, so orders with very many events do not cause skew.
"""

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, isnull, lit, struct, when

from martshift.functions.clock import local_micros, local_time
from martshift.functions.money import gross_minor, money_sum, coalesce_zero
from martshift.operators.cutoff import mask_future
from martshift.operators.timeline import join_next_event
from martshift.plans.currency import Valuation

# Maps (revocation timestamp, cutoff) to the effective revocation timestamp.
RevocationRule = Callable[[Column, Column], Column]

# Ordered (status, SQL condition over the measures) pairs; the first match determines the status.
Precedence = tuple[tuple[str, str], ...]

# The account that placed the order was deleted while the order was still unpaid and unfulfilled.
DELETED_WHILE_OPEN = "next_deletion_at IS NOT NULL AND (least(first_capture_at, first_fulfilled_at) <= next_deletion_at) IS NOT TRUE"

REFUNDED = ("refunded", "captured_eur > 0 AND refunded_eur >= captured_eur")
PARTIALLY_REFUNDED = ("partially_refunded", "refunded_eur > 0")
CANCELLED = ("cancelled", f"first_cancelled_at IS NOT NULL OR ({DELETED_WHILE_OPEN})")
SHIPPED = ("shipped", "latest_event.state = 'fulfilled'")
PAID = ("paid", "captured_eur > 0")

STATUS_PRECEDENCE: Precedence = (REFUNDED, PARTIALLY_REFUNDED, CANCELLED, SHIPPED, PAID)

# The operational database stores only local time, so its latest event can differ in the ambiguous hour when DST ends.
OPERATIONAL_PRECEDENCE: Precedence = (
    REFUNDED,
    PARTIALLY_REFUNDED,
    CANCELLED,
    ("shipped", "latest_local_event.state = 'fulfilled'"),
    PAID,
)


def order_status(precedence: Precedence = STATUS_PRECEDENCE) -> Column:
    """Return the first status whose condition matches, defaulting to ``pending``."""
    cases = " ".join(
        f"WHEN {condition} THEN '{status}'" for status, condition in precedence
    )
    return F.expr(f"CASE {cases} ELSE 'pending' END")


# The aggregate function for each status measure; the per-event inputs are defined below. The cutoff view, the history
# replay and the streaming job all aggregate the same inputs.
STATUS_MEASURES = {
    "captured_eur": F.sum,
    "refunded_eur": F.sum,
    "first_capture_at": F.min,
    "first_fulfilled_at": F.min,
    "first_cancelled_at": F.min,
    "latest_event": F.max,
    "next_deletion_at": F.min,
}


def payment_measure_inputs(amount_col: str = "amount_eur") -> dict[str, Column]:
    """Return the measure inputs for a payment.

    Any capture, even one with a null amount, prevents a later account deletion from cancelling the order.
    """
    return {
        "captured_eur": F.expr(f"IF(kind = 'capture', {amount_col}, NULL)"),
        "refunded_eur": F.expr(f"IF(kind = 'refund', {amount_col}, NULL)"),
        "first_capture_at": F.expr("IF(kind = 'capture', committed_at, NULL)"),
    }


def lifecycle_measure_inputs() -> dict[str, Column]:
    """Return the measure inputs for a fulfilment event."""
    return {
        "first_fulfilled_at": F.expr("IF(state = 'fulfilled', committed_at, NULL)"),
        "first_cancelled_at": F.expr("IF(state = 'cancelled', committed_at, NULL)"),
        "latest_event": F.expr("struct(committed_at, event_id, state)"),
    }


def aggregate_measures(inputs: dict[str, Column]) -> dict[str, Column]:
    """Apply each measure's aggregate function to its input expression."""
    agg_funcs = STATUS_MEASURES | {"captured_eur": money_sum, "refunded_eur": money_sum}
    return {name: agg_funcs[name](expr) for name, expr in inputs.items()}


def settlement_measures(amount_col: str = "amount_eur") -> dict[str, Column]:
    """Return the per-order payment aggregates available to status conditions."""
    minor_sum_sql = "sum(IF(kind = '{}' AND exponent IS NOT NULL, CAST(amount_minor AS DECIMAL(19,0)), NULL))"
    return aggregate_measures(payment_measure_inputs(amount_col)) | {
        "captured_minor": F.expr(minor_sum_sql.format("capture")),
        "refunded_minor": F.expr(minor_sum_sql.format("refund")),
    }


def lifecycle_measures() -> dict[str, Column]:
    """Return the per-order fulfilment event aggregates available to status conditions."""
    local_sort_key = struct(
        local_micros("committed_at").alias("at"), "event_id", "state"
    )
    return aggregate_measures(lifecycle_measure_inputs()) | {
        "latest_local_event": F.max(local_sort_key)
    }


def next_deletions(orders: DataFrame, deletions: DataFrame) -> DataFrame:
    """Return the distinct orders whose account was deleted after placement, with the earliest ``next_deletion_at``.

    Only the earliest deletion matters: if it is too late to cancel the order, so are all later ones. ``orders`` must
    have ``account_id`` and ``placed_at_utc``; ``deletions`` must have ``customer_id`` and ``committed_at``.
    """
    deletions = deletions.selectExpr("customer_id AS account_id", "committed_at AS at")
    placements = orders.withColumnRenamed("placed_at_utc", "at")
    return join_next_event(
        placements, deletions, "account_id", "at", "next_deletion_at"
    )


def net_amount_minor() -> Column:
    """Return the line amount after discount, in minor currency units."""
    return gross_minor(col("unit_price_minor"), col("quantity")) - col("discount_minor")


@dataclass(frozen=True)
class LineValuationRule:
    """Values lines as of order placement and sums each line's ``contribution`` into the order total."""

    valuation: Valuation = Valuation("placed_at_utc")
    contribution: Callable[[str], Column] = col

    def measures(self, amount_col: str = "net_eur") -> dict[str, Column]:
        """Return per-order aggregates: the line count, the unadjusted sum of ``amount_col`` and the order total."""
        total = money_sum(self.contribution(amount_col))
        return {
            "line_count": count("*"),
            "net_eur": money_sum(amount_col),
            "total_eur": total,
        }


@dataclass(frozen=True)
class PromoRule:
    """Selects an order's first eligible, non-removed promo code, sorted by ``seq``, ``tie_break`` and code.

    ``minimum_spend`` pairs code prefixes with the minimum order total they require. ``reported_removal`` gives the
    removal time shown in reports, and ``barring_removal`` gives the removal time that disqualifies a code.
    """

    minimum_spend: tuple[tuple[str, Decimal], ...] = (("PROMO-SAVE", Decimal("40.00")),)
    tie_break: Callable[[str], Column] = local_micros
    reported_removal: RevocationRule = mask_future
    barring_removal: RevocationRule = mask_future

    def measures(self, cutoff: Column) -> dict[str, Column]:
        """Return the top-ranked code for each spend tier, lowest tier first.

        This lets promo applications be aggregated without first joining them to the order total.
        """
        is_active = isnull(self.barring_removal(col("removed_at"), cutoff))
        sort_key = struct("seq", self.tie_break("applied_at"), "promo_code")

        def get_best_code(upper_bound: Decimal | None) -> Column:
            is_eligible = is_active
            for prefix, min_total in self.minimum_spend:
                if upper_bound is not None and min_total >= upper_bound:
                    is_eligible &= ~col("promo_code").startswith(prefix)
            return F.min(when(is_eligible, sort_key))["promo_code"]

        return {
            "best_codes": array(
                *[get_best_code(limit) for limit in (*self._band_limits, None)]
            )
        }

    def winner(self) -> Column:
        """Return an order's winning code from its measures and ``total_eur``, or null if no code is eligible."""
        tier_index = sum(
            (
                (coalesce_zero("total_eur") >= limit).cast("int")
                for limit in self._band_limits
            ),
            lit(0),
        )
        return get("best_codes", tier_index)

    @property
    def _band_limits(self) -> list[Decimal]:
        return sorted({min_total for _, min_total in self.minimum_spend})


def dispatch_measures(
    cancellation_rule: RevocationRule, cutoff: Column
) -> dict[str, Column]:
    """Return the earliest local dispatch time among an order's non-cancelled shipments."""
    is_active = isnull(cancellation_rule(col("cancelled_at"), cutoff))
    return {"shipped_at": F.min(when(is_active, local_time("shipped_at")))}
