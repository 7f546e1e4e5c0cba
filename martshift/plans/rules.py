"""Business rule configuration for the feed build. The defaults match the legacy system."""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from martshift.functions.clock import LOCAL_ZONE, local_date, local_time
from martshift.operators.cutoff import Visibility, mask_future
from martshift.plans.currency import Valuation
from martshift.plans.events import FeedEvents
from martshift.plans.identity import Attribution
from martshift.plans.order_rules import (
    STATUS_PRECEDENCE,
    LineValuationRule,
    Precedence,
    PromoRule,
    RevocationRule,
)


@dataclass(frozen=True)
class OrderPlacementRule:
    """The cutoff filter for orders, and the time zones used for reporting and for ranking a customer's orders."""

    is_visible: Visibility = operator.lt
    report_zone: str = LOCAL_ZONE
    ranking_zone: str = LOCAL_ZONE

    def placed_at(self) -> Column:
        """Return the placement timestamp in the reporting time zone."""
        return local_time("placed_at_utc", self.report_zone)

    def ranked_at(self) -> Column:
        """Return the timestamp used to sort a customer's orders."""
        return local_time("placed_at_utc", self.ranking_zone)

    def day(self) -> Column:
        """Return the order's reporting date."""
        return local_date("placed_at_utc", self.report_zone)

    def dated(self, df: DataFrame, cutoff: Column) -> DataFrame:
        """Filter to rows whose ``placed_at_utc`` is visible at the cutoff and add the order's reporting ``day``."""
        return df.where(self.is_visible(col("placed_at_utc"), cutoff)).withColumn(
            "day", self.day()
        )


@dataclass(frozen=True)
class Rules:
    """A complete rule set. Rules compare by value, so builds can reuse results for the rules they have in common.

    ``directory`` returns the source accounts for the customer dimension, ``lifecycle`` is the cutoff filter for
    fulfilment events, and ``deletions`` returns each order's ``next_deletion_at``.
    """

    placement: OrderPlacementRule = OrderPlacementRule()
    directory: Callable[[FeedEvents], DataFrame] = operator.attrgetter("accounts")
    attribution: Attribution = Attribution()
    lines: LineValuationRule = LineValuationRule()
    payments: Valuation = Valuation("committed_at")
    lifecycle: Visibility = operator.lt
    deletions: Callable[[FeedEvents], DataFrame] = operator.attrgetter("next_deletions")
    status: Precedence = STATUS_PRECEDENCE
    promotions: PromoRule = PromoRule()
    shipment_cancellation: RevocationRule = mask_future
