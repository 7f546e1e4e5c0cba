"""Point-in-time views of an event log, as of one cutoff or of several cutoffs in a single pass."""

import operator
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, when

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)

# Predicate on (event time, cutoff) that is true if the event is visible at the cutoff.
Visibility = Callable[[Column, Column], Column]


class Cutoff:
    """An exclusive point-in-time cutoff. Events at or after it are not visible.

    ``scope`` lists the columns that identify each cutoff's view in a series. Queries add it to every join and grouping
    key, so they also work unchanged for a single cutoff, where it is empty.
    """

    scope: tuple[str, ...] = ()

    def __init__(self, instant: datetime):
        if instant.tzinfo is None:
            raise ValueError("a cutoff needs a time zone")
        self.instant = instant.astimezone(UTC)

    @staticmethod
    def from_micros(micros: int) -> "Cutoff":
        """Create a cutoff from microseconds since the epoch."""
        return Cutoff(EPOCH + micros * MICROSECOND)

    @property
    def micros(self) -> int:
        """The latest cutoff in microseconds since the epoch."""
        return (self.instant - EPOCH) // MICROSECOND

    @property
    def literal(self) -> Column:
        """The latest cutoff as a literal, which allows predicate pushdown."""
        return expr(f"timestamp_micros({self.micros})")

    @property
    def column(self) -> Column:
        """The cutoff that applies to a row of ``visible(events)``."""
        return self.literal

    def views(self, spark: SparkSession) -> DataFrame:
        """Return one row per cutoff, containing only the ``scope`` columns."""
        return single_view(spark)

    def drop_tail(
        self,
        events: DataFrame,
        time_col: str = "committed_at",
        is_visible: Visibility = operator.lt,
    ) -> DataFrame:
        """Filter to events visible at any cutoff, without replicating them. Use this for cutoff-independent work."""
        return events.where(is_visible(col(time_col), self.literal))

    def spread(
        self,
        events: DataFrame,
        time_col: str = "committed_at",
        is_visible: Visibility = operator.lt,
    ) -> DataFrame:
        """Replicate each event once per cutoff at which it is visible. Expects events filtered by ``drop_tail``."""
        return events

    def visible(
        self,
        events: DataFrame,
        time_col: str = "committed_at",
        is_visible: Visibility = operator.lt,
    ) -> DataFrame:
        """Return each event once per cutoff at which it is visible: by default, every cutoff strictly after it."""
        return self.spread(
            self.drop_tail(events, time_col, is_visible), time_col, is_visible
        )


class CutoffSeries(Cutoff):
    """Multiple cutoffs. Rows are tagged with a ``cutoff`` column, so the query plan is no larger than for one."""

    scope = ("cutoff",)

    def __init__(self, instants: Iterable[datetime]):
        self.members = [Cutoff(instant) for instant in sorted(set(instants))]
        if not self.members:
            raise ValueError("a series needs at least one cutoff")
        super().__init__(self.members[-1].instant)

    @property
    def column(self) -> Column:
        return col("cutoff")

    def views(self, spark: SparkSession) -> DataFrame:
        return self._per_cutoff(single_view(spark))

    def spread(
        self,
        events: DataFrame,
        time_col: str = "committed_at",
        is_visible: Visibility = operator.lt,
    ) -> DataFrame:
        return self._per_cutoff(events).where(is_visible(col(time_col), self.column))

    def _per_cutoff(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "cutoff", explode(array(*[cutoff.literal for cutoff in self.members]))
        )


def single_view(spark: SparkSession) -> DataFrame:
    """Return the views DataFrame for data with a single view: one row and no columns."""
    return spark.range(1, numPartitions=1).drop("id")


def mask_future(revoked_at: Column, cutoff: Column) -> Column:
    """Return the removal or cancellation time if it is before the cutoff, otherwise null."""
    return when(revoked_at < cutoff, revoked_at)
