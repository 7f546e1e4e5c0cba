"""Skew-resistant running aggregates over each key's event history.

A plain window sorts all rows of a key in one task. A ``Timeline`` splits a long history into slices of roughly equal
size and applies the window to each slice separately. State from earlier slices is passed in as one extra *carry* row,
computed from one summary row per slice. Results do not depend on the slicing.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lag, lit, struct, unix_micros

from martshift.operators.joins import lookup, union_by_name, aggregate_by_key
from martshift.operators.slices import SLICE_COLUMN, Slices

# Maps a column name to its aggregate function: F.sum, F.min or F.max. To get the latest value, use F.max on a struct
# whose first field is the timestamp.
Measures = Mapping[str, Callable[[str], Column]]

# Nested time buckets of 2^40 microseconds (13 days), 2^32 and so on down to one microsecond.
_PERIOD_BITS = (40, 32, 24, 16, 8, 0)


@dataclass(frozen=True)
class Timeline:
    """Window operations per ``key``, ordered by the non-null timestamp ``time``.

    ``slices`` is ``None`` when no key's history is long enough to need splitting.
    """

    key: str
    time: str
    slices: Slices | None

    @staticmethod
    def measured(key: str, time_col: str, census: DataFrame) -> "Timeline":
        """Build a timeline that slices the hot keys in ``census``. Eagerly samples its key and time columns."""
        return Timeline(key, time_col, Slices.measured(key, time_col, census))

    def running(
        self,
        rows: DataFrame,
        measures: Measures,
        backward: bool = False,
        strict: bool = False,
    ) -> DataFrame:
        """Replace each measure with its running aggregate per key, up to the row's timestamp.

        ``backward`` aggregates in reverse time order. ``strict`` excludes all rows at the current timestamp.
        """
        if self.slices is None:
            return self._scan(rows, measures, backward, strict)
        return self._read_off(
            rows.drop(*measures), rows, measures, backward, strict
        ).select(*rows.columns)

    def with_next_time(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the key's next strictly later timestamp, or null if there is none."""
        return self.running(
            rows.withColumn(output_col, col(self.time)),
            {output_col: F.min},
            backward=True,
            strict=True,
        )

    def transitions(
        self, events: DataFrame, measures: Measures, state: Column
    ) -> DataFrame:
        """Return one row (key, time, ``previous``, ``state``) per timestamp at which ``state`` changes.

        ``state`` is an expression over the running measures. Events with the same timestamp are applied together.
        """
        if self.slices is None:
            # There are no hot keys, so a single shuffle by key can serve both the aggregation and the window.
            per_timestamp = self._moments(events.repartition(self.key), measures)
        else:
            per_timestamp = self._sliced_moments(events, measures)
        states = self._scan(per_timestamp, measures).withColumn("state", state)
        with_previous = states.withColumn("previous", lag("state").over(self._window()))
        changed = with_previous.where(isnotnull(self.time)).where(
            "NOT (state <=> previous)"
        )
        return changed.select(self.key, self.time, "previous", "state")

    def asof_join(
        self, left: DataFrame, right: DataFrame, output_col: str, forward: bool = False
    ) -> DataFrame:
        """Match each left row to the latest right row at or before it, or with ``forward`` the first strictly after it.

        The match is a struct of the right row's timestamp and payload columns, or null if there is none. Both sides
        are merged in time order, so the work is linear even when both have many rows for the same key.
        """
        payload_cols = [
            name for name in right.columns if name not in (self.key, self.time)
        ]
        candidates = right.select(
            self.key, self.time, struct(self.time, *payload_cols).alias(output_col)
        )
        return self._read_off(
            left,
            candidates,
            {output_col: F.min if forward else F.max},
            backward=forward,
            strict=forward,
        )

    def _read_off(
        self,
        rows: DataFrame,
        events: DataFrame,
        measures: Measures,
        backward: bool,
        strict: bool,
    ) -> DataFrame:
        """Add the running measures of ``events`` to ``rows``.

        ``rows`` do not contribute to the aggregates, so those sharing a timestamp can be salted across slices.
        """
        probes = rows.withColumn("_is_reader", lit(True))
        if self.slices is not None:
            probes = self.slices.spread(probes)
            events = self._sliced_moments(events, measures, backward, strict)
        windowed = self._scan(union_by_name(probes, events), measures, backward, strict)
        return windowed.where("_is_reader").select(*rows.columns, *measures)

    def _scan(
        self,
        rows: DataFrame,
        measures: Measures,
        backward: bool = False,
        strict: bool = False,
    ) -> DataFrame:
        if self.slices is not None:
            # Force the shuffle: if a join left the rows partitioned by key only, the window would reuse that layout.
            rows = rows.repartition(self.key, SLICE_COLUMN)
        window = self._window(backward).rangeBetween(
            Window.unboundedPreceding, -1 if strict else Window.currentRow
        )
        return rows.withColumns(
            {name: agg(name).over(window) for name, agg in measures.items()}
        )

    def _moments(self, events: DataFrame, measures: Measures) -> DataFrame:
        return aggregate_by_key(
            events,
            [self.key, self.time],
            {name: agg(name) for name, agg in measures.items()},
        )

    def _sliced_moments(
        self,
        events: DataFrame,
        measures: Measures,
        backward: bool = False,
        strict: bool = False,
    ) -> DataFrame:
        """Aggregate per key and timestamp, and add a carry row per slice with the aggregate of the preceding slices.

        Carry rows have a null timestamp, so they sort first. A timestamp on a boundary goes to the first adjacent
        slice in scan order, or to the last if ``strict``.
        """
        assign_slice = self.slices.first if backward == strict else self.slices.last
        agg_exprs = {name: agg(name) for name, agg in measures.items()}
        slice_window = Window.partitionBy(self.key).orderBy(
            desc(SLICE_COLUMN) if backward else SLICE_COLUMN
        )
        preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        hot_events = assign_slice(events.join(self.slices.cuts, self.key, "left_semi"))
        totals = aggregate_by_key(
            union_by_name(hot_events, self.slices.all),
            [self.key, SLICE_COLUMN],
            agg_exprs,
        )
        carry_rows = totals.withColumns(
            {name: expr.over(preceding_slices) for name, expr in agg_exprs.items()}
        )
        return union_by_name(assign_slice(self._moments(events, measures)), carry_rows)

    def _window(self, backward: bool = False) -> WindowSpec:
        epoch_micros = unix_micros(self.time)
        keys = [self.key] if self.slices is None else [self.key, SLICE_COLUMN]
        return Window.partitionBy(*keys).orderBy(
            -epoch_micros if backward else epoch_micros
        )


def join_next_event(
    rows: DataFrame, events: DataFrame, key: str, time_col: str, output_col: str
) -> DataFrame:
    """Find the timestamp of each row's next event with the same key, dropping rows that have none.

    The result has one row per distinct combination of the columns other than ``key`` and ``time_col``.

    This suits events that occur for few keys, and needs no sampling. Time is divided into nested buckets. A row's next
    event is the earliest in some bucket that shares a parent with the row's own bucket. Each row is therefore joined
    only to those earliest events, at most 256 per level, however many events its key has.
    """

    def with_time_buckets(df: DataFrame) -> DataFrame:
        buckets = [
            f"shiftright(unix_micros({time_col}), {bits})" for bits in _PERIOD_BITS
        ]
        levels = [
            f"{i}, {bucket}, {parent}"
            for i, (bucket, parent) in enumerate(zip(buckets, ["0L", *buckets]))
        ]
        return df.selectExpr(
            "*",
            f"stack({len(levels)}, {', '.join(levels)}) AS (_level, _period, _parent)",
        )

    join_keys = [key, "_level", "_parent"]
    first_events = aggregate_by_key(
        with_time_buckets(events),
        [*join_keys, "_period"],
        {output_col: F.min(time_col)},
    ).drop("_period")
    candidates = lookup(
        with_time_buckets(rows.join(events.select(key), key, "left_semi")),
        first_events,
        join_keys,
        "inner",
    )
    group_cols = [name for name in rows.columns if name not in (key, time_col)]
    return aggregate_by_key(
        candidates.where(col(output_col) > col(time_col)),
        group_cols,
        {output_col: F.min(output_col)},
    )
