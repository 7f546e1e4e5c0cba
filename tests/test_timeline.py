"""Timeline operations match a brute-force computation regardless of how a key's history is sliced."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martshift.operators import slices
from martshift.operators.timeline import Timeline, join_next_event
from tests.support.brute_force import total
from tests.support.feeds import HOUR, MICRO, utc
from tests.support.results import row_multiset

SCHEMA = "key long, at timestamp, value long"


def random_events(seed):
    """Generate events with one hot key and many tied timestamps, both before and after the Unix epoch."""
    rng = random.Random(seed)
    return [
        (
            rng.choice([1, rng.randrange(30)]),
            utc("1970-01-01") + rng.randrange(-40, 40) * HOUR / 3,
            value,
        )
        for value in rng.choices([None, -2, -1, 0, 1, 2], k=300)
    ]


EVENTS = random_events(1)


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(spark.createDataFrame(EVENTS, SCHEMA).toArrow())


@pytest.fixture(params=[1_000_000, 40, 1], ids=["whole", "hot key", "every row"])
def timeline(request, events, monkeypatch):
    monkeypatch.setattr(slices, "SLICE_ROWS", request.param)
    event_timeline = Timeline.measured("key", "at", events)
    assert (event_timeline.slices is None) == (request.param > len(EVENTS))
    return event_timeline


@pytest.mark.parametrize(
    ("backward", "strict"), [(False, False), (False, True), (True, False), (True, True)]
)
def test_running_sums(timeline, events, backward, strict):
    def is_in_window(other_at, at):
        return not strict if other_at == at else (other_at > at) == backward

    expected = [
        (key, at, total(v for k, t, v in EVENTS if k == key and is_in_window(t, at)))
        for key, at, _ in EVENTS
    ]
    assert row_multiset(
        timeline.running(events, {"value": F.sum}, backward, strict)
    ) == Counter(expected)


def test_next_time_skips_ties(timeline, events):
    expected = [
        (
            *row,
            min((t for k, t, _ in EVENTS if k == row[0] and t > row[1]), default=None),
        )
        for row in EVENTS
    ]
    assert row_multiset(timeline.with_next_time(events, "next")) == Counter(expected)


def test_transitions_report_only_changes(timeline, events):
    expected, last_state = [], {}
    for key, at in sorted({row[:2] for row in EVENTS}):
        balance = total(v for k, t, v in EVENTS if k == key and t <= at)
        state = None if balance is None else balance > 0
        if state != last_state.get(key):
            expected.append((key, at, last_state.get(key), state))
        last_state[key] = state
    assert row_multiset(
        timeline.transitions(events, {"value": F.sum}, col("value") > 0)
    ) == Counter(expected)


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join(spark, timeline, events, forward):
    right_rows = [row for row in random_events(2) if row[2] is not None]

    def find_match(key, at):
        candidates = [
            (t, v) for k, t, v in right_rows if k == key and (t > at) == forward
        ]
        return (min if forward else max)(candidates, default=(None, None))

    joined_df = timeline.asof_join(
        events, spark.createDataFrame(right_rows, SCHEMA), "match", forward
    )
    flattened_df = joined_df.selectExpr(
        "key", "at", "value", "match.at AS since", "match.value AS offer"
    )
    assert row_multiset(flattened_df) == Counter(
        (*row, *find_match(*row[:2])) for row in EVENTS
    )


@pytest.mark.parametrize(
    "micros",
    ["id * 2000", "IF(id % 2 = 0, 5000, id)"],
    ids=["ten minutes", "one instant"],
)
def test_slices_are_balanced_for_burst_with_early_outlier(spark, monkeypatch, micros):
    monkeypatch.setattr(slices, "SLICE_ROWS", 10_000)
    timestamp_expr = (
        f"timestamp_micros(IF(id = 0, 0, 1700000000000000 + {micros})) AS at"
    )
    df = spark.range(300_000, numPartitions=4).selectExpr(
        "1 AS key", timestamp_expr, "id"
    )
    slice_sizes_df = (
        Timeline.measured("key", "at", df)
        .slices.spread(df)
        .groupBy(slices.SLICE_COLUMN)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 25_000


def test_join_next_event_matches_across_any_time_gap(spark):
    rng = random.Random(3)
    timestamps = [
        utc("1970-01-01") + rng.randint(-3, 3) * 2 ** rng.randrange(48) * MICRO
        for _ in range(900)
    ]
    rows, events = (
        [(n % 3, at, n) for n, at in enumerate(timestamps[start::2])]
        for start in (0, 1)
    )
    expected = [
        (n, min(later_times))
        for key, at, n in rows
        if (later_times := [t for k, t, _ in events if k == key != 2 and t > at])
    ]
    left_df = spark.createDataFrame(rows * 2, SCHEMA)
    right_df = spark.createDataFrame(events, SCHEMA).where("key != 2")
    assert row_multiset(
        join_next_event(left_df, right_df, "key", "at", "next")
    ) == Counter(expected)
