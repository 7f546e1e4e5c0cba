"""Skew-resistant joins and related DataFrame helpers."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, broadcast, col, expr, inline, lit

# Limits the broadcast to a few tens of megabytes of IDs.
MAX_BROADCAST_KEYS = 1_000_000
MAX_IN_LIST_KEYS = 200

_NO_PARTITION_LIMIT = 2**31 - 1


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | list[str] | Column,
    how: str = "left",
) -> DataFrame:
    """Join facts to a dimension with one row per key, keeping the join eligible for AQE skew handling.

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle. A dimension that was
    just grouped by the join key would reuse its partitioning instead, leaving all facts for a hot key in one task.
    The ``coalesce`` merges no partitions; it only hides that partitioning from the planner. Spark's own size check
    still decides whether to broadcast the dimension.
    """
    return facts.join(dimension.coalesce(_NO_PARTITION_LIMIT), on, how)


def scoped_join(
    left: DataFrame,
    right: DataFrame,
    key: str | list[str],
    scope: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Left or inner join on ``key`` and the low-cardinality ``scope`` columns, partitioning by ``key`` only.

    Inputs already partitioned by the key are not shuffled again. Otherwise, a key's near-identical rows are shuffled
    together and compress well. The scope uses range predicates because Spark partitions by every equi-join column.
    """
    if not scope:
        return left.join(right, key, how)
    keys = [key] if isinstance(key, str) else key
    aliases = {name: f"_right_{name}" for name in (*keys, *scope)}
    conditions = [f"{name} = {aliases[name]}" for name in keys]
    conditions += [
        f"{name} {op} {aliases[name]}" for name in scope for op in ("<=", ">=")
    ]
    return left.join(
        right.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    ).drop(*aliases.values())


def scoped_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    scope: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Apply ``scoped_join`` with the same AQE skew handling as ``lookup``."""
    return scoped_join(facts, dimension.coalesce(_NO_PARTITION_LIMIT), key, scope, how)


class KeySet:
    """A set of distinct keys used to filter much larger tables.

    The keys are counted eagerly. Small sets are broadcast to avoid shuffling the large tables; larger sets use a
    shuffle join. If the first column is a bigint ID, a range or IN predicate is also pushed down for file skipping.
    """

    def __init__(self, keys: DataFrame):
        self._columns = keys.columns
        first_name, first_dtype = keys.dtypes[0]
        leading_key = col(first_name) if first_dtype == "bigint" else lit(0)
        count, min_key, max_key = keys.agg(
            F.count("*"), F.min(leading_key), F.max(leading_key)
        ).first()
        self._keys = (
            broadcast(keys.distinct())
            if count <= MAX_BROADCAST_KEYS
            else keys.distinct()
        )
        self._may_match = leading_key.between(min_key, max_key)
        if min_key != max_key and count <= MAX_IN_LIST_KEYS:
            self._may_match = leading_key.isin(
                [value for (value,) in keys.select(leading_key).collect()]
            )

    def within(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        return lookup(
            rows.where(self._may_match), self._keys, self._columns, "left_semi"
        ).select(*rows.columns)

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join)."""
        return lookup(rows, self._keys, self._columns, "left_anti").select(
            *rows.columns
        )


def deduplicate_within_batches(rows: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key`` within each Arrow batch.

    Streaming ``dropDuplicates`` does no map-side aggregation, so it would shuffle all duplicates of a row to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def aggregate_by_key(
    events: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return events.groupBy(*keys).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )


def join_aggregates(
    entities: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add aggregates of each entity's events; they are null for an entity without events.

    Events are partially aggregated before the shuffle and the join is one-to-one, which avoids skew.
    """
    return entities.join(aggregate_by_key(events, keys, measures), list(keys), "left")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def labels(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame of report row labels. Union it with the results so that empty groups get a row of zeros."""
    arrays = [
        lit(list(values)).alias(name) for name, values in zip(columns, zip(*rows))
    ]
    return spark.range(1, numPartitions=1).select(inline(arrays_zip(*arrays)))
