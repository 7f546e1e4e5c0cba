"""Skew-aware hash partitioning that keeps the number of rows per task constant as a table grows."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from martshift.operators.joins import scoped_join, union_by_name, aggregate_by_key

ROWS_PER_TASK = 250_000

# Sampling affects only partition assignment, never the results.
_SAMPLES_PER_TASK = 100
# Small tables still use all cores, provided each core gets at least this many sampled rows.
_SAMPLES_PER_CORE = 4

_PARTITION_COLUMN = "_part"


@dataclass(frozen=True)
class Partitioning:
    """A partition key, the number of ``tasks`` needed, and hashes of the ``hot`` keys that are too large for one task.

    Spark sizes tasks by compressed bytes and never exceeds the session's shuffle partition count. That is too coarse
    for rows that are replicated after the shuffle, or buffered in several sorts and hash tables at once.
    """

    key: str
    tasks: int
    hot: tuple[int, ...]

    @staticmethod
    def measured(key: str, *tables: DataFrame) -> "Partitioning":
        """Estimate the task count and hot keys of ``tables`` with one eager job that samples only the key column."""
        samples_per_task = min(_SAMPLES_PER_TASK, ROWS_PER_TASK)
        sample = union_by_name(*[df.select(key) for df in tables]).sample(
            fraction=samples_per_task / ROWS_PER_TASK, seed=0
        )
        key_counts = sample.groupBy(key).count()
        # Safe to collect: there are fewer hot keys than tasks.
        hot_hashes_agg = collect_list(
            when(col("count") > samples_per_task, _hash_key(key))
        )
        sample_count, hot_hashes = key_counts.select(
            expr("coalesce(sum(count), 0)"), hot_hashes_agg
        ).first()
        cores = min(
            sample.sparkSession.sparkContext.defaultParallelism,
            sample_count // _SAMPLES_PER_CORE,
        )
        return Partitioning(
            key,
            max(ceil(sample_count / samples_per_task), cores, 2),
            tuple(sorted(hot_hashes)),
        )

    @property
    def is_hot(self) -> Column:
        """Whether a row has a hot key; never null."""
        return _hash_key(self.key).isin(*self.hot) if self.hot else lit(False)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition by key. If any key is hot, return the rows unchanged so Spark can pre-aggregate or split them."""
        return rows if self.hot else rows.repartition(self.tasks, self.key)

    def deal_ordinary(self, rows: DataFrame) -> DataFrame:
        """Filter out hot keys and repartition the remaining rows by key."""
        return rows.where(~self.is_hot).repartition(self.tasks, self.key)

    def split(self, rows: DataFrame) -> list[DataFrame]:
        """Split into repartitioned non-hot rows and any hot rows, left unshuffled so Spark can pre-aggregate them."""
        return (
            [self.deal_ordinary(rows), rows.where(self.is_hot)]
            if self.hot
            else [self.deal(rows)]
        )

    def reduced(
        self, rows: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``reduce_fn`` to each ``split`` part, then union the results and repartition by key.

        ``reduce_fn`` must leave only a few rows per key, so that no key is hot afterwards.
        """
        return union_by_name(*map(reduce_fn, self.split(rows))).repartition(
            self.tasks, self.key
        )

    def lookup(
        self,
        facts: DataFrame,
        dimension: DataFrame,
        fact_id: str,
        scope: Sequence[str] = (),
        how: str = "left",
    ) -> DataFrame:
        """Left or inner join to a dimension with one row per key and ``scope``, keeping partition sizes bounded.

        Facts with a hot key are salted by ``fact_id``, and the matching dimension rows are replicated for each salt.
        """
        if not self.hot:
            return scoped_join(
                self.deal(facts), self.deal(dimension), self.key, scope, how
            )
        join_keys = [self.key, _PARTITION_COLUMN]
        dimension = dimension.withColumn(
            _PARTITION_COLUMN, explode(sequence(lit(0), self._parts - 1))
        )
        salted_inputs = self._spread(facts, fact_id), dimension.repartition(
            self.tasks, *join_keys
        )
        return scoped_join(*salted_inputs, join_keys, scope, how).drop(
            _PARTITION_COLUMN
        )

    def summed(
        self,
        rows: DataFrame,
        row_id: str,
        keys: Sequence[str],
        sums: Mapping[str, Column],
    ) -> DataFrame:
        """Aggregate by the partition key and additional ``keys``, partitioning the result by the partition key only.

        Hot keys are salted by ``row_id`` and pre-aggregated, so each entry in ``sums`` must sum the column it is
        named after.
        """
        if self.hot:
            rows = aggregate_by_key(
                self._spread(rows, row_id), [self.key, _PARTITION_COLUMN, *keys], sums
            )
        return aggregate_by_key(
            rows.repartition(self.tasks, self.key), [self.key, *keys], sums
        )

    @property
    def _parts(self) -> Column:
        return when(self.is_hot, self.tasks).otherwise(1).cast("long")

    def _spread(self, rows: DataFrame, row_id: str) -> DataFrame:
        return rows.withColumn(
            _PARTITION_COLUMN, pmod(xxhash64(row_id), self._parts)
        ).repartition(self.tasks, self.key, _PARTITION_COLUMN)


def fits_shuffle_partitions(spark: SparkSession, rows: int) -> bool:
    """Return whether the session has enough shuffle partitions for the given row count."""
    return rows <= ROWS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))


def _hash_key(key: str) -> Column:
    """Hash the key as a string so that different integer widths produce the same hash."""
    return xxhash64(col(key).cast("string"))
