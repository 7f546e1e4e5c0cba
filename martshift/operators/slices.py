"""Range partitioning of each hot key's ordered rows into slices of roughly equal size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    row_number,
    size,
    sort_array,
    xxhash64,
)

from martshift.operators.joins import lookup, aggregate_by_key
from martshift.sources.workspace import make_temp_path, materialize

SLICE_ROWS = 100_000
SLICE_COLUMN = "_slice"

# As in Spark's range partitioning, boundaries are sample quantiles. They affect only partitioning, never the results.
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class Slices:
    """The slice boundaries of each hot key. A position shared by many rows appears as a repeated boundary."""

    key: str
    position: str
    cuts: DataFrame
    most_cuts: int

    @staticmethod
    def measured(key: str, order_col: str, census: DataFrame) -> "Slices | None":
        """Estimate boundaries by sampling the key and order columns of ``census``.

        Return ``None`` if every key fits in one slice.
        """
        step = min(_SAMPLES_PER_SLICE, SLICE_ROWS)
        sample = census.select(key, order_col).sample(
            fraction=step / SLICE_ROWS, seed=0
        )
        quantiles = F.filter(
            sort_array(collect_list(order_col)),
            lambda _, index: index % step == step - 1,
        )
        boundaries = aggregate_by_key(sample, [key], {"_cuts": quantiles}).where(
            "size(_cuts) > 0"
        )
        if boundaries.isEmpty():
            return None
        boundaries = materialize(
            boundaries, make_temp_path(census.sparkSession, "cuts")
        )
        return Slices(
            key,
            order_col,
            boundaries,
            boundaries.agg(F.max(size("_cuts"))).first()[0] or 0,
        )

    @property
    def all(self) -> DataFrame:
        """The key and ``SLICE_COLUMN`` of every slice of the sliced keys, including empty slices."""
        return self.cuts.selectExpr(
            self.key, f"explode(sequence(0, size(_cuts))) AS {SLICE_COLUMN}"
        )

    def first(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``, assigning rows on a boundary to the first adjacent slice."""
        return self._numbered(rows, "_first")

    def last(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``, assigning rows on a boundary to the last adjacent slice."""
        return self._numbered(rows, "_last")

    def spread(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``, salting rows on a boundary across all adjacent slices."""
        salted = rows.withColumn("_salt", xxhash64(*rows.columns))
        return self._numbered(salted, "_first + pmod(_salt, _last - _first + 1)").drop(
            "_salt"
        )

    def _numbered(self, rows: DataFrame, slice_expr: str) -> DataFrame:
        """Assign slices by binary search over each key's boundaries, unrolled to stay within whole-stage codegen."""
        comparisons = {"_first": "<", "_last": "<="}
        rows = lookup(rows, self.cuts, self.key).withColumns(
            dict.fromkeys(comparisons, lit(0))
        )
        for step in (1 << bit for bit in reversed(range(self.most_cuts.bit_length()))):
            rows = rows.withColumns(
                {
                    name: expr(
                        f"{name} + IF(get(_cuts, {name} + {step - 1}) {op} {self.position}, {step}, 0)"
                    )
                    for name, op in comparisons.items()
                }
            )
        return rows.withColumn(SLICE_COLUMN, expr(slice_expr).cast("int")).drop(
            "_cuts", *comparisons
        )


def with_rank(rows: DataFrame, key: str, order_col: str, output_col: str) -> DataFrame:
    """Add a 1-based row number per key, ordered by ``order_col``, which must be unique within each key.

    The input is scanned up to three times.
    """
    slices = Slices.measured(key, order_col, rows)
    if slices is None:
        return rows.withColumn(
            output_col, row_number().over(Window.partitionBy(key).orderBy(order_col))
        )
    rows = slices.first(rows).repartition(key, SLICE_COLUMN)
    running_count = F.sum("count").over(Window.partitionBy(key).orderBy(SLICE_COLUMN))
    offsets = (
        rows.groupBy(key, SLICE_COLUMN)
        .count()
        .select(key, SLICE_COLUMN, (running_count - col("count")).alias(output_col))
    )
    local_rank = row_number().over(
        Window.partitionBy(key, SLICE_COLUMN).orderBy(order_col)
    )
    return (
        rows.join(offsets, [key, SLICE_COLUMN])
        .withColumn(output_col, col(output_col) + local_rank)
        .drop(SLICE_COLUMN)
    )
