"""DataFrame utilities shared by the operators.

Documents have at least the columns ``doc_id`` and ``text``. Operator results are keyed by ``ROW_KEY`` rather than by
the id alone, so they join back to the correct text even when ids are null or duplicated.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martshift.llm.texts import release_memory, slices
from martshift.operators.joins import MAX_BROADCAST_KEYS, lookup
from martshift.sources.workspace import make_temp_path, materialize

ROW_KEY = ["doc", "variant"]
ROW_KEY_SCHEMA = "doc long, variant long"

_MAX_DOC_ID = 2**63 - 1
_ROWS_PER_BATCH = 1024


def row_key() -> list[Column]:
    """Return the join key columns: the document id, with nulls mapped to sort last, and a hash of the text."""
    return [
        coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)).alias("doc"),
        xxhash64("text").alias("variant"),
    ]


def broadcast_if_small(findings: DataFrame, array_col: str) -> DataFrame:
    """Broadcast materialized findings with few cells and ``array_col`` elements, to avoid shuffling document text."""
    (count,) = findings.agg(F.sum(size(array_col) + len(findings.columns))).first()
    return broadcast(findings) if (count or 0) <= MAX_BROADCAST_KEYS else findings


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join ``docs`` to ``findings``, nesting each document in a ``row`` struct to avoid column name collisions."""
    return lookup(
        docs.select(*row_key(), struct("*").alias("row")), findings, ROW_KEY, how
    )


def unnest_documents(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``columns``, replacing any fields of the same name."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared directory so that it outlives the workspace it was computed from."""
    return materialize(df, make_temp_path(df.sparkSession, label))


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``transform`` as tuples, transferring rows to and from Python in Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                yield from zip(
                    *(
                        column.to_pylist()
                        for column in batch.slice(start, _ROWS_PER_BATCH).columns
                    )
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        rows = iter(transform(iter_rows(batches)))
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*batch_rows))), schema=arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func(texts, *other_columns)`` on slices of bounded size."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        release_memory()
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in slices(columns[0])
            ]
        )

    return arrow_udf(process_batch, return_type)
