"""Helpers for comparing Spark and DuckDB results as multisets of Python tuples."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from martshift.sources.schemas import FEED


def row_multiset(table: DataFrame | pa.Table) -> Counter:
    """Count the occurrences of each row. Instants become timezone-aware datetimes; wall-clock times stay naive."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return Counter(zip(*[column.to_pylist() for column in arrow_table.columns]))


def index_by_key(df: DataFrame) -> dict:
    """Map the first column to the second, or to a tuple if there are several value columns. Fails on duplicate keys."""
    rows = list(row_multiset(df).elements())
    values_by_key = {
        key: values[0] if len(values) == 1 else tuple(values) for key, *values in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the tables in a feed folder and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in FEED.schemas:
            dataset = Path(folder, f"{table}.parquet")
            connection.read_parquet(
                str(dataset / "*.parquet" if dataset.is_dir() else dataset)
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, folder)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert row_multiset(actual) == row_multiset(expected)


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
