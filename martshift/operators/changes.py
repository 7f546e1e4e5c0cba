"""Change detection between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when


def label_changes(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    previous: Sequence[str] = (),
) -> DataFrame:
    """Label each row of ``after`` with a ``change_type``: inserted, updated or unchanged.

    Value comparison is null-safe. The old value of each column in ``previous`` is added as ``previous_<column>``.
    """
    values = struct(*[name for name in after.columns if name not in keys])
    joined = after.join(
        before.select(*keys, values.alias("_before")), list(keys), "left"
    )
    change_type = (
        when(isnull("_before"), "inserted")
        .when(col("_before") == values, "unchanged")
        .otherwise("updated")
    )
    previous_cols = [
        col(f"_before.{name}").alias(f"previous_{name}") for name in previous
    ]
    return joined.select(
        *after.columns, *previous_cols, change_type.alias("change_type")
    )


def changed_rows(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``after`` that were inserted or updated since ``before``."""
    return (
        label_changes(before, after, keys)
        .where("change_type != 'unchanged'")
        .drop("change_type")
    )
