"""Temporary storage in the cluster's shared checkpoint folder.

A result with several consumers is materialized there as Parquet instead of being cached. It then survives executor
loss, its lineage is truncated, and each consumer reads only the columns that it needs.
"""

from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from martshift.concurrency import run_concurrently
from martshift.sources.files import OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Parquet options for tables of IDs, timestamps and amounts, which the v2 writer delta-encodes.
COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def make_temp_path(spark: SparkSession, label: str) -> str:
    """An unused path below the folder named by ``spark.checkpoint.dir``, or where that is unset below the warehouse."""
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    root = root or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/martshift-{label}-{uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new path as Parquet and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_and_union_reports(
    spark: SparkSession, names: Iterable[str], build: Callable[[str], DataFrame]
) -> DataFrame:
    """Materialize the reports ``build(name)`` concurrently and return their union. They must share a schema.

    The result does not depend on any workspace that the reports were computed from.
    """
    folder = make_temp_path(spark, "report")
    paths = {name: f"{folder}/{index}" for index, name in enumerate(names)}

    def write_report(name: str):
        report_df = build(name)
        report_df.write.parquet(paths[name])
        return report_df.schema

    schema, *_ = run_concurrently(spark, paths, write_report).values()
    return spark.read.schema(schema).parquet(*paths.values())


class Workspace:
    """Stores a job's intermediate tables and deletes them when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = OwnedFolder(spark, make_temp_path(spark, "work"))

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_exc_info) -> None:
        self._folder.remove()

    def path(self, label: str) -> str:
        """Return a unique path inside the workspace."""
        return self._folder.child(f"{label}-{uuid4().hex}")

    def keep(self, df: DataFrame, label: str, **options: str) -> DataFrame:
        """Materialize ``df`` with the given Parquet ``options``. The result is valid while the workspace is open."""
        path = self.path(label)
        # Dictionary encoding takes half the write time and is not worth it for a short-lived table.
        df.write.option("parquet.enable.dictionary", False).options(**options).parquet(
            path
        )
        return self.spark.read.schema(df.schema).parquet(path)
