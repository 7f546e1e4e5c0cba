"""Read the schemas of all files in a Parquet dataset. Spark inspects only one and reads missing columns as null."""

import json
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martshift.concurrency import MAX_CONCURRENT_JOBS

# Reading up to this many footers on the driver is faster than launching a Spark job.
MAX_DIRECT_READS = 64


def file_schemas(spark: SparkSession, files: Sequence[str]) -> list[StructType]:
    """Return the distinct schemas of ``files``, which are URIs as returned by ``DataFrame.inputFiles``."""
    if len(files) > MAX_DIRECT_READS:
        files = _sample_file_per_schema(spark, files)

    def get_jvm_class(name: str):
        return getattr(spark._jvm, name)

    state = spark._jsparkSession.sessionState()
    hadoop_conf = state.newHadoopConf()
    converter = get_jvm_class(
        "org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter"
    )(state.conf())

    def read_schema_json(file: str) -> str:
        path = get_jvm_class("org.apache.hadoop.fs.Path")(
            get_jvm_class("java.net.URI")(file)
        )
        footer = get_jvm_class(
            "org.apache.parquet.hadoop.ParquetFileReader"
        ).readFooter(hadoop_conf, path)
        return converter.convert(footer.getFileMetaData().getSchema()).json()

    if len(files) > MAX_DIRECT_READS:
        with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
            schemas = list(pool.map(read_schema_json, files))
    else:
        schemas = list(map(read_schema_json, files))
    return [
        StructType.fromJson(json.loads(schema)) for schema in dict.fromkeys(schemas)
    ]


def _sample_file_per_schema(spark: SparkSession, files: Sequence[str]) -> list[str]:
    """Read all footers on the executors and return one file per distinct schema.

    Files that Arrow cannot open, e.g. in a store that only Hadoop supports or has credentials for, are all returned.
    """

    def add_schema_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def fingerprint(file: str) -> str:
            try:
                # Arrow expects the s3:// scheme rather than Hadoop's s3a://.
                filesystem, path = fs.FileSystem.from_uri(
                    file.replace("s3a://", "s3://", 1)
                )
                return repr(list(pq.read_metadata(path, filesystem=filesystem).schema))
            except (OSError, pa.ArrowException):
                return file

        for batch in batches:
            yield batch.append_column(
                "layout",
                pa.array(map(fingerprint, batch["file"].to_pylist()), pa.string()),
            )

    files_df = spark.createDataFrame(pa.table({"file": files})).repartition(
        spark.sparkContext.defaultParallelism
    )
    samples_df = (
        files_df.mapInArrow(add_schema_fingerprints, "file string, layout string")
        .groupBy("layout")
        .agg(F.min("file"))
    )
    return [file for _, file in samples_df.collect()]
