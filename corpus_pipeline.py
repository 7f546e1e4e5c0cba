"""Five-stage pipeline that turns raw documents into a training data mixture.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. Null and empty texts, null
ids, duplicate rows and empty tables are handled as documented by the operators in ``martshift.llm``. Extra columns are
passed through unchanged, regardless of their names; the last stage adds ``copy``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from martshift.llm.decontamination import remove_contaminated
from martshift.llm.frames import stored
from martshift.llm.jaccard_join import JaccardJoin
from martshift.llm.line_dedup import remove_repeated_lines
from martshift.llm.queries import (
    QUALITY_THRESHOLD,
    language_mixture,
    quality_model,
    table,
)
from martshift.sources.workspace import Workspace


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that score below the quality threshold. Without labelled documents, all are kept."""
    return docs.where(
        quality_model(docs, table(spark, sf_dir, "labels")).score() >= QUALITY_THRESHOLD
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate spans of whole lines (at least three lines or 50 words) and update ``n_chars``.

    The first occurrence is kept. Documents that lose all their lines are dropped.
    """
    deduped = remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))
    )
    unchanged = col("n_removed_lines") == 0
    columns = {name: deduped.others[name] for name in docs.columns}
    columns |= {
        "text": col("text"),
        "n_chars": when(unchanged, columns["n_chars"]).otherwise(length("text")),
    }
    return deduped.where(unchanged | col("text").rlike(r"\S")).select(
        *[columns[name].alias(name) for name in columns]
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 0.8 Jaccard similarity on five-word shingles and keep the smallest id in each cluster."""
    return JaccardJoin(shingle_words=5, percent=80).representatives(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target language weights while preserving the corpus size."""
    return language_mixture(docs, table(spark, sf_dir, "labels")).sample(docs)


STAGES = [
    ("quality_classifier", keep_good),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = table(spark, sf_dir, "documents")
    *filters, (last_name, last_stage) = STAGES
    with Workspace(spark) as workspace:
        for name, stage in filters:
            docs = workspace.keep(stage(spark, docs, sf_dir), name)
        return stored(last_stage(spark, docs, sf_dir), last_name)
