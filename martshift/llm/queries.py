"""Queries that run each operator with its production parameters, given a Spark session and a corpus directory.

The directory holds the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from martshift.llm import warc
from martshift.llm.decontamination import find_contamination
from martshift.llm.frames import stored
from martshift.llm.jaccard_join import JaccardJoin
from martshift.llm.language_model import score_documents
from martshift.llm.line_dedup import remove_repeated_lines
from martshift.llm.mixing import DomainClassifier, Mixture, fit_mixture
from martshift.llm.neighbours import GraphIndex
from martshift.llm.quality import QualityModel
from martshift.llm.substring_dedup import remove_repeats
from martshift.llm.token_counts import count_tokens, read_vocabulary
from martshift.operators.joins import lookup, union_by_name
from martshift.sources.folders import escape_glob
from martshift.sources.workspace import Workspace

QUALITY_THRESHOLD = 0.3
TARGET_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
VOCABULARY_FILE = "piece_bpe_32k.model"

_LENGTH_BUCKET_EXPR = "floor(log2(greatest(n_chars, 1)))"


def table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{escape_glob(corpus_dir)}/{name}.parquet")


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier with fold 0 held out. The only metadata feature is bucketed ``n_chars``."""
    train_labels = labels.where(_fold_id() != 0).select(
        "doc_id", col("quality").alias("label")
    )
    return QualityModel.fit(docs, train_labels, metadata=[_LENGTH_BUCKET_EXPR])


def language_mixture(docs: DataFrame, labels: DataFrame) -> Mixture:
    """Fit the language mixture to ``TARGET_WEIGHTS``, trusting ``lang`` only for documents labelled high quality."""
    high_quality_ids = labels.where("quality = 1").select("doc_id").distinct()
    lang_labels = lookup(
        docs.select("doc_id", col("lang").alias("label")),
        high_quality_ids,
        "doc_id",
        "left_semi",
    )
    return fit_mixture(
        docs,
        DomainClassifier.fit(docs, lang_labels, list(TARGET_WEIGHTS)),
        TARGET_WEIGHTS,
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten approximate nearest neighbours of each vector whose id is divisible by 100, excluding itself."""
    vectors = table(spark, sf_dir, "embeddings")
    return GraphIndex.build(vectors).search(vectors.where("vec_id % 100 = 0"), k=10)


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines with at least three lines or 50 words, keeping the first occurrence."""
    return remove_repeated_lines(
        table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def token_counts(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count tokens per document. ``model_path`` defaults to ``VOCABULARY_FILE`` under ``$TOKENIZER_DIR``."""
    vocabulary = read_vocabulary(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    return count_tokens(table(spark, sf_dir, "documents"), vocabulary).select(
        "doc_id", "lang", "source", "n_tokens"
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document removal statistics and a hash of the kept text."""
    return remove_repeats(
        table(spark, sf_dir, "documents").select("doc_id", "text"), window=400
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return (
        JaccardJoin(shingle_words=4, percent=85)
        .run(table(spark, sf_dir, "documents"))
        .documents
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, normalise them, and return record metadata read back through the index."""
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    with Workspace(spark) as workspace:
        archives = warc.write_archives(
            table(spark, sf_dir, "pages"), workspace.path("monolithic"), now
        )
        index = workspace.keep(
            warc.read_index(warc.normalise(archives, workspace.path("seekable"))),
            "index",
        )
        records = stored(warc.read_records(index).drop("payload", "url"), "records")
    responses = records.where("record_type = 'response'")
    revisit_targets = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to"
    ).distinct()
    revisits = lookup(
        records.where("record_type = 'revisit'"), revisit_targets, "refers_to_record"
    )
    return union_by_name(responses, revisits).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's probability under a trigram language model trained with fold 1 held out."""
    return score_documents(table(spark, sf_dir, "documents"), _fold_id() != 1).scores


def mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's language posteriors, and the sampling rate and copy count to meet the target weights."""
    mixture = language_mixture(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    )
    posterior_cols = [
        col("posteriors")[i].alias(f"p_{domain}")
        for i, domain in enumerate(mixture.wanted)
    ]
    return mixture.rates.select("doc_id", "n_tokens", "rate", "copies", *posterior_cols)


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents containing benchmark items with at most 20% of their words changed, and list the matched items."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, table(spark, sf_dir, "benchmark")).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "size(matches) AS n_items",
        "array_min(matches.distance) AS min_distance",
        "array_join(matches.item_id, ',') AS items",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets ``QUALITY_THRESHOLD``."""
    docs = table(spark, sf_dir, "documents")
    score = quality_model(docs, table(spark, sf_dir, "labels")).score()
    scores = docs.select(
        "doc_id", (_fold_id() == 0).alias("held_out"), score.alias("score")
    )
    return scores.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def _fold_id() -> Column:
    return crc32(col("doc_id").cast("string")) % 5
