"""Shared utilities for text classifiers: sparse features, bounded training samples and an AdaGrad optimiser."""

from collections.abc import Callable, Iterable, Sequence
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    substring,
    when,
    xxhash64,
)

from martshift.llm.texts import Ragged
from martshift.operators.joins import lookup, union_by_name
from martshift.sources.workspace import Workspace

_BATCH_ROWS = 128
_MIN_EPOCHS = 4
_MIN_STEPS = 200
_LEARNING_RATE = 0.1
_MIN_CLASS_SHARE_FACTOR = 0.25


class SampleLimit(NamedTuple):
    """Maximum row count and total text bytes of a labelled sample used to fit a model in a single process."""

    rows: int = 8_000
    text_bytes: int = 32 << 20


class Features(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per document."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms``, one per matrix entry, by row."""
        return np.bincount(self.rows, terms, self.height)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by each row of ``weights``, returning one row per weight vector."""
        return np.array(
            [self.row_sums(vector[self.columns] * self.values) for vector in weights],
            float,
        )

    def beside(self, columns: np.ndarray, values: np.ndarray) -> "Features":
        """Return a copy with extra features appended, given as one row per new feature and one column per document."""
        rows = np.tile(np.arange(self.height), len(columns))
        return Features(*map(np.append, self[:3], (rows, columns, values)), self.height)


def word_features(words: Ragged, hash_bits: int) -> Features:
    """Return the square root of each hashed word's relative frequency. Rows have unit L2 norm at any text length."""
    entries = (words.owners << hash_bits) | (words.values >> (64 - hash_bits)).view(
        np.int64
    )
    entries, counts = np.unique(entries, return_counts=True)
    rows = entries >> hash_bits
    return Features(
        rows,
        entries & ((1 << hash_bits) - 1),
        np.sqrt(counts / words.lengths[rows]),
        len(words.lengths),
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, bound: SampleLimit) -> pa.Table:
    """Sample whole documents with their ``label`` by id hash, so the result is independent of partitioning.

    Rows with a null id or label are excluded, and duplicates count once.
    """
    sampled_labels = (
        _filter_valid_labels(docs, labels)
        .orderBy(xxhash64("doc_id"), "label")
        .limit(bound.rows)
    )
    with Workspace(docs.sparkSession) as workspace:
        examples = workspace.keep(_rank_examples(docs, sampled_labels), "sample")
        return _collect_examples(
            examples,
            _select_within_budget(
                _collect_example_sizes(examples, bound.rows), bound.text_bytes
            ),
        )


def stratified_sample(
    docs: DataFrame, labels: DataFrame, bound: SampleLimit
) -> pa.Table:
    """Sample like ``labelled_sample``, but include every document label, however rare, and return ``text`` as bytes.

    Quotas are proportional to label frequency so that a model learns the class priors, and each label is spread evenly
    through the sample. A rare label gets a minimum quota and is oversampled to fill it. If all sampled texts of a label
    exceed its byte quota, the first is truncated to fit.
    """
    with Workspace(docs.sparkSession) as workspace:
        labels = workspace.keep(_filter_valid_labels(docs, labels), "labels")
        quotas = _allocate_label_quotas(
            dict(labels.groupBy("label").count().collect()), bound
        )
        strata = [(col("label") == label, *quota) for label, quota in quotas.items()]
        sampled_labels = [
            labels.where(in_stratum).orderBy(xxhash64("doc_id")).limit(max_rows)
            for in_stratum, max_rows, _ in strata
        ]
        examples = workspace.keep(
            _rank_examples(docs, union_by_name(labels.limit(0), *sampled_labels)),
            "sample",
        )
        positions, length = [], col("size")
        for in_stratum, max_rows, max_bytes in strata:
            sizes = _collect_example_sizes(examples.where(in_stratum), max_rows)
            ranks = _select_within_budget(islice(cycle(sizes), max_rows), max_bytes)
            if not ranks:
                ranks, length = [sizes[0][0]], when(in_stratum, max_bytes).otherwise(
                    length
                )
            positions += [
                ((i + 0.5) / len(ranks), rank) for i, rank in enumerate(ranks)
            ]
        order = [rank for _, rank in sorted(positions)]
        sample = _collect_examples(
            examples.withColumn(
                "text", substring(col("text").cast("binary"), 1, length)
            ),
            set(order),
        )
    return sample.take(pc.index_in(pa.array(order, pa.int64()), sample["rank"]))


def _allocate_label_quotas(
    counts: dict[str, int], bound: SampleLimit
) -> dict[str, SampleLimit]:
    if bound.rows < len(counts):
        raise ValueError("bound must allow a row for every label")
    min_count = int(
        _MIN_CLASS_SHARE_FACTOR * sum(counts.values()) / max(len(counts), 1)
    )
    target_counts = {label: max(count, min_count) for label, count in counts.items()}
    total = sum(target_counts.values())
    remaining_rows = bound.rows - len(counts)
    return {
        label: SampleLimit(
            min(target, 1 + remaining_rows * target // total),
            bound.text_bytes * target // total,
        )
        for label, target in target_counts.items()
    }


def _filter_valid_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    labels = labels.select("doc_id", "label").dropna()
    return lookup(
        labels, docs.select("doc_id").distinct(), "doc_id", "left_semi"
    ).distinct()


def _rank_examples(docs: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    examples = docs.join(broadcast(sampled_labels), "doc_id")
    return examples.withColumns(
        {
            "rank": xxhash64(*examples.columns),
            "size": coalesce(octet_length("text"), lit(0)),
        }
    )


def _collect_example_sizes(examples: DataFrame, max_rows: int) -> list[tuple[int, int]]:
    return examples.select("rank", "size").distinct().orderBy("rank").take(max_rows)


def _select_within_budget(
    sizes: Iterable[tuple[int, int]], byte_budget: int
) -> list[int]:
    selected_ranks = []
    for rank, size in sizes:
        if size <= byte_budget:
            selected_ranks.append(rank)
            byte_budget -= size
    return selected_ranks


def _collect_examples(examples: DataFrame, selected_ranks: Iterable[int]) -> pa.Table:
    ranks = examples.sparkSession.createDataFrame(
        pa.table({"rank": pa.array(selected_ranks, pa.int64())})
    )
    return (
        examples.join(broadcast(ranks), "rank")
        .dropDuplicates(["rank"])
        .orderBy("rank")
        .toArrow()
    )


def fit_adagrad(
    parameters: np.ndarray,
    sample: pa.Table,
    prepare_batch: Callable[[pa.RecordBatch], tuple[Features, np.ndarray]],
    gradient: Callable[[np.ndarray, Features, np.ndarray], np.ndarray],
    weight_decay: float,
) -> np.ndarray:
    """Minimise a loss with mini-batch AdaGrad, using ``weight_decay`` as the L2 regularisation strength.

    ``parameters`` has one column per feature. ``prepare_batch`` returns a batch's features and targets, and
    ``gradient`` returns the derivatives of their summed loss, with one column per sparse feature entry.
    """
    batches = []
    for start in range(0, len(sample), _BATCH_ROWS):
        (batch,) = sample.slice(start, _BATCH_ROWS).combine_chunks().to_batches()
        (rows, columns, values, num_rows), targets = prepare_batch(batch)
        active_columns, columns = np.unique(columns, return_inverse=True)
        compact_features = Features(
            rows.astype(np.int16),
            columns.astype(np.int32),
            values.astype(np.float32),
            num_rows,
        )
        batches.append((active_columns, compact_features, targets))
    parameters, grad_sq_sums = parameters.copy(), np.full(parameters.shape, 1e-6)
    for step in range(max(_MIN_STEPS, _MIN_EPOCHS * len(batches)) if batches else 0):
        active_columns, features, targets = batches[step % len(batches)]
        active_params = parameters.take(active_columns, axis=1)
        grads = np.array(
            [
                np.bincount(features.columns, terms)
                for terms in gradient(active_params, features, targets)
            ]
        )
        grads = grads / features.height + weight_decay * active_params
        grad_sq_sums[:, active_columns] = active_sq_sums = (
            grad_sq_sums.take(active_columns, axis=1) + grads**2
        )
        parameters[:, active_columns] = (
            active_params - _LEARNING_RATE * grads / np.sqrt(active_sq_sums)
        )
    return parameters


def softmax(scores: np.ndarray | Sequence[np.ndarray]) -> np.ndarray:
    """Convert scores, with one row per class, to probabilities."""
    exp_scores = np.exp(scores - np.max(scores, axis=0))
    return exp_scores / exp_scores.sum(axis=0)
