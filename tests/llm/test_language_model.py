import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from martshift.llm.language_model import score_documents
from tests.llm.corpora import documents, edge_case_rows, split_words

START, END = "<S>", "</S>"


def events(text: str | None, order: int) -> list[tuple]:
    tokens = [*[START] * (order - 1), *split_words(text), END]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


class ReferenceModel:
    def __init__(self, texts: list[str | None], order: int):
        ngrams = [
            event[offset:]
            for text in texts
            for event in events(text, order)
            for offset in range(order)
        ]
        self.counts = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def estimates(self, event: tuple) -> tuple[tuple[int, int], np.ndarray]:
        ngrams = [event[-size:] for size in range(1, len(event) + 1)]
        context_counts = [
            self.contexts[ngram[:-1]] for ngram in ngrams if self.contexts[ngram[:-1]]
        ]
        likelihoods = [
            self.counts[ngram] / max(self.contexts[ngram[:-1]], 1) for ngram in ngrams
        ]
        return (len(context_counts), context_counts[-1].bit_length() - 1), np.array(
            [1 / (len(self.vocabulary) + 1), *likelihoods]
        )

    def probability(self, event: tuple, weights: np.ndarray) -> float:
        bucket, estimates = self.estimates(event)
        return weights[bucket] @ estimates


def generate_markov_text(rng: random.Random, num_words: int) -> str:
    """Generate second-order Markov text in which each word is usually determined by the previous two."""
    word_ids = [0, 1]
    for _ in range(num_words):
        word_ids.append(
            (word_ids[-1] + 3 * word_ids[-2]) % 23
            if rng.random() < 0.7
            else int(rng.paretovariate(0.5))
        )
    return " ".join(f"W{word_id}" for word_id in word_ids[2:])


@pytest.fixture(scope="module")
def rows() -> list:
    rng = random.Random(7)
    return [
        *enumerate(generate_markov_text(rng, rng.randrange(40)) for _ in range(400)),
        (400, generate_markov_text(rng, 9000)),
        *edge_case_rows(1000),
    ]


def is_training_doc(doc_id: int | None) -> bool:
    return doc_id is not None and doc_id % 4 > 0


@pytest.mark.parametrize("order", [3, 4])
def test_scores_match_reference_model_and_beat_unigram_baseline(spark, rows, order):
    result = score_documents(
        documents(spark, rows), col("doc_id") % 4 > 0, order, folds=4, block_bytes=4000
    )
    model = ReferenceModel(
        [text for doc_id, text in rows if is_training_doc(doc_id)], order
    )
    scores = result.scores.collect()
    texts = dict(rows)
    train_tokens = model.contexts[()]
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scores:
        doc_events = events(texts[row.doc_id], order)
        counts = np.array([model.counts[event[-1:]] for event in doc_events])
        assert row[1:5] == (
            not is_training_doc(row.doc_id),
            len(doc_events),
            np.count_nonzero(counts),
            train_tokens,
        )
        smoothed = (counts + 0.5) / (train_tokens + 0.5 * (len(model.vocabulary) + 1))
        assert row.base_score == pytest.approx(np.log10(smoothed).sum())
        assert row.score == pytest.approx(
            sum(
                math.log10(model.probability(event, result.weights))
                for event in doc_events
            )
        )
    held_out = [row for row in scores if row.held_out]
    assert sum(row.score for row in held_out) > 0.8 * sum(
        row.base_score for row in held_out
    )
    for *context, _ in events("w1 w4 never seen w1", order):
        total_prob = sum(
            model.probability((*context, word), result.weights)
            for word in [*model.vocabulary, "unknown"]
        )
        assert total_prob == pytest.approx(1)


def test_weights_match_expectation_maximisation_on_held_out_fold(spark, rows):
    docs = documents(spark, rows)
    held_out_ids = {
        row.doc_id for row in docs.where("pmod(xxhash64(doc_id), 3) = 0").collect()
    }
    model = ReferenceModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids], 2
    )
    model.vocabulary = ReferenceModel([text for _, text in rows], 2).vocabulary
    held_out = [
        model.estimates(event)
        for doc_id, text in rows
        if doc_id in held_out_ids
        for event in events(text, 2)
    ]
    learned_weights = score_documents(
        docs, lit(True), order=2, folds=3, max_iterations=3, tolerance=0
    ).weights
    for bucket in {bucket for bucket, _ in held_out}:
        estimates = np.array(
            [
                event_estimates
                for event_bucket, event_estimates in held_out
                if event_bucket == bucket
            ]
        )
        weights = prior = (np.arange(3) <= bucket[0]) / (bucket[0] + 1)
        for _ in range(3):
            responsibilities = weights * estimates / (estimates @ weights)[:, None]
            weights = (prior + responsibilities.sum(axis=0)) / (len(estimates) + 1)
        assert learned_weights[bucket] == pytest.approx(weights, rel=1e-5)


def test_without_training_documents(spark):
    (row,) = score_documents(
        documents(spark, [(1, "two words")]), lit(False)
    ).scores.collect()
    assert tuple(row) == (1, True, 3, 0, 0, 0.0, 0.0, 1.0)


def test_empty_table(spark):
    assert score_documents(documents(spark, []), lit(True)).scores.collect() == []
