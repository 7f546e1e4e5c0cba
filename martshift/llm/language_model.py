"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates of all orders. The
weights are bucketed by the longest context seen in training and the binary logarithm of its count. They are learned by
expectation-maximisation on a held-out fold of the training documents, which is excluded from the counts during fitting.
The final estimates use counts from all training documents.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log, pmod, when, xxhash64

from martshift.llm.blocks import BLOCK_BYTES, Blocks, CountLookup
from martshift.llm.frames import stored
from martshift.llm.texts import Ragged, chain, word_hashes
from martshift.sources.workspace import Workspace

COUNT_CLASSES = 64

# Words use 64-bit hashes. At this width, fewer than one in 100,000 higher-order n-grams has a hash collision.
_NGRAM_BITS = 38
_START, _END = np.uint64(1), np.uint64(2)
_RETAINED = "retained"
_DELETED = "deleted"
_UNSEEN = "unseen"


@dataclass(frozen=True)
class ScoredCorpus:
    """Document scores and the learned interpolation weights.

    ``weights[depth, size]`` mixes the uniform, unigram, bigram... estimates of a token for which ``depth`` orders have
    a known context, the longest with a count in ``[2 ** size, 2 ** (size + 1))``.
    """

    scores: DataFrame
    weights: np.ndarray


class _TrainingStats(NamedTuple):
    docs: int
    tokens: int
    vocabulary: int


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    folds: int = 16,
    max_iterations: int = 30,
    tolerance: float = 1e-3,
    block_bytes: int = BLOCK_BYTES,
) -> ScoredCorpus:
    """Train an n-gram model of the given ``order`` on documents matching ``is_training``, then score all documents.

    Texts are split on ASCII whitespace with A-Z lowercased, and each gets an end token. Out-of-vocabulary words share
    one vocabulary entry. The weights are tuned on one of ``folds`` folds until its log-likelihood per token improves by
    less than ``tolerance``. The scores have one row per input row:

    - ``doc_id``, ``held_out`` (not trained on), ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``;
    - ``base_score``: the log10 probability under a unigram model with add-0.5 smoothing;
    - ``score``: the log10 probability under the interpolated model, and the corresponding ``perplexity``.

    A null text is treated as empty and has only the end token. A null ``is_training`` is treated as false. Rows are not
    deduplicated, and ids, including nulls, are passed through. Without training documents, every token is out of
    vocabulary and scores 0.
    """
    if order < 2 or folds < 2:
        raise ValueError("order and folds must be at least 2")
    in_fold = pmod(xxhash64("doc_id"), lit(folds)) == 0
    split = (
        when(is_training & in_fold, _DELETED)
        .when(is_training, _RETAINED)
        .otherwise(_UNSEEN)
    )

    def count_ngrams(blocks: Blocks, *splits: str) -> tuple[list, _TrainingStats]:
        word_counts = blocks.count(lambda texts: _tokenise(texts).values, splits, 64)
        ngram_counts = blocks.count(
            lambda texts: _ngram_hashes(_tokenise(texts), order),
            splits,
            _NGRAM_BITS,
            order - 1,
        )
        return [word_counts, ngram_counts], _TrainingStats(
            blocks.only(*splits).size()[0], *word_counts.totals()
        )

    with Workspace(docs.sparkSession) as workspace:
        blocks = Blocks.pack(docs, workspace, split, block_bytes)
        counts, training = count_ngrams(blocks, _RETAINED, _DELETED)
        fold_counts, fold_stats = count_ngrams(blocks.only(_DELETED), _DELETED)
        retained = training._replace(
            docs=training.docs - fold_stats.docs,
            tokens=training.tokens - fold_stats.tokens,
        )
        events = blocks.only(_DELETED).map(
            partial(_held_out_events, retained, order),
            counts + fold_counts,
            ", ".join(["bucket int", *(f"p{n} float" for n in range(order + 1))]),
        )
        weights = _fit_weights(
            workspace.keep(events, "events"), order, max_iterations, tolerance
        )
        schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
        scores = blocks.map(partial(_score, training, weights), counts, schema).select(
            "doc_id",
            (col("part") == _UNSEEN).alias("held_out"),
            *("n_tokens", "n_known", "train_tokens", "base_score", "score"),
            expr("pow(10, -score / n_tokens)").alias("perplexity"),
        )
        return ScoredCorpus(
            stored(scores, "scores"),
            weights.reshape(order + 1, COUNT_CLASSES, order + 1),
        )


def _tokenise(texts: pa.Array) -> Ragged:
    words, offsets = word_hashes(texts)
    return Ragged(
        np.insert(words, offsets[1:], _END), offsets + np.arange(len(offsets))
    )


def _lag_values(values: np.ndarray, tokens: Ragged, fill_value: int) -> np.ndarray:
    """Lag ``values`` by one token within each text, using ``fill_value`` for the first token."""
    previous = np.roll(values, 1)
    previous[tokens.offsets[:-1]] = fill_value
    return previous


def _ngram_hashes(tokens: Ragged, order: int) -> np.ndarray:
    """Return the hashes of the n-grams ending at each token: all bigrams, then all trigrams, and so on."""
    hashes_by_order = [tokens.values]
    for length in range(1, order):
        hashes_by_order.append(
            chain(
                _lag_values(hashes_by_order[-1], tokens, _START << 2 * length),
                tokens.values,
            )
        )
    return np.concatenate(hashes_by_order[1:])


def _lookup_ngram_counts(
    tokens: Ragged, order: int, word_lookup: CountLookup, ngram_lookup: CountLookup
) -> np.ndarray:
    return np.concatenate(
        [word_lookup(tokens.values), ngram_lookup(_ngram_hashes(tokens, order))]
    ).reshape(order, -1)


def _estimate_probabilities(
    tokens: Ragged, counts: np.ndarray, training: _TrainingStats
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its probability estimate for each order.

    Every n-gram inside a text is followed by a token, so a context's count is that of the n-gram one token earlier.
    """
    num_tokens = len(tokens.values)
    contexts = [
        np.full(num_tokens, training.tokens),
        *(
            _lag_values(order_counts, tokens, training.docs)
            for order_counts in counts[:-1]
        ),
    ]
    depth = np.zeros(num_tokens, np.int32)
    longest_context_count = np.ones(num_tokens)
    for context in contexts:
        depth += context > 0
        np.copyto(longest_context_count, context, where=context > 0)
    uniform = np.full(num_tokens, 1 / (training.vocabulary + 1))
    likelihoods = [
        np.minimum(count, context) / np.maximum(context, 1)
        for count, context in zip(counts, contexts)
    ]
    return depth * COUNT_CLASSES + np.frexp(longest_context_count)[1] - 1, [
        uniform,
        *likelihoods,
    ]


def _held_out_events(
    retained: _TrainingStats,
    order: int,
    _ids: pa.Array,
    texts: pa.Array,
    *count_of: CountLookup,
) -> pa.Table:
    tokens = _tokenise(texts)
    counts = _lookup_ngram_counts(tokens, order, *count_of[:2]) - _lookup_ngram_counts(
        tokens, order, *count_of[2:]
    )
    buckets, estimates = _estimate_probabilities(
        tokens, np.maximum(counts, 0), retained
    )
    return pa.table(
        {"bucket": buckets}
        | {f"p{n}": estimate.astype(np.float32) for n, estimate in enumerate(estimates)}
    )


def _fit_weights(
    events: DataFrame, order: int, max_iterations: int, tolerance: float
) -> np.ndarray:
    """Fit the interpolation weights by expectation-maximisation, with one aggregation per iteration.

    Each bucket has one pseudocount split evenly across its orders, which keeps every token's probability above zero.
    """
    orders = range(order + 1)
    order_mask = np.repeat(np.tri(order + 1), COUNT_CLASSES, axis=0)
    weights = prior = order_mask / order_mask.sum(axis=1, keepdims=True)
    log_likelihood = -np.inf
    for _ in range(max_iterations):
        terms = [
            lit(weights[:, n].copy())[col("bucket")] * col(f"p{n}") for n in orders
        ]
        mixture = sum(terms)
        rows = (
            events.groupBy("bucket")
            .agg(F.sum(log(mixture)), *[F.sum(term / mixture) for term in terms])
            .collect()
        )
        sums = np.array(sorted(rows), float).reshape(-1, order + 3)
        expected_counts = prior.copy()
        expected_counts[sums[:, 0].astype(int)] += sums[:, 2:]
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        prev_log_likelihood = log_likelihood
        log_likelihood = sums[:, 1].sum() / max(sums[:, 2:].sum(), 1)
        if log_likelihood - prev_log_likelihood < tolerance:
            break
    return weights


def _score(
    training: _TrainingStats,
    weights: np.ndarray,
    ids: pa.Array,
    texts: pa.Array,
    *count_of: CountLookup,
) -> pa.Table:
    tokens = _tokenise(texts)
    counts = _lookup_ngram_counts(tokens, weights.shape[1] - 1, *count_of)
    buckets, estimates = _estimate_probabilities(tokens, counts, training)
    mixture = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
    )
    unigram_probs = (counts[0] + 0.5) / (
        training.tokens + 0.5 * (training.vocabulary + 1)
    )
    starts = tokens.offsets[:-1]
    return pa.table(
        {
            "doc_id": ids,
            "n_tokens": tokens.lengths,
            "n_known": tokens.where(counts[0] > 0).lengths,
            "train_tokens": np.full(len(ids), training.tokens),
            "base_score": np.add.reduceat(np.log10(unigram_probs), starts),
            "score": np.add.reduceat(np.log10(mixture), starts),
        }
    )
