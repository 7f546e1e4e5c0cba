"""Resample a corpus to target domain weights using soft domain assignments.

A classifier trained on labelled documents apportions each document's tokens across the domains. Each document then gets
its own nonnegative sampling rate, fitted by projected gradient descent to minimise the squared error between the
expected and target token counts per domain.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from martshift.llm.frames import (
    ROW_KEY,
    row_key,
    stored,
    make_text_udf,
    unnest_documents,
)
from martshift.llm.learning import (
    Features,
    SampleLimit,
    fit_adagrad,
    softmax,
    stratified_sample,
    word_features,
)
from martshift.llm.texts import Ragged, word_hashes
from martshift.sources.workspace import Workspace

_WEIGHT_DECAY = 1e-5


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial logistic regression on hashed words, with one row of ``weights`` for each of ``domains``."""

    domains: tuple[str, ...]
    weights: np.ndarray
    hash_bits: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        domains: Sequence[str],
        hash_bits: int = 16,
        bound: SampleLimit = SampleLimit(rows=4_000),
    ) -> "DomainClassifier":
        """Train on documents whose ``label`` in ``labels`` is one of ``domains``, with the sample capped by ``bound``.

        The sample is stratified by domain, so one labelled document is enough to include a domain. Domains with none
        are dropped. If no domain has any, all are kept and every document gets a uniform distribution over them.
        """
        sample = stratified_sample(
            docs.select("doc_id", "text"),
            labels.where(col("label").isin(*domains)),
            bound,
        )
        sampled_domains = set(sample["label"].to_pylist())
        domains = tuple(
            domain
            for domain in domains
            if domain in sampled_domains or not sampled_domains
        )

        def prepare_batch(batch: pa.RecordBatch) -> tuple[Features, np.ndarray]:
            one_hot_labels = np.array(
                [
                    [label == domain for label in batch["label"].to_pylist()]
                    for domain in domains
                ]
            )
            return _features(word_hashes(batch["text"]), hash_bits), one_hot_labels

        def compute_gradient(
            weights: np.ndarray, features: Features, one_hot_labels: np.ndarray
        ) -> np.ndarray:
            return (softmax(features.times(weights)) - one_hot_labels).take(
                features.rows, axis=1
            ) * features.values

        init_weights = np.zeros((len(domains), (1 << hash_bits) + 1))
        return cls(
            domains,
            fit_adagrad(
                init_weights, sample, prepare_batch, compute_gradient, _WEIGHT_DECAY
            ),
            hash_bits,
        )

    def membership(self) -> Column:
        """Classify the ``text`` column, returning a struct of ``n_tokens`` (word count) and domain ``posteriors``."""
        weights, hash_bits = self.weights, self.hash_bits

        def classify(texts: pa.Array) -> pa.Array:
            words = word_hashes(texts)
            posteriors = softmax(_features(words, hash_bits).times(weights)).T
            return pa.StructArray.from_arrays(
                [words.lengths, list(posteriors)], ["n_tokens", "posteriors"]
            )

        return make_text_udf(classify, "n_tokens long, posteriors array<double>")(
            col("text").cast("binary")
        )


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture, with the target (``wanted``) and ``expected`` token counts per domain.

    ``rates`` has one row per input row: ``doc_id``, ``n_tokens``, ``posteriors``, ``rate``, and ``copies``, which is
    the rate after unbiased stochastic rounding. The ``copies`` expression computes the same value from a document's
    ``doc_id`` and ``text`` alone, so sampling needs no join or shuffle.
    """

    rates: DataFrame
    wanted: dict[str, float]
    expected: dict[str, float]
    copies: Column

    def sample(self, docs: DataFrame) -> DataFrame:
        """Emit each row ``copies`` times, indexed from 0 in ``copy``, which overwrites any column of that name."""
        nested_df = docs.select(struct("*").alias("row"), self.copies.alias("copies"))
        return unnest_documents(
            nested_df.selectExpr("row", "posexplode(array_repeat(true, copies))"),
            copy=col("pos"),
        )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    target_weights: Mapping[str, float],
    total_tokens: int | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 100,
    seed: int = 0,
) -> Mixture:
    """Fit sampling rates, capped at ``max_rate``, that split ``total_tokens`` across domains by ``target_weights``.

    The total defaults to the corpus size. Only the classifier's domains are used; any missing from ``target_weights``
    gets weight zero. The fit converges when no domain changes by more than ``tolerance`` times the total in one step.
    Infeasible targets are approximated as closely as the rate bounds allow; ``expected`` reports the result.

    Null texts and texts without words get rate 0. Ids may be null. Duplicate rows are counted separately and get the
    same number of copies.
    """
    weights = np.array(
        [target_weights.get(domain, 0) for domain in classifier.domains], float
    )
    if weights.min() < 0 or weights.sum() <= 0:
        raise ValueError(
            "targets must be nonnegative, and positive for a domain of the classifier"
        )
    with Workspace(docs.sparkSession) as workspace:
        memberships = docs.select(
            *row_key(), "doc_id", classifier.membership().alias("membership")
        )
        memberships = workspace.keep(
            memberships.select(*ROW_KEY, "doc_id", "membership.*"), "members"
        )
        path = _Path(1.0, np.empty((0, len(weights))), max_rate)
        available_tokens = _expected_tokens(memberships, path)
        target_tokens = (
            weights
            / weights.sum()
            * (available_tokens.sum() if total_tokens is None else total_tokens)
        )
        path = _Path(
            min(target_tokens.sum() / max(available_tokens.sum(), 1), max_rate),
            path.steps,
            max_rate,
        )
        expected_tokens = available_tokens * path.start
        for _ in range(max_steps):
            path = path.then(
                (expected_tokens - target_tokens) / np.maximum(available_tokens, 1)
            )
            previous_tokens, expected_tokens = expected_tokens, _expected_tokens(
                memberships, path
            )
            if (
                np.abs(expected_tokens - previous_tokens).max()
                <= tolerance * target_tokens.sum()
            ):
                break
        rates = memberships.withColumn(
            "rate", path.rate_of(struct("n_tokens", "posteriors"))
        )
        rates = stored(
            rates.withColumn("copies", _stochastic_round(col("rate"), ROW_KEY, seed)),
            "rates",
        )
    by_domain = (
        dict(zip(classifier.domains, tokens.tolist()))
        for tokens in (target_tokens, expected_tokens)
    )
    return Mixture(
        rates,
        *by_domain,
        _stochastic_round(path.rate_of(classifier.membership()), row_key(), seed),
    )


def _stochastic_round(
    rate: Column, key_cols: Sequence[Column | str], seed: int
) -> Column:
    """Round ``rate`` stochastically. The noise comes from a hash of the key, so task retries are deterministic."""
    uniform_noise = shiftrightunsigned(xxhash64(*key_cols, lit(seed)), 11) / 2.0**53
    return floor(rate + uniform_noise).cast("int")


@dataclass(frozen=True)
class _Path:
    """Gradient descent history. Tasks replay it for their documents, so no rates are stored or shuffled between steps.

    The loss is the sum over domains of (expected - target) ** 2 / (2 * available), all in tokens. A document's gradient
    per token is the dot product of its posteriors and the step vector (expected - target) / available. With this
    scaling the curvature is at most one, so a step size of one always decreases the loss.
    """

    start: float
    steps: np.ndarray
    max_rate: float

    def then(self, step: np.ndarray) -> "_Path":
        return _Path(self.start, np.vstack([self.steps, step]), self.max_rate)

    def rates(self, token_counts: pa.Array, posteriors: pa.Array) -> np.ndarray:
        rates = np.full(len(token_counts), self.start)
        memberships = _posterior_matrix(posteriors)
        for step in self.steps:
            rates = np.clip(rates - memberships @ step, 0, self.max_rate)
        return rates * (token_counts.to_numpy() > 0)

    def rate_of(self, membership: Column) -> Column:
        # Passing the whole struct lets Spark run this UDF in the same Python worker as the classifier.
        rate_udf = arrow_udf(
            lambda memberships: pa.array(self.rates(*memberships.flatten())), "double"
        )
        return F.round(rate_udf(membership), 9)


def _expected_tokens(memberships: DataFrame, path: _Path) -> np.ndarray:
    partial_sums = memberships.select("n_tokens", "posteriors").mapInArrow(
        partial(_sum_domain_tokens, path), "domain long, tokens double"
    )
    totals = dict(partial_sums.groupBy("domain").sum("tokens").collect())
    return np.array([totals.get(domain, 0.0) for domain in range(path.steps.shape[1])])


def _sum_domain_tokens(
    path: _Path, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = (
            path.rates(*batch.columns) * batch["n_tokens"].to_numpy()
        ) @ _posterior_matrix(batch["posteriors"])
        yield pa.record_batch({"domain": np.arange(len(tokens)), "tokens": tokens})


def _posterior_matrix(posteriors: pa.Array) -> np.ndarray:
    return posteriors.flatten().to_numpy().reshape(len(posteriors), -1)


def _features(words: Ragged, hash_bits: int) -> Features:
    intercept = np.ones((1, len(words.lengths)), int)
    return word_features(words, hash_bits).beside(intercept << hash_bits, intercept)
