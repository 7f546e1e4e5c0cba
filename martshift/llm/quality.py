"""Document quality classifier based on a second-order factorisation machine (Rendle, 2010).

Each feature has a linear weight and a small vector of latent factors, and each feature pair contributes the dot product
of their vectors. This lets a word score differently in prose and in a list. Pairwise interactions are never enumerated:
for each factor they total (square of the sum - sum of the squares) / 2, which takes time linear in the feature count.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, pmod, xxhash64

from martshift.llm.frames import make_text_udf
from martshift.llm.learning import (
    Features,
    SampleLimit,
    fit_adagrad,
    labelled_sample,
    softmax,
    word_features,
)
from martshift.llm.texts import Ragged, run_starts, utf8, word_hashes

_SENTENCE_MARKS = ".,"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _SENTENCE_MARKS,
    "".join(char for char in string.punctuation if char not in _SENTENCE_MARKS),
    "\n",
)
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES)
            if chr(byte) in chars
        ),
        255,
    )
    for byte in range(256)
)

_NUM_BINS = 16
_STRUCTURE_COLUMNS = 256
_METADATA_COLUMNS = 4096
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """A factorisation machine with linear weights in row 0 of ``parameters`` and latent factors in the other rows.

    The features are hashed words, structural text statistics, and the ``metadata`` expressions as categorical values.
    Null text is treated as empty, and null metadata as a separate category.
    """

    parameters: np.ndarray
    metadata: tuple[str, ...]
    hash_bits: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        num_factors: int = 4,
        hash_bits: int = 16,
        bound: SampleLimit = SampleLimit(),
    ) -> "QualityModel":
        """Train on documents whose ``label`` in ``labels`` is 0 or 1, with the sample capped by ``bound``.

        ``metadata`` holds SQL expressions over the columns of ``docs``. With no training examples, every score is 0.5.
        """
        examples = docs.select(
            "doc_id", "text", _hash_metadata(metadata).alias("categories")
        )
        sample = labelled_sample(examples, labels.where("label IN (0, 1)"), bound)
        init_params = np.zeros(
            (1 + num_factors, (1 << hash_bits) + _STRUCTURE_COLUMNS + _METADATA_COLUMNS)
        )
        if len(sample):
            init_params[1:] = np.random.default_rng(0).normal(
                0, 0.01, init_params[1:].shape
            )

        def prepare_batch(batch: pa.RecordBatch) -> tuple[Features, np.ndarray]:
            return (
                extract_features(batch["text"], batch["categories"], hash_bits),
                batch["label"].to_numpy(),
            )

        return cls(
            fit_adagrad(
                init_params, sample, prepare_batch, loss_gradient, _WEIGHT_DECAY
            ),
            tuple(metadata),
            hash_bits,
        )

    def score(self) -> Column:
        """Predict the probability of label 1 from the ``text`` column and the metadata."""
        parameters = self.parameters
        hash_bits = self.hash_bits

        def predict_proba(texts: pa.Array, categories: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    compute_margins(
                        parameters, extract_features(texts, categories, hash_bits)
                    )[0]
                )
            )

        return make_text_udf(predict_proba, "double")(
            col("text").cast("binary"), _hash_metadata(self.metadata)
        )


def compute_margins(
    parameters: np.ndarray, features: Features
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's log-odds and per-factor sums."""
    sums = features.times(parameters)
    sum_of_squares = features.row_sums(
        np.square(parameters[1:]).sum(axis=0)[features.columns] * features.values**2
    )
    return sums[0] + (np.square(sums[1:]).sum(axis=0) - sum_of_squares) / 2, sums[1:]


def loss_gradient(
    parameters: np.ndarray, features: Features, labels: np.ndarray
) -> np.ndarray:
    """Return the logistic loss gradient with respect to the weight and factors of each sparse feature entry."""
    log_odds, factor_sums = compute_margins(parameters, features)
    weight_grads = (_sigmoid(log_odds) - labels)[features.rows] * features.values
    other_sums = (
        factor_sums.take(features.rows, axis=1)
        - parameters[1:].take(features.columns, axis=1) * features.values
    )
    return np.vstack([weight_grads, weight_grads * other_sums])


def extract_features(texts: pa.Array, categories: pa.Array, hash_bits: int) -> Features:
    """Concatenate hashed word features, structural statistics (both continuous and binned) and metadata features."""
    words = word_hashes(texts)
    features = word_features(words, hash_bits)
    stats = _structural_features(utf8(texts), words, features)
    stat_cols = (1 << hash_bits) + (_NUM_BINS + 2) * np.indices(stats.shape)[0]
    bin_cols = stat_cols + 1 + (stats * _NUM_BINS).astype(int)
    metadata_cols = (
        (1 << hash_bits)
        + _STRUCTURE_COLUMNS
        + categories.flatten().to_numpy().reshape(len(texts), -1).T
    )
    one_hot_cols = np.vstack([bin_cols, metadata_cols])
    return features.beside(
        np.vstack([stat_cols, one_hot_cols]),
        np.vstack([stats, np.full(one_hot_cols.shape, 0.25)]),
    )


def _structural_features(
    text_bytes: Ragged, words: Ragged, bag_of_words: Features
) -> np.ndarray:
    """Return text statistics in [0, 1], one per row. Character ratios are square-rooted to spread out small values."""
    num_bytes = np.maximum(text_bytes.lengths, 1)
    num_words = np.maximum(words.lengths, 1)
    char_classes = np.frombuffer(
        text_bytes.values.tobytes().translate(_CLASS_OF_BYTE), np.uint8
    )
    char_ratios = [
        text_bytes.where(char_classes == i).lengths / num_bytes
        for i in range(len(_CHARACTER_CLASSES))
    ]
    adjacent_dup_ratio = (
        words.where(~run_starts(words.values) & ~run_starts(words.owners)).lengths
        / num_words
    )
    dup_ratio = (
        words.lengths - np.bincount(bag_of_words.rows, minlength=bag_of_words.height)
    ) / num_words
    return np.minimum(
        [
            *np.sqrt(char_ratios),
            adjacent_dup_ratio,
            dup_ratio,
            np.log2(num_bytes / num_words) / 6,
            np.log2(num_words) / 16,
        ],
        1,
    )


def _hash_metadata(metadata: Sequence[str]) -> Column:
    """Hash each metadata value to a feature index. The leading constant provides the model's intercept."""
    values = [expr(expression).cast("string") for expression in ("1", *metadata)]
    return array(
        *[
            pmod(xxhash64(lit(i), value), lit(_METADATA_COLUMNS))
            for i, value in enumerate(values)
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return softmax([log_odds, np.zeros_like(log_odds)])[0]
