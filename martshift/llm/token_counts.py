"""Count the tokens in the most probable unigram segmentation (Kudo, 2018) without materialising them.

The best score of a prefix does not depend on what follows, so each task inserts its distinct pre-tokens into a trie
whose nodes cache the prefix's Viterbi score and token count. A prefix is scored once, however many pre-tokens share it,
and a pre-token's count is read from its last node. No shuffle is needed.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from martshift.llm.texts import slices

WORD_START = "\u2581"

# Log-probability penalty for an out-of-vocabulary character, relative to the rarest piece, as in SentencePiece.
UNKNOWN_PENALTY = 10.0

_CODE_POINTS = 0x110001


def read_vocabulary(model_path: str) -> dict[str, float]:
    """Read the non-special pieces and their log-probabilities from a SentencePiece model file.

    Unigram models store log-probabilities directly. BPE models store ranks, which are converted using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special_checks = model.is_control, model.is_unknown, model.is_byte, model.is_unused
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = [model.get_score(piece_id) for piece_id in ids]
    if all(score.is_integer() for score in scores):
        harmonic_sum = sum(1 / rank for rank in range(1, len(ids) + 1))
        ids.sort(key=model.get_score, reverse=True)
        scores = [-math.log(rank * harmonic_sum) for rank in range(1, len(ids) + 1)]
    return {model.id_to_piece(piece_id): score for piece_id, score in zip(ids, scores)}


def token_count(
    text: Column, vocabulary: Mapping[str, float], max_nodes: int = 50_000
) -> Column:
    """Return the number of tokens in each text, or 0 for null or empty text.

    Text is split into pre-tokens on spaces, and each is prefixed with ``WORD_START``. Out-of-vocabulary characters fall
    back to one token per UTF-8 byte. Ties between segmentations are broken by the longest last piece. The trie is reset
    when it exceeds ``max_nodes``, which does not affect the counts.
    """
    vocabulary = dict(vocabulary)

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = PrefixTrie(vocabulary, max_nodes)
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        _count_text_tokens(trie, texts[rows])
                        for rows in slices(texts, 16 << 20)
                    ]
                )
            )

    return arrow_udf(count, "long")(make_valid_utf8(text))


def count_tokens(docs: DataFrame, vocabulary: Mapping[str, float]) -> DataFrame:
    """Add or replace the ``n_tokens`` column with the ``token_count`` of each document's text."""
    return docs.withColumn("n_tokens", token_count(col("text"), vocabulary))


class _SuffixState(dict):
    """Automaton state for the longest suffix that is a prefix of some piece. Maps each character to the next state.

    ``endings`` lists the candidate last pieces, shortest first, as (negative length, score, token count).
    """

    __slots__ = ("endings", "text")


class PrefixTrie:
    """A trie of the pre-tokens seen so far. Each node is (node id, Viterbi score, token count, suffix state)."""

    def __init__(self, vocabulary: Mapping[str, float], max_nodes: int):
        self._vocabulary = vocabulary
        self._max_nodes = max_nodes
        self._unknown = min(vocabulary.values(), default=0.0) - UNKNOWN_PENALTY
        self._beginnings = {
            piece[:stop] for piece in vocabulary for stop in range(2, len(piece) + 1)
        }
        self._tails: dict[str, _SuffixState] = {}
        self._root = 0, 0.0, 0, self._tail("")
        self._children: dict[int, tuple[int, float, int, _SuffixState]] = {}

    def __len__(self) -> int:
        return len(self._children) + 1

    def count(self, pre_token: str) -> int:
        """Insert a pre-token, scoring only its uncached prefixes, and return its token count."""
        children, node = self._children, self._root
        if len(children) > self._max_nodes:
            children.clear()
        path = [node]
        for character in pre_token:
            edge_key = node[0] * _CODE_POINTS + ord(character)
            state = node[3]
            if (node := children.get(edge_key)) is None:
                if character not in state:
                    state[character] = self._tail(state.text + character)
                state, best_score = state[character], -math.inf
                for offset, score, n_tokens in state.endings:
                    start_node = path[offset]
                    if (score := score + start_node[1]) >= best_score:
                        best_score = score
                        best_count = n_tokens + start_node[2]
                node = children[edge_key] = (
                    len(children) + 1,
                    best_score,
                    best_count,
                    state,
                )
            path.append(node)
        return node[2]

    def _tail(self, text: str) -> _SuffixState:
        while len(text) > 1 and text not in self._beginnings:
            text = text[1:]
        if text not in self._tails:
            state = self._tails[text] = _SuffixState()
            pieces = [
                text[offset:]
                for offset in range(-1, -len(text) - 1, -1)
                if text[offset:] in self._vocabulary
            ]
            state.text, state.endings = text, [
                (-len(piece), self._vocabulary[piece], 1) for piece in pieces
            ]
            if text[-1:] not in self._vocabulary:
                state.endings.insert(0, (-1, self._unknown, len(text[-1:].encode())))
        return self._tails[text]


def _count_text_tokens(trie: PrefixTrie, texts: pa.Array) -> np.ndarray:
    texts = pc.replace_substring(pc.fill_null(texts, ""), WORD_START, " ")
    words = pc.split_pattern(texts, " ")
    encoded = words.flatten().dictionary_encode()
    # Sorting makes pre-tokens with a common prefix adjacent, so even a small trie gets almost all possible cache hits.
    order = pc.sort_indices(encoded.dictionary)
    counts = np.empty(len(encoded.dictionary), np.int64)
    counts[order] = [
        trie.count(WORD_START + word)
        for word in encoded.dictionary.take(order).to_numpy(False)
    ]
    totals = np.add.reduceat(
        counts[encoded.indices.to_numpy()], words.offsets.to_numpy()[:-1]
    )
    return totals * (pc.binary_length(texts).to_numpy() > 0)
