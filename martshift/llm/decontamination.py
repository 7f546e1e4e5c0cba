"""Detect benchmark items in a corpus, tolerating word substitutions, deletions and insertions.

An item allowed ``k`` edits is split into ``k + 1`` segments, so any match contains at least one segment unchanged.
Documents are scanned for exact segment matches, and the window around each hit is verified with the bit-parallel edit
distance of Myers (1999). No match within the edit budget is missed.
"""

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    getbit,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from martshift.llm.frames import (
    ROW_KEY,
    row_key,
    broadcast_if_small,
    stored,
    make_text_udf,
    unnest_documents,
    join_findings,
)
from martshift.llm.texts import WHITE_SPACE, Ragged, chain, word_hashes
from martshift.operators.joins import union_by_name, aggregate_by_key

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
# Matches non-ASCII punctuation and whitespace, or one character of a script written without spaces.
_OTHER_BOUNDARIES = (
    r"[^\x00-\x7f\P{P}]|[^\x00-\x7f\P{Z}]|([\p{Han}\p{Hiragana}\p{Katakana}])"
)

# Maximum number of leading words in a segment's lookup key. This bounds the number of passes over a text.
_PROBE_WORDS = 4
_FILTER_BITS = 22

_MATCHES_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "distance": pa.int32(), "end_word": pa.int64()})
)


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    words: list[int]
    budget: int


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = 20,
    min_words: int = 5,
    max_item_bytes: int = 4 << 20,
) -> DataFrame:
    """Add or replace a ``matches`` column listing the ``items`` (``item_id``, ``text``) found in each document.

    Texts are compared as lowercase words without punctuation; each Chinese or Japanese character counts as a word. An
    item matches if its edit distance to some passage is at most ``error_percent`` of its word count, rounded down. A
    match holds the ``item_id``, the minimum ``distance``, and ``end_word``, the exclusive end offset in words of the
    first passage at that distance.

    Items are sent to the tasks in shards of at most ``max_item_bytes`` (or one item), with one corpus scan per shard.
    A single shard needs no shuffle or materialization; with several, the matches are joined back to the documents.

    Null items and items shorter than ``min_words`` words are ignored to avoid chance matches. A null text has no
    matches. Ids may be null; duplicate items count once, and duplicate documents get the same result.
    """
    if not 0 <= error_percent < 100 or min_words < 1:
        raise ValueError("error_percent must be from 0 to 99 and min_words positive")

    def build_matches_column(shard: DataFrame) -> Column:
        index = _PieceIndex(shard.toArrow(), error_percent, min_words)
        scan_udf = make_text_udf(
            partial(_scan, index), from_arrow_type(_MATCHES_TYPE).simpleString()
        )
        return scan_udf(make_valid_utf8("text"))

    items = items.select(
        col("item_id").cast("long"), make_valid_utf8("text").alias("text")
    ).distinct()
    shards = list(_partition_items(items, max_item_bytes))
    if len(shards) == 1:
        return docs.withColumn(
            "matches", sort_array(array_distinct(build_matches_column(items)))
        )
    scans = (
        docs.select(*row_key(), explode(build_matches_column(shard)).alias("match"))
        for shard in shards
    )
    matches = union_by_name(*[stored(scan, "matches") for scan in scans])
    findings = broadcast_if_small(
        aggregate_by_key(
            matches, ROW_KEY, {"matches": sort_array(collect_set("match"))}
        ),
        "matches",
    )
    return unnest_documents(
        join_findings(docs, findings), matches=coalesce("matches", array())
    )


def remove_contaminated(docs: DataFrame, items: DataFrame, **options: int) -> DataFrame:
    """Return the rows of ``docs`` with no ``find_contamination`` matches, preserving the input columns."""
    nested_docs = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("others")
    )
    clean = find_contamination(nested_docs, items, **options).where(
        size("matches") == 0
    )
    return clean.select(
        *[
            (clean.text if name == "text" else clean.others[name]).alias(name)
            for name in docs.columns
        ]
    )


def find_best_match(pattern: Sequence[int], text: Iterable[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text``, and its earliest end offset.

    Each column of the distance matrix is encoded as two bit vectors marking its positive and negative vertical deltas.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_or_neg = symbol_masks.get(symbol, 0) | v_neg
        diag_zero = (((match_or_neg & v_pos) + v_pos) ^ v_pos) | match_or_neg
        h_pos = (v_neg | ~(diag_zero | v_pos)) & full_mask
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit) - (h_neg >> last_bit)
        v_pos = ((h_neg << 1) | ~(diag_zero | (h_pos << 1))) & full_mask
        v_neg = (h_pos << 1) & diag_zero
        if distance < best[0]:
            best = distance, end
    return best


def _partition_items(
    items: DataFrame, max_bytes: int, bit: int = 0
) -> Iterator[DataFrame]:
    """Recursively split ``items`` on hash bits until each shard fits in ``max_bytes`` or holds a single item."""
    count, text_bytes = items.agg(F.count("*"), F.sum(octet_length("text"))).first()
    if count <= 1 or count + (text_bytes or 0) <= max_bytes:
        yield items
    else:
        hash_bit = getbit(xxhash64("item_id", "text"), lit(bit))
        for bit_value in (0, 1):
            yield from _partition_items(
                items.where(hash_bit == bit_value), max_bytes, bit + 1
            )


def _tokenise(texts: pa.Array) -> Ragged:
    return word_hashes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_BOUNDARIES, r" \1 "),
        _SEPARATORS,
    )


def _ngram_hashes(words: np.ndarray) -> list[np.ndarray]:
    """Hash the n-gram starting at each position, returning one array per n from 1 to ``_PROBE_WORDS``."""
    ngrams = [words]
    for length in range(1, _PROBE_WORDS):
        ngrams.append(chain(ngrams[-1][:-1], words[length:]))
    return ngrams


class _PieceIndex:
    """Inverted index of benchmark item segments, keyed by the hash of their leading words."""

    def __init__(self, items: pa.Table, error_percent: int, min_words: int):
        self.items: list[_BenchmarkItem] = []
        self._pieces: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        self._probe_lengths: set[int] = set()
        words = _tokenise(items["text"].combine_chunks())
        ngrams = _ngram_hashes(words.values)
        for row in np.flatnonzero(words.lengths >= min_words):
            item_words = words.values[words.span(row)].tolist()
            max_edits = len(item_words) * error_percent // 100
            boundaries = [
                segment * len(item_words) // (max_edits + 1)
                for segment in range(max_edits + 2)
            ]
            for start, stop in zip(boundaries, boundaries[1:]):
                length = min(stop - start, _PROBE_WORDS)
                self._probe_lengths.add(length)
                self._pieces[
                    ngrams[length - 1].item(words.offsets[row] + start)
                ].append((len(self.items), start, stop))
            self.items.append(
                _BenchmarkItem(items["item_id"][row].as_py(), item_words, max_edits)
            )
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[
            [prefix_hash >> (64 - _FILTER_BITS) for prefix_hash in self._pieces]
        ] = True

    def hits(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (position in ``words``, item index, offset within the item) for each exact segment match."""
        ngrams = _ngram_hashes(words)
        for length in self._probe_lengths:
            hashes = ngrams[length - 1]
            for position in np.flatnonzero(
                self._filter[(hashes >> (64 - _FILTER_BITS)).view(np.int64)]
            ).tolist():
                for item_idx, start, stop in self._pieces.get(
                    hashes.item(position), ()
                ):
                    if (
                        words[position : position + stop - start].tolist()
                        == self.items[item_idx].words[start:stop]
                    ):
                        yield position, item_idx, start


def _scan(index: _PieceIndex, texts: pa.Array) -> pa.Array:
    words = _tokenise(texts)
    alignments = defaultdict(set)
    for position, item_idx, start in index.hits(words.values):
        row = words.owner_of(position)
        alignments[row, item_idx].add(position - words.offsets.item(row) - start)
    matches = [[] for _ in range(len(texts))]
    for (row, item_idx), starts in alignments.items():
        item = index.items[item_idx]
        distance, end = min(
            _verify_candidates(item, words.values[words.span(row)], sorted(starts))
        )
        if distance <= item.budget:
            matches[row].append((item.item_id, distance, end))
    return pa.array(matches, _MATCHES_TYPE)


def _verify_candidates(
    item: _BenchmarkItem, words: np.ndarray, starts: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield the best match in the window around each candidate start, merging overlapping windows to avoid rescans."""
    windows = []
    for start in starts:
        window_start = max(0, start - item.budget)
        window_stop = start + len(item.words) + item.budget
        if windows and window_start <= windows[-1][1]:
            window_start, _ = windows.pop()
        windows.append((window_start, window_stop))
    for window_start, window_stop in windows:
        distance, end = find_best_match(
            item.words, words[window_start:window_stop].tolist()
        )
        yield distance, window_start + end
