"""Brute-force reference implementations used to verify the operators."""

import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from martshift.llm.queries import VOCABULARY_FILE
from martshift.llm.token_counts import WORD_START, read_vocabulary
from tests.llm.corpora import Rows, split_words


def remove_duplicate_windows(
    texts: list[str | None], window: int
) -> dict[str | None, tuple[list, bytes]]:
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + window]
        for data in encoded_texts
        for start in range(len(data) - window + 1)
    )
    results = {}
    for text, data in zip(texts, encoded_texts):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                duplicate_mask[start : start + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results[text] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return results


def remove_duplicate_lines(
    rows: Rows, min_lines: int, min_words: int = 50
) -> dict[int, tuple[str, int]]:
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        lines, duplicate_indices = text.split("\n"), set()
        for length in range(1, min_lines + 1):
            for start in range(len(lines) - length + 1):
                run = tuple(lines[start : start + length])
                if run in seen and (
                    length == min_lines or len(split_words(" ".join(run))) >= min_words
                ):
                    duplicate_indices.update(range(start, start + length))
                seen.add(run)
        results[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        ), len(duplicate_indices)
    return results


def shingles(text: str | None, size: int) -> frozenset:
    words = split_words(text)
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def jaccard_join(
    rows: Rows, shingle_size: int, threshold_percent: int
) -> tuple[Counter, set]:
    shingle_sets = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    links = {
        frozenset((left_id, right_id))
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if left
        and None not in (left_id, right_id)
        and left_id != right_id
        and (100 + threshold_percent) * len(left & right)
        >= threshold_percent * (len(left) + len(right))
    }
    roots = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for link in links:
        min_root, max_root = sorted(roots[endpoint] for endpoint in link)
        roots = {
            doc_id: min_root if root == max_root else root
            for doc_id, root in roots.items()
        }
    return (
        Counter(
            (doc_id, len(doc_shingles), roots[doc_id])
            for doc_id, doc_shingles in shingle_sets
        ),
        links,
    )


def recall_at_10(points: np.ndarray, query_ids: np.ndarray, results: list) -> float:
    """Return recall@10 against brute-force search, asserting that the reported scores are exact distances."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
        distances[query_id] = np.inf
        neighbours = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in neighbours] == list(range(1, 11))
        assert [row.score for row in neighbours] == pytest.approx(
            sorted(distances[[row.vec_id for row in neighbours]]), rel=1e-12
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    return hits / (10 * len(query_ids))


def vocabulary() -> dict[str, float]:
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def build_unigram_tokenizer(vocabulary: dict[str, float]) -> Tokenizer:
    pieces = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
        *vocabulary.items(),
    ]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, byte_fallback=True))
    tokenizer.normalizer = normalizers.Prepend(WORD_START)
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="never")
    return tokenizer
