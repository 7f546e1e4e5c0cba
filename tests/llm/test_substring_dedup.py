import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martshift.llm.substring_dedup import radix_sort, remove_repeats
from tests.llm import plain
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
)


def make_corpus(window: int) -> list:
    rng = random.Random(window)
    passage = random_text(rng, window // 3)
    original = random_text(rng, 2 * window)
    texts = [
        f"{random_text(rng, rng.randrange(window))} {passage} {random_text(rng, rng.randrange(window))}"
        for _ in range(40)
    ]
    texts += [
        apply_random_edits(rng, original, num_edits)
        for num_edits in (0, 0, 0, 1, 2, 5, 9, 30)
    ]
    texts += [
        f"{random_text(rng, 9)}{'la ' * rng.randrange(window)}{random_text(rng, 9)}"
        for _ in range(10)
    ]
    texts += ["y" * window, "z" * (window + 1), "q" * (window - 1), "q" * (window - 1)]
    texts += [
        f"{random_text(rng, 12_000)} {original[window:]} {random_text(rng, 9_000)}"
    ]
    return [*enumerate(texts), *edge_case_rows(1000)]


@pytest.mark.parametrize(
    "window, max_bucket_bytes", [(400, 1 << 18), (130, 600), (7, 30)]
)
def test_matches_brute_force(spark, window, max_bucket_bytes):
    rows = make_corpus(window)
    expected = plain.remove_duplicate_windows([text for _, text in rows], window)
    result = remove_repeats(documents(spark, rows), window, max_bucket_bytes).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    for row in result:
        assert (list(map(tuple, row.removed)), row.kept) == expected[row.text]
        assert [row[name] for name in CLASHING_COLUMNS] == CLASHING_COLUMNS


@given(st.text("ab", max_size=80), st.integers(1, 20))
@settings(database=None, deadline=None)
def test_radix_sort_returns_duplicate_windows_in_sorted_order(text, depth):
    windows = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    sorted_offsets = radix_sort(
        text.encode(), np.arange(len(windows)), np.zeros(len(windows)), depth
    )
    assert [windows[start] for start in sorted_offsets] == sorted(
        window for window in windows if windows.count(window) > 1
    )


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
