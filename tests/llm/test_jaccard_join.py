import random
from collections import Counter

import numpy as np
import pytest

from martshift.llm.jaccard_join import JaccardJoin, SignatureScheme
from tests.llm import plain
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    Rows,
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
)


@pytest.fixture(scope="module")
def rows() -> Rows:
    rng = random.Random(5)
    cluster_base_text = random_text(rng, 120)
    texts = [random_text(rng, 150)]
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [
        apply_random_edits(rng, cluster_base_text, rng.randrange(6)) for _ in range(120)
    ]
    for length in (8, 15, 30, 60, 900, 20_000):
        original = random_text(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(2 + length // 45))
            for _ in range(4)
        ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 90))) for _ in range(80)]
    texts += ["Two Words", "two\twords", "two words more", "É", "é"]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *edge_case_rows(1000),
        (None, cluster_base_text),
        (2000, ""),
        (2001, None),
    ]


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(4, 85), JaccardJoin(5, 80, (1, 8), tile_rows=8, block_bytes=9000)],
)
def test_connected_components_match_brute_force(spark, rows, join):
    expected, expected_links = plain.jaccard_join(
        rows, join.shingle_words, join.percent
    )
    result = join.run(documents(spark, rows))
    assert Counter(map(tuple, result.documents.collect())) == expected
    assert {frozenset(link[:2]) for link in result.links.collect()} < expected_links


def test_all_links_returns_every_similar_pair_of_distinct_texts(spark, rows):
    distinct_rows = list(
        {plain.shingles(text, 4): (doc_id, text) for doc_id, text in rows}.values()
    )
    links = (
        JaccardJoin(4, 70, (2, 20), tile_rows=16)
        .run(documents(spark, distinct_rows), all_links=True)
        .links.collect()
    )
    assert Counter(frozenset(link[:2]) for link in links) == Counter(
        plain.jaccard_join(distinct_rows, 4, 70)[1]
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(23)]
    other_words = [f"v{i}" for i in range(23)]
    texts = map(" ".join, [words, words[:20], other_words, other_words[:19]])
    representatives = (
        JaccardJoin(4, 85)
        .representatives(documents(spark, [*enumerate(texts), (None, None)]))
        .collect()
    )
    assert {row.doc_id for row in representatives} == {0, 2, 3, None}
    assert [representatives[0][name] for name in CLASHING_COLUMNS] == CLASHING_COLUMNS


@pytest.mark.parametrize("percent", [30, 80, 85, 100])
def test_similar_sets_share_a_signature_when_rarest_shingles_differ(percent):
    rng = np.random.default_rng(percent)
    scheme = SignatureScheme(percent, (3, 6))
    for union_size in [*range(1, 140), 500, 1100]:
        tokens = rng.integers(2**64, size=union_size, dtype=np.uint64)
        frequencies = rng.integers(rng.integers(2, 9), 10, union_size)
        rarest = np.lexsort((tokens, frequencies))[
            : union_size - scheme.least_overlap(union_size)
        ]
        subsets = [
            np.delete(np.arange(union_size), excluded)
            for excluded in np.split(rarest, [rng.integers(len(rarest) + 1)])
        ]
        left, right = (
            scheme.signatures(tokens[subset], frequencies[subset]) for subset in subsets
        )
        assert np.intersect1d(left, right).size
        assert len(left) < 12 * union_size


def test_empty_table(spark):
    assert JaccardJoin().run(documents(spark, [])).documents.collect() == []
