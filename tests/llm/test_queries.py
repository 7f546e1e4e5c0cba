"""Check the production queries against brute-force reference implementations on a full sample corpus."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from martshift.llm import queries
from tests.llm import plain


@pytest.fixture(scope="module")
def read(medium_folder):
    def read_rows(table: str, *columns: str) -> list[tuple]:
        return list(
            zip(
                *pq.read_table(
                    f"{medium_folder}/{table}.parquet", columns=list(columns)
                )
                .to_pydict()
                .values()
            )
        )

    return read_rows


@pytest.fixture(scope="module")
def texts(read) -> dict[int, str]:
    return dict(read("documents", "doc_id", "text"))


def assign_fold(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % 5


def test_nearest_neighbours(spark, medium_folder, read):
    points = np.array(
        [vector for _, vector in sorted(read("embeddings", "vec_id", "embedding"))]
    )
    result = queries.nearest_neighbours(spark, medium_folder).collect()
    assert plain.recall_at_10(points, np.arange(0, len(points), 100), result) >= 0.9


def test_line_dedup(spark, medium_folder, texts):
    result = {
        doc_id: tuple(rest)
        for doc_id, *rest in queries.line_dedup(spark, medium_folder).collect()
    }
    assert result == plain.remove_duplicate_lines(list(texts.items()), 3)


def test_substring_dedup(spark, medium_folder, texts):
    expected = plain.remove_duplicate_windows(list(texts.values()), 400)
    result = queries.substring_dedup(spark, medium_folder).collect()
    assert len(result) == len(texts)
    for doc_id, *summary in result:
        num_bytes, (spans, deduplicated) = (
            len(texts[doc_id].encode()),
            expected[texts[doc_id]],
        )
        assert summary == [
            num_bytes,
            num_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        ]


def test_jaccard_join(spark, medium_folder, texts):
    expected, _ = plain.jaccard_join(list(texts.items()), 4, 85)
    assert (
        Counter(map(tuple, queries.jaccard_join(spark, medium_folder).collect()))
        == expected
    )


def test_warc_round_trip(spark, read, tmp_path):
    pages = read("pages", "page_id", "url", "html")
    pages += [(-page_id - 1, url, html) for page_id, url, html in pages]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = []
    for page_id, _, html in pages:
        payload = html.encode()
        record_fields = (
            ("revisit", -page_id - 1)
            if page_id < 0 and len(payload) >= 1000
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    assert Counter(
        map(tuple, queries.warc_round_trip(spark, str(tmp_path)).collect())
    ) == Counter(expected)


def test_language_model_scores(spark, medium_folder, texts):
    scores = queries.language_model_scores(spark, medium_folder).collect()
    token_counts = {doc_id: len(text.split()) + 1 for doc_id, text in texts.items()}
    train_tokens = sum(
        count for doc_id, count in token_counts.items() if assign_fold(doc_id) != 1
    )
    assert {
        row.doc_id: (row.held_out, row.n_tokens, row.train_tokens) for row in scores
    } == {
        doc_id: (assign_fold(doc_id) == 1, count, train_tokens)
        for doc_id, count in token_counts.items()
    }
    assert np.mean([row.score > row.base_score for row in scores if row.held_out]) > 0.9


def test_mixing_rates_match_targets_by_ground_truth_language(
    spark, medium_folder, read
):
    languages = dict(read("documents", "doc_id", "lang"))
    token_counts = Counter()
    for row in queries.mixing_rates(spark, medium_folder).collect():
        token_counts[languages[row.doc_id]] += row.rate * row.n_tokens
    proportions = {
        language: count / token_counts.total()
        for language, count in token_counts.items()
    }
    assert proportions == pytest.approx(queries.TARGET_WEIGHTS, abs=0.02)


def test_decontamination(spark, medium_folder, read, texts):
    benchmark_pattern = re.compile(
        "|".join(re.escape(text) for (text,) in read("benchmark", "text"))
    )
    flags = {
        row.doc_id: row.contaminated
        for row in queries.decontamination(spark, medium_folder).collect()
    }
    assert flags == {
        doc_id: bool(benchmark_pattern.search(text)) for doc_id, text in texts.items()
    } and any(flags.values())


def test_quality_scores(spark, medium_folder, read):
    labels = dict(read("labels", "doc_id", "quality"))
    scores = queries.quality_scores(spark, medium_folder).collect()
    assert all(
        (row.held_out, row.predicted)
        == (assign_fold(row.doc_id) == 0, row.score >= 0.3)
        for row in scores
    )
    held_out = [row for row in scores if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.97


def test_token_counts(spark, medium_folder, texts):
    tokenizer = plain.build_unigram_tokenizer(plain.vocabulary())
    counts = {
        row.doc_id: row.n_tokens
        for row in queries.token_counts(spark, medium_folder).collect()
    }
    assert counts == {
        doc_id: len(tokenizer.encode(text)) for doc_id, text in texts.items()
    }
