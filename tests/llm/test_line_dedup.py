import random
from collections import Counter

import pytest

from martshift.llm.line_dedup import remove_repeated_lines, winnow
from tests.llm import plain
from tests.llm.corpora import CLASHING_COLUMNS, documents, edge_case_rows, random_text


@pytest.mark.parametrize(
    "min_lines, gram_lines, alphabet", [(3, 2, 14), (6, 2, 4), (1, 1, 900)]
)
def test_matches_brute_force(spark, min_lines, gram_lines, alphabet):
    rng = random.Random(min_lines)
    line_counts = [*(rng.randint(1, 30) for _ in range(150)), 20_000]
    rows = list(
        enumerate(
            "\n".join(f"line {rng.randrange(alphabet)}" for _ in range(count))
            for count in line_counts
        )
    )
    result = remove_repeated_lines(
        documents(spark, rows), min_lines, gram_lines
    ).collect()
    expected = plain.remove_duplicate_lines(rows, min_lines)
    assert {row.doc_id: (row.text, row.n_removed_lines) for row in result} == expected


def test_removes_one_or_two_duplicate_lines_with_at_least_fifty_words(spark):
    rng = random.Random(2)
    long, short, left, right, intra_doc_duplicate = (
        random_text(rng, count) for count in (50, 49, 25, 25, 60)
    )
    cases = [
        (f"title\n{long}", f"title\n{long}", 0),
        (f"{short}\n{left}\n{right}", f"{short}\n{left}\n{right}", 0),
        (long, "", 1),
        (f"title\n{long}\ntail", "tail", 2),
        (f"head\n {left}\r\n\n{right}", "head", 2),
        (f"{right}\n{short}\ntitle", f"{right}\n{short}\ntitle", 0),
        (
            f"{intra_doc_duplicate}\nbetween\n{intra_doc_duplicate}",
            f"{intra_doc_duplicate}\nbetween",
            1,
        ),
    ]
    result = remove_repeated_lines(
        documents(spark, [(n, case[0]) for n, case in enumerate(cases)])
    ).orderBy("doc_id")
    assert [(row.text, row.n_removed_lines) for row in result.collect()] == [
        case[1:] for case in cases
    ]


@pytest.mark.parametrize("min_lines", [3, 6])
def test_matches_brute_force_with_mixed_line_lengths(spark, min_lines):
    rng = random.Random(min_lines)
    lines = [
        random_text(rng, count)
        for count in (1, 5, 12, 24, 25, 26, 49, 50, 120)
        for _ in range(3)
    ]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(1, 12)))) for n in range(300)
    ]
    result = remove_repeated_lines(documents(spark, rows), min_lines).collect()
    expected = plain.remove_duplicate_lines(rows, min_lines)
    assert {row.doc_id: (row.text, row.n_removed_lines) for row in result} == expected


def test_handles_whitespace_and_edge_case_rows(spark):
    unchanged = [(1, "a\nb\nc"), (3, "a\nb\nother"), *edge_case_rows(10)]
    changed = [(2, "\nhead\n  a\r\n\nb\nc\n\ntail"), (None, "a\nb\nc")]
    result = remove_repeated_lines(documents(spark, unchanged + changed)).collect()
    expected = [
        *((*row, 0) for row in unchanged),
        (2, "\nhead\ntail", 3),
        (None, "", 3),
    ]
    assert Counter(
        (row.doc_id, row.text, row.n_removed_lines) for row in result
    ) == Counter(expected)
    assert [result[0][name] for name in CLASHING_COLUMNS] == CLASHING_COLUMNS


def test_winnowing_selects_minimum_of_each_window():
    assert winnow([7, 4, 9, 8, 6, 6, 9, 1], 3) == {1, 4, 7}
    assert winnow([7, 4], 3) == set()


def test_empty_table(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
