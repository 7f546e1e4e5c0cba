import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from martshift.sources.workspace import Workspace
from tests.llm.corpora import edge_case_rows, random_text
from tests.support.results import executed_plan

GOOD = range(200)
JUNK = range(200, 260)
LINE_COPY = 300
PARTIAL_COPY = 301
NEAR_COPY = 302
LEAK = 303


def write_corpus(folder, max_rows: int | None = None) -> str:
    """Write a synthetic corpus with a case per filter, edge-case rows and columns that collide with internal names."""
    rng = random.Random(4)
    benchmark_text = random_text(rng, 20)
    texts = {
        n: "\n".join(
            random_text(rng, 30, ["abcdefgh", "rstuvwxy"][n % 2]) for _ in range(4)
        )
        for n in GOOD
    }
    texts |= {
        n: f"{random_text(rng, 1).upper()}!! " * rng.randint(20, 200) for n in JUNK
    }
    texts |= {LINE_COPY: texts[0], PARTIAL_COPY: f"{texts[2]}\n{random_text(rng, 30)}"}
    # Modify every other line so that no run of identical lines is long enough for line deduplication to remove.
    near_duplicate = "{} ab\n{}\n{} ab\n{}".format(*texts[4].split("\n"))
    texts |= {
        NEAR_COPY: near_duplicate,
        LEAK: f"{random_text(rng, 50)} {benchmark_text}\n{random_text(rng, 50)}",
    }
    ids, contents = zip(*texts.items(), *edge_case_rows(1000))
    tables = {
        "documents": {
            "doc_id": ids,
            "text": contents,
            "lang": [n and ["en", "de"][n % 2] or None for n in ids],
            "source": [n and "crawl" or None for n in ids],
            "n_chars": [None if text is None else len(text) for text in contents],
            **{
                name: [name] * len(ids)
                for name in (
                    "row",
                    "doc",
                    "others",
                    "n_removed_lines",
                    "matches",
                    "a.b",
                )
            },
        },
        "labels": {
            "doc_id": [*GOOD, *JUNK, 1000, 1001],
            "quality": [1] * len(GOOD) + [0] * len(JUNK) + [1, None],
        },
        "benchmark": {"item_id": [1, 2], "text": [benchmark_text, None]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns)[:max_rows], folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    folder = write_corpus(tmp_path)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    input_dtypes = docs.dtypes
    snapshots = [docs.collect()]
    with Workspace(spark) as workspace:
        for name, stage in corpus_pipeline.STAGES:
            assert docs.dtypes == input_dtypes
            docs = workspace.keep(stage(spark, docs, folder), name)
            snapshots.append(docs.collect())
    ids = [{row.doc_id for row in rows} & set(range(1000)) for rows in snapshots]
    assert [before - after for before, after in zip(ids, ids[1:-1])] == [
        set(JUNK),
        {LINE_COPY},
        {NEAR_COPY},
        {LEAK},
    ]

    input_rows, *_, filtered_rows, mixed_rows = snapshots
    (shortened,) = set(filtered_rows) - set(input_rows)
    assert (shortened.doc_id, len(shortened.text.split()), shortened.n_chars) == (
        PARTIAL_COPY,
        30,
        len(shortened.text),
    )
    assert {row[:-1] for row in mixed_rows} <= set(filtered_rows)
    language_counts = Counter(row.lang for row in mixed_rows)
    assert language_counts["en"] / language_counts["de"] == pytest.approx(2, rel=0.25)


def test_removes_two_duplicate_paragraphs(spark, tmp_path):
    rng = random.Random(5)
    original = "\n".join(random_text(rng, 30) for _ in range(4))
    modified = original.replace("\n", " ab\n", 2)
    expected_text = modified.rsplit("\n", 2)[0]
    docs = spark.createDataFrame(
        [(1, original, len(original)), (2, modified, len(modified))],
        ["doc_id", "text", "n_chars"],
    )
    deduplicated_df = corpus_pipeline.delete_repeated_lines(spark, docs, str(tmp_path))
    assert sorted(deduplicated_df.collect()) == [
        (1, original, len(original)),
        (2, expected_text, len(expected_text)),
    ]


def test_line_dedup_uses_one_python_worker_per_task(spark, tmp_path):
    folder = write_corpus(tmp_path)
    deduplicated_df = corpus_pipeline.delete_repeated_lines(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    )
    assert executed_plan(deduplicated_df).count("ArrowEvalPython") == 1


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, 0)).collect() == []
