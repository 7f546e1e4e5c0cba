import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from martshift.llm import blocks
from martshift.llm.texts import word_hashes
from martshift.sources.workspace import Workspace
from tests.llm.corpora import Rows, documents, edge_case_rows, random_text, split_words


@pytest.fixture(scope="module")
def rows() -> Rows:
    """Return a skewed corpus in which one hot key makes up a third of the words in every regular document."""
    rng = random.Random(2)
    return [
        *((doc_id, random_text(rng, 20) + " the" * 10) for doc_id in range(300)),
        *edge_case_rows(1000),
    ]


def count_words(
    spark, rows: Rows, workspace: Workspace
) -> tuple[blocks.Blocks, blocks.ShardedCounts]:
    split_col = expr("IF(doc_id % 4 > 0, 'counted', 'other')")
    packed = blocks.Blocks.pack(
        documents(spark, rows), workspace, split_col, block_bytes=400
    )
    return packed, packed.count(
        lambda texts: word_hashes(texts).values, ["counted"], 64
    )


@pytest.mark.parametrize(
    "fan_out_bits", [blocks.FAN_OUT_BITS, 2], ids=["direct", "through two relays"]
)
def test_lookup_returns_global_word_counts(spark, rows, monkeypatch, fan_out_bits):
    monkeypatch.setattr(blocks, "SHARD_KEYS", 300)
    monkeypatch.setattr(blocks, "FAN_OUT_BITS", fan_out_bits)
    expected = Counter(
        word
        for doc_id, text in rows
        if doc_id and doc_id % 4
        for word in split_words(text)
    )

    def look_up_counts(
        ids: pa.Array, texts: pa.Array, count_lookup: blocks.CountLookup
    ) -> pa.Table:
        hashes = word_hashes(texts)
        return pa.table(
            {
                "doc_id": ids,
                "counts": pa.ListArray.from_arrays(
                    hashes.offsets, count_lookup(hashes.values)
                ),
            }
        )

    with Workspace(spark) as workspace:
        packed, counts = count_words(spark, rows, workspace)
        assert counts.totals() == (expected.total(), len(expected))
        result = packed.map(
            look_up_counts, [counts], "doc_id long, counts array<long>"
        ).collect()
    assert Counter((row.doc_id, *row.counts) for row in result) == Counter(
        (doc_id, *(expected[word] for word in split_words(text)))
        for doc_id, text in rows
    )


def test_shuffle_fan_in_is_bounded_for_hot_keys(spark, rows, monkeypatch):
    monkeypatch.setattr(blocks, "SHARD_KEYS", 150)
    monkeypatch.setattr(blocks, "FAN_OUT_BITS", 3)
    max_group_sizes, original_keep = [], blocks._keep

    def record_max_group_size(df, workspace):
        materialised_df = original_keep(df, workspace)
        if group_cols := [
            name for name in ("shard", "relay") if name in materialised_df.columns
        ]:
            max_group_sizes.append(
                materialised_df.groupBy(*group_cols)
                .count()
                .agg(F.max("count"))
                .first()[0]
            )
        return materialised_df

    monkeypatch.setattr(blocks, "_keep", record_max_group_size)
    with Workspace(spark) as workspace:
        packed, _ = count_words(spark, rows, workspace)
        max_relay_rows, max_shard_rows, max_range_rows = max_group_sizes
        assert max_range_rows > 0.9 * packed.stored.count()
    assert max_relay_rows < max_range_rows / 4 and max_shard_rows <= 8


@pytest.mark.parametrize(
    ("shard_bits", "hops"), [(3, [3]), (9, [9]), (10, [5, 5]), (25, [8, 8, 9])]
)
def test_shuffle_rounds_are_minimal_and_balanced(shard_bits, hops):
    assert blocks._plan_shuffle_rounds(shard_bits) == hops
