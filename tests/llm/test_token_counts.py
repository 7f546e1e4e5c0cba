import random
from collections import Counter

from pyspark.sql.functions import col, lit

from martshift.llm.token_counts import WORD_START, PrefixTrie, count_tokens, token_count
from tests.llm import plain
from tests.llm.corpora import documents, edge_case_rows, random_text


def test_token_counts_match_reference_unigram_encoder(spark):
    rng = random.Random(3)
    vocabulary = plain.vocabulary()
    texts = [
        random_text(rng, rng.randrange(80), "theringsoaÉß.,1\n漢𐍈") for _ in range(200)
    ]
    texts += [
        "Internationalisation  of  counts ",
        f"a{WORD_START}b",
        random_text(rng, 20_000).replace(" ", ""),
    ]
    rows = [*enumerate(texts), *edge_case_rows(1000)]
    encoder = plain.build_unigram_tokenizer(vocabulary)
    docs = documents(spark, rows).withColumn("n_tokens", lit("replaced"))
    result = (
        count_tokens(docs, vocabulary)
        .withColumn("small", token_count(col("text"), vocabulary, 50))
        .collect()
    )
    expected = Counter(
        (doc_id, len(encoder.encode(text or ""))) for doc_id, text in rows
    )
    assert Counter((row.doc_id, row.n_tokens) for row in result) == expected
    assert all(row.small == row.n_tokens for row in result)


def test_trie_finds_optimal_non_greedy_segmentation_and_shares_prefixes():
    trie = PrefixTrie(
        {"a": -1, "b": -9, "c": -9, "d": -9, "ab": -1, "bcd": -2}, max_nodes=100
    )
    assert [trie.count(word) for word in ("abcd", "abc", "ab", "abé")] == [2, 2, 1, 3]
    assert len(trie) == len({"", "a", "ab", "abc", "abcd", "abé"})


def test_empty_table(spark):
    assert count_tokens(documents(spark, []), {"a": -1.0}).collect() == []
