import random
from collections import Counter

import numpy as np
import pytest

from martshift.llm.learning import SampleLimit, stratified_sample
from martshift.llm.mixing import DomainClassifier, fit_mixture
from tests.llm.corpora import CLASHING_COLUMNS, documents, edge_case_rows, random_text
from tests.support.results import executed_plan

DOMAIN_ALPHABETS = {"web": "abc", "books": "klm", "code": "xyz"}
WEIGHTED_DOMAINS = ["web"] * 7 + ["books"] * 2 + ["code"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    texts = [
        random_text(rng, rng.randint(5, 60), DOMAIN_ALPHABETS[WEIGHTED_DOMAINS[n % 10]])
        for n in range(1500)
    ]
    texts += [
        f"{random_text(rng, 20, 'abc')} {random_text(rng, 20, 'klm')}"
        for _ in range(100)
    ]
    return documents(spark, [*enumerate(texts), *edge_case_rows(5000)])


@pytest.fixture(scope="module")
def classifier(spark, docs) -> DomainClassifier:
    labels = spark.createDataFrame(
        [(n, WEIGHTED_DOMAINS[n % 10]) for n in range(500)], "doc_id long, label string"
    )
    return DomainClassifier.fit(docs, labels, [*DOMAIN_ALPHABETS, "absent"])


def test_expected_and_sampled_token_counts_match_targets(docs, classifier):
    mixture = fit_mixture(
        docs,
        classifier,
        {"web": 2, "books": 1, "code": 1, "absent": 5},
        total_tokens=40_000,
    )
    rows = mixture.rates.collect()
    held_out = [row for row in rows if row.doc_id in range(500, 1500)]
    assert all(
        classifier.domains[np.argmax(row.posteriors)]
        == WEIGHTED_DOMAINS[row.doc_id % 10]
        for row in held_out
    )
    assert (
        0.2
        < np.mean(
            [row.posteriors[0] for row in rows if row.doc_id in range(1500, 1600)]
        )
        < 0.8
    )

    domain_tokens = np.array(
        [np.multiply(row.posteriors, row.n_tokens) for row in rows]
    )
    assert np.array([row.rate for row in rows]) @ domain_tokens == pytest.approx(
        [20_000, 10_000, 10_000], rel=1e-3
    )
    assert np.array([row.copies for row in rows]) @ domain_tokens == pytest.approx(
        [20_000, 10_000, 10_000], rel=0.1
    )
    assert all(
        0 <= row.rate <= 4 * bool(row.n_tokens) and abs(row.copies - row.rate) < 1
        for row in rows
    )

    sampled_rows = mixture.sample(docs).collect()
    assert Counter((row.doc_id, row.copy) for row in sampled_rows) == Counter(
        (row.doc_id, copy_index) for row in rows for copy_index in range(row.copies)
    )
    assert [sampled_rows[0][name] for name in CLASHING_COLUMNS] == CLASHING_COLUMNS


@pytest.mark.parametrize(
    "bound", [SampleLimit(rows=150), SampleLimit(text_bytes=15_000)]
)
def test_domain_with_one_labelled_example_keeps_its_weight(spark, docs, bound):
    label_rows = [
        (n, WEIGHTED_DOMAINS[n % 10])
        for n in range(1500)
        if WEIGHTED_DOMAINS[n % 10] != "code" or n == 19
    ]
    labels = spark.createDataFrame(
        [*label_rows, (9999, "absent")], "doc_id long, label string"
    )
    classifier = DomainClassifier.fit(
        docs, labels, [*DOMAIN_ALPHABETS, "absent"], bound=bound
    )
    mixture = fit_mixture(
        docs, classifier, {"web": 2, "books": 1, "code": 1}, total_tokens=40_000
    )
    assert mixture.wanted == {"web": 20_000, "books": 10_000, "code": 10_000}
    assert mixture.expected == pytest.approx(mixture.wanted, rel=1e-3)
    code_rows = [
        row for row in mixture.rates.collect() if row.doc_id in range(9, 1500, 10)
    ]
    assert (
        np.mean(
            [
                classifier.domains[np.argmax(row.posteriors)] == "code"
                for row in code_rows
            ]
        )
        > 0.95
    )


def test_stratified_sample_covers_all_labels_within_limit(spark):
    rows = [
        *((n, f"common {n}") for n in range(200)),
        (200, "rare"),
        (201, "long " * 1000),
    ]
    rare_labels = {200: "rare", 201: "long"}
    labels = spark.createDataFrame(
        [(n, rare_labels.get(n, "common")) for n, _ in rows],
        "doc_id long, label string",
    )
    input_dfs = (
        documents(spark, rows, num_partitions).select("doc_id", "text")
        for num_partitions in (1, 5)
    )
    first, second = (
        stratified_sample(docs, labels, SampleLimit(30, 600)).to_pylist()
        for docs in input_dfs
    )
    assert first == second and sum(len(row["text"]) for row in first) <= 600
    assert Counter(row["label"] for row in first) == {
        "common": 24,
        "rare": 2,
        "long": 1,
    }


def test_sampling_is_one_pass_without_a_join(docs, classifier):
    plan = executed_plan(
        fit_mixture(docs, classifier, {"web": 1, "code": 1}, max_steps=1).sample(docs)
    )
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Join" not in plan
        and "hashpartitioning" not in plan
    )


def test_infeasible_targets_converge_to_constrained_optimum(docs, classifier):
    mixture = fit_mixture(docs, classifier, {"code": 1}, max_rate=2, tolerance=1e-3)
    confident_rows = [
        row for row in mixture.rates.collect() if max(row.posteriors) > 0.99
    ]
    assert {
        (WEIGHTED_DOMAINS[row.doc_id % 10], row.rate) for row in confident_rows
    } == {("web", 0), ("books", 0), ("code", 2)}
    assert mixture.expected["code"] < mixture.wanted["code"] / 4


def test_empty_table(spark):
    docs = documents(spark, [])
    classifier = DomainClassifier.fit(docs, docs, ["web", "code"])
    assert fit_mixture(docs, classifier, {"web": 1}).sample(docs).collect() == []
