import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from commerce_mart.llm import domains, jobs
from commerce_mart.llm.domains import DomainClassifier
from commerce_mart.llm.mixing import Mixture, compute_smoothed_source_weights
from commerce_mart.llm.tables import read_documents
from commerce_mart.operators.frames import create_literal_df
from tests.llm.support import documents, make_edge_case_rows, prose, split_on_whitespace
from tests.support import get_query_plan, collect_sorted_rows

LETTERS_BY_SOURCE = {"big": "ab", "mid": "cd", "small": "ef"}


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus of three imbalanced synthetic domains, plus unlabelled texts mixing two of them."""
    rng = random.Random(0)
    labels = ["big"] * 700 + ["mid"] * 200 + ["small"] * 100
    rows = [
        (n, prose(rng, 30, LETTERS_BY_SOURCE[label]), label)
        for n, label in enumerate(labels)
    ]
    mixed_texts = [f"{prose(rng, 3, 'ab')} {prose(rng, 3, 'ef')}" for _ in range(300)]
    return documents(spark, [*rows, *enumerate(mixed_texts, start=1000)])


@pytest.fixture(scope="module")
def classifier(corpus):
    return DomainClassifier.fit(corpus.where("doc_id % 2 = 0"), F.col("lang"))


def make_weights_df(spark, **weights):
    return create_literal_df(spark, weights.items(), "source string, weight double")


def expected_tokens(plan) -> np.ndarray:
    return sum(row.rate * row.n_tokens * np.array(row.posteriors) for row in plan)


def test_job_matches_target_weights_without_python_udfs(spark, sample_dir):
    plan = jobs.domain_mixing(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(plan))
    rows = plan.join(read_documents(spark, sample_dir), "doc_id").collect()
    total_tokens = sum(len(split_on_whitespace(row.text)) for row in rows)
    assert expected_tokens(rows) / total_tokens == pytest.approx(
        [0.2, 0.4, 0.2, 0.2], abs=1e-4
    )
    assert sum(row.domain == row.lang for row in rows) >= 0.95 * len(rows)


def test_classifies_unseen_texts_and_gives_mixed_texts_soft_posteriors(
    corpus, classifier
):
    rows = Mixture.fit(corpus, classifier, {}).plan().join(corpus, "doc_id").collect()
    assert all(row.domain == row.lang for row in rows if row.lang)
    assert np.median([max(row.posteriors) for row in rows if not row.lang]) < 0.9
    assert {(row.rate, row.copies) for row in rows} == {(1.0, 1)}


def test_rates_match_reference_projected_gradient_descent(corpus, classifier):
    weights = {"big": 0, "mid": 1, "small": 3}
    plan = Mixture.fit(
        corpus, classifier, weights, 20_000, max_steps=12, tolerance=0
    ).plan()
    rows = plan.collect()
    posteriors = np.array([row.posteriors for row in rows])
    tokens = posteriors * [[row.n_tokens] for row in rows]
    rates = np.ones(len(rows))
    for _ in range(12):
        gradients = (rates @ tokens - [0, 5_000, 15_000]) / tokens.sum(axis=0)
        rates = np.maximum(0, rates - posteriors @ gradients)
    assert [row.rate for row in rows] == pytest.approx(rates, abs=1e-6)
    assert min(rates) == 0


def test_sample_matches_target_mix_and_unweighted_domains_keep_their_share(
    corpus, classifier
):
    mixture = Mixture.fit(corpus, classifier, {"big": 1, "small": 1, "absent": 5})
    assert mixture.expected_tokens == pytest.approx(mixture.target_tokens, rel=1e-3)
    assert mixture.target_tokens["big"] == mixture.target_tokens["small"]
    assert mixture.target_tokens["mid"] == pytest.approx(200 * 30, rel=0.02)

    plan = mixture.plan().collect()
    sampled_counts = Counter(row.doc_id for row in mixture.sample().collect())
    assert sampled_counts == {row.doc_id: row.copies for row in plan if row.copies}
    sampled_tokens = sum(
        row.copies * row.n_tokens * np.array(row.posteriors) for row in plan
    )
    assert sampled_tokens == pytest.approx(
        list(mixture.target_tokens.values()), rel=0.1
    )


def test_satisfies_domain_and_source_weights_jointly(spark, corpus, classifier):
    # The "hot" source contains 80% of the "big" domain and 20% of the other documents.
    is_hot = F.expr("if(lang = 'big', doc_id % 5 > 0, doc_id % 5 = 0)")
    docs = corpus.withColumn(
        "source", F.when(is_hot, "hot").when(F.expr("doc_id % 3 > 0"), "cold")
    )
    weights = make_weights_df(spark, hot=1, cold=2, absent=9)
    mixture = Mixture.fit(
        docs,
        classifier,
        dict.fromkeys(LETTERS_BY_SOURCE, 1),
        source_weights=weights,
        max_steps=12,
    )
    rows = mixture.plan().join(docs, "doc_id").collect()
    assert expected_tokens(rows) == pytest.approx([31_800 / 3] * 3, rel=1e-3)
    hot_rows, cold_rows, null_source_rows = (
        [row for row in rows if row.source == s] for s in ("hot", "cold", None)
    )
    assert 2 * expected_tokens(hot_rows).sum() == pytest.approx(
        expected_tokens(cold_rows).sum(), rel=2e-3
    )
    original_tokens = sum(row.n_tokens for row in null_source_rows)
    assert expected_tokens(null_source_rows).sum() == pytest.approx(
        original_tokens, rel=2e-3
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_matches_per_source_weights_for_high_cardinality_sources(spark):
    rng = random.Random(1)
    source_sizes = {"hot": 2_500, **{f"site {n}": 1 + n % 3 for n in range(2_500)}}
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    texts = (prose(rng, rng.randint(1, 9), "ab") for _ in sources)
    docs = documents(
        spark, ((n, text, None, sources[n]) for n, text in enumerate(texts))
    )
    single_domain_classifier = DomainClassifier.fit(docs, F.col("lang"))
    mixture = Mixture.fit(
        docs,
        single_domain_classifier,
        {},
        50_000,
        compute_smoothed_source_weights(docs, 0.5),
    )
    tokens_by_source = Counter()
    for row in mixture.plan().collect():
        tokens_by_source[sources[row.doc_id]] += row.rate * row.n_tokens
    tokens_per_weight = 50_000 / sum(size**0.5 for size in source_sizes.values())
    targets = {
        source: tokens_per_weight * size**0.5 for source, size in source_sizes.items()
    }
    assert dict(tokens_by_source) == pytest.approx(targets, rel=2e-3)


def test_conflicting_targets_converge_to_midpoint_and_log_warning(spark, caplog):
    rng = random.Random(0)
    labels = ["big", "mid"] * 50
    rows = (
        (n, prose(rng, 60, LETTERS_BY_SOURCE[label]), label, label)
        for n, label in enumerate(labels)
    )
    docs = documents(spark, rows)
    classifier = DomainClassifier.fit(docs, F.col("lang"))
    uniform_weights = make_weights_df(spark, big=1, mid=1)
    mixture = Mixture.fit(
        docs, classifier, {"big": 3, "mid": 1}, source_weights=uniform_weights
    )
    assert mixture.expected_tokens == pytest.approx({"big": 3_750, "mid": 2_250})
    assert "misses its targets" in caplog.text


def test_assigns_rates_to_edge_case_rows_and_preserves_schema(
    odd_documents, classifier
):
    mixture = Mixture.fit(
        odd_documents, classifier, dict.fromkeys(LETTERS_BY_SOURCE, 1), max_steps=3
    )
    plan = mixture.plan()
    expected = [
        (doc_id, len(split_on_whitespace(text)))
        for doc_id, text in make_edge_case_rows()
    ]
    assert Counter(collect_sorted_rows(plan, "doc_id", "n_tokens")) == Counter(expected)
    sample = mixture.sample()
    assert sample.dtypes == odd_documents.dtypes
    assert sample.count() == sum(row.copies for row in plan.collect())


def test_unlabelled_or_empty_input_is_unchanged(odd_documents, no_documents):
    assert collect_sorted_rows(
        jobs.fit_mixture(odd_documents).sample()
    ) == collect_sorted_rows(odd_documents)
    assert jobs.fit_mixture(no_documents).plan().count() == 0


def test_rejects_negative_weights_and_too_many_domains(
    spark, corpus, classifier, monkeypatch
):
    with pytest.raises(ValueError, match="negative"):
        Mixture.fit(corpus, classifier, {"big": -1})
    with pytest.raises(ValueError, match="negative"):
        docs = corpus.withColumn("source", F.col("lang"))
        Mixture.fit(docs, classifier, {}, source_weights=make_weights_df(spark, big=-1))
    monkeypatch.setattr(domains, "MAX_DOMAINS", 2)
    with pytest.raises(ValueError, match="domains"):
        DomainClassifier.fit(corpus, F.col("lang"))
