import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from commerce_mart.llm import factorisation, jobs
from commerce_mart.llm.factorisation import FactorisationMachine, SparseRows
from commerce_mart.llm.quality_model import QualityModel, is_held_out
from commerce_mart.llm.tables import read_documents, read_labels
from commerce_mart.operators.frames import create_literal_df
from tests.llm.support import documents, junk, make_edge_case_rows, prose
from tests.support import collect_sorted_rows


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, quality int")


def test_sum_of_squares_matches_explicit_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(
        np.array([0.3]), rng.normal(size=9), rng.normal(size=(9, 4))
    )
    features = np.array([1, 4, 7, 8])
    values = rng.normal(size=4)
    pairs = combinations(model.factors[features] * values[:, None], 2)
    log_odds = 0.3 + model.weights[features] @ values + sum(a @ b for a, b in pairs)

    batch_with_empty_row = SparseRows(features, values, np.array([0, 0, 4]))
    expected = 1 / (1 + np.exp(-np.array([0.3, log_odds])))
    assert model.probabilities(batch_with_empty_row) == pytest.approx(expected)


def test_factorisation_machine_learns_xor_interaction(monkeypatch):
    monkeypatch.setattr(factorisation, "_FACTOR_RATE", 0.2)
    bits = np.random.default_rng(0).integers(2, size=(400, 2))
    rows = SparseRows((bits + [0, 2]).ravel(), np.ones(800), np.arange(0, 801, 2))
    xor_labels = (bits[:, 0] ^ bits[:, 1]).astype(float)
    model = FactorisationMachine.fit(rows, xor_labels, feature_count=4, rank=2)
    assert np.abs(model.probabilities(rows) - xor_labels).max() < 0.2


def test_classifier_predicts_held_out_labels(spark, sample_dir):
    scored_df = jobs.quality_classifier(spark, sample_dir)
    assert scored_df.schema.simpleString() == (
        "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    rows = scored_df.join(read_labels(spark, sample_dir), "doc_id", "left").collect()
    assert len(rows) == read_documents(spark, sample_dir).count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label, min_recall in ((1, 0.97), (0, 0.8)):
        predictions = [
            row.predicted for row in rows if row.held_out and row.quality == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, sample_dir, tmp_path
):
    docs_df = read_documents(spark, sample_dir)
    flipped_quality = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = read_labels(spark, sample_dir).withColumn("quality", flipped_quality)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    masked_df = docs_df.withColumns(
        {"lang": F.lit("xx"), "source": F.lit("none")}
    ).repartition(3)
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")

    negated_ids_df = masked_df.withColumn("doc_id", -F.col("doc_id"))
    masked_scores = dict(
        jobs.fit_quality_model(spark, str(tmp_path)).score(negated_ids_df).collect()
    )
    baseline_scores = dict(
        jobs.fit_quality_model(spark, sample_dir).score(docs_df).collect()
    )
    assert {-doc_id: score for doc_id, score in masked_scores.items()} == pytest.approx(
        baseline_scores
    )


def test_model_learns_labels_that_depend_only_on_word_features(spark):
    rng = random.Random(0)
    spam_words = ["cheap", "pills", "bonus"]
    neutral_words = ["river", "stone", "light"]
    texts = (
        f"{prose(rng, 40)} {rng.choice(neutral_words if n % 2 else spam_words)}"
        for n in range(1_000)
    )
    docs_df = documents(spark, enumerate(texts))
    model = QualityModel.fit(
        docs_df, make_labels_df(spark, [(n, n % 2) for n in range(800)])
    )
    held_out_scores = model.score(docs_df.filter("doc_id >= 800")).collect()
    assert sum(
        (score >= 0.5) == doc_id % 2 for doc_id, score in held_out_scores
    ) >= 0.9 * len(held_out_scores)


def test_scores_all_edge_case_rows_and_preserves_columns(spark, odd_documents):
    rng = random.Random(0)
    examples = [(n, (prose if n % 4 else junk)(rng, 20 + n)) for n in range(100, 200)]
    edge_case_labels = [
        (None, 0),
        (0, None),
        (1, 7),
        (50, 1),
        (50, 0),
        (50, 1),
        (999, 0),
    ]
    labels_df = make_labels_df(
        spark, [*((n, int(n % 4 > 0)) for n, _ in examples), *edge_case_labels]
    )
    training_df = documents(spark, [*examples, *make_edge_case_rows()])
    model = QualityModel.fit(
        training_df, labels_df, ["n_chars", "source"], max_training_rows=80
    )

    scored_df = model.score(odd_documents, keep=["text", "a.b", "score"])
    assert scored_df.columns == ["text", "a.b", "score"]
    scores = [row.score for row in scored_df.collect()]
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for score in scores
    )

    accepted_df = model.drop_rejected(odd_documents)
    assert accepted_df.dtypes == odd_documents.dtypes
    assert accepted_df.count() == sum(score >= 0.3 for score in scores)
    unseen_df = documents(spark, [(1, prose(rng, 90)), (2, junk(rng, 90))])
    assert collect_sorted_rows(model.drop_rejected(unseen_df), "doc_id") == [(1,)]


def test_model_fitted_without_labels_rejects_nothing(
    spark, odd_documents, no_documents
):
    model = QualityModel.fit(no_documents, make_labels_df(spark, []))
    assert set(collect_sorted_rows(model.score(odd_documents), "score")) == {(0.5,)}
    assert model.drop_rejected(no_documents).count() == 0
