import random
import re
from collections import Counter
from unicodedata import category

import pytest

from commerce_mart.llm import jobs, sql
from commerce_mart.llm.quality_rules import RULES, LabelModel, Rule, apply_quality_rules
from commerce_mart.llm.tables import read_labels
from commerce_mart.llm.text_statistics import compute_text_statistics
from tests.llm.support import (
    assert_matches_sql,
    make_edge_case_texts,
    documents,
    junk,
    prose,
    split_on_whitespace,
)
from tests.support import get_query_plan, collect_sorted_rows

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def test_job_matches_reference_sql_and_unseen_labels(spark, sample_dir):
    report_df = jobs.report_rule_quality(spark, sample_dir)
    path = f"{sample_dir}/documents.parquet"
    assert_matches_sql(
        report_df.select(BASE_COLUMNS), sql.BASE_TEXT_STATISTICS, "documents", path
    )
    assert report_df.where("base_failed and kept").count() == 0
    rows = (
        report_df.where("not base_failed")
        .join(read_labels(spark, sample_dir), "doc_id")
        .collect()
    )
    for label, min_recall in ((1, 0.98), (0, 0.9)):
        predictions = [row.kept for row in rows if row.quality == label]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_edge_case_rows_match_reference_sql(odd_documents, odd_documents_path):
    base_stats_df = apply_quality_rules(odd_documents).select(BASE_COLUMNS)
    assert_matches_sql(
        base_stats_df, sql.BASE_TEXT_STATISTICS, "documents", odd_documents_path
    )


def test_repeated_ngram_word_count_matches_brute_force(spark):
    rng = random.Random(0)
    word_lists = [
        rng.choices(["a", "b", "ab"][: 2 + n % 2], k=n % 45) for n in range(400)
    ]
    expected = {}
    for doc_id, words in enumerate(word_lists):
        ngrams = [words[start : start + 5] for start in range(len(words) - 4)]
        repeated_starts = (
            start for start, ngram in enumerate(ngrams) if ngrams.count(ngram) > 1
        )
        expected[doc_id] = len(
            {start + offset for start in repeated_starts for offset in range(5)}
        )
    stats_df = compute_text_statistics(
        documents(spark, enumerate(map(" \n".join, word_lists)))
    )
    assert dict(collect_sorted_rows(stats_df, "doc_id", "n_repeat_words")) == expected


def test_character_counts_match_python_reference(spark):
    def is_special_char(char):
        return not category(char).startswith(("L", "M", "N", "Pd", "Pi", "Pf"))

    def compute_expected_counts(words):
        chars = "".join(words)
        return (
            sum(char in "#*$%&|<>" for char in chars),
            sum(category(char)[0] in "LM" for char in chars),
            sum(category(char) == "Lu" for char in chars),
            sum(word[-1] in ".!?。" for word in words),
            sum(
                any(map(is_special_char, set(word) - set(".,;:!?'\"()")))
                for word in words
            ),
        )

    texts = [*make_edge_case_texts(400, 60), "aB#c. x«y»-z 中。 e.g.x iPhone7?"]
    count_columns = "n_symbols n_letters n_capitals n_sentences n_odd_words".split()
    counts_df = (
        compute_text_statistics(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .select(count_columns)
    )
    assert counts_df.collect() == [
        compute_expected_counts(split_on_whitespace(text)) for text in texts
    ]


def test_query_plan_splits_text_once_without_python_udfs(odd_documents):
    plan = get_query_plan(compute_text_statistics(odd_documents))
    assert not re.search("Python|Arrow|Pandas", plan)
    assert plan.count("regexp_extract_all(text") == plan.count("arrays_zip") == 1
    assert plan.count("{Ll}") == 1


def test_label_model_recovers_rule_accuracies_without_labels():
    rng = random.Random(0)
    sensitivities = (0.95, 0.9, 0.7, 0.99)
    specificities = (0.9, 0.6, 0.8, 0.5)
    vote_counts = Counter()
    for _ in range(60_000):
        true_label, accuracies = (
            (1, sensitivities) if rng.random() < 0.7 else (-1, specificities)
        )
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        vote_counts[tuple(vote * (rng.random() < 0.8) for vote in votes)] += 1
    model = LabelModel.fit(vote_counts, 4)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good + model.right_on_bad == pytest.approx(
        sensitivities + specificities, abs=0.03
    )


def test_uninformative_rule_is_outvoted(spark):
    rng = random.Random(0)
    docs_df = documents(
        spark, ((n, (prose if n % 5 else junk)(rng, 40 + n)) for n in range(300))
    )
    result_df = apply_quality_rules(
        docs_df, {**RULES, "coin": Rule("n_words % 2 = 0", "n_words % 2 = 1")}
    )
    assert all(row.kept == (row.doc_id % 5 > 0) for row in result_df.collect())
    assert result_df.where("kept and objections = 'coin'").count() > 100


def test_keeps_all_clean_documents_and_handles_empty_input(spark, no_documents):
    rng = random.Random(0)
    docs_df = documents(spark, ((n, prose(rng, 10 + n)) for n in range(300)))
    assert apply_quality_rules(docs_df).where("kept").count() == 300
    assert apply_quality_rules(no_documents).count() == 0
