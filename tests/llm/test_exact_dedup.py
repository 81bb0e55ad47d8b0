import re

import pytest
from pyspark.sql import functions as F

from commerce_mart.llm import jobs, sql
from commerce_mart.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
)
from tests.llm.support import assert_matches_sql, documents
from tests.support import get_query_plan, collect_sorted_rows


def test_job_matches_reference_sql(spark, sample_dir):
    marked_df = jobs.exact_dedup(spark, sample_dir)
    assert_matches_sql(
        marked_df, sql.EXACT_DUPLICATES, "documents", f"{sample_dir}/documents.parquet"
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(marked_df))


@pytest.mark.parametrize("heavy_share", [0.001, 0.1, 0.9])
def test_edge_cases_match_across_heavy_hitter_thresholds(
    odd_documents, odd_documents_path, heavy_share
):
    marked_df = mark_exact_duplicates(odd_documents, heavy_share)
    assert_matches_sql(marked_df, sql.EXACT_DUPLICATES, "documents", odd_documents_path)

    deduplicated_df = drop_exact_duplicates(odd_documents, heavy_share)
    assert deduplicated_df.dtypes == odd_documents.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id") == collect_sorted_rows(
        marked_df.where("kept"), "doc_id"
    )


def test_ignores_only_ascii_case_and_keeps_largest_id(spark):
    docs = documents(spark, enumerate(["Ça Va", "Ça va", "ça va", None, "", " "]))
    assert collect_sorted_rows(
        mark_exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (0, 1, 2, False),
        (1, 1, 2, True),
        (2, 2, 1, True),
        (3, 4, 2, False),
        (4, 4, 2, True),
        (5, 5, 1, True),
    ]


def test_find_heavy_hitters_returns_exactly_the_groups_above_threshold(spark):
    id_col = F.col("id")
    digest = (
        F.when(id_col % 3 == 0, "a third")
        .when(id_col % 99 == 1, "just heavy")
        .when(id_col % 102 == 2, "just light")
        .otherwise(id_col.cast("string"))
    )
    digests = spark.range(99_000, numPartitions=6).select(
        id_col.alias("doc_id"), digest.alias("digest"), id_col.alias("row_id")
    )
    assert collect_sorted_rows(
        find_heavy_hitters(digests, 0.01), "digest", "winner.doc_id", "group_size"
    ) == [
        ("a third", 98_997, 33_000),
        ("just heavy", 98_902, 1_000),
    ]


def test_empty_input_returns_no_rows(no_documents):
    assert (
        mark_exact_duplicates(no_documents).count()
        == drop_exact_duplicates(no_documents).count()
        == 0
    )
