"""Check that every job with a reference SQL statement returns the same result as that statement."""

from functools import partial

import pytest

from commerce_mart.plans import sql
from commerce_mart.plans.catalogue import discover_jobs
from tests.support import assert_matches_sql

# Non-default job options that the reference SQL assumes.
OPTIONS = {
    "model_requests": {"excerpt_length": 500},
    "review_scoring_budget": {"drop_overflow": True},
}
JOBS = {
    name: partial(job, **OPTIONS.get(name, {}))
    for name, job in discover_jobs().items()
    if sql.has_statement(name)
}


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(
        JOBS[name](spark, sample_dir), sql.load_statement(name), sample_dir
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_edge_case_rows(spark, odd_dir, name):
    assert_matches_sql(JOBS[name](spark, odd_dir), sql.load_statement(name), odd_dir)


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        JOBS[name](spark, empty_dir), sql.load_statement(name), empty_dir
    )
