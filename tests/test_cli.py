import json
from datetime import date

import pytest

from commerce_mart.cli import build_parser, main
from commerce_mart.plans.defaults import EXECUTION_ID
from commerce_mart.runs import Run


def test_options_are_converted_to_parameter_types():
    parse = build_parser().parse_args
    assert parse(["customer_rfm", "in", "--as-of", "2024-03-01"]).as_of == date(
        2024, 3, 1
    )
    assert parse(["review_scoring_budget", "in", "--drop-overflow"]).drop_overflow
    assert (
        parse(["review_custom_scorer", "in", "--scorer", "json:dumps"]).scorer
        is json.dumps
    )


@pytest.mark.parametrize("job", ["hosted_model_scoring", "review_custom_scorer"])
def test_scorer_option_is_required(job):
    with pytest.raises(SystemExit):
        build_parser().parse_args([job, "in"])


def test_execution_id_defaults_to_current_time():
    execution_id = build_parser().parse_args(["full_refresh", "in"]).execution_id
    assert Run.from_id(execution_id).time > Run.from_id(EXECUTION_ID).time


def test_save_as_writes_result_to_parquet(spark, odd_dir, tmp_path):
    main(
        [
            "top_products_per_category",
            odd_dir,
            "--places",
            "1",
            "--save-as",
            f"{tmp_path}/top",
        ]
    )
    assert {row.place for row in spark.read.parquet(f"{tmp_path}/top").collect()} == {1}
