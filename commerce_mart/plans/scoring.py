"""Jobs that score reviews with a language model or a custom function.

For jobs that call a backend, `tasks` limits how many Spark tasks call it concurrently. Messages are
sent in full unless truncated to `excerpt_length` code points, which caps the cost of each call.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from commerce_mart.analytics.model_calls import summarize_call_health
from commerce_mart.inference import batch
from commerce_mart.inference.backends import Backend
from commerce_mart.mart import reviews
from commerce_mart.sinks.parquet import replace_table
from commerce_mart.sources.tables import read_input, read_snapshot
from commerce_mart.workspace import resolve_output_folder


def model_requests(
    spark: SparkSession, data_dir: str, excerpt_length: int | None = None
) -> DataFrame:
    """Build the prompt and request body for each review with enough text."""
    return reviews.model_requests(
        read_snapshot(spark, data_dir).reviews, excerpt_length
    )


def model_reply_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sentiment, score and topics from stored model responses, tolerating malformed ones."""
    calls_df = reviews.unwrap_responses(read_input(spark, data_dir, "model_replies"))
    return reviews.parse_replies(calls_df).select(
        "call_id", "review_id", "extracted", "verdict.*"
    )


def model_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the outcomes and billed tokens of stored model calls by hour."""
    return summarize_call_health(read_input(spark, data_dir, "model_replies"))


def fact_reviews_from_replies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the review fact table from stored model responses, without calling the model."""
    responses_df = read_input(spark, data_dir, "model_replies")
    fact_df = reviews.score_from_responses(
        read_snapshot(spark, data_dir).reviews, responses_df
    )
    return replace_table(
        fact_df, f"{resolve_output_folder(spark, output_dir)}/fact_reviews"
    )


def review_scoring_budget(
    spark: SparkSession, data_dir: str, budget: int = 200, drop_overflow: bool = False
) -> DataFrame:
    """Build the review fact table, scoring at most `budget` reviews to cap pay-per-call costs."""
    snapshot = read_snapshot(spark, data_dir)
    return reviews.score_within_budget(
        snapshot.reviews, budget, drop_overflow=drop_overflow
    )


def review_custom_scorer(
    spark: SparkSession, data_dir: str, scorer: Callable[[str], str]
) -> DataFrame:
    """Build the review fact table with a custom `scorer` that maps a message to JSON."""
    return reviews.score_with_function(read_snapshot(spark, data_dir).reviews, scorer)


def model_batch_inference(
    spark: SparkSession,
    data_dir: str,
    backend: Backend,
    output_dir: str | None = None,
    tasks: int | None = None,
    excerpt_length: int | None = None,
) -> DataFrame:
    """Send the prepared prompts to a backend and store the responses."""
    model = batch.BatchModel(
        backend, f"{resolve_output_folder(spark, output_dir)}/model_calls", tasks
    )
    return batch.score_requests(model_requests(spark, data_dir, excerpt_length), model)


def hosted_model_scoring(
    spark: SparkSession,
    data_dir: str,
    backend: Backend,
    output_dir: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Write the review fact table scored by `backend`. On outage, raise and keep the old table."""
    folder = resolve_output_folder(spark, output_dir)
    model = batch.BatchModel(
        backend, f"{folder}/model_calls", tasks, stop_on_outage=True
    )
    fact_df = batch.score_with_model(read_snapshot(spark, data_dir).reviews, model)
    return replace_table(fact_df, f"{folder}/fact_reviews")
