"""Build the review fact table with interchangeable sentiment scorers.

Reviews whose message is too short to be eligible are retained, with null message, sentiment,
score and topics.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_mart.functions import model_io, sentiment
from commerce_mart.functions.nulls import present
from commerce_mart.operators.frames import max_row_per_key, union_all
from commerce_mart.operators.joins import skew_join
from commerce_mart.workspace import checkpoint

MESSAGE_COL = "review_comment_message"
ANSWERED_AT_COL = "review_answer_timestamp"
REVIEW_COLUMNS = ("review_id", "order_id", "review_score", MESSAGE_COL)


def has_valid_stars() -> Column:
    return F.col("review_score").between(1, 5)


def sentiment_from_stars() -> Column:
    """Map the star rating to a sentiment label, or null if the rating is outside 1 to 5."""
    stars = F.col("review_score")
    return (
        F.when(stars.between(1, 2), "negative")
        .when(stars == 3, "neutral")
        .when(stars.between(4, 5), "positive")
    )


def is_eligible_for_scoring() -> Column:
    """Check whether a message has enough content to justify a model call."""
    return sentiment.is_eligible(F.col(MESSAGE_COL)) & sentiment.has_min_content_length(
        F.col(MESSAGE_COL)
    )


def mask_ineligible_messages(reviews: DataFrame) -> DataFrame:
    """Select the base review columns and set ineligible messages to null."""
    masked_message = F.when(
        sentiment.is_eligible(F.col(MESSAGE_COL)), F.col(MESSAGE_COL)
    )
    return reviews.select(*REVIEW_COLUMNS).withColumn(MESSAGE_COL, masked_message)


def build_review_fact(messages: DataFrame, verdict: Column) -> DataFrame:
    """Add the verdict fields to the output of `mask_ineligible_messages`.

    Messages below the minimum content length get a neutral verdict.
    """
    final_verdict = (
        F.when(F.col(MESSAGE_COL).isNull(), None)
        .when(sentiment.has_min_content_length(F.col(MESSAGE_COL)), verdict)
        .otherwise(sentiment.neutral_verdict())
    )
    return messages.withColumn("verdict", final_verdict).select(
        *REVIEW_COLUMNS, "verdict.*"
    )


def score_with_lexicon(
    reviews: DataFrame, lexicon: sentiment.Lexicon = sentiment.PORTUGUESE_LEXICON
) -> DataFrame:
    """Score reviews by lexicon match counts. Streaming-safe, with no shuffle or Python UDF."""
    matched_words = F.col("found")
    features = {
        "praise": sentiment.count_matching_words(matched_words, lexicon.positive),
        "complaints": sentiment.count_matching_words(matched_words, lexicon.negative),
        "topics": F.array_intersect(
            F.lit(list(lexicon.topics)).cast("array<string>"), matched_words
        ),
    }
    messages = (
        mask_ineligible_messages(reviews)
        .withColumn(
            "found", sentiment.extract_lexicon_words(F.col(MESSAGE_COL), lexicon)
        )
        .withColumns(features)
    )
    return build_review_fact(messages, sentiment.lexicon_verdict(*map(F.col, features)))


def score_with_function(reviews: DataFrame, scorer: Callable[[str], str]) -> DataFrame:
    """Score eligible messages with a function that returns JSON with sentiment, score and topics.

    If the function returns anything else, the review is retained with null verdict fields.
    """

    @F.udf("string", useArrow=True)
    def score_message(message):
        return None if message is None else scorer(message)

    # Mark the UDF nondeterministic so Spark does not reorder it or evaluate it once per field.
    scorer_output = score_message.asNondeterministic()(MESSAGE_COL)
    return (
        mask_ineligible_messages(reviews)
        .withColumn("returned", scorer_output)
        .withColumn("answer", model_io.parse_answer(F.col("returned")))
        .withColumn("verdict", model_io.extract_verdict(F.col("answer")))
        .select(*REVIEW_COLUMNS, "verdict.*")
    )


def score_within_budget(
    reviews: DataFrame,
    budget: int,
    score_fn: Callable[[DataFrame], DataFrame] = score_with_lexicon,
    drop_overflow: bool = False,
) -> DataFrame:
    """Score only the first `budget` eligible reviews, ordered by review ID.

    Ineligible reviews are always retained and do not count toward the budget. Eligible reviews
    over the budget keep their message and get no verdict, or are dropped if `drop_overflow` is set.
    """
    reviews = reviews.select(*REVIEW_COLUMNS)
    is_eligible = sentiment.is_eligible(F.col(MESSAGE_COL))
    sorted_eligible = reviews.filter(is_eligible).orderBy(
        *map(F.asc_nulls_last, REVIEW_COLUMNS)
    )
    # Without the checkpoint Spark may score the first rows of every partition before the limit.
    selected = checkpoint(sorted_eligible.limit(budget))
    result_dfs = [score_fn(selected), reviews.filter(~is_eligible).drop(MESSAGE_COL)]
    if not drop_overflow:
        # Only reviews up to the highest selected ID need to be shuffled for exceptAll.
        is_after_cutoff = (
            F.col("review_id") > selected.agg(F.max("review_id")).first()[0]
        )
        result_dfs.append(reviews.filter(is_eligible & is_after_cutoff))
        result_dfs.append(
            reviews.filter(is_eligible & ~is_after_cutoff.eqNullSafe(True)).exceptAll(
                selected
            )
        )
    return union_all(result_dfs)


def model_requests(reviews: DataFrame, excerpt_length: int | None = None) -> DataFrame:
    """Build the prompt and request body for each review eligible for model scoring.

    Prompts include the full message unless `excerpt_length` is set to cap the cost per request.
    """
    message = F.col(MESSAGE_COL)
    excerpt = (
        message if excerpt_length is None else F.substring(message, 1, excerpt_length)
    )
    return (
        reviews.filter(is_eligible_for_scoring())
        .select("review_id", "order_id", model_io.prompt(excerpt).alias("prompt"))
        .withColumn("request_body", model_io.request_body(F.col("prompt")))
    )


def parse_replies(df: DataFrame) -> DataFrame:
    """Parse `reply` into `extracted` and `verdict` columns. A null reply means the call failed."""
    parsed_verdict = F.when(
        F.col("extracted").isNotNull(), model_io.extract_verdict(F.col("answer"))
    )
    return (
        df.withColumn("extracted", model_io.extract_json_object(F.col("reply")))
        .withColumn("answer", model_io.parse_answer(F.col("extracted")))
        .withColumn("verdict", parsed_verdict.otherwise(sentiment.error_verdict()))
        .drop("answer")
    )


def unwrap_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed body as `document` and the model's text as `reply`, null for failed calls."""
    body = F.when(F.col("http_status") == 200, F.col("body"))
    parsed = responses.withColumn("document", model_io.parse_response(body))
    return parsed.withColumn("reply", model_io.extract_reply_text(F.col("document")))


def score_from_responses(reviews: DataFrame, responses: DataFrame) -> DataFrame:
    """Score each review from the stored response of its latest successful model call."""
    calls = unwrap_responses(responses.filter(present("review_id")))
    calls = calls.withColumn("succeeded", F.col("reply").isNotNull())
    latest_calls = max_row_per_key(
        calls, ["review_id"], ("succeeded", "called_at", "call_id", "reply")
    )
    verdicts = parse_replies(latest_calls).select("review_id", "verdict")
    messages = skew_join(
        mask_ineligible_messages(reviews), verdicts, "review_id", "left"
    )
    return build_review_fact(messages, F.coalesce("verdict", sentiment.error_verdict()))
