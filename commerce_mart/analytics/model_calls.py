"""Health metrics and token usage for hosted model calls, including failed calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_mart.functions.numbers import total
from commerce_mart.functions.times import calendar_date
from commerce_mart.mart.reviews import parse_replies, unwrap_responses


def summarize_call_health(responses: DataFrame) -> DataFrame:
    """Aggregate call counts and billed tokens by day, hour and outcome.

    The outcome is timeout, throttled, http_error, no_reply (a malformed or empty body), no_verdict
    (a reply without a sentiment), or scored. Each failure type needs a different fix.
    """
    status = F.col("http_status")
    outcome = (
        F.when(status.isNull(), "timeout")
        .when(status == 429, "throttled")
        .when(status != 200, "http_error")
        .when(F.isnull("reply"), "no_reply")
        .when(F.isnull("verdict.ai_sentiment"), "no_verdict")
        .otherwise("scored")
    )
    token_totals = (
        total(F.try_variant_get("document", f"$.usage.{name}", "bigint")).alias(name)
        for name in ("input_tokens", "output_tokens")
    )
    return (
        parse_replies(unwrap_responses(responses))
        .groupBy(
            calendar_date("called_at").alias("call_date"),
            F.hour("called_at").alias("call_hour"),
            outcome.alias("outcome"),
        )
        .agg(F.count("*").alias("calls"), *token_totals)
    )
