"""Review fact table reports on delivery delays, categories and sentiment scorer agreement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_mart.functions.numbers import safe_divide
from commerce_mart.functions.sentiment import TOPIC_SEPARATOR
from commerce_mart.mart.dimensions import CATEGORY_COL
from commerce_mart.mart.orders import get_order_categories
from commerce_mart.mart.reviews import has_valid_stars, sentiment_from_stars
from commerce_mart.operators.joins import skew_join


def summarize_scores_by_delay(
    scored_reviews: DataFrame, orders: DataFrame, max_delay_days: int
) -> DataFrame:
    """Aggregate star ratings and sentiment by days of delay, clamped to +/-`max_delay_days`."""
    delay = F.col("delivery_delay_days")
    clamped_delay = (
        F.when(delay < -max_delay_days, -max_delay_days)
        .when(delay > max_delay_days, max_delay_days)
        .otherwise(delay)
    )
    delays = orders.select("order_id", clamped_delay.alias("delay_days"))
    return (
        skew_join(scored_reviews.filter(has_valid_stars()), delays, "order_id")
        .groupBy("delay_days")
        .agg(
            F.count("*").alias("review_count"),
            F.avg("review_score").alias("avg_score"),
            safe_divide(F.count_if(F.col("review_score") <= 2), F.count("*")).alias(
                "low_score_share"
            ),
            F.count("ai_sentiment").alias("scored_reviews"),
            safe_divide(_count("negative"), F.count("ai_sentiment")).alias(
                "negative_share"
            ),
        )
    )


def crosstab_sentiment_by_stars(scored_reviews: DataFrame) -> DataFrame:
    """Cross-tabulate star ratings and text sentiment, with the agreement rate per rating."""
    matches_rating = F.col("ai_sentiment") == sentiment_from_stars()
    return scored_reviews.groupBy("review_score").agg(
        *(
            _count(label).alias(f"{label}_count")
            for label in ("positive", "neutral", "negative")
        ),
        F.count_if(F.isnull("ai_sentiment")).alias("unscored_count"),
        F.avg(matches_rating.cast("int")).alias("agreement"),
    )


def summarize_topic_sentiment(
    scored_reviews: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate review sentiment by category and topic. A review counts once for each category in
    its order.

    Reviews are pre-aggregated by order and topic to limit join fan-out: however many reviews and
    items an order has, it joins at most one row per topic to one row per category.
    """
    stars = F.when(has_valid_stars(), F.col("review_score"))
    topics = F.split(F.nullif("ai_topics", F.lit("")), TOPIC_SEPARATOR)
    order_topics = (
        scored_reviews.withColumn("topic", F.explode(topics))
        .groupBy("order_id", "topic")
        .agg(
            F.count("*").alias("mentions"),
            _count("positive").alias("positive"),
            _count("negative").alias("negative"),
            F.sum(stars).alias("stars"),
            F.count(stars).alias("ratings"),
        )
    )
    return (
        skew_join(order_topics, get_order_categories(items, products), "order_id")
        .groupBy(CATEGORY_COL, "topic")
        .agg(
            F.sum("mentions").alias("mentions"),
            F.sum("positive").alias("positive_count"),
            F.sum("negative").alias("negative_count"),
            safe_divide(F.sum("positive") - F.sum("negative"), F.sum("mentions")).alias(
                "net_sentiment"
            ),
            safe_divide(F.sum("stars"), F.sum("ratings")).alias("avg_score"),
        )
    )


def _count(label: str) -> Column:
    return F.count_if(F.col("ai_sentiment") == label)
