"""Reports on seller performance, deliveries and buyer feedback."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from commerce_mart.analytics import delivery, feedback, sellers
from commerce_mart.mart.orders import clean_orders, get_dated_orders
from commerce_mart.mart.reviews import score_with_lexicon
from commerce_mart.mart.shipments import build_snapshot_shipments
from commerce_mart.plans.defaults import FIRST_DAY, LAST_DAY
from commerce_mart.sources.tables import read_snapshot


def seller_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers by revenue to measure concentration among the largest."""
    return sellers.compute_revenue_concentration(read_snapshot(spark, data_dir).items)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's volume, revenue, late delivery rate and mean rating."""
    snapshot = read_snapshot(spark, data_dir)
    return sellers.build_scorecard(
        clean_orders(snapshot.orders), snapshot.items, snapshot.reviews
    )


def seller_rating_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seller ratings as of each order's purchase time, excluding later reviews."""
    snapshot = read_snapshot(spark, data_dir)
    return sellers.compute_rating_at_purchase(
        get_dated_orders(snapshot.orders), snapshot.items, snapshot.reviews
    )


def delivery_performance_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery times and late delivery rate per customer state and purchase month."""
    snapshot = read_snapshot(spark, data_dir)
    return delivery.compute_performance_by_state(
        get_dated_orders(snapshot.orders), snapshot.customers
    )


def open_order_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count open and overdue orders at the end of each day, including those never delivered."""
    snapshot = read_snapshot(spark, data_dir)
    return delivery.compute_open_order_backlog(
        get_dated_orders(snapshot.orders), snapshot.customers, first_day, last_day
    )


def late_delivery_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each late order's lead time and attribute the delay to the seller or carrier."""
    snapshot = read_snapshot(spark, data_dir)
    return delivery.attribute_late_deliveries(
        clean_orders(snapshot.orders), snapshot.orders, snapshot.items
    )


def shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, distance, freight and delivery time by seller state and customer state."""
    return delivery.summarize_shipping_lanes(
        build_snapshot_shipments(read_snapshot(spark, data_dir))
    )


def review_score_by_delay(
    spark: SparkSession, data_dir: str, widest_delay: int = 15
) -> DataFrame:
    """Aggregate star ratings and sentiment by delivery delay."""
    snapshot = read_snapshot(spark, data_dir)
    scored_reviews_df = score_with_lexicon(snapshot.reviews)
    return feedback.summarize_scores_by_delay(
        scored_reviews_df, clean_orders(snapshot.orders), widest_delay
    )


def sentiment_vs_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate lexicon-based sentiment against buyers' star ratings."""
    return feedback.crosstab_sentiment_by_stars(
        score_with_lexicon(read_snapshot(spark, data_dir).reviews)
    )


def topic_sentiment_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review sentiment by topic and product category."""
    snapshot = read_snapshot(spark, data_dir)
    return feedback.summarize_topic_sentiment(
        score_with_lexicon(snapshot.reviews), snapshot.items, snapshot.products
    )
