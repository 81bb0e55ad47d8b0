"""Jobs that train a model on historical data and apply it to later data in a single run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from commerce_mart.analytics.buyers import compute_rfm_metrics
from commerce_mart.learning import delivery, demand, recommendations
from commerce_mart.learning.freight import fit_freight_tariff
from commerce_mart.learning.segments import segment_buyers
from commerce_mart.learning.sentiment import predict_sentiment
from commerce_mart.learning.topics import discover_topics
from commerce_mart.mart.orders import get_dated_orders
from commerce_mart.mart.shipments import build_snapshot_shipments
from commerce_mart.plans.defaults import FORECAST_START, REPORT_DATE, TRAINING_END
from commerce_mart.sources.tables import read_snapshot


def learned_review_sentiment(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Train a sentiment model on earlier reviews labelled by star rating and score later ones."""
    return predict_sentiment(read_snapshot(spark, data_dir).reviews, training_end)


def learned_review_topics(
    spark: SparkSession, data_dir: str, topics: int = 30
) -> DataFrame:
    """Fit a topic model and tag each review with up to three topics."""
    return discover_topics(read_snapshot(spark, data_dir).reviews, topics)


def late_delivery_risk(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Predict at purchase time which orders will arrive after the promised date."""
    return delivery.predict_late_risk(
        delivery.build_order_features(read_snapshot(spark, data_dir), training_end)
    )


def delivery_days_forecast(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Predict at purchase time how many days an order will take to arrive."""
    features = delivery.build_order_features(
        read_snapshot(spark, data_dir), training_end
    )
    return delivery.predict_delivery_days(features)


def freight_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the freight tariff: a base charge plus per-kilogram and per-kilometre rates."""
    snapshot = read_snapshot(spark, data_dir)
    return fit_freight_tariff(build_snapshot_shipments(snapshot), snapshot.products)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    training_end: date = TRAINING_END,
    places: int = 10,
) -> DataFrame:
    """Recommend up to `places` products that each buyer has not yet purchased."""
    snapshot = read_snapshot(spark, data_dir)
    orders_df = get_dated_orders(snapshot.orders)
    purchases_df = recommendations.get_purchases_before(
        orders_df, snapshot.customers, snapshot.items, training_end
    )
    return recommendations.recommend(purchases_df, snapshot.products, places)


def category_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START, weeks: int = 8
) -> DataFrame:
    """Forecast weekly unit sales per product category and return them alongside actuals."""
    snapshot = read_snapshot(spark, data_dir)
    weekly_units_df = demand.aggregate_weekly_units(
        get_dated_orders(snapshot.orders), snapshot.items, snapshot.products, start
    )
    return demand.forecast_demand(weekly_units_df, start, weeks)


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE, segments: int = 5
) -> DataFrame:
    """Cluster buyers by recency, frequency and monetary value (RFM)."""
    snapshot = read_snapshot(spark, data_dir)
    rfm_df = compute_rfm_metrics(
        get_dated_orders(snapshot.orders), snapshot.customers, snapshot.items, as_of
    )
    return segment_buyers(rfm_df, segments)
