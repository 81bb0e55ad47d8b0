"""Buyer RFM (recency, frequency, monetary) analysis and cohort retention."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commerce_mart.functions.numbers import as_double, safe_divide
from commerce_mart.functions.times import month_start
from commerce_mart.mart.dimensions import BUYER_ID_COL, with_known_buyer
from commerce_mart.mart.orders import (
    PURCHASED_AT_COL,
    aggregate_item_totals,
    with_totals,
)
from commerce_mart.operators.sequences import OrderedGroups
from commerce_mart.workspace import checkpoint

SCORE_LEVELS = 5


def compute_rfm_metrics(
    orders: DataFrame, customers: DataFrame, items: DataFrame, as_of: date
) -> DataFrame:
    """Compute each buyer's days since last order, order count and total price from dated orders."""
    purchases = with_known_buyer(
        with_totals(orders, aggregate_item_totals(items)), customers
    )
    return purchases.groupBy(BUYER_ID_COL).agg(
        F.datediff(F.lit(as_of), F.max(PURCHASED_AT_COL)).alias("recency_days"),
        F.count("*").alias("frequency"),
        F.sum("total_price").alias("monetary"),
    )


def compute_rfm_scores(rfm_metrics: DataFrame) -> DataFrame:
    """Score each `compute_rfm_metrics` metric from 1 to 5 by the share of buyers who rank lower.

    Ties get the same score. To avoid ranking every buyer, up to four score thresholds per metric
    are derived from a histogram of its distinct values, and buyers are compared against those.
    """
    buyers = checkpoint(rfm_metrics)
    metric_exprs = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("frequency"),
        "monetary_score": F.col("monetary"),
    }
    unpivoted = buyers.withColumns(metric_exprs).unpivot(
        [], list(metric_exprs), "score", "merit"
    )
    histogram = OrderedGroups.of(
        unpivoted.groupBy("score", "merit").count(), ["merit"], "score"
    )
    count_below = F.col("up_to") - F.col("count")
    score_bucket = F.floor(
        safe_divide(SCORE_LEVELS * count_below, F.lit(buyers.count()))
    )
    thresholds = (
        histogram.running_sum(up_to=F.col("count"))
        .rows.filter(score_bucket > 0)
        .groupBy("score", score_bucket.alias("bonus"))
        .agg(F.min("merit"))
        .collect()
    )
    scores = dict.fromkeys(metric_exprs, F.lit(1))
    for name, bucket, threshold in sorted(thresholds):
        scores[name] = F.when(
            metric_exprs[name] >= F.lit(threshold), 1 + bucket
        ).otherwise(scores[name])
    return buyers.withColumns(scores).withColumn("monetary", as_double("monetary"))


def compute_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly active buyers and retention for cohorts defined by first purchase month."""
    # The set size is bounded by the number of calendar months, not by the buyer's order count.
    active_months = F.collect_set(month_start(PURCHASED_AT_COL)).alias("months")
    buyers = (
        with_known_buyer(orders, customers).groupBy(BUYER_ID_COL).agg(active_months)
    )
    activity = buyers.select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # Every buyer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max(F.count("*")).over(Window.partitionBy("cohort_month"))
    return (
        activity.groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_buyers"), cohort_size.alias("cohort_size"))
        .withColumn("retention", safe_divide("active_buyers", "cohort_size"))
    )
