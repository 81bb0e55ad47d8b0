"""Streaming aggregations and joins over orders and their reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_mart.functions.nulls import present
from commerce_mart.functions.times import (
    calendar_date,
    hours_between,
    parse_timestamp,
    seconds_between,
)
from commerce_mart.mart.orders import DELIVERED, PURCHASED_AT_COL
from commerce_mart.mart.reviews import ANSWERED_AT_COL
from commerce_mart.operators.frames import deduplicate_within_batches

# Must not change when resuming from a checkpoint, because the state is keyed by salt.
REVIEW_SALTS = 8

_SECONDS_PER_DAY = 24 * 3600


def daily_orders(orders: DataFrame) -> DataFrame:
    """Return the distinct order count and the first and last purchase time per purchase date.

    Each order is counted once per date. Later duplicates may have a different time of day, so the
    first and last purchase times are computed over all rows.
    """
    purchases = (
        orders.filter(present("order_id", "order_status"))
        .select("order_id", parse_timestamp(F.col(PURCHASED_AT_COL)).alias("time"))
        .filter(present("time"))
        .withColumn("purchase_date", calendar_date("time"))
    )
    distinct_orders = deduplicate_within_batches(
        purchases.select("purchase_date", "order_id")
    ).dropDuplicates()
    return (
        distinct_orders.unionByName(
            purchases.drop("order_id"), allowMissingColumns=True
        )
        .groupBy("purchase_date")
        .agg(
            F.count("order_id").alias("order_count"),
            F.min("time").alias("first_purchase"),
            F.max("time").alias("last_purchase"),
        )
    )


def join_deliveries_to_reviews(
    orders: DataFrame, reviews: DataFrame, within_days: int
) -> DataFrame:
    """Join distinct deliveries to distinct reviews answered up to `within_days` after delivery.

    Either side may arrive first. The join key includes the order and a time bucket, so only rows
    close in time are compared. Reviews are also salted into REVIEW_SALTS values, because Spark
    cannot split a hot key in a stateful join. Deliveries are held in state unsalted and replicated
    only to the salts that their order's reviews use, which for most orders is just one.
    """

    def get_time_bucket(time_col: str, offset_days: int = 0) -> Column:
        # A bucket spans several join windows, so few deliveries need state in two buckets.
        return F.floor(
            (F.unix_date(calendar_date(time_col)) + offset_days) / (4 * within_days + 1)
        )

    deliveries = orders.select(
        "order_id", parse_timestamp(F.col(DELIVERED)).alias("delivered_at")
    )
    time_buckets = F.sequence(
        get_time_bucket("delivered_at"), get_time_bucket("delivered_at", within_days)
    )
    deliveries = deduplicate_within_batches(deliveries.dropna()).dropDuplicates()
    answered_reviews = reviews.filter(present("order_id", ANSWERED_AT_COL)).select(
        "order_id",
        "review_id",
        "review_score",
        F.col(ANSWERED_AT_COL).alias("answered_at"),
    )
    salt = F.pmod(F.xxhash64(*answered_reviews.columns), REVIEW_SALTS).cast("int")
    extra_join_keys = {"period": get_time_bucket("answered_at"), "salt": salt}
    # A hash is enough for the salt lookup: a collision only adds a replica that matches no review.
    order_bucket_hash = F.xxhash64("order_id", "period")
    used_salts = answered_reviews.withColumns(extra_join_keys).select(
        order_bucket_hash.alias("order_period"), "salt"
    )
    used_salts = deduplicate_within_batches(used_salts).dropDuplicates()
    answered_reviews = deduplicate_within_batches(answered_reviews).dropDuplicates()
    seconds_to_review = seconds_between("delivered_at", "answered_at")
    return (
        deliveries.withColumn("period", F.explode(time_buckets))
        .join(used_salts, order_bucket_hash == F.col("order_period"))
        .drop("order_period")
        .join(
            answered_reviews.withColumns(extra_join_keys),
            ["order_id", *extra_join_keys],
        )
        .filter(seconds_to_review.between(0, within_days * _SECONDS_PER_DAY))
        .withColumn("hours_to_review", hours_between("delivered_at", "answered_at"))
        .drop(*extra_join_keys)
    )
