"""Seller metrics: sales, on-time delivery and ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_mart.functions.nulls import present
from commerce_mart.functions.numbers import as_double, safe_divide, total
from commerce_mart.mart.orders import DELIVERED, PURCHASED_AT_COL
from commerce_mart.mart.reviews import ANSWERED_AT_COL, has_valid_stars
from commerce_mart.operators.frames import union_all
from commerce_mart.operators.joins import skew_join
from commerce_mart.operators.sequences import OrderedGroups, join_totals_as_of
from commerce_mart.workspace import checkpoint, spool

# Orders with at most this many ratings are joined directly to their sellers, without skew handling.
RATING_SKEW_THRESHOLD = 50


def compute_revenue_concentration(items: DataFrame) -> DataFrame:
    """Rank sellers by descending revenue, with their individual and cumulative revenue shares."""
    sellers = (
        items.filter(present("seller_id"))
        .groupBy("seller_id")
        .agg(total("price").alias("revenue"), (-total("price")).alias("descending"))
    )
    ordered = OrderedGroups.of(sellers, order=["descending", "seller_id"])
    total_revenue = ordered.rows.agg(F.sum("revenue")).scalar()
    return ordered.running_sum(place=F.lit(1), so_far=F.col("revenue")).rows.select(
        "seller_id",
        "place",
        as_double("revenue"),
        safe_divide("revenue", total_revenue).alias("revenue_share"),
        safe_divide("so_far", total_revenue).alias("cumulative_share"),
    )


def build_scorecard(
    orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Aggregate volume, revenue, delay rate and average rating per seller.

    An order and its ratings count once for each of its sellers, regardless of units sold.
    """
    sales = (
        items.filter(present("seller_id"))
        .groupBy("order_id", "seller_id")
        .agg(F.count("*").alias("units"), F.sum("price").alias("revenue"))
    )
    order_ratings = (
        _get_valid_ratings(reviews)
        .groupBy("order_id")
        .agg(F.count("*").alias("ratings"), F.sum("review_score").alias("stars"))
    )
    return (
        skew_join(sales, orders.join(order_ratings, "order_id", "left"), "order_id")
        .groupBy("seller_id")
        .agg(
            F.sum("units").alias("units"),
            as_double(total("revenue")).alias("revenue"),
            F.count("*").alias("order_count"),
            F.count(DELIVERED).alias("delivered_orders"),
            F.count_if("is_delayed").alias("delayed_orders"),
            safe_divide(F.count_if("is_delayed"), F.count(DELIVERED)).alias(
                "delay_rate"
            ),
            total("ratings").alias("rating_count"),
            safe_divide(F.sum("stars"), F.sum("ratings")).alias("avg_rating"),
        )
    )


def compute_rating_at_purchase(
    orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """For each dated order and seller, aggregate the seller's ratings strictly before purchase."""
    sales = checkpoint(items.select("order_id", "seller_id").dropna().distinct())
    purchases = skew_join(
        sales, orders.select("order_id", PURCHASED_AT_COL), "order_id"
    )
    ratings = checkpoint(
        _get_valid_ratings(
            reviews.filter(present(ANSWERED_AT_COL)), ANSWERED_AT_COL
        ).drop("review_id")
    )
    skewed_orders = (
        ratings.groupBy("order_id")
        .count()
        .filter(F.col("count") > RATING_SKEW_THRESHOLD)
    )
    if skewed_orders.isEmpty():
        prior = _add_prior_ratings(
            purchases, skew_join(ratings, sales, "order_id"), "seller_id"
        )
    else:
        prior = _add_prior_ratings_with_skew(purchases, ratings, sales, skewed_orders)
    return prior.select(
        *purchases.columns,
        F.col("ratings").alias("prior_ratings"),
        safe_divide("stars", "ratings").alias("prior_avg_rating"),
    )


def _add_prior_ratings(
    purchases: DataFrame, ratings: DataFrame, join_key: str
) -> DataFrame:
    """Add the count and score sum of earlier ratings, using an as-of join on `join_key`."""
    events = ratings.withColumnRenamed(ANSWERED_AT_COL, PURCHASED_AT_COL)
    totals = {"ratings": F.count("*"), "stars": F.sum("review_score")}
    return join_totals_as_of(purchases, events, join_key, PURCHASED_AT_COL, **totals)


def _add_prior_ratings_with_skew(
    purchases: DataFrame, ratings: DataFrame, sales: DataFrame, skewed_orders: DataFrame
) -> DataFrame:
    """Add prior rating totals, avoiding join fan-out on orders with many ratings and sellers.

    If a seller has fewer sales than a skewed order has ratings, the seller's purchases are as-of
    joined to that order's ratings instead of replicating the ratings to the seller. The partial
    totals are then summed per purchase.
    """
    sales_counts = sales.groupBy("seller_id").agg(F.count("*").alias("sales"))
    pair_counts = skew_join(
        skew_join(sales, skewed_orders, "order_id"), sales_counts, "seller_id"
    )
    skewed_pairs = spool(
        pair_counts.filter(F.col("sales") < F.col("count")).select(
            "order_id", "seller_id"
        )
    )

    seller_ratings = skew_join(
        ratings, sales.join(skewed_pairs, skewed_pairs.columns, "left_anti"), "order_id"
    )
    skewed_ratings = skew_join(
        ratings, skewed_pairs.select("order_id").distinct(), "order_id", "left_semi"
    )
    rekeyed_purchases = skew_join(
        purchases, skewed_pairs.withColumnRenamed("order_id", "host"), "seller_id"
    )
    partial_totals = (
        _add_prior_ratings(purchases, seller_ratings, "seller_id"),
        _add_prior_ratings(
            rekeyed_purchases,
            skewed_ratings.withColumnRenamed("order_id", "host"),
            "host",
        ),
    )
    totals = (F.sum(name).alias(name) for name in ("ratings", "stars"))
    return union_all(partial_totals).groupBy(*purchases.columns).agg(*totals)


def _get_valid_ratings(reviews: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated reviews that have an order_id and a score from 1 to 5."""
    valid = reviews.filter(present("order_id")).filter(has_valid_stars())
    return valid.select("review_id", "order_id", "review_score", *extra_cols).distinct()
