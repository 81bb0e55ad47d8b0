"""Revenue, buyer and market basket reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from commerce_mart.analytics import baskets, buyers, estimates, sales
from commerce_mart.functions.nulls import present
from commerce_mart.mart.orders import clean_orders, get_dated_orders
from commerce_mart.plans.defaults import REPORT_DATE
from commerce_mart.sources.tables import read_snapshot


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue, payments and late deliveries by purchase month and status."""
    snapshot = read_snapshot(spark, data_dir)
    return sales.compute_monthly_revenue(
        get_dated_orders(snapshot.orders), snapshot.items, snapshot.payments
    )


def revenue_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, buyers and revenue by city, with state subtotals and a grand total."""
    snapshot = read_snapshot(spark, data_dir)
    orders_df = clean_orders(snapshot.orders.filter(present("order_id")))
    return sales.compute_revenue_by_location(
        orders_df, snapshot.customers, snapshot.items
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per state with a weekly average, prior-week value and running total."""
    snapshot = read_snapshot(spark, data_dir)
    return sales.compute_daily_revenue_trend(
        get_dated_orders(snapshot.orders), snapshot.customers, snapshot.items
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top products by revenue in each category."""
    snapshot = read_snapshot(spark, data_dir)
    return sales.get_top_products(snapshot.items, snapshot.products, places)


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly value, share and instalments of each payment type."""
    snapshot = read_snapshot(spark, data_dir)
    return sales.compute_payment_mix(
        get_dated_orders(snapshot.orders), snapshot.payments
    )


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    snapshot = read_snapshot(spark, data_dir)
    rfm_df = buyers.compute_rfm_metrics(
        get_dated_orders(snapshot.orders), snapshot.customers, snapshot.items, as_of
    )
    return buyers.compute_rfm_scores(rfm_df)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly retention rate of each buyer cohort, grouped by first purchase month."""
    snapshot = read_snapshot(spark, data_dir)
    return buyers.compute_cohort_retention(
        get_dated_orders(snapshot.orders), snapshot.customers
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-purchased product pairs, with confidence and lift, for cross-selling."""
    return baskets.find_product_pairs(read_snapshot(spark, data_dir).items)


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into the connected components of the co-purchase graph."""
    return baskets.find_product_families(read_snapshot(spark, data_dir).items)


def frequent_category_sets(
    spark: SparkSession, data_dir: str, min_orders: int = 3, min_support: float = 0.001
) -> DataFrame:
    """Find frequent itemsets, of any size, of product categories ordered together."""
    snapshot = read_snapshot(spark, data_dir)
    return baskets.find_frequent_category_sets(
        snapshot.items, snapshot.products, min_orders, min_support
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyer counts per state and month, and overall."""
    snapshot = read_snapshot(spark, data_dir)
    return estimates.estimate_distinct_buyers(
        get_dated_orders(snapshot.orders), snapshot.customers
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of item prices in each category."""
    snapshot = read_snapshot(spark, data_dir)
    return estimates.estimate_price_quantiles(snapshot.items, snapshot.products)


def approx_best_sellers(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter products and sellers by share of units sold, with approximate counts."""
    return estimates.estimate_best_sellers(
        read_snapshot(spark, data_dir).items, min_share
    )
