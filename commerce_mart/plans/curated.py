"""Jobs that build individual fact and dimension tables."""

from pyspark.sql import DataFrame, SparkSession

from commerce_mart.functions.nulls import present
from commerce_mart.mart import dimensions, orders, rebuild, reviews
from commerce_mart.mart.addresses import build_address_history
from commerce_mart.sinks.parquet import (
    rebalance_by_month,
    replace_monthly_table,
    replace_table,
)
from commerce_mart.sources.tables import read_snapshot
from commerce_mart.workspace import resolve_output_folder


def orders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per order, with its delivery time, delay and late flag."""
    return orders.clean_orders(read_snapshot(spark, data_dir).orders)


def order_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate item count, price, freight and total value by order ID."""
    items_df = read_snapshot(spark, data_dir).items
    return orders.cast_money_totals(
        orders.aggregate_item_totals(items_df.filter(present("order_id")))
    )


def order_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment amount, payment count and maximum instalments by order ID."""
    payments_df = read_snapshot(spark, data_dir).payments
    return orders.cast_money_totals(
        orders.payment_totals(payments_df.filter(present("order_id")))
    )


def postal_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean coordinates of each postal prefix."""
    return dimensions.compute_postal_centroids(
        read_snapshot(spark, data_dir).geolocation
    )


def customers_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customers by ID, with raw row and version counts for each."""
    return dimensions.deduplicate_customers_with_counts(
        read_snapshot(spark, data_dir).customers
    )


def fact_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write orders with customer, delivery metrics and totals, partitioned by purchase month."""
    snapshot = read_snapshot(spark, data_dir)
    fact_df, _ = rebuild.write_order_fact(
        snapshot, resolve_output_folder(spark, output_dir)
    )
    return fact_df


def fact_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each unit sold with order, category and seller state, partitioned by purchase month."""
    snapshot = read_snapshot(spark, data_dir)
    fact_df = orders.build_item_fact(
        orders.get_dated_orders(snapshot.orders),
        snapshot.items,
        snapshot.products,
        snapshot.sellers,
    )
    path = f"{resolve_output_folder(spark, output_dir)}/fact_order_items"
    return replace_monthly_table(rebalance_by_month(fact_df), path)


def fact_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all reviews, with lexicon-based sentiment and topics for those with enough text."""
    fact_df = reviews.score_with_lexicon(read_snapshot(spark, data_dir).reviews)
    return replace_table(
        fact_df, f"{resolve_output_folder(spark, output_dir)}/fact_reviews"
    )


def dim_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write distinct customer rows, geocoded by postal prefix."""
    snapshot = read_snapshot(spark, data_dir)
    dimension_df = dimensions.build_customer_dimension(
        snapshot.customers, dimensions.Geocoder(snapshot.geolocation)
    )
    return replace_table(
        dimension_df, f"{resolve_output_folder(spark, output_dir)}/dim_customers"
    )


def dim_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write distinct combinations of product ID, category, weight and size."""
    dimension_df = dimensions.build_product_dimension(
        read_snapshot(spark, data_dir).products
    )
    return replace_table(
        dimension_df, f"{resolve_output_folder(spark, output_dir)}/dim_products"
    )


def dim_sellers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write distinct seller rows, geocoded by postal prefix."""
    snapshot = read_snapshot(spark, data_dir)
    dimension_df = dimensions.build_seller_dimension(
        snapshot.sellers, dimensions.Geocoder(snapshot.geolocation)
    )
    return replace_table(
        dimension_df, f"{resolve_output_folder(spark, output_dir)}/dim_sellers"
    )


def customer_address_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each buyer's postal prefix history with validity periods (SCD Type 2)."""
    snapshot = read_snapshot(spark, data_dir)
    history_df = build_address_history(
        orders.get_dated_orders(snapshot.orders), snapshot.customers
    )
    return replace_table(
        history_df,
        f"{resolve_output_folder(spark, output_dir)}/customer_address_history",
    )
