"""Streaming jobs.

Each call processes the files added since the last call with the same `output_dir` and returns the
output table. With a trigger `interval` such as '1 minute', the job runs until it is stopped.
`files_per_batch` limits the size of a micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession

from commerce_mart.functions.nulls import present
from commerce_mart.mart.orders import clean_orders, payment_totals, cast_money_totals
from commerce_mart.mart.updates import CurrentOrdersTable
from commerce_mart.sources.tables import read_snapshot, stream_input
from commerce_mart.streaming import orders, reviews, sinks
from commerce_mart.streaming.archives import ArchiveLoader
from commerce_mart.workspace import resolve_output_folder


def stream_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    name_prefix: str = "",
) -> DataFrame:
    """Ingest incoming archives into the eight typed raw tables and return the reviews table."""
    folder = f"{resolve_output_folder(spark, output_dir)}/raw_tables"
    loader = ArchiveLoader(spark, folder, name_prefix)
    archives = stream_input(spark, data_dir, "dataset_archives", files_per_batch)
    sinks.process_batches(archives, loader.load, folder, interval)
    return loader.tables["raw_order_reviews"].read()


def stream_orders_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert a stream of late and corrected orders into the cleaned orders table."""
    path = f"{resolve_output_folder(spark, output_dir)}/current_orders"
    table = CurrentOrdersTable(spark, path)
    table.start_from(clean_orders(read_snapshot(spark, data_dir).orders))
    updates = stream_input(spark, data_dir, "raw_order_updates", files_per_batch)
    sinks.process_batches(updates, table.merge_batch, path, interval)
    return table.read()


def stream_daily_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the distinct order count per purchase date, including arbitrarily late orders."""
    daily_counts = orders.daily_orders(
        stream_input(spark, data_dir, "raw_orders", files_per_batch)
    )
    path = f"{resolve_output_folder(spark, output_dir)}/daily_orders"
    return sinks.upsert_stream(daily_counts, ["purchase_date"], path, interval)


def stream_payment_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain running payment totals per order."""
    payments = stream_input(spark, data_dir, "raw_order_payments", files_per_batch)
    totals = cast_money_totals(payment_totals(payments.filter(present("order_id"))))
    path = f"{resolve_output_folder(spark, output_dir)}/payment_totals"
    return sinks.upsert_stream(totals, ["order_id"], path, interval)


def stream_review_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate and score incoming reviews, then append them to the output table."""
    review_stream = stream_input(spark, data_dir, "raw_order_reviews", files_per_batch)
    path = f"{resolve_output_folder(spark, output_dir)}/scored_reviews"
    return sinks.append(reviews.score_new_reviews(review_stream), path, interval)


def stream_seller_review_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    min_orders: int = 2,
) -> DataFrame:
    """Maintain weekly alerts for sellers with `min_orders` or more one- or two-star orders."""
    folder = f"{resolve_output_folder(spark, output_dir)}/seller_alerts"
    alerts = reviews.SellerAlerts(
        spark, folder, read_snapshot(spark, data_dir).items, min_orders
    )
    review_stream = stream_input(spark, data_dir, "raw_order_reviews", files_per_batch)
    sinks.process_batches(
        reviews.complaints(review_stream), alerts.update, folder, interval
    )
    return alerts.read()


def stream_delivery_review_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    within_days: int = 7,
) -> DataFrame:
    """Join streamed deliveries to streamed reviews written up to `within_days` days later."""
    delivery_reviews = orders.join_deliveries_to_reviews(
        stream_input(spark, data_dir, "raw_orders", files_per_batch),
        stream_input(spark, data_dir, "raw_order_reviews", files_per_batch),
        within_days,
    )
    return sinks.append(
        delivery_reviews,
        f"{resolve_output_folder(spark, output_dir)}/delivery_reviews",
        interval,
    )
