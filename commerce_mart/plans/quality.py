"""Data-quality checks on the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_mart.analytics import estimates, quality
from commerce_mart.mart.orders import clean_orders
from commerce_mart.sinks.parquet import replace_table
from commerce_mart.sources.tables import read_snapshot
from commerce_mart.workspace import resolve_output_folder


def raw_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, duplicate rows and conflicting keys in each raw table."""
    return quality.audit_keys(read_snapshot(spark, data_dir))


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys, which would not match in a join."""
    return quality.audit_foreign_keys(read_snapshot(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null and approximate distinct counts per raw column to detect a broken export."""
    return estimates.profile_columns(read_snapshot(spark, data_dir))


def order_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine raw order rows excluded from the order fact table and count them by reason."""
    rejected_df = quality.find_rejected_orders(read_snapshot(spark, data_dir).orders)
    quarantined_df = replace_table(
        rejected_df, f"{resolve_output_folder(spark, output_dir)}/quarantine/orders"
    )
    return quarantined_df.groupBy("order_id", "reason").agg(
        F.count("*").alias("row_count")
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payment total does not match their item and freight total."""
    snapshot = read_snapshot(spark, data_dir)
    return quality.find_payment_mismatches(snapshot.items, snapshot.payments)


def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose timestamps are inconsistent with each other or with the order status."""
    return quality.find_timeline_violations(
        clean_orders(read_snapshot(spark, data_dir).orders)
    )
