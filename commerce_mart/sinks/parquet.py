"""Helpers for Parquet tables that are fully overwritten on each write."""

from pyspark.sql import DataFrame, SparkSession

from commerce_mart.schemas import MONTH_COLUMNS, Columns, to_ddl
from commerce_mart.storage import exists


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table with `rows` and return the written table."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def rebalance_by_month(rows: DataFrame) -> DataFrame:
    """Rebalance by month to avoid small files. Large months are still split across tasks."""
    return rows.hint("rebalance", *MONTH_COLUMNS)


def replace_monthly_table(rebalanced_df: DataFrame, path: str) -> DataFrame:
    """Like `replace_table`, but partitioned by year and month. Drops all existing partitions."""
    writer = rebalanced_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(*MONTH_COLUMNS).parquet(path)
    return rebalanced_df.sparkSession.read.schema(rebalanced_df.schema).parquet(path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has the _SUCCESS marker of a completed write."""
    return exists(spark, f"{path}/_SUCCESS")


def read_table_strict(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read a table, failing on corrupt or missing files instead of silently dropping rows."""
    reader = spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
    rows = reader.schema(to_ddl(columns)).parquet(path)
    if not is_write_complete(spark, path) and not rows.inputFiles():
        raise FileNotFoundError(f"{path} holds no finished write")
    return rows
