"""Batch and streaming readers for the marketplace's input tables."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from commerce_mart.operators.frames import create_literal_df
from commerce_mart.schemas import INPUT_TABLES, RAW_TABLES, to_ddl

# Cap the micro-batch size so that an interruption during a large backlog loses only one batch of work.
BYTES_PER_BATCH = 256 << 30


class Snapshot:
    """The eight raw tables of one export, each loaded lazily on first access."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = cache(load_table)

    @property
    def customers(self) -> DataFrame:
        return self.table("raw_customers")

    @property
    def geolocation(self) -> DataFrame:
        return self.table("raw_geolocation")

    @property
    def items(self) -> DataFrame:
        return self.table("raw_order_items")

    @property
    def payments(self) -> DataFrame:
        return self.table("raw_order_payments")

    @property
    def reviews(self) -> DataFrame:
        return self.table("raw_order_reviews")

    @property
    def orders(self) -> DataFrame:
        return self.table("raw_orders")

    @property
    def products(self) -> DataFrame:
        return self.table("raw_products")

    @property
    def sellers(self) -> DataFrame:
        return self.table("raw_sellers")


def get_declared_columns(spark: SparkSession) -> DataFrame:
    """Return table_name and column_name for every raw column, so reports can list empty tables."""
    rows = [(table, name) for table, columns in RAW_TABLES.items() for name in columns]
    return create_literal_df(spark, rows, "table_name string, column_name string")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read the file or folder `<name>.parquet`. The explicit schema avoids inference."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_snapshot(spark: SparkSession, data_dir: str) -> Snapshot:
    return Snapshot(partial(read_input, spark, data_dir))


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream, processing each new file once."""
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[name]))
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a directory, whereas a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{name}[.]parquet")
