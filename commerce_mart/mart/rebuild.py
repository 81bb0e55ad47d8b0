"""Daily full refresh of the two fact tables and three dimension tables."""

import logging
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from commerce_mart.concurrency import run_concurrently
from commerce_mart.functions.nulls import present
from commerce_mart.mart import dimensions, orders, reviews
from commerce_mart.mart.audit import audit_tables, get_failed_tables
from commerce_mart.operators.counting import RowCounter
from commerce_mart.operators.frames import create_literal_df
from commerce_mart.runs import Run
from commerce_mart.schemas import CURATED_TABLES, Columns, to_ddl
from commerce_mart.sinks.parquet import (
    rebalance_by_month,
    replace_monthly_table,
    replace_table,
)
from commerce_mart.sinks.records import read_run_records, write_run_record
from commerce_mart.sinks.warehouse import LOAD_REPORT_SCHEMA, Warehouse
from commerce_mart.sources.tables import Snapshot
from commerce_mart.storage import qualify_path

log = logging.getLogger(__name__)

# The raw tables that a rebuild reads more than once.
REREAD_TABLES = ("raw_customers",)

METRICS_COLUMNS: Columns = {
    "execution_id": "string",
    "execution_timestamp": "string",
    "storage": "string",
    "warehouse_enabled": "boolean",
    "output_path": "string",
    "tables": f"struct<{to_ddl(dict.fromkeys(CURATED_TABLES, 'bigint'))}>",
    "total_orders": "bigint",
    "total_customers": "bigint",
    "total_products": "bigint",
    "total_sellers": "bigint",
    "total_reviews": "bigint",
    "reviews_with_sentiment": "bigint",
    "loads_successful": "bigint",
    "loads_failed": "bigint",
    "failed_tables": "array<string>",
    "inputs": "struct<raw_orders bigint, raw_customers bigint, raw_order_reviews bigint>",
    "warehouse_loads": f"array<struct<{LOAD_REPORT_SCHEMA}>>",
}


def write_order_fact(raw: Snapshot, folder: str) -> tuple[DataFrame, int]:
    """Overwrite fact_orders. Return it and its row count before undated orders were dropped."""
    cleaned = orders.clean_orders(raw.orders)
    fact = orders.build_order_fact(cleaned, raw.customers, raw.items, raw.payments)
    # Observe in the write stage, the only stage where Spark does not double-count retried tasks.
    observation = Observation()
    observed = rebalance_by_month(fact).observe(observation, F.count("*").alias("rows"))
    written = replace_monthly_table(
        observed.filter(present("year")), f"{folder}/fact_orders"
    )
    log.info(
        "fact_orders: %d rows, including any without purchase time",
        observation.get["rows"],
    )
    return written, observation.get["rows"]


def write_tables(spark: SparkSession, raw: Snapshot, folder: str) -> dict[str, int]:
    """Overwrite the five tables in `folder` and return the row counts collected while writing."""
    steps = {
        "orders": partial(_write_and_count_orders, raw, folder),
        "reviews": partial(_write_review_fact, raw, folder),
        "dimensions": partial(_write_dimensions, spark, raw, folder),
    }
    results = run_concurrently(spark, steps)
    return {**results["orders"], **results["reviews"], **results["dimensions"]}


def rebuild(
    spark: SparkSession,
    raw: Snapshot,
    folder: str,
    run: Run,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Overwrite and audit the five tables in `folder`, then write and return the run metrics.

    The overwrite is not atomic across tables. Metrics are written last and mark the run as
    complete; a run without them can be retried with the same ID. If `warehouse` is provided, the
    tables are also loaded into it, and the metrics include the result of each load.
    """
    counts = write_tables(spark, raw, folder)
    input_counts = (
        counts["raw_orders"],
        counts["raw_customers"],
        counts["total_reviews"],
    )
    log.info("read %d orders, %d customers and %d reviews", *input_counts)

    audits = audit_tables(spark, folder)
    stored_counts = {audit.table_name: audit.row_count for audit in audits}
    failed_tables = get_failed_tables(audits)
    output_path = qualify_path(spark, folder)
    loads = warehouse.refresh(folder, CURATED_TABLES).collect() if warehouse else []
    metrics = {
        "execution_id": run.execution_id,
        "execution_timestamp": run.timestamp,
        "storage": urlsplit(output_path).scheme,
        "warehouse_enabled": warehouse is not None,
        "output_path": output_path,
        "tables": stored_counts,
        **counts,
        "total_customers": stored_counts["dim_customers"],
        "total_products": stored_counts["dim_products"],
        "total_sellers": stored_counts["dim_sellers"],
        "loads_successful": len(stored_counts) - len(failed_tables),
        "loads_failed": len(failed_tables),
        "failed_tables": failed_tables,
        "inputs": input_counts,
        "warehouse_loads": [load.asDict() for load in loads],
    }
    metrics_df = create_literal_df(
        spark, [[metrics[name] for name in METRICS_COLUMNS]], to_ddl(METRICS_COLUMNS)
    )
    write_run_record(metrics_df, f"{folder}/metrics", run)
    return metrics_df


def flatten_metrics(metrics: DataFrame) -> DataFrame:
    """Select the summary metrics, flattening `tables` into one `<table>_rows` column per table."""
    detail_cols = ("failed_tables", "inputs", "warehouse_loads")
    summary_cols = [name for name in METRICS_COLUMNS if name not in detail_cols]
    tables_index = summary_cols.index("tables")
    counts = (F.col("tables")[name].alias(f"{name}_rows") for name in CURATED_TABLES)
    return metrics.select(
        *summary_cols[:tables_index], *counts, *summary_cols[tables_index + 1 :]
    )


def read_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read each table's row count for every completed run from the stored metrics."""
    metrics = read_run_records(spark, f"{folder}/metrics", to_ddl(METRICS_COLUMNS))
    counts = metrics.select("execution_id", "tables.*")
    return counts.unpivot(
        "execution_id", list(CURATED_TABLES), "table_name", "row_count"
    )


def read_load_counts(spark: SparkSession, folder: str, run: Run) -> DataFrame:
    """Read each table's storage and warehouse row counts from the run's stored metrics."""
    metrics = read_run_records(
        spark, f"{folder}/metrics/{run.execution_id}", to_ddl(METRICS_COLUMNS)
    )
    stored_counts = F.map_from_arrays(
        F.lit(list(CURATED_TABLES)), F.expr("array(tables.*)")
    )
    return metrics.select("*", F.inline("warehouse_loads")).select(
        "execution_id",
        "table_name",
        stored_counts[F.col("table_name")].alias("stored_rows"),
        F.col("row_count").alias("warehouse_rows"),
        "loaded",
        "warehouse_enabled",
    )


def _write_and_count_orders(raw: Snapshot, folder: str) -> dict[str, int]:
    counter = RowCounter(raw.orders)
    snapshot = Snapshot(
        lambda table: counter.rows if table == "raw_orders" else raw.table(table)
    )
    _, total_orders = write_order_fact(snapshot, folder)
    return {"total_orders": total_orders, "raw_orders": counter.total()}


def _write_review_fact(raw: Snapshot, folder: str) -> dict[str, int]:
    observation = Observation()
    observed = reviews.score_with_lexicon(raw.reviews).observe(
        observation,
        F.count("*").alias("total_reviews"),
        F.count(reviews.MESSAGE_COL).alias("reviews_with_sentiment"),
    )
    replace_table(observed, f"{folder}/fact_reviews")
    return observation.get


def _write_dimensions(
    spark: SparkSession, raw: Snapshot, folder: str
) -> dict[str, int]:
    geocoder = dimensions.Geocoder(raw.geolocation)
    customer_counter = RowCounter(raw.customers)
    tables = {
        "dim_customers": dimensions.build_customer_dimension(
            customer_counter.rows, geocoder
        ),
        "dim_products": dimensions.build_product_dimension(raw.products),
        "dim_sellers": dimensions.build_seller_dimension(raw.sellers, geocoder),
    }
    writes = {
        name: partial(replace_table, df, f"{folder}/{name}")
        for name, df in tables.items()
    }
    run_concurrently(spark, writes)
    return {"raw_customers": customer_counter.total()}
