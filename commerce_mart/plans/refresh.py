"""Jobs that run the end-to-end daily refresh, audit its output and publish its tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_mart.mart import rebuild
from commerce_mart.mart.audit import audit_tables, get_failed_tables
from commerce_mart.mart.ingest import ingest
from commerce_mart.operators.frames import create_literal_df
from commerce_mart.plans.defaults import EXECUTION_ID, RUN_TIME
from commerce_mart.runs import Run
from commerce_mart.schemas import CURATED_TABLES
from commerce_mart.sinks.parquet import read_table_strict
from commerce_mart.sinks.records import read_run_records, write_run_record
from commerce_mart.sinks.warehouse import Warehouse
from commerce_mart.sources.archives import read_archives
from commerce_mart.sources.csv_files import CsvFolder
from commerce_mart.sources.tables import Snapshot, read_snapshot
from commerce_mart.workspace import resolve_output_folder

DATABASE = "commerce_mart"


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    execution_id: str = EXECUTION_ID,
) -> DataFrame:
    """Rebuild and validate the two fact and three dimension tables, and return run metrics."""
    snapshot = read_snapshot(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return rebuild.flatten_metrics(
        rebuild.rebuild(spark, snapshot, folder, Run.from_id(execution_id))
    )


def full_refresh_from_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    execution_id: str = EXECUTION_ID,
    name_prefix: str = "",
) -> DataFrame:
    """Like full_refresh, from eight CSV files such as `<name_prefix>orders_dataset.csv`."""
    snapshot = CsvFolder.listed(spark, data_dir, name_prefix).snapshot(
        rebuild.REREAD_TABLES
    )
    folder = resolve_output_folder(spark, output_dir)
    return rebuild.flatten_metrics(
        rebuild.rebuild(spark, snapshot, folder, Run.from_id(execution_id))
    )


def daily_run_from_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    name_prefix: str = "",
) -> DataFrame:
    """Build all five tables and run metrics from the day's ZIP archives; return fact_orders."""
    folder = resolve_output_folder(spark, output_dir)
    run = Run(run_time)
    rebuild.rebuild(
        spark, _ingest_snapshot(spark, data_dir, folder, run, name_prefix), folder, run
    )
    return read_table_strict(
        spark, f"{folder}/fact_orders", CURATED_TABLES["fact_orders"]
    )


def daily_run_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    name_prefix: str = "",
    database: str = DATABASE,
) -> DataFrame:
    """Refresh the catalog tables from the day's ZIP archives and return the load counts.

    A trial run (no `output_dir`) loads into `<database>_trial` instead.
    """
    folder = resolve_output_folder(spark, output_dir)
    run = Run(run_time)
    snapshot = _ingest_snapshot(spark, data_dir, folder, run, name_prefix)
    rebuild.rebuild(
        spark,
        snapshot,
        folder,
        run,
        _build_warehouse(spark, folder, database, not output_dir),
    )
    return rebuild.read_load_counts(spark, folder, run)


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = DATABASE,
) -> DataFrame:
    """Rebuild the five tables, load them into the catalog and return the loaded row counts.

    A trial run (no `output_dir`) loads into `<database>_trial` instead.
    """
    folder = resolve_output_folder(spark, output_dir)
    rebuild.write_tables(spark, read_snapshot(spark, data_dir), folder)
    return _build_warehouse(spark, folder, database, not output_dir).refresh(
        folder, CURATED_TABLES
    )


def warehouse_publish(
    spark: SparkSession,
    data_dir: str,
    execution_id: str = EXECUTION_ID,
    database: str = DATABASE,
) -> DataFrame:
    """Load the existing rebuild output in `data_dir` into the catalog and record the outcome."""
    run = Run.from_id(execution_id)
    load_results_df = _build_warehouse(spark, data_dir, database).refresh(
        data_dir, CURATED_TABLES
    )
    run_record_df = load_results_df.select(
        F.lit(run.execution_id).alias("execution_id"), "*"
    )
    write_run_record(run_record_df, f"{data_dir}/publications", run)
    return read_run_records(
        spark, f"{data_dir}/publications/{execution_id}", run_record_df.schema.toDDL()
    )


def output_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the rebuild output in `data_dir` for empty or unreadable tables."""
    audits = audit_tables(spark, data_dir)
    failure_count = len(get_failed_tables(audits))
    return create_literal_df(
        spark,
        [(*audit, len(audits) - failure_count, failure_count) for audit in audits],
        "table_name string, row_count bigint, status string, "
        "loads_successful bigint, loads_failed bigint",
    )


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's size per completed run, from the rebuild output in `data_dir`."""
    return rebuild.read_run_history(spark, data_dir)


def _ingest_snapshot(
    spark: SparkSession, data_dir: str, folder: str, run: Run, name_prefix: str
) -> Snapshot:
    ingest_result = ingest(read_archives(spark, data_dir), folder, run, name_prefix)
    return ingest_result.csv_files().snapshot(rebuild.REREAD_TABLES)


def _build_warehouse(
    spark: SparkSession, folder: str, database: str, is_trial: bool = False
) -> Warehouse:
    return Warehouse(
        spark, f"{database}_trial" if is_trial else database, f"{folder}/warehouse"
    )
