"""Jobs that extract CSV files from ZIP archives to the landing zone and validate their contents.

`data_dir` contains either the dataset_archives table or the ZIP files themselves. `name_prefix` is
the prefix the exporter adds to the expected member names, as in shop_orders_dataset.csv.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from commerce_mart.analytics import csv_quality
from commerce_mart.mart.ingest import IngestResult, ingest
from commerce_mart.plans.defaults import RUN_TIME
from commerce_mart.runs import Run
from commerce_mart.sinks.parquet import replace_table
from commerce_mart.sources.archives import read_archives
from commerce_mart.workspace import resolve_output_folder


def archive_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    name_prefix: str = "",
) -> DataFrame:
    """Extract the expected files from the day's archives and list them with size and checksum."""
    return _ingest_archives(spark, data_dir, output_dir, run_time, name_prefix).files()


def ingest_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    name_prefix: str = "",
) -> DataFrame:
    """Extract the day's archives and report each archive's completeness and missing files."""
    return (
        _ingest_archives(spark, data_dir, output_dir, run_time, name_prefix)
        .manifest()
        .drop("error")
    )


def raw_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    name_prefix: str = "",
) -> DataFrame:
    """Read the landed files as typed tables and return row, null and value counts per column."""
    ingest_result = _ingest_archives(spark, data_dir, output_dir, run_time, name_prefix)
    return csv_quality.compute_column_counts(ingest_result.csv_files().snapshot())


def csv_schema_inference(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    name_prefix: str = "",
) -> DataFrame:
    """Infer each landed file's column types to detect schema drift between files of a table."""
    ingest_result = _ingest_archives(spark, data_dir, output_dir, run_time, name_prefix)
    return csv_quality.infer_column_types(ingest_result.csv_files())


def csv_reject_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    name_prefix: str = "",
) -> DataFrame:
    """Quarantine landed records that fail type validation and count the invalid values."""
    folder = resolve_output_folder(spark, output_dir)
    ingest_result = _ingest_archives(spark, data_dir, folder, run_time, name_prefix)
    rejected_df = csv_quality.find_rejected_records(ingest_result.csv_files())
    quarantined_df = replace_table(
        rejected_df, f"{folder}/quarantine/csv_records/{ingest_result.run.execution_id}"
    )
    return csv_quality.count_rejected_values(quarantined_df)


def _ingest_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    run_time: datetime,
    name_prefix: str,
) -> IngestResult:
    archives_df = read_archives(spark, data_dir)
    return ingest(
        archives_df,
        resolve_output_folder(spark, output_dir),
        Run(run_time),
        name_prefix,
    )
