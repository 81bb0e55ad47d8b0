"""Raw zone ingestion: extract archives and write the manifests for each run."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_mart.functions.numbers import total
from commerce_mart.operators.frames import create_literal_df
from commerce_mart.runs import Run
from commerce_mart.sinks.records import write_run_record
from commerce_mart.sources.archives import (
    MEMBER_NAMES,
    extract_archives,
    explode_extracted_files,
)
from commerce_mart.sources.csv_files import CsvFolder

log = logging.getLogger(__name__)

RUN_MANIFEST_SCHEMA = (
    "execution_id string, timestamp string, "
    "files_count bigint, archives_count bigint, unreadable_archives bigint"
)


@dataclass(frozen=True)
class IngestResult:
    """Describes the files that `ingest` wrote to the raw zone."""

    run: Run
    folder: str
    receipts: DataFrame

    def files(self) -> DataFrame:
        """Return archive_id, member_name, byte_count and sha256 for every extracted file."""
        return explode_extracted_files(self.receipts).drop("header")

    def csv_files(self) -> CsvFolder:
        return CsvFolder.landed(self.receipts, self.folder)

    def manifest(self) -> DataFrame:
        """Return each archive's status, extracted file count, missing files and any error."""
        missing_files = F.array_except(
            F.lit(list(MEMBER_NAMES.values())), "files.member_name"
        )
        status = (
            F.when(F.col("error").isNotNull(), "unreadable")
            .when(F.size(missing_files) > 0, "incomplete")
            .otherwise("complete")
        )
        return self.receipts.select(
            F.lit(self.run.execution_id).alias("execution_id"),
            F.lit(self.run.timestamp).alias("run_timestamp"),
            "archive_id",
            status.alias("status"),
            F.size("files").cast("bigint").alias("files_count"),
            F.array_join(missing_files, ",").alias("missing_files"),
            "error",
        )


def ingest(
    archives: DataFrame, output_dir: str, run: Run, name_prefix: str = ""
) -> IngestResult:
    """Extract the archives to `raw/<execution id>` in `output_dir` and record the run.

    Each run has its own directory, so files from earlier runs are never read. The archive manifest
    is written to `raw/archives`, and the run summary is written last, to `raw/runs`.
    """
    spark = archives.sparkSession
    raw_dir = f"{output_dir}/raw"
    run_dir = f"{raw_dir}/{run.execution_id}"
    result = IngestResult(
        run, run_dir, extract_archives(archives, run_dir, name_prefix)
    )
    manifest = result.manifest()
    write_run_record(manifest, f"{raw_dir}/archives", run)

    file_count, archive_count, unreadable_count = manifest.agg(
        total("files_count"), F.count("*"), F.count("error")
    ).first()
    summary = [
        (run.execution_id, run.timestamp, file_count, archive_count, unreadable_count)
    ]
    write_run_record(
        create_literal_df(spark, summary, RUN_MANIFEST_SCHEMA), f"{raw_dir}/runs", run
    )
    log.info(
        "landed %d files from %d archives in %s", file_count, archive_count, run_dir
    )
    if unreadable_count:
        log.warning(
            "%d of %d archives are unreadable; see %s/archives",
            unreadable_count,
            archive_count,
            raw_dir,
        )
    return result
