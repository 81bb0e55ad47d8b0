"""Incremental ingestion of archives into the typed raw tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from commerce_mart.concurrency import run_concurrently
from commerce_mart.schemas import RAW_TABLES, to_ddl
from commerce_mart.sinks.batches import AppendOnlyTable
from commerce_mart.sources.archives import EXTRACTION_RESULT_SCHEMA, extract_archives
from commerce_mart.sources.csv_files import CsvFolder


class ArchiveLoader:
    """Load archives into the eight raw tables under `folder`, tagging each row with its archive id.

    A sibling `receipts` table records what each archive contained, or why it was unreadable.
    """

    def __init__(self, spark: SparkSession, folder: str, name_prefix: str = ""):
        self._spark = spark
        self._folder = folder
        self._name_prefix = name_prefix
        self.receipts = AppendOnlyTable(
            spark, f"{folder}/receipts", EXTRACTION_RESULT_SCHEMA
        )
        self.tables = {
            name: AppendOnlyTable(
                spark,
                f"{folder}/{name}",
                StructType.fromDDL(f"archive_id bigint, {to_ddl(columns)}"),
            )
            for name, columns in RAW_TABLES.items()
        }

    def load(self, archives: DataFrame, batch_id: int) -> None:
        """Extract a micro-batch of archives once, then append the extracted files to all tables."""
        landing_dir = f"{self._folder}/landed/{batch_id}"
        extraction_results = extract_archives(archives, landing_dir, self._name_prefix)
        csv_folder = CsvFolder.landed(extraction_results, landing_dir)

        def append_to_table(table: str) -> None:
            self.tables[table].write(csv_folder.typed(table), batch_id)

        run_concurrently(
            self._spark,
            {table: partial(append_to_table, table) for table in self.tables},
        )
        self.receipts.write(extraction_results, batch_id)
