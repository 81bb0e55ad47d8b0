"""Publish Parquet folders as tables in the session catalog.

Each table has two storage slots. A load writes to the inactive slot, then switches the table
location in one catalog update. Readers never see a partial load and are unaffected by a failed one.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_mart.concurrency import SPARK_ERRORS, run_concurrently
from commerce_mart.operators.frames import create_literal_df, union_all
from commerce_mart.schemas import Columns
from commerce_mart.sinks.parquet import read_table_strict
from commerce_mart.storage import qualify_path

log = logging.getLogger(__name__)

LOAD_REPORT_SCHEMA = "table_name string, row_count bigint, loaded boolean"


@dataclass(frozen=True)
class Warehouse:
    """A catalog database whose table files are stored under `location`."""

    spark: SparkSession
    database: str
    location: str

    def refresh(self, folder: str, tables: Mapping[str, Columns]) -> DataFrame:
        """Load each table from `folder/<name>`, continuing if an individual load fails.

        Returns each table_name, its row_count in the warehouse, and whether it was `loaded`.
        """
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER({name}) LOCATION {path}",
            name=self.database,
            path=qualify_path(self.spark, self.location),
        )
        load_tasks = {
            name: partial(self._try_load, name, f"{folder}/{name}", columns)
            for name, columns in tables.items()
        }
        results = run_concurrently(self.spark, load_tasks)
        return union_all(self._report(name, loaded) for name, loaded in results.items())

    def load(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with `df`, replacing invalid UTF-8 in string columns with U+FFFD."""
        table = f"{self.database}.{name}"
        string_columns = [column for column, dtype in df.dtypes if dtype == "string"]
        df = df.withColumns(
            {column: F.make_valid_utf8(column) for column in string_columns}
        )
        table_exists = self.spark.catalog.tableExists(table)
        if table_exists and self.spark.table(table).dtypes != df.dtypes:
            raise ValueError(f"{table} has other columns than the rows to load")

        slot = (
            "slot_b"
            if table_exists and self._location_of(table).endswith("/slot_a")
            else "slot_a"
        )
        path = qualify_path(self.spark, f"{self.location}/{name}/{slot}")
        df.write.mode("overwrite").parquet(path)
        if table_exists:
            self.spark.sql(
                "ALTER TABLE IDENTIFIER({table}) SET LOCATION {path}",
                table=table,
                path=path,
            )
            self.spark.catalog.refreshTable(table)
        else:
            self.spark.catalog.createTable(table, path, "parquet", df.schema)

    def _try_load(self, name: str, path: str, columns: Columns) -> bool:
        try:
            self.load(name, read_table_strict(self.spark, path, columns))
        except (*SPARK_ERRORS, FileNotFoundError, ValueError) as exc:
            log.warning("%s.%s keeps its earlier rows: %s", self.database, name, exc)
            return False
        return True

    def _location_of(self, table: str) -> str:
        details = self.spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER({table})", table=table
        )
        return {row.col_name: row.data_type for row in details.collect()}["Location"]

    def _report(self, name: str, loaded: bool) -> DataFrame:
        table = f"{self.database}.{name}"
        if not self.spark.catalog.tableExists(table):
            return create_literal_df(
                self.spark, [(name, 0, loaded)], LOAD_REPORT_SCHEMA
            )
        return self.spark.table(table).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(loaded).alias("loaded"),
        )
