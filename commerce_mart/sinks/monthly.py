"""A table partitioned by year and month that supports overwriting individual partitions."""

import json
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_mart.schemas import MONTH_COLUMNS, Columns, to_ddl
from commerce_mart.sinks.parquet import rebalance_by_month
from commerce_mart.storage import exists, read_text_file, write_text_file

Month = tuple[int, int]


def collect_months(df: DataFrame) -> set[Month]:
    """Collect the distinct (year, month) pairs in `df`. Low cardinality makes this safe."""
    return {tuple(month) for month in df.select(*MONTH_COLUMNS).distinct().collect()}


@dataclass(frozen=True)
class MonthlyTable:
    """A month-partitioned table with a write-ahead journal. Supports one writer at a time.

    Spark replaces partitions one by one, so a crash mid-write could lose a month. New rows are
    therefore journaled first, and `recover` completes an interrupted rewrite. The journal is a
    hidden directory inside the table, so a full rebuild also removes it.
    """

    spark: SparkSession
    path: str
    columns: Columns

    def read(self, months: Collection[Month] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for `months`."""
        df = self._read(self.path)
        if months is None:
            return df
        month_keys = [year * 100 + month for year, month in months]
        return df.filter((F.col("year") * 100 + F.col("month")).isin(month_keys))

    def rewrite(self, months: Collection[Month], df: DataFrame) -> None:
        """Overwrite `months` with `df`. Call `recover` before reading the table to build `df`."""
        if not months:
            return
        df.write.mode("overwrite").parquet(self._journal_rows)
        write_text_file(self.spark, self._journal_months, json.dumps(sorted(months)))
        self.recover()

    def recover(self) -> None:
        """Replay the journal if it contains a pending rewrite."""
        months = self._pending_months()
        if not months:
            return
        journal_df = self._read(self._journal_rows)
        writer = rebalance_by_month(journal_df).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").partitionBy(*MONTH_COLUMNS).parquet(self.path)
        for month in months - collect_months(journal_df):
            self._overwrite_with_nothing(*month)
        write_text_file(self.spark, self._journal_months, "[]")

    @property
    def _journal_rows(self) -> str:
        return f"{self.path}/_journal/rows"

    @property
    def _journal_months(self) -> str:
        return f"{self.path}/_journal/months.json"

    def _read(self, path: str, **options: str) -> DataFrame:
        return (
            self.spark.read.schema(to_ddl(self.columns))
            .options(**options)
            .parquet(path)
        )

    def _pending_months(self) -> set[Month]:
        try:
            return set(
                map(tuple, json.loads(read_text_file(self.spark, self._journal_months)))
            )
        except json.JSONDecodeError:
            # The month list can only be partially written while the table itself is consistent.
            return set()

    def _overwrite_with_nothing(self, year: int, month: int) -> None:
        """Truncate a partition explicitly, since dynamic overwrite skips months with no rows."""
        if exists(self.spark, f"{self.path}/year={year}/month={month}"):
            nulls = ", ".join(
                "NULL" for name in self.columns if name not in MONTH_COLUMNS
            )
            self.spark.sql(
                f"INSERT OVERWRITE {{table}} PARTITION (year = {year:d}, month = {month:d}) "
                f"SELECT {nulls} WHERE false",
                table=self._read(self.path, partitionOverwriteMode="static"),
            )
