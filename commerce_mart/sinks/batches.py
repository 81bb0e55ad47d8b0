"""Parquet tables for streaming sinks, with one partition per micro-batch.

Write cost depends on the batch size rather than the table size, and a replayed batch overwrites
its own partition.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from commerce_mart.operators.frames import max_row_per_key, create_literal_df
from commerce_mart.storage import exists, read_text_file, write_text_file

BATCHES_PER_SNAPSHOT = 100


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table partitioned by batch ID."""

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read(self) -> DataFrame:
        return self.read_with_batch().drop("batch")

    def read_with_batch(self) -> DataFrame:
        """Read all rows with their `batch` column. Filtering on it prunes partitions."""
        schema = StructType([*self.schema, StructField("batch", LongType())])
        if not exists(self.spark, self.path):
            return create_literal_df(self.spark, [], schema.toDDL())
        return self.spark.read.schema(schema).parquet(self.path)


class BatchRingBuffer:
    """A ring buffer of recent batches for a base table that is unaffected by duplicate rows.

    Batches rotate through BATCHES_PER_SNAPSHOT slots. Before the first slot is reused, all slots
    are passed to `fold`, which merges them into the base table. Readers combine buffer and table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: Callable[[DataFrame], object],
    ):
        self._slots = AppendOnlyTable(spark, path, StructType.fromDDL(schema))
        self._fold = fold

    def add(self, df: DataFrame, batch_id: int) -> None:
        slot = batch_id % BATCHES_PER_SNAPSHOT
        if slot == 0 and self.exist():
            self._fold(self.read())
        self._slots.write(df, slot)

    def exist(self) -> bool:
        return exists(self._slots.spark, self._slots.path)

    def read(self) -> DataFrame:
        return self._slots.read()


class UpsertTable:
    """A merge-on-read table with one current row per key.

    Each batch stores only its changed rows. Periodically, a batch writes a full snapshot
    instead, and later reads skip all batches before it.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ):
        self._batches = AppendOnlyTable(spark, path, schema)
        self._key = key
        self._snapshot_note = f"{path}/_last_snapshot"

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        if batch_id == 0 or batch_id % BATCHES_PER_SNAPSHOT:
            self._batches.write(updates, batch_id)
            return
        since_snapshot = F.col("batch").between(
            batch_id - BATCHES_PER_SNAPSHOT, batch_id - 1
        )
        previous_versions = self._batches.read_with_batch().filter(since_snapshot)
        versions = previous_versions.unionByName(
            updates.withColumn("batch", F.lit(batch_id))
        )
        self._batches.write(self._latest(versions), batch_id)
        write_text_file(self._batches.spark, self._snapshot_note, str(batch_id))

    def read(self) -> DataFrame:
        snapshot_id = int(read_text_file(self._batches.spark, self._snapshot_note) or 0)
        return self._latest(
            self._batches.read_with_batch().filter(F.col("batch") >= snapshot_id)
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        columns = self._batches.schema.names
        value_columns = [name for name in columns if name not in self._key]
        return max_row_per_key(versions, self._key, ["batch", *value_columns]).select(
            *columns
        )
