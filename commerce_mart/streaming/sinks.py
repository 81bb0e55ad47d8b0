"""Sinks that write streaming queries to tables.

By default each function processes all available data and returns. Given a trigger `interval` such
as '1 minute', it instead polls for new files at that interval until the query is stopped.

The checkpoint is stored in a hidden directory inside the table, so the two stay together and the
next call resumes where the last one ended. Replaying a micro-batch after a restart is idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from commerce_mart.sinks.batches import UpsertTable
from commerce_mart.workspace import short_lived_spools

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# State is unbounded without a watermark, so keep it off-heap unless the session overrides this.
STATE_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each partition has several state stores, and each would preallocate 4 MB of disk even if empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Use one state store per join partition instead of four. Requires RocksDB.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def append(stream: DataFrame, path: str, interval: str | None = None) -> DataFrame:
    """Append using Spark's file sink, whose metadata log gives readers exactly-once semantics."""
    writer = stream.writeStream.format("parquet").option("path", path)
    _run(stream.sparkSession, writer, path, interval)
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def upsert_stream(
    aggregates: DataFrame,
    key_cols: Sequence[str],
    path: str,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the rows updated by each micro-batch and return the latest row per key."""
    table = UpsertTable(aggregates.sparkSession, path, aggregates.schema, key_cols)
    writer = aggregates.writeStream.outputMode("update").foreachBatch(table.upsert)
    _run(aggregates.sparkSession, writer, path, interval)
    return table.read()


def process_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    path: str,
    interval: str | None = None,
) -> None:
    """Pass each micro-batch and its id to `process_batch`, which must be idempotent.

    Any data it materializes with `spool` is deleted as soon as the batch completes.
    """

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_spools():
            process_batch(batch_df, batch_id)

    _run(
        stream.sparkSession,
        stream.writeStream.foreachBatch(process_and_clean_up),
        path,
        interval,
    )


def _run(
    spark: SparkSession, writer: DataStreamWriter, path: str, interval: str | None
) -> None:
    """Run the query. It copies the session config on start, so our defaults can then be unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    uses_rocksdb = (
        spark.conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        == _ROCKSDB_PROVIDER
    )
    unset_keys = [
        key
        for key in STATE_SETTINGS
        if uses_rocksdb and spark.conf.get(key, None) is None
    ]
    try:
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{path}/_checkpoint"
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    query.awaitTermination()
