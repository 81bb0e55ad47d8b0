"""Store a corpus as a single stream of token IDs in compressed binary shards for training jobs.

Documents are sorted by doc_id ascending, nulls first, with ties broken by text hash. Each range
partition is tokenised and written by one task. The manifest is written last and lists the
committed shards and their offsets in the stream; it excludes files left by failed or speculative
task attempts.
"""

import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commerce_mart.llm.arrays import (
    to_binary_array,
    iter_batch_ranges,
    to_list_array,
    append_to_lists,
)
from commerce_mart.llm.columns import text_or_empty
from commerce_mart.llm.execution import SLICE_SIZE
from commerce_mart.llm.patched_blocks import PERCENTILE
from commerce_mart.llm.token_shard import TokenShard, write_shard
from commerce_mart.llm.word_cache import CachingTokenizer
from commerce_mart.storage import exists, qualify_path, get_task_file_system
from commerce_mart.workspace import spool

_SHARD_METADATA_SCHEMA = "shard int, file string, n_documents bigint, n_tokens bigint"
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: CachingTokenizer,
    end_id: int,
    percentile: float = PERCENTILE,
) -> DataFrame:
    """Eagerly write each document's token IDs followed by `end_id`, and return the manifest.

    Null or empty text produces only `end_id`. Duplicate rows are preserved and other columns are
    ignored. Empty input produces an empty manifest. Raises FileExistsError if `folder` already
    contains a manifest.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
        # These two keys let rows with the same doc_id, even exact duplicates, span range partitions.
        F.xxhash64(text_or_empty()).alias("text_hash"),
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = ["doc_id", "text_hash", "origin"]
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write_partition = partial(
        _write_shard,
        folder=qualify_path(spark, folder),
        tokenizer=tokenizer.on_workers(spark),
        end_id=end_id,
        percentile=percentile,
    )
    metadata_df = spool(
        sorted_df.select("doc_id", "text").mapInArrow(
            write_partition, _SHARD_METADATA_SCHEMA
        )
    )
    # There is only one metadata row per task, so an unpartitioned window is cheap.
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    metadata_df.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shard's number, file, n_documents, n_tokens and start offset."""
    return spark.read.schema(f"{_SHARD_METADATA_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Return each document's doc_id, start offset in the stream, n_tokens and ids.

    If `as_bytes` is true, ids is a single binary value of little-endian unsigned 32-bit integers.
    """
    manifest_df = read_manifest(spark, folder)
    shards_df = manifest_df.repartitionById(max(1, manifest_df.count()), "shard")
    read_partition = partial(
        _read_shards, folder=qualify_path(spark, folder), as_bytes=as_bytes
    )
    ids_type = "binary" if as_bytes else "array<int>"
    return shards_df.mapInArrow(
        read_partition, f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer: Callable[[], CachingTokenizer],
    end_id: int,
    percentile: float,
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    sub_batches = (
        batch.slice(start, stop - start)
        for batch in chain([first_batch], batches)
        for start, stop in iter_batch_ranges(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_SIZE
        )
    )
    encode = tokenizer().encode
    encoded = (
        (batch["doc_id"], append_to_lists(encode(batch["text"]), end_id))
        for batch in sub_batches
    )
    shard_id = TaskContext.get().partitionId()
    file_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.tokens"
    fs, root = get_task_file_system(folder)
    fs.create_dir(root)
    with fs.open_output_stream(f"{root}/{file_name}") as sink:
        num_documents, num_tokens = write_shard(sink, encoded, percentile)
    metadata = [
        pa.array([shard_id], pa.int32()),
        [file_name],
        [num_documents],
        [num_tokens],
    ]
    yield pa.record_batch(metadata, names=["shard", "file", "n_documents", "n_tokens"])


def _read_shards(
    batches: Iterator[pa.RecordBatch], folder: str, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    fs, root = get_task_file_system(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{root}/{entry['file']}") as source:
            shard = TokenShard(source)
            for start, stop in iter_batch_ranges(
                np.diff(shard.starts), _TOKENS_PER_BATCH
            ):
                doc_starts = shard.starts[start : stop + 1]
                token_ids, offsets = (
                    shard.read(doc_starts[0], doc_starts[-1]),
                    doc_starts - doc_starts[0],
                )
                if as_bytes:
                    ids_array = to_binary_array(
                        token_ids.astype("<u4"), 4 * offsets
                    ).cast(pa.binary())
                else:
                    ids_array = to_list_array(token_ids.astype(np.int32), offsets)
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[start:stop],
                        "start": entry["start"] + doc_starts[:-1],
                        "n_tokens": np.diff(doc_starts),
                        "ids": ids_array,
                    }
                )
