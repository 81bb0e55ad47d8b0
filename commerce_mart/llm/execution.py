"""Partitioning, batching and shuffle cleanup for the corpus operators. Results are unaffected."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commerce_mart.llm.arrays import iter_batch_ranges
from commerce_mart.llm.columns import exactly, exclude_replaced_columns, text_or_empty
from commerce_mart.operators.frames import repartition_if_small

# Limit the input per call, as vectorised code needs many times its input size in working memory.
SLICE_SIZE = 4 << 20

ComputeColumns = Callable[..., Sequence[pa.Array | np.ndarray]]


def map_texts(
    docs: DataFrame,
    compute: ComputeColumns,
    added_ddl: str,
    keep: Sequence[str],
    beside: Sequence[Column] = (),
) -> DataFrame:
    """Apply `map_columns` to the full texts, treating null as empty and replacing invalid UTF-8."""
    return map_columns(
        docs, [F.make_valid_utf8(text_or_empty()), *beside], compute, added_ddl, keep
    )


def map_columns(
    df: DataFrame,
    arguments: Sequence[Column],
    compute: ComputeColumns,
    added_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Return the `keep` columns, followed by those that `compute` derives from the `arguments`.

    `added_ddl` is the schema of the new columns, which replace `keep` columns of the same name. The
    first argument holds texts or lists. Values are never split or truncated: `compute` receives up
    to SLICE_SIZE bytes or elements at a time, or a single larger value.
    """
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_cols = exclude_replaced_columns(keep, added_schema.names)
    columns = [*map(exactly, passthrough_cols), *arguments]
    inputs = df.select(*(column.alias(f"_{i}") for i, column in enumerate(columns)))
    args_start = len(passthrough_cols)
    schema = StructType([*inputs.schema.fields[:args_start], *added_schema.fields])

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in iter_batch_ranges(
                _value_sizes(batch.column(args_start)), SLICE_SIZE
            ):
                arrays = batch.slice(start, stop - start).columns
                yield pa.record_batch(
                    [*arrays[:args_start], *compute(*arrays[args_start:])],
                    names=schema.names,
                )

    return (
        repartition_if_small(inputs)
        .mapInArrow(append_columns, schema)
        .toDF(*passthrough_cols, *added_schema.names)
    )


def _value_sizes(values: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).to_numpy()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, for jobs that spool every step."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)
