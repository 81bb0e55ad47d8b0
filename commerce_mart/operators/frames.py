"""Small helpers for building and combining DataFrames."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame inlined in the plan, so its size is known and it needs no tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input too small for one split per core. Use before expensive per-row work."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    plan_leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        int(plan_leaves.apply(i).stats().sizeInBytes())
        for i in range(plan_leaves.size())
    )
    return (
        df.repartition(num_cores)
        if size_bytes < num_cores * spark._jconf.filesOpenCostInBytes()
        else df
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the keys and `order_cols` of the maximum row per key, with nulls ranked lowest.

    Using an aggregate reduces each key to one row per task before the shuffle.
    """
    candidates = df.select(*keys, F.struct(*order_cols).alias("row"))
    return (
        candidates.groupBy(*keys).agg(F.max("row").alias("row")).select(*keys, "row.*")
    )


def min_row_per_key(
    df: DataFrame, key: str, order_cols: Sequence[str], **aggregates
) -> DataFrame:
    """Return each key, the `order_cols` of its minimum row (nulls last) and any `aggregates`."""
    sort_fields = [
        field for name in order_cols for field in (F.isnull(name), F.col(name))
    ]
    return (
        df.withColumn("row", F.struct(*sort_fields))
        .groupBy(key)
        .agg(
            F.min("row").alias("row"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select(key, *(f"row.{name}" for name in order_cols), *aggregates)
    )


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Unlike the batch version, streaming `dropDuplicates` has no map-side aggregation. This adds
    that step so a heavily duplicated row does not overload the single task that holds its state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
