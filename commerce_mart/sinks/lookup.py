"""A static lookup table, bucketed so that querying a few keys scans only a small part of it."""

import hashlib
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_mart.operators.joins import skew_join
from commerce_mart.storage import read_text_file, write_text_file
from commerce_mart.workspace import estimate_size_bytes

BYTES_PER_BUCKET = 256 << 20
MAX_BUCKETS = 1 << 16
# Up to this many keys are pushed down to the scan, so it can also skip pages within a bucket.
MAX_NAMED_KEYS = 10


class LookupTable:
    """The distinct rows of `df`, hash-bucketed by `key` and sorted within each bucket.

    The table is written eagerly to `path`, unless it was already built from the same source files.
    """

    def __init__(self, df: DataFrame, key: str, path: str):
        spark = df.sparkSession
        size_bytes = estimate_size_bytes(df)
        self._key = key
        self._buckets = min(
            MAX_BUCKETS, max(1, math.ceil(size_bytes / BYTES_PER_BUCKET))
        )
        files = sorted(df.inputFiles())
        fingerprint = hashlib.sha256(
            repr((files, size_bytes, self._buckets)).encode()
        ).hexdigest()
        if not files or read_text_file(spark, f"{path}/_source") != fingerprint:
            bucketed_df = df.distinct().withColumn("bucket", self._bucket())
            sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket", key
            )
            writer = sorted_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy("bucket").parquet(path)
            write_text_file(spark, f"{path}/_source", fingerprint)
        self._rows = spark.read.schema(f"{df.schema.toDDL()}, bucket int").parquet(path)

    def join(self, df: DataFrame) -> DataFrame:
        """Inner join with `df`, which is evaluated several times and should be materialized."""
        buckets = [
            bucket for (bucket,) in df.select(self._bucket()).distinct().collect()
        ]
        keys = [key for (key,) in df.select(self._key).take(MAX_NAMED_KEYS + 1)]
        lookup_df = self._rows.filter(F.col("bucket").isin(buckets)).drop("bucket")
        if len(keys) <= MAX_NAMED_KEYS:
            lookup_df = lookup_df.filter(F.col(self._key).isin(keys))
        return skew_join(df, lookup_df, self._key)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self._key), self._buckets).cast("int")
