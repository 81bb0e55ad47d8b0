"""Skew-resistant equi-joins that spread hot keys across multiple tasks."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_mart.operators.frames import create_literal_df
from commerce_mart.workspace import is_broadcastable

ROWS_PER_SALT = 100_000
MAX_SALTED_KEYS = 1_000
_SAMPLED_ROWS_PER_SALT = 100


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two DataFrames so that adaptive query execution (AQE) can split skewed partitions.

    AQE splits a skewed partition only if both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A typical lookup table, just aggregated by the
    join key, silently disables this. Masking the partitioning of the right side and the result
    costs one extra shuffle of the aggregated side, or nothing if Spark broadcasts it.

    Inner joins can be split on both sides, left joins only on the left. If both inputs are unique
    per key there is no skew, so use a plain join.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return _mask_partitioning(
        left.join(_mask_partitioning(right, join_keys), join_keys, how), join_keys
    )


def _mask_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumns({key: F.greatest(key, key) for key in keys})


def salted_left_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Left join with salting to handle right-side skew, which Spark cannot split by itself.

    The right side is sampled eagerly to detect hot keys. For those keys, right rows are
    distributed across salt values and left rows are replicated for each salt. Sampling affects
    only how the work is distributed; the result is the same as a plain left join.
    """
    salt_counts = (
        {}
        if is_broadcastable(right)
        else _estimate_salt_counts(right, key, rows_per_salt)
    )
    if not salt_counts:
        return skew_join(left, right, key, "left")

    schema = f"{key} {right.schema[key].dataType.simpleString()}, _salts int"
    salt_lookup = F.broadcast(
        create_literal_df(left.sparkSession, salt_counts.items(), schema)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    # The partition ID spreads exact duplicates and, unlike a random number, is stable on retry.
    row_hash = F.hash(*right.columns, F.spark_partition_id())
    salted_right = right.join(salt_lookup, key, "left").select(
        *right.columns,
        F.pmod(row_hash, num_salts).alias("_salt"),
        F.lit(True).alias("_matched"),
    )
    replicated_left = left.join(salt_lookup, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # Hot keys are known to have matches, so their unmatched replicas must be dropped.
    return (
        skew_join(replicated_left, salted_right, [key, "_salt"], "left")
        .filter(F.col("_salts").isNull() | F.col("_matched"))
        .drop("_salts", "_salt", "_matched")
    )


def _estimate_salt_counts(
    df: DataFrame, key: str, rows_per_salt: int
) -> dict[object, int]:
    """Estimate the number of salts for each hot key from a sample.

    Only the top MAX_SALTED_KEYS keys are returned, to bound the data collected and broadcast.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
    sampled_per_salt = fraction * rows_per_salt
    key_counts = df.select(key).dropna().sample(fraction, seed=0).groupBy(key).count()
    hot_keys = key_counts.filter(F.col("count") > sampled_per_salt).orderBy(
        F.desc("count")
    )
    return {
        value: math.ceil(count / sampled_per_salt)
        for value, count in hot_keys.take(MAX_SALTED_KEYS)
    }
