"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_mart.operators.joins import skew_join
from commerce_mart.operators.sequences import OrderedGroups
from commerce_mart.workspace import with_runtime_stats


def compute_exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str, bin_width: float
) -> DataFrame:
    """Compute each group's `median` of finite values, averaging the middle two for an even count.

    Spark's built-in median holds a whole group in one task's memory. This uses a histogram to find
    the one or two bins containing the median ranks and sorts only their values. A task holds at
    most one histogram, whose size is the value range divided by `bin_width`.
    """
    binned = df.select(
        *group_cols, value_col, F.floor(F.col(value_col) / bin_width).alias("bin")
    )
    group_window = Window.partitionBy(*group_cols)
    histogram = binned.groupBy(*group_cols, "bin").count()
    median_bins = (
        histogram.withColumn("size", F.sum("count").over(group_window))
        .withColumn("last_rank", F.sum("count").over(group_window.orderBy("bin")))
        .filter(_contains_median_rank())
        .select(
            *group_cols,
            "bin",
            "size",
            (F.col("last_rank") - F.col("count")).alias("below")
        )
    )

    candidates = (
        skew_join(binned, with_runtime_stats(median_bins), [*group_cols, "bin"])
        .groupBy(*group_cols, "size", "below", value_col)
        .count()
        .select(F.struct(*group_cols, "size", "below").alias("bin"), value_col, "count")
    )
    ranked = OrderedGroups.of(candidates, group="bin", order=[value_col])
    return (
        ranked.running_sum(in_bin=F.col("count"))
        .rows.select("bin.*", value_col, "count", "in_bin")
        .withColumn("last_rank", F.col("below") + F.col("in_bin"))
        .filter(_contains_median_rank())
        .groupBy(*group_cols)
        .agg(F.avg(value_col).alias("median"))
    )


def _contains_median_rank() -> Column:
    """Check whether the `count` ranks up to `last_rank` include a median rank of `size` values."""
    preceding_count = F.col("last_rank") - F.col("count")
    return (2 * preceding_count <= F.col("size")) & (
        2 * F.col("last_rank") >= F.col("size")
    )
