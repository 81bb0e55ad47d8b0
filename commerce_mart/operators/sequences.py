"""Skew-resistant running sums and lag values over ordered groups of any size.

A window function processes each group in a single task. This module instead range-partitions the
rows into balanced, contiguous slices and evaluates windows within each slice. The few groups that
span a partition boundary get their carry-over from earlier slices through a lookup table with at
most two rows per slice.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from commerce_mart.functions.numbers import coalesce_zero
from commerce_mart.operators.frames import union_all
from commerce_mart.workspace import checkpoint

_SLICE_COL = "_slice"
_GLOBAL_GROUP_COL = "_everything"


@dataclass(frozen=True)
class OrderedGroups:
    """A range-partitioned DataFrame supporting `running_sum` and `previous`. Create with `of`."""

    sliced: DataFrame
    group: str
    order: Sequence[str]
    straddler_hashes: frozenset[int]

    @classmethod
    def of(cls, df: DataFrame, order: Sequence[str], group: str | None = None) -> Self:
        """Eagerly range-partition `df` by the `group` column, then the `order` columns ascending.

        Rows with equal sort keys share a partition and their order is nondeterministic, so
        pre-aggregate heavily repeated values into one row to avoid skew.
        """
        if group is None:
            df = df.withColumn(_GLOBAL_GROUP_COL, F.lit(0))
            group = _GLOBAL_GROUP_COL
        partitioned_df = df.repartitionByRange(group, *order)
        # Range boundaries are sampled. Checkpoint so that every consumer sees the same partitions.
        sliced_df = checkpoint(
            partitioned_df.withColumn(_SLICE_COL, F.spark_partition_id())
        )
        null_safe_key = F.struct(group)
        bounds_df = sliced_df.groupBy(_SLICE_COL).agg(
            F.xxhash64(F.min(null_safe_key)).alias("first"),
            F.xxhash64(F.max(null_safe_key)).alias("last"),
        )
        adjacent_bounds = pairwise(sorted(bounds_df.collect()))
        return cls(
            sliced_df,
            group,
            order,
            frozenset(
                prev.last for prev, curr in adjacent_bounds if prev.last == curr.first
            ),
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COL, _GLOBAL_GROUP_COL)

    def running_sum(self, **values: Column) -> Self:
        """Add a per-group cumulative sum column for each keyword, including the current row."""
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self.sliced.withColumns(
            {
                name: coalesce_zero(F.sum(value).over(running_window))
                for name, value in values.items()
            }
        )
        if self.straddler_hashes:
            preceding_window = self._across_slices().rowsBetween(
                Window.unboundedPreceding, -1
            )
            carry_exprs = {
                name: F.sum(F.sum(value)).over(preceding_window)
                for name, value in values.items()
            }
            df = self._join_carry(df, carry_exprs).withColumns(
                {name: F.col(name) + coalesce_zero(f"_carry.{name}") for name in values}
            )
        return replace(self, sliced=df.drop("_carry"))

    def previous(self, name: str, value: Column) -> Self:
        """Add column `name` with `value` lagged by one row; null for each group's first row."""
        df = self.sliced.withColumn(name, F.lag(value).over(self._within_slice()))
        if self.straddler_hashes:
            last_value = F.max_by(value, F.struct(*self.order))
            df = df.withColumn("_opens", F.row_number().over(self._within_slice()) == 1)
            df = self._join_carry(
                df, {name: F.lag(last_value).over(self._across_slices())}
            )
            carry_value = F.when(F.col("_opens"), F.col(f"_carry.{name}"))
            df = df.withColumn(name, carry_value.otherwise(F.col(name)))
        return replace(self, sliced=df.drop("_carry", "_opens"))

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(_SLICE_COL, self.group).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(self.group).orderBy(_SLICE_COL)

    def _join_carry(
        self, df: DataFrame, carry_exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Join `carry_exprs` as the `_carry` struct. At most two groups cross a slice's bounds."""
        join_key = F.struct(_SLICE_COL, self.group).alias("_part")
        carry_df = (
            self.sliced.filter(F.xxhash64(self.group).isin(*self.straddler_hashes))
            .groupBy(_SLICE_COL, self.group)
            .agg(*(expr.alias(name) for name, expr in carry_exprs.items()))
            .select(join_key, F.struct(*carry_exprs).alias("_carry"))
        )
        return (
            df.select("*", join_key)
            .join(F.broadcast(carry_df), "_part", "left")
            .drop("_part")
        )


def join_totals_as_of(
    df: DataFrame, events_df: DataFrame, key: str, time_col: str, **totals: Column
) -> DataFrame:
    """As-of join `df` to the additive `totals` of strictly earlier events with the same key.

    Both inputs must have the columns named by `key` and `time_col`. They are unioned into one
    timeline per key, which avoids joining rows to individual events.
    """
    delta_cols = {name: f"_step_{name}" for name in totals}
    deltas_df = events_df.groupBy(key, time_col).agg(
        *(totals[name].alias(delta_cols[name]) for name in totals)
    )
    # At equal timestamps, rows sort before events. The hash spreads tied rows across partitions.
    timeline_df = union_all(
        [
            df.withColumns({"_is_event": F.lit(False), "_spread": F.hash(*df.columns)}),
            deltas_df.withColumn("_is_event", F.lit(True)),
        ]
    )
    ordered_groups = OrderedGroups.of(
        timeline_df, group=key, order=[time_col, "_is_event", "_spread"]
    )
    running_totals = ordered_groups.running_sum(
        **{name: F.col(delta_col) for name, delta_col in delta_cols.items()}
    )
    return running_totals.rows.filter(~F.col("_is_event")).select(*df.columns, *totals)
