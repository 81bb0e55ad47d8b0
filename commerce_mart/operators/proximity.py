"""Exact nearest-neighbour search and radius counts without a cross join.

Targets are indexed in a tree of nested cubic cells. Each origin starts at the root cell, which
covers the whole Earth, and descends one level per join. Only cells that may contain the nearest
target or that intersect the radius boundary are expanded; a cell fully inside the radius is
counted without expanding it.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_mart.functions.geo import EARTH_RADIUS_KM, to_cartesian_km, distance_km
from commerce_mart.functions.numbers import total
from commerce_mart.operators.joins import skew_join
from commerce_mart.workspace import checkpoint, spool

# The root cell is wider than the Earth. Below the last level, each distinct location is a leaf.
CELL_SIZES_KM = (16384, 2048, 512, 128, 32, 8, 2)

# Floating-point tolerance for distance bounds. Borderline cases use the exact distance.
_MARGIN_KM = 1e-6
_AXES = "xyz"


def find_nearest_and_count_nearby(
    origins_df: DataFrame, targets_df: DataFrame, radius_km: float
) -> DataFrame:
    """Return the `nearest` target, its `distance_km` and the count of `nearby` targets within
    `radius_km` for each distinct `place` in `origins_df`.

    `targets_df` has the columns `target` and `place`. A target with multiple locations uses the
    closest one and is counted once. Ties are broken by the smallest `target`. If there are no
    targets, `nearest` is null.
    """
    cell_path = _cell_path()
    sites_df = _with_cartesian_coordinates(
        targets_df.select("target", "place").distinct()
    ).withColumn("path", cell_path)
    sites_df = checkpoint(sites_df)
    initial_df = _with_cartesian_coordinates(
        origins_df.select("place").distinct()
    ).withColumns(
        {
            "origin": F.element_at(cell_path, -1),
            "cell": cell_path[0],
            "open": F.lit(True),
        }
    )
    # A few origins fan out into many rows, so set the partition count regardless of input size.
    initial_df = initial_df.repartition(
        origins_df.sparkSession.sparkContext.defaultParallelism, "origin"
    )
    frontier_df = _traverse_cell_tree(
        initial_df, spool(_build_cell_tree(sites_df)), radius_km
    )

    # Cells still marked `open` are leaves (single sites); the rest lie fully within the radius.
    distance = distance_km(F.col("place"), F.col("first.site"))
    candidate = F.struct(
        distance.alias("distance_km"), F.col("first.target").alias("nearest")
    )
    candidates_df = frontier_df.select(
        "origin",
        "place",
        F.when(F.col("open"), candidate).alias("candidate"),
        F.when(~F.col("open") | (distance <= radius_km), F.col("cell")).alias("cell"),
    )
    return (
        skew_join(
            candidates_df, spool(_count_targets_per_cell(sites_df)), "cell", "left"
        )
        .groupBy("origin", "place", "counted_as", "count")
        .agg(F.min("candidate").alias("candidate"))
        .groupBy("origin", "place")
        .agg(F.min("candidate").alias("best"), total("count").alias("nearby"))
        .select("place", "best.nearest", "best.distance_km", "nearby")
    )


def _with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    return df.withColumns(to_cartesian_km(F.col("place")))


def _cell_path() -> Column:
    """Return the IDs of the cells containing a row's `place`, from root to leaf."""

    def cell_id(cell_size: Column) -> Column:
        indexes = (
            F.floor((F.col(axis) + EARTH_RADIUS_KM) / cell_size) for axis in _AXES
        )
        return F.concat_ws(":", cell_size, *indexes)

    cell_ids = F.transform(F.lit(list(CELL_SIZES_KM)), cell_id)
    return F.array_append(cell_ids, F.col("place").cast("string"))


def _build_cell_tree(sites_df: DataFrame) -> DataFrame:
    """Return each non-empty cell with its parent, bounding box and smallest target."""
    child_cells = F.slice("path", 2, len(CELL_SIZES_KM))
    exploded_df = sites_df.select(
        "*", F.posexplode(child_cells).alias("level", "child")
    )
    return exploded_df.groupBy(F.get("path", "level").alias("parent"), "child").agg(
        F.struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
        F.struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
        F.min(F.struct("target", F.col("place").alias("site"))).alias("first"),
    )


def _count_targets_per_cell(sites_df: DataFrame) -> DataFrame:
    """Count the single-location targets in each cell.

    Targets with multiple locations get separate rows keyed by target, so they can be deduplicated
    when an origin matches them in more than one cell.
    """
    location_counts_df = sites_df.groupBy("target").agg(F.count("*").alias("places"))
    target_cells_df = skew_join(sites_df, location_counts_df, "target").withColumn(
        "cell", F.explode("path")
    )
    dedup_key = F.when(F.col("places") > 1, F.concat(F.lit("target "), "target"))
    target_count = F.greatest(F.count_if(F.col("places") == 1), F.lit(1)).alias("count")
    return target_cells_df.groupBy(
        "cell", F.coalesce(dedup_key, "cell").alias("counted_as")
    ).agg(target_count)


def _traverse_cell_tree(
    frontier_df: DataFrame, tree_df: DataFrame, radius_km: float
) -> DataFrame:
    """Expand open cells level by level, pruning children that cannot affect the result."""
    chord_km = (
        2 * EARTH_RADIUS_KM * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
    # Per-axis distance of the origin below and above the bounding box; negative if not on that side.
    axis_offsets = [
        (F.col(f"low.{axis}") - F.col(axis), F.col(axis) - F.col(f"high.{axis}"))
        for axis in _AXES
    ]
    child_cols = {
        "cell": F.coalesce("child", "cell"),
        "closest": _euclidean_norm(
            [F.greatest(*offsets, F.lit(0.0)) for offsets in axis_offsets]
        )
        - _MARGIN_KM,
        "farthest": _euclidean_norm([F.least(*offsets) for offsets in axis_offsets])
        + _MARGIN_KM,
    }
    min_distance = F.col("closest")
    max_distance = F.col("farthest")
    may_contain_nearest = min_distance <= F.min(max_distance).over(
        Window.partitionBy("origin")
    )
    intersects_boundary = (min_distance <= chord_km) & (max_distance >= chord_km)
    should_expand = F.isnotnull("child") & (may_contain_nearest | intersects_boundary)
    should_keep = F.col("open") | F.isnull("child") | (min_distance <= chord_km)
    parent_key = F.when(F.col("open"), F.col("cell")).alias("parent")

    for _ in CELL_SIZES_KM:
        cells_df = frontier_df.select("origin", "place", *_AXES, "cell", parent_key)
        cells_df = skew_join(cells_df, tree_df, "parent", "left").withColumns(
            child_cols
        )
        frontier_df = cells_df.withColumn("open", should_expand).filter(should_keep)
    return frontier_df


def _euclidean_norm(components: list[Column]) -> Column:
    return F.sqrt(sum(component * component for component in components))
