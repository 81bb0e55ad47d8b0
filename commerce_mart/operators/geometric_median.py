"""Compute the geometric median of each group of points, within a guaranteed tolerance.

The geometric median minimizes the sum of distances to the points. Weiszfeld's algorithm needs
dozens of iterations, and on Spark each would be a full pass over the data. Instead, one pass
aggregates each group into a polar grid around an approximate centre, with finer cells near the
centre. This reduces a group of any size to a bounded number of weighted cells, on which tasks
iterate locally.

Replacing points with their mean can only lower a sum of distances, so a lower bound for the cells
also holds for the points. A final pass computes the true sum and checks it against that bound.
Groups that fail the check are retried from their improved centre on a finer grid.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_mart.operators.frames import union_all
from commerce_mart.operators.joins import skew_join
from commerce_mart.workspace import checkpoint, with_runtime_stats, spool

# The mean distance may exceed the optimum by this relative tolerance plus this absolute tolerance.
TOLERANCE = 0.008
RESOLUTION = 5e-7

# The first grid nearly always suffices; the last is fine enough for any distribution of points.
_SECTORS = (64, 128, 256, 512, 1024, 2048, 4096)
_SOLVER_TOLERANCE = TOLERANCE / 4
_ESTIMATE_SCHEMA = "centre_x double, centre_y double, least_mean double"


def compute_geometric_medians(points: DataFrame, group: str) -> DataFrame:
    """Return point_count, centre_x, centre_y and mean_distance per group of finite (x, y) points."""
    centres = points.groupBy(group).agg(
        *(F.percentile_approx(axis, 0.5, 100).alias(f"centre_{axis}") for axis in "xy")
    )
    is_within_tolerance = (
        F.col("mean_distance") <= (1 + TOLERANCE) * F.col("least_mean") + RESOLUTION
    )
    results = []
    for num_sectors in _SECTORS:
        cells = _aggregate_polar_cells(
            skew_join(points, with_runtime_stats(centres), group), group, num_sectors
        )
        estimates = cells.select(
            group,
            F.arrow_udf(_estimate_medians, _ESTIMATE_SCHEMA)("cells").alias("best"),
        )
        evaluated = checkpoint(
            skew_join(points, spool(estimates.select(group, "best.*")), group)
            .groupBy(group, "centre_x", "centre_y", "least_mean")
            .agg(
                F.count("*").alias("point_count"),
                F.avg(_distance_to_centre()).alias("mean_distance"),
            )
        )
        results.append(evaluated.filter(is_within_tolerance))
        centres = evaluated.filter(~is_within_tolerance).select(
            group, "centre_x", "centre_y"
        )
        if centres.isEmpty():
            return union_all(results).drop("least_mean")
    raise ValueError("some medians could not be verified; are all coordinates finite?")


def _offsets_from_centre() -> tuple[Column, Column]:
    return F.col("x") - F.col("centre_x"), F.col("y") - F.col("centre_y")


def _distance_to_centre() -> Column:
    dx, dy = _offsets_from_centre()
    return F.sqrt(dx * dx + dy * dy)


def _aggregate_polar_cells(
    points: DataFrame, group: str, num_sectors: int
) -> DataFrame:
    """Collect the centroid and point count of each non-empty grid cell into one array per group.

    The grid bounds the length of the array.
    """
    sector_angle = 2 * math.pi / num_sectors
    ring = F.floor(F.log(_distance_to_centre() + RESOLUTION) / sector_angle)
    sector = F.floor(F.atan2(*_offsets_from_centre()) / sector_angle)
    cell = F.struct(
        F.avg("x").alias("x"), F.avg("y").alias("y"), F.count("*").alias("weight")
    )
    cells = points.groupBy(group, ring, sector).agg(cell.alias("cell"))
    return cells.groupBy(group).agg(F.sort_array(F.collect_list("cell")).alias("cells"))


def _estimate_medians(cells: pa.Array) -> pa.Array:
    x, y, weights = (field.to_numpy() for field in cells.flatten().flatten())
    centres, lower_bounds = _weiszfeld(
        x + 1j * y, weights, cells.value_lengths().to_numpy()
    )
    field_names = ["centre_x", "centre_y", "least_mean"]
    return pa.StructArray.from_arrays(
        [centres.real, centres.imag, lower_bounds], field_names
    )


def _weiszfeld(
    points: np.ndarray, weights: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Weiszfeld's algorithm, vectorized over contiguous groups of complex-valued `points`.

    `sizes` gives the length of each group. Returns each group's centre and a lower bound on its
    minimum mean distance. The bound comes from the dual problem: direction vectors to the points,
    adjusted to sum to zero and scaled to at most unit length. Distances are slightly smoothed so
    that a centre can coincide with a data point.
    """

    def weighted_mean(values: np.ndarray) -> np.ndarray:
        group_starts = np.cumsum(sizes) - sizes
        return np.add.reduceat(weights * values, group_starts) / np.add.reduceat(
            weights, group_starts
        )

    centres = weighted_mean(points)
    lower_bounds = np.zeros(len(sizes))
    active_groups = np.arange(len(sizes))
    while len(active_groups):
        offsets = points - np.repeat(centres[active_groups], sizes)
        distances = np.abs(offsets)
        cost = weighted_mean(distances)
        gap_tolerance = _SOLVER_TOLERANCE * cost + RESOLUTION / 4
        smoothed = np.hypot(distances, np.repeat(gap_tolerance, sizes))
        neg_gradient = weighted_mean(offsets / smoothed)
        unscaled_bound = (
            weighted_mean(distances**2 / smoothed)
            - (neg_gradient.conj() * weighted_mean(offsets)).real
        )
        lower_bounds[active_groups] = unscaled_bound / (1 + np.abs(neg_gradient))

        is_unconverged = cost - lower_bounds[active_groups] > gap_tolerance
        active_groups = active_groups[is_unconverged]
        centres[active_groups] += (neg_gradient / weighted_mean(1 / smoothed))[
            is_unconverged
        ]
        point_mask = np.repeat(is_unconverged, sizes)
        points, weights, sizes = (
            points[point_mask],
            weights[point_mask],
            sizes[is_unconverged],
        )
    return centres, lower_bounds
