"""Weighted k-means in the plane from given starting centres, which MLlib cannot be told."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Centroid(NamedTuple):
    x: float
    y: float
    weight: int = 0


def fit_kmeans(
    points: DataFrame, centres: Sequence[Centroid], iterations: int
) -> list[Centroid]:
    """Move the centres to the means of their points (x, y, weight), `iterations` times.

    Ties go to the earlier centre, and a centre without points stays. Each iteration is one
    aggregation that returns a row per centre; once nothing moves, the rest are skipped.
    """
    centres, weight = list(centres), F.col("weight")
    summary = (
        *(F.sum(weight * F.col(axis)) / F.sum(weight) for axis in "xy"),
        F.sum(weight),
    )
    for _ in range(iterations if centres else 0):
        clusters = (
            points.groupBy(_nearest_centroid_index(centres)).agg(*summary).collect()
        )
        means = {index: Centroid(*mean) for index, *mean in clusters}
        moved = [
            means.get(index, old._replace(weight=0))
            for index, old in enumerate(centres)
        ]
        if moved == centres:
            break
        centres = moved
    return centres


def _nearest_centroid_index(centres: Sequence[Centroid]) -> Column:
    """The index of the nearest centre. As array literals they need no new generated code."""
    xs, ys = (F.lit(np.array([centre[axis] for centre in centres])) for axis in (0, 1))
    squared = F.zip_with(
        xs, ys, lambda x, y: (F.col("x") - x) ** 2 + (F.col("y") - y) ** 2
    )
    return F.array_position(squared, F.array_min(squared)) - 1
