"""Distances on a spherical Earth. A point is a struct of latitude and longitude in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from commerce_mart.functions.numbers import is_finite

EARTH_RADIUS_KM = 6371.0


def place(lat_col: str = "latitude", lon_col: str = "longitude") -> Column:
    """Build a point struct; null unless both coordinates are non-null and finite."""
    coordinates = F.struct(
        F.col(lat_col).alias("latitude"), F.col(lon_col).alias("longitude")
    )
    return F.when(is_finite(lat_col) & is_finite(lon_col), coordinates)


def distance_km(start: Column, end: Column) -> Column:
    """Compute the great-circle (haversine) distance; null if either point is null."""

    def haversine(axis: str) -> Column:
        return F.pow(F.sin(F.radians(end[axis] - start[axis]) / 2), 2)

    cos_lat_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    hav_angle = haversine("latitude") + cos_lat_product * haversine("longitude")
    clamped = F.least(F.greatest(hav_angle, F.lit(0.0)), F.lit(1.0))
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped))
    return F.when(start.isNotNull() & end.isNotNull(), distance)


def to_cartesian_km(point: Column) -> dict[str, Column]:
    """Convert a point to Earth-centred x, y, z, avoiding edge cases at the poles and date line."""
    latitude = F.radians(point["latitude"])
    longitude = F.radians(point["longitude"])
    return {
        "x": EARTH_RADIUS_KM * F.cos(latitude) * F.cos(longitude),
        "y": EARTH_RADIUS_KM * F.cos(latitude) * F.sin(longitude),
        "z": EARTH_RADIUS_KM * F.sin(latitude),
    }
