"""Geospatial jobs for postal coordinates and distances between customers, sellers and hubs."""

from pyspark.sql import DataFrame, SparkSession

from commerce_mart.analytics import geography
from commerce_mart.mart.dimensions import Geocoder
from commerce_mart.sources.tables import read_snapshot


def geolocation_outliers(
    spark: SparkSession, data_dir: str, beyond_km: float = 100.0
) -> DataFrame:
    """Find outlier points that skew the centroid of their postal prefix."""
    return geography.find_outlier_points(
        read_snapshot(spark, data_dir).geolocation, beyond_km
    )


def postal_geometric_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each postal prefix's geometric median, a centre that is robust to outliers."""
    return geography.compute_postal_medians(read_snapshot(spark, data_dir).geolocation)


def nearest_seller(
    spark: SparkSession, data_dir: str, radius_km: int = 50
) -> DataFrame:
    """Find the nearest seller and count sellers within `radius_km` of each customer location."""
    snapshot = read_snapshot(spark, data_dir)
    geocoder = Geocoder(snapshot.geolocation)
    return geography.compute_seller_coverage(
        snapshot.customers, snapshot.sellers, geocoder, radius_km
    )


def delivery_hub_placement(
    spark: SparkSession, data_dir: str, hubs: int = 12, iterations: int = 20
) -> DataFrame:
    """Choose delivery hub locations close to customers."""
    snapshot = read_snapshot(spark, data_dir)
    return geography.place_hubs(
        snapshot.customers, Geocoder(snapshot.geolocation), hubs, iterations
    )
