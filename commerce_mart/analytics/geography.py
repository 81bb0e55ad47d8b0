"""Geospatial reports on postal prefix locations, seller coverage and hub placement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_mart.functions.geo import distance_km, place
from commerce_mart.mart import dimensions
from commerce_mart.mart.dimensions import CUSTOMER_PREFIX_COL, Geocoder
from commerce_mart.operators.frames import create_literal_df
from commerce_mart.operators.geometric_median import compute_geometric_medians
from commerce_mart.operators.joins import skew_join
from commerce_mart.operators.kmeans import Centroid, fit_kmeans
from commerce_mart.operators.medians import compute_exact_medians
from commerce_mart.operators.proximity import find_nearest_and_count_nearby
from commerce_mart.schemas import COORDINATE_COLUMNS
from commerce_mart.workspace import checkpoint, with_runtime_stats

ZIP_PREFIX_COLUMN = "zip_code_prefix"

# About 500 m: small relative to a postal area, while limiting each axis to 72,000 bins.
_BIN_DEGREES = 0.005


def find_outlier_points(geolocation: DataFrame, threshold_km: float) -> DataFrame:
    """Return points more than `threshold_km` from their prefix's median latitude and longitude."""
    points = _get_valid_points(geolocation)
    unpivoted = points.unpivot(
        ZIP_PREFIX_COLUMN, list(COORDINATE_COLUMNS), "axis", "degrees"
    )
    prefix_medians = (
        compute_exact_medians(
            unpivoted, [ZIP_PREFIX_COLUMN, "axis"], "degrees", _BIN_DEGREES
        )
        .groupBy(ZIP_PREFIX_COLUMN)
        .pivot("axis", list(COORDINATE_COLUMNS))
        .max("median")
        .select(ZIP_PREFIX_COLUMN, place().alias("centre"))
    )
    return (
        skew_join(points, with_runtime_stats(prefix_medians), ZIP_PREFIX_COLUMN)
        .select(
            *points.columns, distance_km(place(), F.col("centre")).alias("distance_km")
        )
        .filter(F.col("distance_km") > threshold_km)
    )


def compute_postal_medians(geolocation: DataFrame) -> DataFrame:
    """Compute each prefix's geometric median, treating degrees as planar coordinates."""
    points = _get_valid_points(geolocation).withColumnsRenamed(
        {"longitude": "x", "latitude": "y"}
    )
    return compute_geometric_medians(points, ZIP_PREFIX_COLUMN).select(
        ZIP_PREFIX_COLUMN,
        "point_count",
        F.col("centre_y").alias("latitude"),
        F.col("centre_x").alias("longitude"),
        "mean_distance",
    )


def compute_seller_coverage(
    customers: DataFrame, sellers: DataFrame, geocoder: Geocoder, radius_km: int
) -> DataFrame:
    """Return each prefix's customer count, nearest seller and seller count within `radius_km`."""
    customer_prefixes = dimensions.pad_customer_prefixes(customers).select(
        "customer_id", CUSTOMER_PREFIX_COL
    )
    areas = _geocode_customer_prefixes(customer_prefixes.dropna().distinct(), geocoder)
    geocoded_sellers = geocoder.locate(
        dimensions.pad_seller_prefixes(sellers), dimensions.SELLER_PREFIX_COL
    )
    targets = geocoded_sellers.select(
        F.col("seller_id").alias("target"), place().alias("place")
    ).dropna()
    return skew_join(
        areas, find_nearest_and_count_nearby(areas, targets, radius_km), "place"
    ).select(
        CUSTOMER_PREFIX_COL,
        "customer_count",
        F.col("nearest").alias("seller_id"),
        "distance_km",
        F.col("nearby").alias(f"sellers_within_{radius_km}km"),
    )


def place_hubs(
    customers: DataFrame, geocoder: Geocoder, num_hubs: int, iterations: int
) -> DataFrame:
    """Place hubs at the customers' k-means centroids, seeded from the most populous prefixes.

    Customers in a prefix share a location, so k-means runs on prefixes weighted by customer count.
    """
    points = _geocode_customer_prefixes(
        dimensions.deduplicate_customers(customers), geocoder
    ).select(
        F.col(CUSTOMER_PREFIX_COL).alias("prefix"),
        F.col("place.longitude").alias("x"),
        F.col("place.latitude").alias("y"),
        F.col("customer_count").alias("weight"),
    )
    seeds = points.orderBy(F.desc("weight"), "prefix").take(num_hubs)
    centroids = fit_kmeans(
        points, [Centroid(seed.x, seed.y) for seed in seeds], iterations
    )
    return create_literal_df(
        customers.sparkSession,
        [
            (hub_id, seed.prefix, centroid.y, centroid.x, centroid.weight)
            for hub_id, (seed, centroid) in enumerate(zip(seeds, centroids), start=1)
        ],
        "hub int, start_prefix string, latitude double, longitude double, customer_count bigint",
    )


def _get_valid_points(geolocation: DataFrame) -> DataFrame:
    in_bounds = F.col("latitude").between(-90, 90) & F.col("longitude").between(
        -180, 180
    )
    return dimensions.postal_points(geolocation).filter(in_bounds)


def _geocode_customer_prefixes(customers: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Return the coordinates and customer row count of each prefix that can be geocoded."""
    counts = customers.groupBy(CUSTOMER_PREFIX_COL).agg(
        F.count("*").alias("customer_count")
    )
    geocoded = geocoder.locate(counts, CUSTOMER_PREFIX_COL)
    return checkpoint(geocoded.select(*counts.columns, place().alias("place")).dropna())
