"""Customer, seller and product dimensions, and lookup tables with exactly one row per ID.

A dimension keeps every version of an ID found in the export. Reports join the lookup tables
instead, so that duplicate IDs never cause join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_mart.functions.nulls import present
from commerce_mart.functions.text import pad_prefix
from commerce_mart.operators.frames import min_row_per_key
from commerce_mart.operators.joins import skew_join
from commerce_mart.schemas import COORDINATE_COLUMNS, CURATED_TABLES, RAW_TABLES
from commerce_mart.workspace import with_runtime_stats

CUSTOMER_PREFIX_COL = "customer_zip_code_prefix"
SELLER_PREFIX_COL = "seller_zip_code_prefix"
BUYER_ID_COL = "customer_unique_id"
CATEGORY_COL = "product_category_name"

_CUSTOMER_DEDUP_ORDER = (
    BUYER_ID_COL,
    CUSTOMER_PREFIX_COL,
    "customer_city",
    "customer_state",
)


def postal_points(geolocation: DataFrame) -> DataFrame:
    """Return zip_code_prefix, latitude and longitude for every point with a non-null prefix."""
    return geolocation.filter(present("geolocation_zip_code_prefix")).select(
        pad_prefix("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.col("geolocation_lat").alias("latitude"),
        F.col("geolocation_lng").alias("longitude"),
    )


def compute_postal_centroids(geolocation: DataFrame) -> DataFrame:
    """Compute the mean coordinates per prefix, ignoring nulls in each coordinate independently."""
    means = (F.avg(column).alias(column) for column in COORDINATE_COLUMNS)
    by_prefix = postal_points(geolocation).groupBy("zip_code_prefix")
    return by_prefix.agg(F.count("*").alias("point_count"), *means)


class Geocoder:
    """Adds postal prefix coordinates to a DataFrame. Centroids are computed only once."""

    def __init__(self, geolocation: DataFrame):
        self._centroids = with_runtime_stats(
            compute_postal_centroids(geolocation).drop("point_count")
        )

    def locate(self, df: DataFrame, prefix_col: str) -> DataFrame:
        """Append latitude and longitude, null where the padded `prefix_col` has no centroid."""
        centroids = self._centroids.withColumnRenamed("zip_code_prefix", prefix_col)
        return skew_join(df, centroids, prefix_col, "left").select(
            *df.columns, *COORDINATE_COLUMNS
        )


def build_customer_dimension(customers: DataFrame, geocoder: Geocoder) -> DataFrame:
    return geocoder.locate(
        pad_customer_prefixes(customers).distinct(), CUSTOMER_PREFIX_COL
    )


def build_seller_dimension(sellers: DataFrame, geocoder: Geocoder) -> DataFrame:
    return geocoder.locate(pad_seller_prefixes(sellers).distinct(), SELLER_PREFIX_COL)


def build_product_dimension(products: DataFrame) -> DataFrame:
    return products.select(*CURATED_TABLES["dim_products"]).distinct()


def pad_customer_prefixes(customers: DataFrame) -> DataFrame:
    projected = customers.select(*RAW_TABLES["raw_customers"])
    return projected.withColumn(CUSTOMER_PREFIX_COL, pad_prefix(CUSTOMER_PREFIX_COL))


def pad_seller_prefixes(sellers: DataFrame) -> DataFrame:
    projected = sellers.select(*RAW_TABLES["raw_sellers"])
    return projected.withColumn(SELLER_PREFIX_COL, pad_prefix(SELLER_PREFIX_COL))


def deduplicate_customers(customers: DataFrame) -> DataFrame:
    """Keep one whole row per customer ID: the first in ascending order, nulls last."""
    valid_customers = pad_customer_prefixes(customers).filter(present("customer_id"))
    return min_row_per_key(valid_customers, "customer_id", _CUSTOMER_DEDUP_ORDER)


def deduplicate_customers_with_counts(customers: DataFrame) -> DataFrame:
    """Like `deduplicate_customers`, but add the total and distinct row counts per ID."""
    valid_customers = pad_customer_prefixes(customers).filter(present("customer_id"))
    return min_row_per_key(
        valid_customers.groupBy(*valid_customers.columns).count(),
        "customer_id",
        _CUSTOMER_DEDUP_ORDER,
        row_count=F.sum("count"),
        version_count=F.count("*"),
    )


def deduplicate_sellers(sellers: DataFrame) -> DataFrame:
    """Keep one address per seller ID: the minimum prefix and its state."""
    return min_row_per_key(
        pad_seller_prefixes(sellers), "seller_id", (SELLER_PREFIX_COL, "seller_state")
    )


def get_seller_states(sellers: DataFrame) -> DataFrame:
    """Return the minimum non-null state per seller ID."""
    return _min_value_per_key(sellers, "seller_id", "seller_state")


def product_categories(products: DataFrame) -> DataFrame:
    """Return the minimum category per product ID, omitting products without one."""
    return _min_value_per_key(products, "product_id", CATEGORY_COL)


def get_product_weights(products: DataFrame) -> DataFrame:
    """Return the minimum weight per product ID, omitting products without one."""
    return _min_value_per_key(products, "product_id", "product_weight_g")


def with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the deduplicated customer's buyer ID and address to each order, null if unmatched."""
    return skew_join(orders, deduplicate_customers(customers), "customer_id", "left")


def with_known_buyer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Like `with_customer`, but keep only orders with a non-null buyer ID."""
    return skew_join(
        orders,
        deduplicate_customers(customers).filter(present(BUYER_ID_COL)),
        "customer_id",
    )


def _min_value_per_key(df: DataFrame, key: str, value: str) -> DataFrame:
    return df.filter(present(key, value)).groupBy(key).agg(F.min(value).alias(value))
