"""Build seller-to-customer shipments, with one row per unit sold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_mart.functions.geo import distance_km, place
from commerce_mart.mart import dimensions
from commerce_mart.mart.orders import clean_orders
from commerce_mart.operators.joins import skew_join
from commerce_mart.schemas import COORDINATE_COLUMNS
from commerce_mart.sources.tables import Snapshot


def with_destination(
    orders: DataFrame, customers: DataFrame, geocoder: dimensions.Geocoder
) -> DataFrame:
    """Join orders to deduplicated customers and add a geocoded `destination`, null if unknown."""
    geocoded = geocoder.locate(
        dimensions.deduplicate_customers(customers), dimensions.CUSTOMER_PREFIX_COL
    )
    addresses = geocoded.withColumn("destination", place()).drop(*COORDINATE_COLUMNS)
    return skew_join(orders, addresses, "customer_id", "left")


def with_origin(
    items: DataFrame, sellers: DataFrame, geocoder: dimensions.Geocoder
) -> DataFrame:
    """Join items to deduplicated sellers and add a geocoded `origin`, null if unknown."""
    geocoded = geocoder.locate(
        dimensions.deduplicate_sellers(sellers), dimensions.SELLER_PREFIX_COL
    )
    addresses = geocoded.withColumn("origin", place()).drop(*COORDINATE_COLUMNS)
    return skew_join(items, addresses, "seller_id", "left")


def build_shipments(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Join items from `with_origin` to orders from `with_destination` and add `distance_km`."""
    distance = distance_km(F.col("origin"), F.col("destination"))
    return skew_join(items, orders, "order_id").withColumn("distance_km", distance)


def build_snapshot_shipments(snapshot: Snapshot) -> DataFrame:
    """Build shipments for all cleaned orders in a snapshot."""
    geocoder = dimensions.Geocoder(snapshot.geolocation)
    orders = with_destination(
        clean_orders(snapshot.orders), snapshot.customers, geocoder
    )
    return build_shipments(
        with_origin(snapshot.items, snapshot.sellers, geocoder), orders
    )
