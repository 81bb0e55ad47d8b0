"""Buyer address history (SCD Type 2), reconstructed from order addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_mart.functions.nulls import present
from commerce_mart.mart.dimensions import (
    BUYER_ID_COL,
    CUSTOMER_PREFIX_COL,
    with_known_buyer,
)
from commerce_mart.mart.orders import PURCHASED_AT_COL
from commerce_mart.operators.sequences import OrderedGroups


def build_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build one version per run of a buyer's consecutive dated orders with the same postal prefix.

    A version is valid from its first purchase until the first purchase of the next version.
    Returning to an earlier prefix starts a new version.
    """
    purchases = with_known_buyer(orders, customers).filter(present(CUSTOMER_PREFIX_COL))
    purchases = purchases.select(
        BUYER_ID_COL, PURCHASED_AT_COL, "order_id", CUSTOMER_PREFIX_COL
    )
    prefix_changed = ~F.col(CUSTOMER_PREFIX_COL).eqNullSafe(F.col("earlier_prefix"))
    versioned_purchases = (
        OrderedGroups.of(
            purchases, group=BUYER_ID_COL, order=[PURCHASED_AT_COL, "order_id"]
        )
        .previous("earlier_prefix", F.col(CUSTOMER_PREFIX_COL))
        .running_sum(own_version=prefix_changed.cast("int"))
        .rows
    )

    # The first order after an address change is also added to the previous version to set valid_to.
    version = F.col("own_version").cast("int")
    versions = F.when(
        prefix_changed & (version > 1), F.array(version - 1, version)
    ).otherwise(F.array(version))
    in_version = F.col("version") == version
    valid_to = F.min(F.when(~in_version, F.col(PURCHASED_AT_COL)))
    prefix = F.when(in_version, F.col(CUSTOMER_PREFIX_COL)).otherwise(
        F.col("earlier_prefix")
    )
    return (
        versioned_purchases.withColumn("version", F.explode(versions))
        .groupBy(BUYER_ID_COL, "version", prefix.alias(CUSTOMER_PREFIX_COL))
        .agg(
            F.min(PURCHASED_AT_COL).alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
            F.count_if(in_version).alias("order_count"),
        )
    )
