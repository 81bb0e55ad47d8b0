"""Market basket analysis. Quantities are ignored, and orders of every size are included."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_mart.functions.numbers import as_double, safe_divide, total
from commerce_mart.mart.dimensions import CATEGORY_COL
from commerce_mart.mart.orders import get_order_categories
from commerce_mart.operators.components import connected_components
from commerce_mart.operators.cooccurrence import (
    compute_basket_sizes,
    find_spanning_pairs,
    find_frequent_pairs,
)
from commerce_mart.operators.frames import create_literal_df
from commerce_mart.operators.joins import skew_join
from commerce_mart.workspace import checkpoint, with_runtime_stats

_CATEGORY_SETS_SCHEMA = (
    "categories string, set_size int, order_count bigint, support double"
)


def find_product_pairs(items: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with lift and both confidences."""
    basket_items = _get_basket_items(items)
    item_counts = with_runtime_stats(basket_items.groupBy("item").count())
    sizes = checkpoint(compute_basket_sizes(basket_items))
    # Derive the order count by subtracting each basket's extra rows (size - 1) from the row count.
    order_count = (
        basket_items.agg(F.count("*")).scalar()
        - sizes.agg(total(F.col("size") - 1)).scalar()
    )
    pairs = find_frequent_pairs(basket_items, sizes=sizes).toDF(
        "product_a", "product_b", "pair_orders"
    )
    for side in "ab":
        product_col = f"product_{side}"
        pairs = skew_join(
            pairs, item_counts.toDF(product_col, f"orders_{side}"), product_col
        )
    lift_denominator = as_double("orders_a") * F.col("orders_b")
    return pairs.select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        safe_divide("pair_orders", "orders_a").alias("confidence_a_to_b"),
        safe_divide("pair_orders", "orders_b").alias("confidence_b_to_a"),
        (as_double("pair_orders") * order_count / lift_denominator).alias("lift"),
    )


def find_product_families(items: DataFrame) -> DataFrame:
    """Group products into families: the connected components of the `find_product_pairs` graph.

    The family id is the smallest product id. An unpaired product forms a family of size one.
    """
    basket_items = _get_basket_items(items)
    components = connected_components(find_spanning_pairs(basket_items)).toDF(
        "product_id", "family_id"
    )
    non_root_counts = components.groupBy("family_id").count()
    products = (
        basket_items.select(F.col("item").alias("product_id"))
        .distinct()
        .join(components, "product_id", "left")
        .withColumn("family_id", F.coalesce("family_id", "product_id"))
    )
    family_size = (1 + F.coalesce("count", F.lit(0))).alias("family_size")
    products_with_counts = skew_join(products, non_root_counts, "family_id", "left")
    return products_with_counts.select("product_id", "family_id", family_size)


def find_frequent_category_sets(
    items: DataFrame, products: DataFrame, min_orders: int, min_support: float
) -> DataFrame:
    """Return category itemsets of any size that meet both `min_orders` and `min_support`.

    Infrequent categories are filtered out before the baskets are built. This caps basket length
    at the mean length divided by `min_support`, regardless of order size.
    """
    order_categories = checkpoint(get_order_categories(items, products))
    order_count = order_categories.select("order_id").distinct().count()
    min_count = max(min_orders, math.ceil(Fraction(str(min_support)) * order_count))
    frequent_categories = (
        order_categories.groupBy(CATEGORY_COL)
        .count()
        .filter(F.col("count") >= min_count)
    )
    baskets = checkpoint(
        skew_join(
            order_categories,
            with_runtime_stats(frequent_categories),
            CATEGORY_COL,
            "left_semi",
        )
        .groupBy("order_id")
        .agg(F.collect_list(CATEGORY_COL).alias("items"))
        .select("items")
    )
    basket_count = baskets.count()
    if not basket_count:
        return create_literal_df(items.sparkSession, [], _CATEGORY_SETS_SCHEMA)

    # FPGrowth uses ceil(minSupport * count). Subtracting 0.5 makes that exactly `min_count`.
    model = FPGrowth(minSupport=(min_count - 0.5) / basket_count).fit(baskets)
    return model.freqItemsets.select(
        F.array_join(F.sort_array("items"), ",").alias("categories"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("order_count"),
        (F.col("freq") / order_count).alias("support"),
    )


def _get_basket_items(items: DataFrame) -> DataFrame:
    order_products = items.select("order_id", "product_id").dropna().distinct()
    return checkpoint(order_products.toDF("basket", "item"))
