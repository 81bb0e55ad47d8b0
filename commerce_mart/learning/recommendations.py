"""Next-purchase product recommendations for each buyer.

Most buyers have one or two purchases, too few to learn product-level preferences, but they do
return to the same categories. A buyer is therefore modelled as picking a popularity scope (the
`shelf` column) and then a product by its share of that scope's buyers. There is one scope per
category, weighted by the buyer's purchases in it, and a global scope with a fixed weight.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_mart.functions.nulls import present
from commerce_mart.functions.times import calendar_date
from commerce_mart.mart.dimensions import (
    BUYER_ID_COL,
    CATEGORY_COL,
    product_categories,
    with_known_buyer,
)
from commerce_mart.mart.orders import PURCHASED_AT_COL
from commerce_mart.operators.joins import skew_join
from commerce_mart.operators.sequences import OrderedGroups
from commerce_mart.workspace import checkpoint, with_runtime_stats

# Global popularity carries the same weight as this many of a buyer's own purchases.
GLOBAL_POPULARITY_WEIGHT = 1.0
PRODUCTS_PER_PAGE = 32


def get_purchases_before(
    orders: DataFrame, customers: DataFrame, items: DataFrame, training_end: date
) -> DataFrame:
    """Return the distinct (buyer, product) pairs from orders dated before `training_end`."""
    training_orders = with_known_buyer(
        orders.filter(calendar_date(PURCHASED_AT_COL) < training_end), customers
    )
    order_items = skew_join(
        items.filter(present("product_id")), training_orders, "order_id"
    )
    return order_items.select(BUYER_ID_COL, "product_id").distinct()


def recommend(purchases: DataFrame, products: DataFrame, places: int) -> DataFrame:
    """Return each buyer's top `places` products among those that only other buyers purchased.

    This avoids a cross join of buyers with the catalogue. The ranking within a scope is the same
    for every buyer, so only the top `places` plus the buyer's purchase count there are needed.
    """
    categorised_purchases = checkpoint(
        skew_join(purchases, product_categories(products), "product_id", "left")
    )
    scoped_purchases = categorised_purchases.withColumn("shelf", _popularity_scopes())
    buyer_scopes = scoped_purchases.groupBy(BUYER_ID_COL, "shelf").agg(
        F.count("*").alias("owned"), (F.count("*") + places).alias("depth")
    )
    category_weight = F.when(F.isnull("shelf.category"), 0).otherwise(F.col("owned"))
    global_weight = F.lit(
        GLOBAL_POPULARITY_WEIGHT / max(categorised_purchases.count(), 1)
    )
    likelihood = F.col("buyers") * (
        category_weight / F.col("shelf_buyers") + global_weight
    )
    rank_window = Window.partitionBy(BUYER_ID_COL).orderBy(
        F.desc("likelihood"), "product_id"
    )
    return (
        _generate_candidates(buyer_scopes, _rank_products_by_scope(scoped_purchases))
        .groupBy(BUYER_ID_COL, "product_id")
        .agg(F.max(likelihood).alias("likelihood"))
        .join(categorised_purchases, [BUYER_ID_COL, "product_id"], "left_anti")
        .select(
            BUYER_ID_COL, F.row_number().over(rank_window).alias("place"), "product_id"
        )
        .filter(F.col("place") <= places)
    )


def _generate_candidates(
    buyer_scopes: DataFrame, ranked_products: DataFrame
) -> DataFrame:
    """Join each (buyer, scope) row to the scope's products whose `rank` is at most its `depth`.

    The page is part of the join key, so a row with a very large depth is split across tasks. Every
    row needs the first page. Joined separately, the first pages are small enough for Spark to
    broadcast, which keeps `buyer_scopes` evenly partitioned.
    """

    def page_index(rank_col: str) -> Column:
        return F.floor((F.col(rank_col) - 1) / PRODUCTS_PER_PAGE)

    pages = checkpoint(ranked_products.withColumn("page", page_index("rank")))
    extra_buyer_pages = buyer_scopes.filter(page_index("depth") > 0).withColumn(
        "page", F.explode(F.sequence(F.lit(1), page_index("depth")))
    )
    first_page_candidates = skew_join(
        buyer_scopes, with_runtime_stats(pages.filter(F.col("page") == 0)), "shelf"
    )
    extra_candidates = skew_join(extra_buyer_pages, pages, ["shelf", "page"])
    return first_page_candidates.unionByName(extra_candidates).filter(
        F.col("rank") <= F.col("depth")
    )


def _popularity_scopes() -> Column:
    """Explode into the global scope (null category) and the product's category, if it has one."""
    categories = F.array_distinct(F.array(F.lit(None), CATEGORY_COL))
    return F.explode(F.arrays_zip(categories.alias("category")))


def _rank_products_by_scope(scoped_purchases: DataFrame) -> DataFrame:
    """Return each product's buyer count and rank per scope, along with the scope's total."""
    popularity = scoped_purchases.groupBy("shelf", "product_id").agg(
        F.count("*").alias("buyers"), (-F.count("*")).alias("descending")
    )
    ordered = OrderedGroups.of(
        popularity, group="shelf", order=["descending", "product_id"]
    )
    totals = ordered.rows.groupBy("shelf").agg(F.sum("buyers").alias("shelf_buyers"))
    return skew_join(ordered.running_sum(rank=F.lit(1)).rows, totals, "shelf")
