"""Single-pass approximate aggregations using mergeable sketches of bounded size."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_mart.functions.nulls import present
from commerce_mart.functions.numbers import as_double, total
from commerce_mart.functions.times import month_start
from commerce_mart.mart.dimensions import (
    BUYER_ID_COL,
    CATEGORY_COL,
    product_categories,
    with_known_buyer,
)
from commerce_mart.mart.orders import PURCHASED_AT_COL
from commerce_mart.operators.frames import create_literal_df, union_all
from commerce_mart.operators.joins import skew_join
from commerce_mart.schemas import RAW_TABLES
from commerce_mart.sources.tables import Snapshot, get_declared_columns

# 2**14 HyperLogLog registers give a standard error of 0.8% and exact results at low cardinality.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Table-level sketches are pre-merged in this many buckets so that no single task merges them all.
MERGE_BUCKETS = 64


def estimate_distinct_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count orders and estimate distinct buyers over a cube of state and month.

    A null state or month marks a subtotal or the grand total. These rows merge the sketches of
    the finer groups, so the orders are scanned once.
    """
    group_cols = ("customer_state", "purchase_month")
    cube_df = (
        with_known_buyer(orders, customers)
        .filter(present("customer_state"))
        .groupBy(
            "customer_state", month_start(PURCHASED_AT_COL).alias("purchase_month")
        )
        .agg(
            F.count("*").alias("orders"), _distinct_sketch(BUYER_ID_COL).alias("buyers")
        )
        .cube(*group_cols)
        .agg(
            F.sum("orders").alias("orders"),
            _estimate_distinct_count("buyers").alias("buyers"),
        )
    )
    # A cube over empty input has no grand total row, so add a placeholder to guarantee one.
    total_placeholder = create_literal_df(orders.sparkSession, [[0]], "orders bigint")
    count_exprs = (
        total("orders").alias("order_count"),
        total("buyers").alias("approx_buyers"),
    )
    return (
        union_all([cube_df, total_placeholder]).groupBy(*group_cols).agg(*count_exprs)
    )


def estimate_price_quantiles(items: DataFrame, products: DataFrame) -> DataFrame:
    """Count prices and estimate their quantiles per category. Each quantile is an observed price."""
    prices = items.filter(present("price")).select("product_id", as_double("price"))
    quantiles = F.percentile_approx(
        "price", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        skew_join(prices, product_categories(products), "product_id", "left")
        .groupBy(CATEGORY_COL)
        .agg(
            F.count("*").alias("price_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def estimate_best_sellers(items: DataFrame, min_share: float) -> DataFrame:
    """Estimate units sold for every product and seller with at least `min_share` of all units.

    A frequent-items sketch with m counters has an error of at most 3.5/m of all units, here under
    a tenth of `min_share`. There are therefore no false negatives, and no false positives with a
    share below 0.8 * `min_share`.
    """
    num_counters = F.lit(math.ceil(35 / min_share))
    top_k = F.lit(math.ceil(1.25 / min_share))
    units = items.select(
        F.col("product_id").alias("product"), F.col("seller_id").alias("seller")
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    return (
        units.unpivot([], units.columns, "kind", "id")
        .filter(present("id"))
        .groupBy("kind", _merge_bucket())
        .agg(
            F.call_function("approx_top_k_accumulate", F.col("id"), num_counters).alias(
                "sketch"
            ),
            F.count("*").alias("units"),
        )
        .groupBy("kind")
        .agg(
            F.call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
            F.sum("units").alias("total_units"),
        )
        .select(
            "kind", F.inline("top").alias("entity_id", "approx_units"), "total_units"
        )
        .filter(F.col("approx_units") >= 0.9 * min_share * F.col("total_units"))
    )


def profile_columns(raw: Snapshot) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts per raw column as stored."""
    sketches = union_all(
        _build_column_sketches(raw.table(table), table) for table in RAW_TABLES
    )
    return (
        union_all([sketches, get_declared_columns(sketches.sparkSession)])
        .groupBy("table_name", "column_name")
        .agg(
            total("rows").alias("row_count"),
            total("nulls").alias("null_count"),
            _estimate_distinct_count("sketch").alias("approx_distinct"),
        )
    )


def _build_column_sketches(df: DataFrame, table: str) -> DataFrame:
    column_stats = (
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("rows"),
            F.count_if(F.isnull(name)).alias("nulls"),
            _distinct_sketch(name).alias("sketch"),
        )
        for name in df.columns
    )
    bucket_stats = df.groupBy(_merge_bucket()).agg(
        F.array(*column_stats).alias("columns")
    )
    return bucket_stats.select(F.inline("columns"))


def _merge_bucket() -> Column:
    return (F.spark_partition_id() % MERGE_BUCKETS).alias("lane")


def _distinct_sketch(col_name: str) -> Column:
    """Build an HLL sketch from hashes, since it supports few types and ignores empty strings."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(col_name), F.xxhash64(col_name)), HLL_BITS
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))
