"""Revenue reports by month, location, day, product and payment type.

Amounts are summed as decimals and cast to double at the end. Window functions run only on
pre-aggregated rows, where the date range bounds the partition size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_mart.functions.nulls import present
from commerce_mart.functions.numbers import as_double, coalesce_zero, safe_divide, total
from commerce_mart.functions.text import normalize_label, normalize_spelling
from commerce_mart.functions.times import calendar_date
from commerce_mart.mart.dimensions import (
    BUYER_ID_COL,
    CATEGORY_COL,
    product_categories,
    with_customer,
)
from commerce_mart.mart.orders import (
    PURCHASED_AT_COL,
    aggregate_item_totals,
    payment_totals,
    with_totals,
)
from commerce_mart.operators.frames import create_literal_df, union_all
from commerce_mart.operators.joins import skew_join
from commerce_mart.schemas import MONTH_COLUMNS

DAYS_PER_WEEK = 7


def compute_monthly_revenue(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate dated orders, delays, units, revenue with freight and payments by month and status."""
    orders_with_totals = with_totals(
        orders, aggregate_item_totals(items), payment_totals(payments)
    )
    return orders_with_totals.groupBy(*MONTH_COLUMNS, "order_status").agg(
        F.count("*").alias("order_count"),
        F.count_if("is_delayed").alias("delayed_orders"),
        F.sum("total_items").alias("item_count"),
        as_double(F.sum("total_order_value")).alias("revenue"),
        as_double(F.sum("total_payment")).alias("amount_paid"),
        safe_divide(F.sum("total_order_value"), F.count("*")).alias("avg_order_value"),
    )


def compute_revenue_by_location(
    orders: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Roll up orders, distinct buyers and revenue to city, state and grand total levels.

    City names are normalized for case, accents and surrounding spaces before grouping.
    """
    customer_orders = with_customer(
        with_totals(orders, aggregate_item_totals(items)), customers
    )
    level = F.lit(["city", "state", None, "total"])[F.grouping_id().cast("int")]
    rollup_df = (
        customer_orders.withColumn("customer_city", normalize_spelling("customer_city"))
        .rollup("customer_state", "customer_city")
        .agg(
            level.alias("level"),
            F.count("*").alias("order_count"),
            F.count_distinct(BUYER_ID_COL).alias("buyer_count"),
            F.sum("total_price").alias("revenue"),
        )
    )
    # A rollup over empty input has no grand total row, so add a placeholder to guarantee one.
    total_placeholder = create_literal_df(
        orders.sparkSession, [["total"]], "level string"
    )
    return (
        union_all([rollup_df, total_placeholder])
        .groupBy("level", "customer_state", "customer_city")
        .agg(
            total("order_count").alias("order_count"),
            total("buyer_count").alias("buyer_count"),
            as_double(total("revenue")).alias("revenue"),
        )
    )


def compute_daily_revenue_trend(
    orders: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute revenue per state for days with orders. Trend metrics treat missing days as 0."""
    daily_totals = (
        with_customer(with_totals(orders, aggregate_item_totals(items)), customers)
        .groupBy(
            "customer_state", calendar_date(PURCHASED_AT_COL).alias("purchase_date")
        )
        .agg(F.count("*").alias("order_count"), F.sum("total_price").alias("amount"))
    )
    state_window = Window.partitionBy("customer_state").orderBy(
        F.unix_date("purchase_date")
    )

    def sum_revenue(start_offset: int, end_offset: int) -> Column:
        return as_double(
            coalesce_zero(
                F.sum("amount").over(
                    state_window.rangeBetween(start_offset, end_offset)
                )
            )
        )

    return daily_totals.select(
        "customer_state",
        "purchase_date",
        "order_count",
        as_double("amount").alias("revenue"),
        (sum_revenue(1 - DAYS_PER_WEEK, 0) / DAYS_PER_WEEK).alias("avg_revenue_7d"),
        sum_revenue(-DAYS_PER_WEEK, -DAYS_PER_WEEK).alias("revenue_week_before"),
        sum_revenue(Window.unboundedPreceding, 0).alias("running_revenue"),
    )


def get_top_products(items: DataFrame, products: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` products by revenue in each category, breaking ties by smallest id.

    Spark applies the limit in each task before the shuffle, so large categories do not cause skew.
    """
    product_sales = (
        items.filter(present("product_id"))
        .groupBy("product_id")
        .agg(F.count("*").alias("units"), total("price").alias("revenue"))
    )
    rank_window = Window.partitionBy(CATEGORY_COL).orderBy(
        F.desc("revenue"), "product_id"
    )
    return (
        product_sales.join(product_categories(products), "product_id", "left")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(CATEGORY_COL, "place", "product_id", "units", as_double("revenue"))
    )


def compute_payment_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate payments, orders, value, share and installments by purchase month and payment type."""
    order_payments = payments.groupBy(
        "order_id", normalize_label("payment_type").alias("payment_type")
    ).agg(
        F.count("*").alias("payments"),
        total("payment_value").alias("value"),
        F.sum("payment_installments").alias("installments"),
        F.count("payment_installments").alias("plans"),
    )
    monthly_total = F.sum(F.sum("value")).over(Window.partitionBy(*MONTH_COLUMNS))
    return (
        skew_join(order_payments, orders, "order_id")
        .groupBy(*MONTH_COLUMNS, "payment_type")
        .agg(
            F.sum("payments").alias("payment_count"),
            F.count("*").alias("order_count"),
            as_double(F.sum("value")).alias("amount_paid"),
            safe_divide(F.sum("value"), monthly_total).alias("value_share"),
            safe_divide(F.sum("installments"), F.sum("plans")).alias(
                "avg_installments"
            ),
        )
    )
