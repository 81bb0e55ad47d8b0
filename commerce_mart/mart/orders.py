"""Clean orders and build the order and item fact tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_mart.functions.nulls import present
from commerce_mart.functions.numbers import as_double, coalesce_zero
from commerce_mart.functions.times import parse_timestamp
from commerce_mart.mart.dimensions import (
    pad_customer_prefixes,
    product_categories,
    get_seller_states,
)
from commerce_mart.operators.frames import max_row_per_key
from commerce_mart.operators.joins import salted_left_join, skew_join
from commerce_mart.schemas import CLEAN_ORDER_COLUMNS, CURATED_TABLES, MONTH_COLUMNS

PURCHASED_AT_COL = "order_purchase_timestamp"
APPROVED_AT_COL = "order_approved_at"
DELIVERED = "order_delivered_customer_date"
ESTIMATED_DELIVERY_COL = "order_estimated_delivery_date"
MILESTONE_COLUMNS = (
    PURCHASED_AT_COL,
    APPROVED_AT_COL,
    DELIVERED,
    ESTIMATED_DELIVERY_COL,
)

# Deduplication keeps the maximum row by these columns: the one furthest along the order lifecycle.
DEDUP_SORT_COLUMNS = (
    PURCHASED_AT_COL,
    DELIVERED,
    APPROVED_AT_COL,
    ESTIMATED_DELIVERY_COL,
    "order_status",
    "customer_id",
)

MONEY_TOTAL_COLUMNS = (
    "total_price",
    "total_freight",
    "total_order_value",
    "total_payment",
)


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """Return one typed row per order ID with delivery measures. Drop rows with a null status."""
    return deduplicate_orders(
        parse_milestones(raw_orders.filter(present("order_status")))
    )


def get_dated_orders(raw_orders: DataFrame) -> DataFrame:
    """Return cleaned orders that have an ID and purchase time, adding purchase year and month."""
    orders = clean_orders(raw_orders.filter(present("order_id")))
    return with_purchase_month(orders.filter(present(PURCHASED_AT_COL)))


def parse_milestones(raw_orders: DataFrame) -> DataFrame:
    return raw_orders.withColumns(
        {name: parse_timestamp(F.col(name)) for name in MILESTONE_COLUMNS}
    )


def deduplicate_orders(
    parsed_orders: DataFrame, first_by: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per order ID and add delivery measures in calendar days.

    Columns in `first_by` take precedence over DEDUP_SORT_COLUMNS and are kept in the output.
    Undelivered orders are not marked as delayed.
    """
    delay_days = F.datediff(DELIVERED, ESTIMATED_DELIVERY_COL)
    measures = {
        "days_to_deliver": F.datediff(DELIVERED, PURCHASED_AT_COL),
        "delivery_delay_days": delay_days,
        "is_delayed": F.coalesce(delay_days > 0, F.lit(False)),
    }
    deduplicated = max_row_per_key(
        parsed_orders, ["order_id"], [*first_by, *DEDUP_SORT_COLUMNS]
    )
    return deduplicated.withColumns(measures).select(*CLEAN_ORDER_COLUMNS, *first_by)


def with_purchase_month(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {"year": F.year(PURCHASED_AT_COL), "month": F.month(PURCHASED_AT_COL)}
    )


def aggregate_item_totals(items: DataFrame) -> DataFrame:
    """Aggregate item count, price and freight per order. Order value is null if either sum is."""
    return items.groupBy("order_id").agg(
        F.count("*").alias("total_items"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"),
        (F.sum("price") + F.sum("freight_value")).alias("total_order_value"),
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Aggregate payment total, count and maximum installments per order. Supports streaming."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment"),
        F.count("*").alias("payment_count"),
        F.max("payment_installments").alias("max_installments"),
    )


def get_order_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct categories in each order. Items without a category are ignored."""
    joined = skew_join(
        items.filter(present("order_id")), product_categories(products), "product_id"
    )
    return joined.select("order_id", "product_category_name").distinct()


def with_totals(orders: DataFrame, *totals: DataFrame) -> DataFrame:
    """Left join per-order totals, filling nulls in the total_ columns with 0.

    All inputs are already grouped by order ID, so these joins need no shuffle and cannot be skewed.
    """
    for order_totals in totals:
        orders = orders.join(order_totals, "order_id", "left")
    fill_cols = [
        name for name in ("total_items", *MONEY_TOTAL_COLUMNS) if name in orders.columns
    ]
    return orders.withColumns({name: coalesce_zero(name) for name in fill_cols})


def cast_money_totals(totals: DataFrame) -> DataFrame:
    """Cast exact money totals to double for storage, replacing nulls with 0."""
    money_cols = [name for name in MONEY_TOTAL_COLUMNS if name in totals.columns]
    return totals.withColumns(
        {name: as_double(coalesce_zero(name)) for name in money_cols}
    )


def build_order_fact(
    orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return cleaned `orders` with their totals, repeated for each matching raw customer row.

    Orders without a purchase time are kept, with null year and month.
    """
    order_totals = cast_money_totals(
        with_totals(orders, aggregate_item_totals(items), payment_totals(payments))
    )
    fact = salted_left_join(
        order_totals, pad_customer_prefixes(customers), "customer_id"
    )
    return with_purchase_month(fact).select(*CURATED_TABLES["fact_orders"])


def build_item_fact(
    orders: DataFrame, items: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Build one row per item sold in dated `orders`, linking orders to products and sellers."""
    joined = skew_join(items, orders, "order_id")
    joined = skew_join(joined, product_categories(products), "product_id", "left")
    joined = skew_join(joined, get_seller_states(sellers), "seller_id", "left")
    return joined.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "customer_id",
        "order_status",
        PURCHASED_AT_COL,
        "is_delayed",
        "product_category_name",
        "seller_state",
        as_double("price"),
        as_double("freight_value"),
        *MONTH_COLUMNS,
    )
