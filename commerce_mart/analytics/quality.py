"""Data quality checks to run on the raw tables before a rebuild."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_mart.functions.nulls import present
from commerce_mart.functions.numbers import as_double, coalesce_zero, total
from commerce_mart.functions.text import normalize_label, pad_prefix
from commerce_mart.functions.times import parse_timestamp, seconds_between
from commerce_mart.mart import orders as order_rules
from commerce_mart.mart.orders import APPROVED_AT_COL, DELIVERED, PURCHASED_AT_COL
from commerce_mart.operators.frames import union_all
from commerce_mart.sources.tables import Snapshot

CANDIDATE_KEYS = {
    "raw_orders": ("order_id",),
    "raw_customers": ("customer_id",),
    "raw_order_items": ("order_id", "order_item_id"),
    "raw_order_payments": ("order_id", "payment_sequential"),
    "raw_order_reviews": ("review_id",),
    "raw_products": ("product_id",),
    "raw_sellers": ("seller_id",),
}


class ForeignKey(NamedTuple):
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


_GEOLOCATION_KEY = ("raw_geolocation", "geolocation_zip_code_prefix")
FOREIGN_KEYS = (
    ForeignKey("raw_orders", "customer_id", "raw_customers", "customer_id"),
    ForeignKey("raw_order_items", "order_id", "raw_orders", "order_id"),
    ForeignKey("raw_order_payments", "order_id", "raw_orders", "order_id"),
    ForeignKey("raw_order_reviews", "order_id", "raw_orders", "order_id"),
    ForeignKey("raw_order_items", "product_id", "raw_products", "product_id"),
    ForeignKey("raw_order_items", "seller_id", "raw_sellers", "seller_id"),
    ForeignKey("raw_customers", "customer_zip_code_prefix", *_GEOLOCATION_KEY),
    ForeignKey("raw_sellers", "seller_zip_code_prefix", *_GEOLOCATION_KEY),
)


def audit_keys(raw: Snapshot) -> DataFrame:
    """Count rows, null-key rows, distinct keys, exact duplicates and conflicting keys per table."""
    return union_all(
        _audit_table_key(raw.table(name), name, key_cols)
        for name, key_cols in CANDIDATE_KEYS.items()
    )


def _audit_table_key(df: DataFrame, table: str, key_cols: tuple[str, ...]) -> DataFrame:
    versions = df.groupBy(*df.columns).count()
    key_counts = versions.groupBy(*key_cols).agg(
        F.sum("count").alias("rows"), F.count("*").alias("versions")
    )
    has_null_key = F.array_contains(F.array(*map(F.isnull, key_cols)), True)
    return key_counts.agg(
        F.lit(table).alias("table_name"),
        total("rows").alias("row_count"),
        total(F.when(has_null_key, F.col("rows"))).alias("null_key_rows"),
        F.count_if(~has_null_key).alias("distinct_keys"),
        total(F.col("rows") - F.col("versions")).alias("repeated_rows"),
        F.count_if(~has_null_key & (F.col("versions") > 1)).alias("conflicting_keys"),
    )


def audit_foreign_keys(raw: Snapshot) -> DataFrame:
    """Check referential integrity by counting null and orphaned child rows per foreign key."""
    return union_all(_count_orphans(raw, foreign_key) for foreign_key in FOREIGN_KEYS)


def _count_orphans(raw: Snapshot, foreign_key: ForeignKey) -> DataFrame:
    def select_join_key(table: str, column: str) -> DataFrame:
        key = (
            pad_prefix(column) if column.endswith("zip_code_prefix") else F.col(column)
        )
        return raw.table(table).select(key.alias("key"))

    child_counts = (
        select_join_key(foreign_key.child_table, foreign_key.child_column)
        .groupBy("key")
        .count()
    )
    parent_keys = select_join_key(
        foreign_key.parent_table, foreign_key.parent_column
    ).distinct()
    is_orphan = F.col("key").isNotNull() & F.isnull("found")
    return child_counts.join(
        parent_keys.withColumn("found", F.lit(True)), "key", "left"
    ).agg(
        F.lit(foreign_key.child_table).alias("child_table"),
        F.lit(foreign_key.child_column).alias("child_column"),
        total("count").alias("row_count"),
        total(F.when(F.isnull("key"), F.col("count"))).alias("null_rows"),
        total(F.when(is_orphan, F.col("count"))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )


def find_rejected_orders(raw_orders: DataFrame) -> DataFrame:
    """Return each raw row excluded from the order fact table, unchanged, with a single `reason`.

    Duplicates are ranked within their input partition first, and only the top rows are compared
    across partitions. The rest stay distributed, so no task receives all duplicates of an order.
    """
    sort_cols = (
        (
            parse_timestamp(F.col(name)).alias(name)
            if name in order_rules.MILESTONE_COLUMNS
            else F.col(name)
        )
        for name in order_rules.DEDUP_SORT_COLUMNS
    )

    def is_top_ranked(*partition_cols: str) -> Column:
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("ranking"), *raw_orders.columns
        )
        return F.row_number().over(rank_window) == 1

    reason = F.when(~F.col("survives"), "duplicate").when(
        F.isnull(f"ranking.{PURCHASED_AT_COL}"), "no_purchase_time"
    )
    with_status = (
        raw_orders.filter(present("order_status"))
        .withColumns({"ranking": F.struct(*sort_cols), "heat": F.spark_partition_id()})
        .withColumn(
            "lost_in", F.when(~is_top_ranked("order_id", "heat"), F.col("heat"))
        )
        .withColumn(
            "survives", is_top_ranked("order_id", "lost_in") & F.isnull("lost_in")
        )
        .select(*raw_orders.columns, reason.alias("reason"))
        .filter(present("reason"))
    )
    without_status = raw_orders.filter(F.isnull("order_status"))
    return with_status.unionByName(
        without_status.withColumn("reason", F.lit("null_status"))
    )


def find_payment_mismatches(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders that lack items or payments, or are over- or underpaid by more than a cent."""
    amount_due = coalesce_zero("total_price") + coalesce_zero("total_freight")
    amount_paid = coalesce_zero("total_payment")
    difference_cents = (amount_paid - amount_due) * 100
    finding = (
        F.when(F.isnull("total_items"), "no_items")
        .when(F.isnull("payment_count"), "no_payments")
        .when(difference_cents > 1, "overpaid")
        .when(difference_cents < -1, "underpaid")
    )
    item_totals = order_rules.aggregate_item_totals(items.filter(present("order_id")))
    payment_totals = order_rules.payment_totals(payments.filter(present("order_id")))
    return (
        item_totals.join(payment_totals, "order_id", "full")
        .select(
            "order_id",
            as_double(amount_due).alias("amount_due"),
            as_double(amount_paid).alias("amount_paid"),
            as_double(amount_paid - amount_due).alias("difference"),
            finding.alias("finding"),
        )
        .filter(present("finding"))
    )


def find_timeline_violations(orders: DataFrame) -> DataFrame:
    """Return one row per inconsistency in a cleaned order's milestone timestamps and status."""

    def build_check(
        name: str, is_violated: Column, gap: Column | None = None
    ) -> Column:
        gap_seconds = F.lit(gap).cast("bigint").alias("gap_seconds")
        return F.struct(
            is_violated.alias("applies"), F.lit(name).alias("violation"), gap_seconds
        )

    def build_sequence_check(
        name: str, milestone_col: str, predecessor_col: str
    ) -> Column:
        gap = seconds_between(milestone_col, predecessor_col)
        return build_check(name, F.col(milestone_col) < F.col(predecessor_col), gap)

    has_delivered_status = normalize_label("order_status") == "delivered"
    has_delivery_date = F.isnotnull(DELIVERED)
    checks = F.array(
        build_sequence_check(
            "approved_before_purchase", APPROVED_AT_COL, PURCHASED_AT_COL
        ),
        build_sequence_check("delivered_before_purchase", DELIVERED, PURCHASED_AT_COL),
        build_sequence_check("delivered_before_approval", DELIVERED, APPROVED_AT_COL),
        build_check(
            "delivered_without_date", has_delivered_status & ~has_delivery_date
        ),
        build_check(
            "date_without_delivered", has_delivery_date & ~has_delivered_status
        ),
    )
    check_results = orders.filter(present("order_id")).select(
        "order_id", F.inline(checks)
    )
    return check_results.filter("applies").drop("applies")
