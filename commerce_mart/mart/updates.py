"""Upsert late-arriving and corrected orders, rewriting only the affected month partitions."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_mart.functions.nulls import present
from commerce_mart.mart import orders as order_rules
from commerce_mart.operators.joins import skew_join
from commerce_mart.schemas import (
    CURATED_TABLES,
    CURRENT_ORDER_COLUMNS,
    MONTH_COLUMNS,
    TIMESTAMP_TYPE,
    to_ddl,
)
from commerce_mart.sinks.batches import BatchRingBuffer
from commerce_mart.sinks.monthly import MonthlyTable, collect_months
from commerce_mart.sinks.parquet import (
    rebalance_by_month,
    is_write_complete,
    replace_monthly_table,
)
from commerce_mart.workspace import with_runtime_stats

log = logging.getLogger(__name__)

COMPARED_COLUMNS = (
    "customer_id",
    "order_status",
    order_rules.PURCHASED_AT_COL,
    order_rules.APPROVED_AT_COL,
    order_rules.DELIVERED,
    order_rules.ESTIMATED_DELIVERY_COL,
)


def is_rejected() -> Column:
    """Check whether an update is missing its required order ID or status."""
    return F.isnull("order_id") | F.isnull("order_status")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid export of each order as a cleaned row, including `exported_at`."""
    return _get_latest_orders(
        order_rules.parse_milestones(updates.filter(~is_rejected()))
    )


class CurrentOrdersTable:
    """The stored table of cleaned orders, with one row per order ID.

    It is partitioned by purchase month, since corrections mostly affect recent orders. Orders
    without a purchase timestamp go to year 0, month 0. Existing and incoming rows are deduplicated
    with the same ranking, so merges are idempotent and independent of arrival order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = MonthlyTable(
            spark, path, {**CURRENT_ORDER_COLUMNS, **MONTH_COLUMNS}
        )
        self._recent = BatchRingBuffer(
            spark,
            f"{path}/_recent/rows",
            to_ddl(CURRENT_ORDER_COLUMNS),
            fold=self._rewrite_months,
        )

    def start_from(self, orders: DataFrame) -> None:
        """Initialize the table from a snapshot of cleaned orders, unless already initialized."""
        if not is_write_complete(self._table.spark, self._table.path):
            initial_orders = _with_partition_columns(
                orders.withColumn("exported_at", F.lit(None).cast(TIMESTAMP_TYPE))
            )
            replace_monthly_table(rebalance_by_month(initial_orders), self._table.path)

    def merge(self, updates: DataFrame) -> int:
        """Merge a day's raw updates into their partitions and return the rejected row count."""
        self._rewrite_months(get_latest_updates(updates))
        rejected_count = updates.filter(is_rejected()).count()
        log.info("rejected %d rows without id or status", rejected_count)
        return rejected_count

    def merge_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Buffer a micro-batch, deferring partition rewrites so cost scales with batch size."""
        self._recent.add(get_latest_updates(updates), batch_id)

    def read(self) -> DataFrame:
        existing = self._table.read().select(*CURRENT_ORDER_COLUMNS)
        return (
            _upsert_orders(existing, self._recent.read())
            if self._recent.exist()
            else existing
        )

    def _rewrite_months(self, orders: DataFrame) -> None:
        self._table.recover()
        incoming = with_runtime_stats(orders)
        months = _get_affected_months(self._table, _with_partition_columns(incoming))
        existing = self._table.read(months).select(*CURRENT_ORDER_COLUMNS)
        self._table.rewrite(
            months, _with_partition_columns(_upsert_orders(existing, incoming))
        )
        log.info("rewrote %d months", len(months))


def update_order_fact(
    path: str,
    changed_orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Rebuild the fact rows for the cleaned `changed_orders` and return the updated table.

    Only the customers, items and payments of those orders are joined, and only their previous
    and new month partitions are rewritten.
    """
    table = MonthlyTable(
        changed_orders.sparkSession, path, CURATED_TABLES["fact_orders"]
    )
    table.recover()
    changed_orders = with_runtime_stats(order_rules.with_purchase_month(changed_orders))
    rebuilt_facts = order_rules.build_order_fact(
        changed_orders.filter(present(order_rules.PURCHASED_AT_COL)),
        skew_join(
            customers,
            changed_orders.select("customer_id").distinct(),
            "customer_id",
            "left_semi",
        ),
        skew_join(items, changed_orders.select("order_id"), "order_id", "left_semi"),
        skew_join(payments, changed_orders.select("order_id"), "order_id", "left_semi"),
    )
    months = _get_affected_months(table, changed_orders)
    unchanged_facts = skew_join(
        table.read(months), changed_orders.select("order_id"), "order_id", "left_anti"
    )
    table.rewrite(months, unchanged_facts.unionByName(rebuilt_facts))
    return table.read()


def diff_snapshots(old_orders: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Return orders inserted or updated between two cleaned snapshots, with the changed columns."""
    old_values = old_orders.select("order_id", F.struct(*COMPARED_COLUMNS).alias("old"))
    changed_columns = (
        F.when(~F.col(name).eqNullSafe(F.col("old")[name]), name)
        for name in COMPARED_COLUMNS
    )
    exists_in_old = F.col("old").isNotNull()
    return (
        new_orders.filter(present("order_id"))
        .join(old_values, "order_id", "left")
        .select(
            "order_id",
            F.when(exists_in_old, "updated").otherwise("inserted").alias("change_type"),
            F.when(exists_in_old, F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            F.col("old.order_status").alias("old_status"),
            F.col("order_status").alias("new_status"),
        )
        .filter(~F.col("changed_columns").eqNullSafe(""))
    )


def _upsert_orders(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert `incoming` into `existing`, deduplicating only the order IDs found in `incoming`."""
    incoming_ids = incoming.select("order_id")
    versions = existing.join(incoming_ids, "order_id", "left_semi").unionByName(
        incoming
    )
    return existing.join(incoming_ids, "order_id", "left_anti").unionByName(
        _get_latest_orders(versions)
    )


def _get_latest_orders(versions: DataFrame) -> DataFrame:
    return order_rules.deduplicate_orders(versions, first_by=["exported_at"])


def _with_partition_columns(orders: DataFrame) -> DataFrame:
    return order_rules.with_purchase_month(orders).fillna(0, subset=list(MONTH_COLUMNS))


def _get_affected_months(
    table: MonthlyTable, changed_orders: DataFrame
) -> set[tuple[int, int]]:
    """Return the changed orders' current and target month partitions. Scans only stored IDs."""
    existing = skew_join(
        table.read(), changed_orders.select("order_id"), "order_id", "left_semi"
    )
    return collect_months(
        existing.select(*MONTH_COLUMNS).unionByName(
            changed_orders.select(*MONTH_COLUMNS).dropna()
        )
    )
