"""Jobs that apply raw_order_updates incrementally between full rebuilds."""

from pyspark.sql import DataFrame, SparkSession

from commerce_mart.mart import updates
from commerce_mart.mart.orders import clean_orders
from commerce_mart.mart.rebuild import write_order_fact
from commerce_mart.sinks.parquet import is_write_complete
from commerce_mart.sources.tables import read_input, read_snapshot
from commerce_mart.workspace import resolve_output_folder


def orders_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late and corrected orders into the cleaned orders table, building it if missing."""
    table = updates.CurrentOrdersTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/current_orders"
    )
    table.start_from(clean_orders(read_snapshot(spark, data_dir).orders))
    table.merge(read_input(spark, data_dir, "raw_order_updates"))
    return table.read()


def fact_orders_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all updates since the snapshot to the order fact table, building it if missing."""
    snapshot = read_snapshot(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    path = f"{folder}/fact_orders"
    if not is_write_complete(spark, path):
        write_order_fact(snapshot, folder)
    latest_updates = updates.get_latest_updates(
        read_input(spark, data_dir, "raw_order_updates")
    )
    return updates.update_order_fact(
        path, latest_updates, snapshot.customers, snapshot.items, snapshot.payments
    )


def order_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders inserted or updated since the snapshot, with the columns that changed."""
    snapshot_orders = clean_orders(read_snapshot(spark, data_dir).orders)
    latest_updates = updates.get_latest_updates(
        read_input(spark, data_dir, "raw_order_updates")
    )
    return updates.diff_snapshots(snapshot_orders, latest_updates)
