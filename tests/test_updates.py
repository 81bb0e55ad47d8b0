from datetime import datetime

import pytest
from pyspark.sql import functions as F

from commerce_mart.mart.orders import clean_orders
from commerce_mart.mart.updates import CurrentOrdersTable
from commerce_mart.plans import curated, sql, updates
from commerce_mart.sources.tables import read_input
from tests.support import (
    assert_matches_sql,
    list_data_files,
    order,
    run_duckdb_query,
    collect_sorted_rows,
    write_tables,
)


def update(order_id, purchased_at, **overrides):
    return order(order_id, purchased_at, exported_at=datetime(2025, 1, 2), **overrides)


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "in",
        raw_orders=[
            order("untouched", "2024-01-15"),
            order("moves", "2024-02-15"),
            order("stays", "2024-03-15"),
            order("neighbour", "2024-03-16"),
            order(None, "2024-03-17"),
            order("loses date", "2024-04-15"),
            order("gains date", None),
        ],
        raw_order_updates=[
            update("moves", "2024-05-15"),
            update("stays", "2024-03-15", order_status="canceled"),
            update("loses date", "n/d"),
            update("gains date", "2024-06-15"),
            update("new", "2024-06-16"),
            update("untouched", "2024-07-01", order_status=None),
        ],
        raw_order_items=[{"order_id": "new", "price": "5.00", "freight_value": "1.00"}],
    )


def test_only_affected_month_partitions_are_rewritten(spark, data_dir, tmp_path):
    table_dir = tmp_path / "fact_orders"
    curated.fact_orders(spark, data_dir, str(tmp_path))
    files_before = list_data_files(table_dir)
    for _ in range(2):
        fact_df = updates.fact_orders_incremental(spark, data_dir, str(tmp_path))
        assert collect_sorted_rows(
            fact_df, "month", "order_id", "order_status", "total_order_value"
        ) == [
            (1, "untouched", "shipped", 0.0),
            (3, "neighbour", "shipped", 0.0),
            (3, "stays", "canceled", 0.0),
            (3, None, "shipped", 0.0),
            (5, "moves", "shipped", 0.0),
            (6, "gains date", "shipped", 0.0),
            (6, "new", "shipped", 6.0),
        ]
    assert [path.parent.name for path in files_before & list_data_files(table_dir)] == [
        "month=1"
    ]
    month_partitions = sorted(path.name for path in table_dir.glob("year=2024/month=*"))
    assert month_partitions == ["month=1", "month=3", "month=5", "month=6"]


def test_export_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    table = CurrentOrdersTable(spark, str(tmp_path))
    table.start_from(clean_orders(read_input(spark, odd_dir, "raw_orders")))
    exports = read_input(spark, odd_dir, "raw_order_updates")
    rejected_counts = [
        table.merge(exports.filter(F.day("exported_at") == day)) for day in (4, 2, 3, 2)
    ]

    assert_matches_sql(table.read(), sql.load_statement("orders_upsert"), odd_dir)
    invalid_rows_sql = (
        "FROM raw_order_updates WHERE order_id IS NULL OR order_status IS NULL"
    )
    assert (
        sum(rejected_counts[:3]) == len(run_duckdb_query(odd_dir, invalid_rows_sql)) > 0
    )
