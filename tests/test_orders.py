from datetime import datetime

import pytest

from commerce_mart.mart import orders, rebuild
from commerce_mart.plans import curated
from commerce_mart.sources.tables import read_snapshot
from tests.odd_rows import INVALID_TIMESTAMPS
from tests.support import (
    list_data_files,
    create_input_df,
    order,
    collect_sorted_rows,
    settings,
    write_tables,
)


def test_delivery_is_measured_in_calendar_days(spark):
    def make_order_row(order_id, purchased_at, delivered_at, estimated_at):
        timestamps = {
            orders.DELIVERED: delivered_at,
            orders.ESTIMATED_DELIVERY_COL: estimated_at,
        }
        return order(order_id, purchased_at, **timestamps)

    raw_orders = [
        make_order_row(
            "a midnight", "2024-01-01 23:59:00", "2024-01-02 00:01:00", "2024-01-10"
        ),
        make_order_row(
            "b due day", "2024-01-01 10:00:00", "2024-01-10 23:59:00", "2024-01-10"
        ),
        make_order_row("c late", "2024-01-31 10:00:00", "2024-02-11", "2024-02-10"),
        make_order_row("d never", "2024-03-05 10:00:00", None, "2024-03-20"),
        make_order_row("e undated", None, "2024-04-05T10:00:00", "2024-04-01"),
    ]
    cleaned_df = orders.clean_orders(create_input_df(spark, "raw_orders", raw_orders))
    assert collect_sorted_rows(
        cleaned_df, "order_id", "days_to_deliver", "delivery_delay_days", "is_delayed"
    ) == [
        ("a midnight", 1, -8, False),
        ("b due day", 9, 0, False),
        ("c late", 11, 1, True),
        ("d never", None, None, False),
        ("e undated", None, 4, True),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_timestamps_become_null(spark, ansi):
    raw_df = create_input_df(
        spark, "raw_orders", [order(text, text) for text in INVALID_TIMESTAMPS]
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert set(
            collect_sorted_rows(orders.clean_orders(raw_df), orders.PURCHASED_AT_COL)
        ) == {(None,)}


def test_null_status_rows_are_dropped_before_deduplication(spark):
    raw_orders = [
        order("a", "2024-01-01", order_status="created"),
        order("a", "2024-01-02", order_status="canceled"),
        order("a", "2024-01-03", order_status=None),
        order("b", "2024-01-03", order_status=None),
    ]
    cleaned_df = orders.clean_orders(create_input_df(spark, "raw_orders", raw_orders))
    assert collect_sorted_rows(
        cleaned_df, "order_id", "order_status", orders.PURCHASED_AT_COL
    ) == [("a", "canceled", datetime(2024, 1, 2))]


def test_totals_are_exact_and_zero_filled(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_orders=[order(order_id, "2024-01-01") for order_id in "abcd"],
        raw_order_items=[
            {"order_id": "a", "price": "0.10", "freight_value": "2.00"},
            {"order_id": "a", "price": "0.20", "freight_value": "3.00"},
            {"order_id": "c", "price": "50.00"},
            {"order_id": "d", "price": "50.00"},
            {"order_id": "d", "price": "10.00", "freight_value": "4.00"},
        ],
        raw_order_payments=[
            {"order_id": "a", "payment_value": "15.00", "payment_installments": 1},
            {"order_id": "a", "payment_value": "20.00", "payment_installments": 3},
            {"order_id": "d"},
        ],
    )
    columns = (
        "order_id",
        "total_items",
        *orders.MONEY_TOTAL_COLUMNS,
        "payment_count",
        "max_installments",
    )
    assert collect_sorted_rows(curated.fact_orders(spark, data_dir), *columns) == [
        ("a", 2, 0.3, 5.0, 5.3, 35.0, 2, 3),
        ("b", 0, 0.0, 0.0, 0.0, 0.0, None, None),
        ("c", 1, 50.0, 0.0, 0.0, 0.0, None, None),
        ("d", 2, 60.0, 4.0, 64.0, 0.0, 1, None),
    ]


@pytest.mark.parametrize("dated", [0, 1])
def test_undated_orders_are_counted_but_not_written(spark, tmp_path, dated):
    data_dir = write_tables(
        tmp_path / "in",
        raw_orders=[order("a", None, customer_id="twice")]
        + [order("b", "2024-01-01")] * dated,
        raw_customers=[{"customer_id": "twice"}] * 2,
    )
    written_df, total_count = rebuild.write_order_fact(
        read_snapshot(spark, data_dir), str(tmp_path / "out")
    )
    assert (written_df.count(), total_count) == (dated, dated + 2)


def test_rebuild_removes_stale_month_partitions(spark, tmp_path):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for day in ("2023-05-01", "2024-02-01"):
            data_dir = write_tables(tmp_path / day, raw_orders=[order("a", day)])
            curated.fact_orders(spark, data_dir, str(tmp_path / "out"))
    partitions = [
        str(path.parent) for path in list_data_files(tmp_path / "out/fact_orders")
    ]
    assert partitions == ["year=2024/month=2"]
