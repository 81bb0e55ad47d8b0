import json
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from commerce_mart.concurrency import SPARK_ERRORS
from commerce_mart.mart import rebuild
from commerce_mart.plans import refresh, sql
from commerce_mart.runs import Run
from commerce_mart.schemas import CURATED_TABLES
from commerce_mart.sinks.warehouse import Warehouse
from commerce_mart.sources.tables import Snapshot, read_snapshot
from tests import plain_csv
from tests.support import (
    assert_matches_sql,
    run_duckdb_query,
    count_input_records,
    collect_sorted_rows,
)


def assert_curated_tables_match_sql(spark, folder, data_dir):
    for name in CURATED_TABLES:
        assert_matches_sql(
            spark.read.parquet(f"{folder}/{name}"), sql.load_statement(name), data_dir
        )


def test_refresh_writes_curated_tables_and_metrics(spark, odd_dir, tmp_path):
    metrics = refresh.full_refresh(
        spark, odd_dir, str(tmp_path), "20250203_040506"
    ).first()

    assert_curated_tables_match_sql(spark, tmp_path, odd_dir)
    counts = {
        name: len(run_duckdb_query(odd_dir, sql.load_statement(name)))
        for name in CURATED_TABLES
    }
    ((order_count, scored_review_count),) = run_duckdb_query(
        odd_dir,
        """-- uses: orders_clean, fact_reviews
        SELECT count(*), (SELECT count(ai_sentiment) FROM fact_reviews)
        FROM orders_clean LEFT JOIN raw_customers USING (customer_id)""",
    )
    assert order_count > counts["fact_orders"]
    assert metrics.asDict() == {
        "execution_id": "20250203_040506",
        "execution_timestamp": "2025-02-03T04:05:06",
        "storage": "file",
        "warehouse_enabled": False,
        "output_path": f"file:{tmp_path}",
        **{f"{name}_rows": count for name, count in counts.items()},
        "total_orders": order_count,
        "total_customers": counts["dim_customers"],
        "total_products": counts["dim_products"],
        "total_sellers": counts["dim_sellers"],
        "total_reviews": counts["fact_reviews"],
        "reviews_with_sentiment": scored_review_count,
        "loads_successful": 5,
        "loads_failed": 0,
    }
    (metrics_file,) = (tmp_path / "metrics/20250203_040506").glob("*.json")
    assert json.loads(metrics_file.read_text())["tables"] == counts


def test_empty_tables_count_as_failed_loads(spark, empty_dir, tmp_path):
    metrics = refresh.full_refresh(spark, empty_dir, str(tmp_path)).first()
    assert (metrics.total_orders, metrics.total_reviews, metrics.loads_failed) == (
        0,
        0,
        5,
    )
    assert set(
        collect_sorted_rows(refresh.output_audit(spark, str(tmp_path)), "status")
    ) == {("empty",)}


def write_export(folder, orders, customers):
    folder.mkdir()
    header = "order_id,customer_id,order_status"
    (folder / "orders_dataset.csv").write_text("\n".join([header, *orders]))
    header = "customer_id,customer_state"
    (folder / "customers_dataset.csv").write_text("\n".join([header, *customers]))
    return str(folder)


def test_input_counts_require_no_extra_scan(spark, tmp_path):
    def count_rows_read(order_count, customer_count):
        orders = [f"o{n},c0,created" for n in range(order_count)]
        folder = tmp_path / f"{order_count}-{customer_count}"
        data_dir = write_export(folder, orders, ["c0,VX"] * customer_count)
        return count_input_records(
            spark, lambda: refresh.full_refresh_from_csv(spark, data_dir)
        )

    baseline = count_rows_read(1, 1)
    assert count_rows_read(101, 1) - baseline == 100
    # Customers are read three times: for parsing, the order fact and the customer dimension.
    assert count_rows_read(1, 101) - baseline == 300


@pytest.mark.parametrize(
    ("orders", "customers"),
    [
        (
            ["o1,c1,created", "o2,c1,", ",c1,created", ",,", "o3"] * 2,
            ["c1,VX", ",VX", ","] * 2,
        ),
        (["o1,c1,", ",,"], ["c1,VX"]),
        ([], []),
    ],
    ids=["nulls and repeats", "no order has a status", "headers only"],
)
def test_input_counts_include_dropped_rows(spark, tmp_path, orders, customers):
    data_dir = write_export(tmp_path / "in", orders, customers)
    refresh.full_refresh_from_csv(spark, data_dir, str(tmp_path / "out"))
    (metrics_file,) = (tmp_path / "out/metrics").glob("*/*.json")
    expected = {
        "raw_orders": len(orders),
        "raw_customers": len(customers),
        "raw_order_reviews": 0,
    }
    assert json.loads(metrics_file.read_text())["inputs"] == expected


def test_execution_id_rejects_path_traversal(spark, empty_dir, tmp_path):
    with pytest.raises(ValueError):
        refresh.full_refresh(spark, empty_dir, str(tmp_path), "../fact_orders")


def test_failed_run_has_no_metrics_until_retried(spark, empty_dir, odd_dir, tmp_path):
    def collect_history_counts():
        return collect_sorted_rows(
            refresh.run_history(spark, str(tmp_path)).groupBy("execution_id").count()
        )

    def read_with_failing_reviews(name):
        df = read_snapshot(spark, odd_dir).table(name)
        if name == "raw_order_reviews":
            return df.withColumn("order_id", F.raise_error("stopped").cast("string"))
        return df

    refresh.full_refresh(spark, empty_dir, str(tmp_path), "20250101_020000")
    second_run = Run.from_id("20250108_020000")
    with pytest.raises(SPARK_ERRORS):
        rebuild.rebuild(
            spark, Snapshot(read_with_failing_reviews), str(tmp_path), second_run
        )
    assert collect_history_counts() == [("20250101_020000", 5)]

    refresh.full_refresh(spark, odd_dir, str(tmp_path), second_run.execution_id)
    assert collect_history_counts() == [("20250101_020000", 5), ("20250108_020000", 5)]
    assert_curated_tables_match_sql(spark, tmp_path, odd_dir)


def test_audit_distinguishes_ok_empty_and_unreadable_tables(spark, tmp_path):
    orders_df = spark.range(3).selectExpr(
        "string(id) order_id", "2024 year", "int(id) + 1 month"
    )
    orders_df.write.partitionBy("year", "month").parquet(str(tmp_path / "fact_orders"))
    orders_df.filter("false").write.parquet(str(tmp_path / "dim_sellers"))
    (tmp_path / "dim_products/_temporary").mkdir(parents=True)
    (tmp_path / "fact_reviews").mkdir()
    # Simulate a corrupt data file.
    (tmp_path / "fact_reviews/part-0.parquet").write_text("not Parquet at all")

    assert collect_sorted_rows(refresh.output_audit(spark, str(tmp_path))) == [
        ("dim_customers", 0, "unreadable", 1, 4),
        ("dim_products", 0, "unreadable", 1, 4),
        ("dim_sellers", 0, "empty", 1, 4),
        ("fact_orders", 3, "ok", 1, 4),
        ("fact_reviews", 0, "unreadable", 1, 4),
    ]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"mart_{uuid.uuid4().hex}", str(tmp_path / "ware house"))


def write_texts(folder, *texts):
    folder.mkdir(parents=True, exist_ok=True)
    column = pa.array(texts, pa.binary()).view(pa.string())
    pq.write_table(pa.table({"text": column}), folder / "part-0.parquet")


def test_load_overwrites_table_and_repairs_invalid_utf8(spark, warehouse, tmp_path):
    for letter in "abc":
        # Simulate text containing an invalid UTF-8 byte.
        write_texts(tmp_path / "notes", letter.encode() + b"\xff", letter.encode())
        report_df = warehouse.refresh(str(tmp_path), {"notes": {"text": "string"}})
        assert collect_sorted_rows(report_df) == [("notes", 2, True)]
        loaded_df = spark.table(f"{warehouse.database}.notes").select(
            F.col("text").cast("binary")
        )
        assert sorted(row.text.decode() for row in loaded_df.collect()) == [
            letter,
            letter + "�",
        ]


def test_failed_load_preserves_existing_rows_and_does_not_block_other_tables(
    spark, warehouse, tmp_path
):
    schemas = dict.fromkeys(["damaged", "fine", "never_written"], {"text": "string"})
    write_texts(tmp_path / "damaged", b"old")
    write_texts(tmp_path / "fine", b"old")
    warehouse.refresh(str(tmp_path), schemas)

    # Simulate a corrupt data file.
    (tmp_path / "damaged/part-1.parquet").write_text("not Parquet at all")
    write_texts(tmp_path / "fine", b"new", b"new")
    for _ in range(2):
        assert collect_sorted_rows(warehouse.refresh(str(tmp_path), schemas)) == [
            ("damaged", 1, False),
            ("fine", 2, True),
            ("never_written", 0, False),
        ]
    assert collect_sorted_rows(spark.table(f"{warehouse.database}.damaged")) == [
        ("old",)
    ]


def test_daily_run_loads_warehouse_end_to_end(spark, sample_dir, warehouse, tmp_path):
    folder = str(tmp_path)
    database = warehouse.database
    load_results = collect_sorted_rows(
        refresh.daily_run_to_warehouse(spark, sample_dir, folder, database=database)
    )
    counts = {
        name: spark.read.parquet(f"{folder}/{name}").count() for name in CURATED_TABLES
    }
    assert counts["fact_reviews"] == len(
        plain_csv.read_typed_rows(sample_dir, "raw_order_reviews")
    )
    assert load_results == sorted(
        ("20250101_020000", name, count, count, True, True)
        for name, count in counts.items()
    )
    assert spark.table(f"{database}.fact_orders").count() == counts["fact_orders"] > 0

    # Simulate a corrupt data file.
    (tmp_path / "dim_sellers/part-9.parquet").write_text("not Parquet at all")
    publish_results = collect_sorted_rows(
        refresh.warehouse_publish(spark, folder, "20250101_090000", database)
    )
    assert publish_results == sorted(
        ("20250101_090000", name, count, name != "dim_sellers")
        for name, count in counts.items()
    )
    assert any((tmp_path / "publications/20250101_090000").glob("*.json"))


def test_load_fails_on_schema_mismatch(spark, warehouse, tmp_path):
    write_texts(tmp_path / "notes", b"old")
    warehouse.refresh(str(tmp_path), {"notes": {"text": "string"}})
    report_df = warehouse.refresh(
        str(tmp_path), {"notes": {"text": "string", "stars": "int"}}
    )
    assert collect_sorted_rows(report_df) == [("notes", 1, False)]
