"""Streaming results must be independent of micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from commerce_mart.mart.orders import clean_orders
from commerce_mart.mart.updates import CurrentOrdersTable
from commerce_mart.operators.frames import create_literal_df
from commerce_mart.plans import sql, streams
from commerce_mart.schemas import INPUT_TABLES, RAW_TABLES
from commerce_mart.sinks import batches, lookup
from commerce_mart.sources.tables import read_snapshot, stream_input
from commerce_mart.streaming.archives import ArchiveLoader
from commerce_mart.streaming.orders import join_deliveries_to_reviews
from commerce_mart.streaming.reviews import SellerAlerts
from commerce_mart.streaming.sinks import process_batches
from commerce_mart.workspace import spool
from tests import odd_rows, plain_csv
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    create_input_df,
    order,
    count_input_records,
    collect_sorted_rows,
    write_tables,
)

STREAMED_TABLES = {
    "stream_orders_upsert": ["raw_order_updates"],
    "stream_daily_orders": ["raw_orders"],
    "stream_payment_totals": ["raw_order_payments"],
    "stream_review_scoring": ["raw_order_reviews"],
    "stream_seller_review_alerts": ["raw_order_reviews"],
    "stream_delivery_review_match": ["raw_orders", "raw_order_reviews"],
}


def add_file(data_dir: Path, table: str, rows, part: int) -> None:
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table, rows), table_dir / f"part-{part}.parquet")


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    (commits_dir,) = output_dir.glob("*/_checkpoint/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        path.unlink()


def run_with_restart(spark, job, tables, streamed_tables, folder: Path):
    """Run a job on two thirds of its rows in two batches, replay the second, then add the rest."""
    data_dir = folder / "in"
    output_dir = folder / "out"
    for table in INPUT_TABLES:
        rows = tables.get(table, [])
        for part, chunk in enumerate(
            [rows[0::3], rows[1::3]] if table in streamed_tables else [rows]
        ):
            add_file(data_dir, table, chunk, part)
    job(spark, str(data_dir), str(output_dir), files_per_batch=1)
    delete_last_commit(output_dir)
    for table in streamed_tables:
        add_file(data_dir, table, tables[table][2::3], part=2)
    return job(spark, str(data_dir), str(output_dir), files_per_batch=1)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(batches, "BATCHES_PER_SNAPSHOT", 2)
    job = getattr(streams, name)
    tables = odd_rows.tables(seed=2)
    result = run_with_restart(spark, job, tables, STREAMED_TABLES[name], tmp_path)
    assert_matches_sql(result, sql.load_statement(name), str(tmp_path / "in"))


def test_upsert_table_ignores_batches_before_latest_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_SNAPSHOT", 2)
    schema = "key string, value int"
    table = batches.UpsertTable(
        spark, str(tmp_path), StructType.fromDDL(schema), ["key"]
    )
    changes = [
        [("a", 9), ("b", 9)],
        [("b", 1)],
        [("c", 2)],
        [],
        [("c", None)],
        [("d", 5)],
    ]
    for batch_id in (0, 1, 2, 2, 3, 4, 4, 5):
        table.upsert(create_literal_df(spark, changes[batch_id], schema), batch_id)
    for stale_file in tmp_path.glob("batch=[0-3]/*.parquet"):
        stale_file.write_text("never read")
    assert collect_sorted_rows(table.read()) == [
        ("a", 9),
        ("b", 1),
        ("c", None),
        ("d", 5),
    ]


def create_orders_df(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "string(id) order_id",
        "string(id % 50) seller_id",
        "date '2024-01-01' + int(id % 300) day",
    )


def test_single_update_batch_does_not_scan_or_rewrite_table(
    spark, sample_dir, tmp_path
):
    table = CurrentOrdersTable(spark, str(tmp_path))
    table.start_from(clean_orders(read_snapshot(spark, sample_dir).orders))
    files = list_data_files(tmp_path)
    order_id = table.read().agg({"order_id": "max"}).first()[0]
    update_rows = [
        order(order_id, "2024-05-01", order_status="canceled", exported_at="2025-01-02")
    ]

    batch_df = create_input_df(spark, "raw_order_updates", update_rows)
    assert (
        count_input_records(spark, lambda: table.merge_batch(batch_df, batch_id=1)) <= 1
    )
    assert list_data_files(tmp_path) == files
    assert (
        dict(collect_sorted_rows(table.read(), "order_id", "order_status"))[order_id]
        == "canceled"
    )


def test_single_complaint_batch_reads_one_bucket_and_one_week(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookup, "BYTES_PER_BUCKET", 2_000)
    monkeypatch.setattr(batches, "BATCHES_PER_SNAPSHOT", 2)
    create_orders_df(spark, 20_000).write.parquet(f"{tmp_path}/items")
    items = spark.read.parquet(f"{tmp_path}/items")
    complaints = items.selectExpr(
        "order_id", "to_timestamp_ntz(day) review_answer_timestamp"
    )
    single_complaint = create_literal_df(
        spark, complaints.take(1), complaints.schema.toDDL()
    )

    alerts = SellerAlerts(spark, f"{tmp_path}/out", items, min_orders=2)
    for batch_id, batch_df in enumerate(
        [complaints, single_complaint, single_complaint]
    ):
        alerts.update(batch_df, batch_id)
    alerts_before = collect_sorted_rows(alerts.read())

    def resume():
        SellerAlerts(spark, f"{tmp_path}/out", items, min_orders=2).update(
            single_complaint, batch_id=3
        )

    assert 0 < count_input_records(spark, resume) < 2_000
    assert collect_sorted_rows(alerts.read()) == alerts_before != []


def test_spooled_files_are_deleted_after_batch_completes(spark, odd_dir, tmp_path):
    spooled_paths = []

    def process_batch(batch_df, batch_id):
        spooled_paths.extend(
            Path(urlsplit(uri).path) for uri in spool(batch_df).inputFiles()
        )
        assert all(path.exists() for path in spooled_paths)

    process_batches(
        stream_input(spark, odd_dir, "raw_orders"), process_batch, str(tmp_path)
    )
    assert spooled_paths and not any(path.parent.exists() for path in spooled_paths)


def test_skewed_join_key_is_spread_across_tasks(spark, tmp_path):
    order_ids = [*["hot"] * 300, *map(str, range(600))]
    delivery_fields = {"order_delivered_customer_date": "2024-03-04"}
    review_fields = {"review_answer_timestamp": "2024-03-05 12:00:00"}
    data_dir = write_tables(
        tmp_path,
        raw_orders=[
            {"order_id": order_id, **delivery_fields} for order_id in order_ids
        ],
        raw_order_reviews=[
            {"order_id": order_id, "review_id": str(i), **review_fields}
            for i, order_id in enumerate(order_ids)
        ],
    )
    matched_df = streams.stream_delivery_review_match(spark, data_dir)
    assert_matches_sql(
        matched_df, sql.load_statement("stream_delivery_review_match"), data_dir
    )
    rows_per_task = (
        matched_df.filter("order_id = 'hot'").groupBy("_metadata.file_name").count()
    )
    assert max(count for _, count in rows_per_task.collect()) < 200


def make_delivery_row(order_id, delivered_at) -> dict:
    return {"order_id": order_id, "order_delivered_customer_date": delivered_at}


def make_review_row(order_id, review_id, answered_at) -> dict:
    return {
        "order_id": order_id,
        "review_id": review_id,
        "review_answer_timestamp": answered_at,
    }


def test_delivery_is_replicated_only_to_salts_with_reviews(spark, tmp_path):
    order_ids = list(map(str, range(200)))
    data_dir = write_tables(
        tmp_path,
        raw_orders=[
            make_delivery_row(order_id, "2024-03-04") for order_id in order_ids
        ],
        raw_order_reviews=[
            make_review_row(order_id, order_id, "2024-03-05") for order_id in order_ids
        ],
    )
    inputs = (
        stream_input(spark, data_dir, table)
        for table in ("raw_orders", "raw_order_reviews")
    )
    writer = join_deliveries_to_reviews(*inputs, within_days=7).writeStream.format(
        "noop"
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/checkpoint"
    )
    query.awaitTermination()
    num_state_rows = sum(
        operator.numRowsUpdated for operator in query.lastProgress.stateOperators
    )
    # Per order: deduplication and join state for the delivery, review and salt, plus one replica.
    assert 0 < num_state_rows <= 7 * len(order_ids)


@pytest.mark.parametrize("first", ["raw_orders", "raw_order_reviews"])
def test_edge_case_deliveries_and_reviews_match_once_in_any_arrival_order(
    spark, tmp_path, first
):
    days = [f"2024-03-{day:02}" for day in range(1, 32)]
    tables = {
        "raw_orders": [
            make_delivery_row(order_id, ts)
            for order_id in ("a", "", None)
            for ts in (*days, "soon", None)
        ],
        "raw_order_reviews": [
            make_review_row(order_id, review_id, ts)
            for order_id in ("a", "", None, "undelivered")
            for review_id in ("r", "", None)
            for ts in (*days, "2024-04-07 00:00:00", "2024-04-07 00:00:00.000001", None)
        ],
    }
    data_dir = tmp_path / "in"
    job_dirs = (str(tmp_path / "in"), str(tmp_path / "out"))
    for table in INPUT_TABLES:
        rows = tables.get(table, [])
        add_file(data_dir, table, rows * 2 if table == first else rows[::5], part=0)
    streams.stream_delivery_review_match(spark, *job_dirs)
    for table, rows in tables.items():
        add_file(data_dir, table, rows, part=1)
    matched_df = streams.stream_delivery_review_match(spark, *job_dirs)
    assert_matches_sql(
        matched_df, sql.load_statement("stream_delivery_review_match"), str(data_dir)
    )


def test_stream_join_supports_session_configured_state_store(spark, odd_dir):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
    )
    matched_df = streams.stream_delivery_review_match(session, odd_dir)
    assert_matches_sql(
        matched_df, sql.load_statement("stream_delivery_review_match"), odd_dir
    )


def test_state_stores_do_not_preallocate_disk_space(spark, odd_dir):
    local_dir = Path(
        spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.getConf())
    )
    existing_paths = set(local_dir.iterdir())
    streams.stream_delivery_review_match(spark, odd_dir)
    store_dirs = set(local_dir.iterdir()) - existing_paths
    manifests = [
        path.stat()
        for store_dir in store_dirs
        for path in store_dir.rglob("MANIFEST-*")
    ]
    assert manifests and all(
        512 * stat.st_blocks - stat.st_size < 1 << 20 for stat in manifests
    )


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    payment_rows = [{"order_id": "a", "payment_value": "0.10"}]
    add_file(tmp_path, "raw_order_payments", payment_rows, part=0)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streams.stream_payment_totals, spark, str(tmp_path), interval="1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for part in (1, 2):
                add_file(tmp_path / "staged", "raw_order_payments", payment_rows, part)
                relative_path = f"raw_order_payments.parquet/part-{part}.parquet"
                (tmp_path / "staged" / relative_path).rename(tmp_path / relative_path)
                query.processAllAvailable()
            assert (
                "rocksdbGetCount"
                in query.lastProgress["stateOperators"][0]["customMetrics"]
            )
        finally:
            query.stop()
    assert collect_sorted_rows(future.result()) == [("a", 0.3, 3, None)]


def test_archive_stream_fully_loads_all_raw_tables_after_restart(spark, tmp_path):
    tables = {"dataset_archives": plain_csv.generate_malformed_archives(seed=2)}
    run_with_restart(
        spark, streams.stream_archive_ingest, tables, list(tables), tmp_path
    )

    loader = ArchiveLoader(spark, str(tmp_path / "out/raw_tables"))
    for table in RAW_TABLES:
        expected = plain_csv.read_typed_rows(str(tmp_path / "in"), table)
        actual = collect_sorted_rows(loader.tables[table].read())
        assert_same_rows(actual, [(number, *row.values()) for number, row in expected])
    assert loader.receipts.read().filter("error is not null").count() == 4
