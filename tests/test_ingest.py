import csv
import hashlib
import io
import itertools
import json
import random
import re
import zipfile
from collections import Counter
from datetime import datetime

import pytest

from commerce_mart.plans import ingest, refresh, sql, streams
from commerce_mart.schemas import RAW_TABLES, TIMESTAMP_TYPE
from commerce_mart.sources import archives, csv_files
from commerce_mart.sources.archives import MEMBER_NAMES, extract_archives, list_archives
from commerce_mart.sources.csv_files import CsvFolder
from tests import plain_csv
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    settings,
    write_tables,
    create_zip_bytes,
)

SINGLE_ORDER_CSV = (
    "order_id,order_status,order_purchase_timestamp\nx,shipped,2024-01-01\n"
)


@pytest.fixture(scope="module")
def odd_archive_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("archives")
    return write_tables(
        folder, dataset_archives=plain_csv.generate_malformed_archives(seed=3)
    )


@pytest.fixture(params=["sample_dir", "odd_archive_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def snapshot_files(folder):
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def read_json_records(folder):
    texts = (path.read_text() for path in sorted(folder.rglob("part-*.json")))
    return [json.loads(line) for text in texts for line in text.splitlines()]


def test_ingest_extracts_only_expected_members_byte_for_byte(spark, data_dir, tmp_path):
    expected = {
        (archive_id, name): content
        for archive_id, members in plain_csv.members(data_dir).items()
        for name, content in (members or {}).items()
    }
    extracted_df = ingest.archive_ingest(spark, data_dir, str(tmp_path))
    assert_same_rows(
        collect_sorted_rows(extracted_df),
        [
            (*key, len(data), hashlib.sha256(data).hexdigest())
            for key, data in expected.items()
        ],
    )
    run_dir = tmp_path / "raw/20250101_020000"
    assert snapshot_files(run_dir) == {
        run_dir / name / f"{archive_id}.csv": data
        for (archive_id, name), data in expected.items()
    }
    (summary,) = read_json_records(tmp_path / "raw/runs")
    assert summary["execution_id"] == "20250101_020000"
    assert (summary["timestamp"], summary["files_count"]) == (
        "2025-01-01T02:00:00",
        len(expected),
    )


def test_manifest_reports_missing_members_per_archive(spark, data_dir):
    expected = []
    for archive_id, members in plain_csv.members(data_dir).items():
        missing = [
            name for name in MEMBER_NAMES.values() if name not in (members or {})
        ]
        status = (
            "unreadable" if members is None else "incomplete" if missing else "complete"
        )
        run = ("20250101_020000", "2025-01-01T02:00:00")
        expected.append((*run, archive_id, status, 8 - len(missing), ",".join(missing)))
    assert_same_rows(
        collect_sorted_rows(ingest.ingest_manifest(spark, data_dir)), expected
    )


def test_retry_repairs_partial_run_without_affecting_other_runs(
    spark, odd_archive_dir, tmp_path
):
    ingest.archive_ingest(spark, odd_archive_dir, str(tmp_path))
    original_files = snapshot_files(tmp_path / "raw/20250101_020000")
    missing_path = next(iter(original_files))
    missing_path.rename(
        missing_path.with_name(f".{missing_path.stem}.attempt-0")
    ).write_text("half a fi")
    ingest.archive_ingest(
        spark, odd_archive_dir, str(tmp_path), datetime(2025, 1, 2, 2)
    )
    ingest.archive_ingest(spark, odd_archive_dir, str(tmp_path))

    assert snapshot_files(tmp_path / "raw/20250101_020000") == original_files
    runs = read_json_records(tmp_path / "raw/runs")
    assert [(run["execution_id"], run["unreadable_archives"]) for run in runs] == [
        ("20250101_020000", 4),
        ("20250102_020000", 4),
    ]
    assert (
        sum(bool(row["error"]) for row in read_json_records(tmp_path / "raw/archives"))
        == 8
    )


def test_ingest_from_zip_folder_matches_ingest_from_table(
    spark, odd_archive_dir, tmp_path
):
    folder = tmp_path / "new zips"
    folder.mkdir()
    for row in plain_csv.generate_malformed_archives(seed=3):
        (folder / f"{row['archive_id']}.zip").write_bytes(row["content"])
    from_table = collect_sorted_rows(ingest.archive_ingest(spark, odd_archive_dir))
    assert (
        collect_sorted_rows(
            ingest.archive_ingest(spark, str(folder), str(tmp_path / "a b"))
        )
        == from_table
    )

    for name in ("monday.zip", "007.ZIP"):
        (folder / name).write_bytes(create_zip_bytes([]))
    assert (
        list_archives(spark, str(folder)).select("archive_id").distinct().count() == 12
    )


def test_corrupt_archives_do_not_block_other_archives(spark, tmp_path):
    # Generate synthetic archives and corrupt them by overwriting random bytes.
    rng = random.Random(0)
    text = "order_id\n" + "0123456789\n" * 5
    compression_methods = (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    )
    (tmp_path / "zips").mkdir()
    for archive_id in range(600):
        content = bytearray(
            create_zip_bytes(
                [("orders_dataset.csv", text)], compression_methods[archive_id % 4]
            )
        )
        for _ in range(2):
            content[rng.randrange(len(content))] = rng.randrange(256)
        (tmp_path / f"zips/{archive_id}.zip").write_bytes(content)

    extraction_results_df = extract_archives(
        list_archives(spark, str(tmp_path / "zips")), str(tmp_path / "out")
    )
    extracted_files = snapshot_files(tmp_path / "out")
    assert extraction_results_df.count() == 600
    assert set(extracted_files.values()) == {text.encode()}
    assert (
        len(extracted_files) == extraction_results_df.filter("size(files) = 1").count()
    )


def test_storage_failure_is_not_treated_as_archive_corruption():
    class FailingStream(io.BytesIO):
        def readinto(self, buffer):
            raise ConnectionResetError

    with pytest.raises(archives.StorageReadError):
        archives._open_members(
            archives._ArchiveStream(FailingStream(create_zip_bytes([("a", "b")]))), ""
        )


def test_columns_are_mapped_by_each_files_header(spark, data_dir, tmp_path):
    counts_df = ingest.raw_csv_load(spark, data_dir, str(tmp_path / "a b"))
    folder = CsvFolder.listed(spark, str(tmp_path / "a b/raw/20250101_020000"))
    expected_counts = []
    for table, columns in RAW_TABLES.items():
        rows = plain_csv.read_typed_rows(data_dir, table)
        assert_same_rows(
            collect_sorted_rows(folder.typed(table)),
            [(archive_id, *row.values()) for archive_id, row in rows],
        )
        for name in columns:
            values = [row[name] for _, row in rows if row[name] is not None]
            distinct_values = {value if value == value else "NaN" for value in values}
            null_count = len(rows) - len(values)
            expected_counts.append(
                (table, name, len(rows), null_count, len(distinct_values))
            )
    assert_same_rows(collect_sorted_rows(counts_df), expected_counts)


@pytest.mark.parametrize(
    ("table", "columns", "line_breaks"),
    [
        (
            "raw_order_reviews",
            ["review_id", "review_comment_message"],
            ["\n", "\r\n", "\r"],
        ),
        ("raw_sellers", ["seller_id", "seller_city"], []),
    ],
)
def test_special_character_combinations_round_trip(
    spark, tmp_path, monkeypatch, table, columns, line_breaks
):
    alphabet = ['"', ",", "\\", " ", "\t", "#", "é", "\0", *line_breaks]
    texts = [
        "".join(chars)
        for n in range(1, 5)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    shard_dir = tmp_path / MEMBER_NAMES[table]
    shard_dir.mkdir()
    for archive_id, line_ending in enumerate(["\n", "\r\n"]):
        with open(
            shard_dir / f"{archive_id}.csv", "w", encoding="utf-8", newline=""
        ) as file:
            csv.writer(file, lineterminator=line_ending).writerows(
                [columns, *zip(texts, texts)]
            )
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 0)
    monkeypatch.setattr(csv_files, "BROADCAST_HEADER_BYTES", 0)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        parsed_df = CsvFolder.listed(spark, str(tmp_path)).typed(table)
        assert_same_rows(
            collect_sorted_rows(parsed_df, *columns), [*zip(texts, texts)] * 2
        )


def load_landed_and_listed_rows(spark, folder, table, contents, *columns):
    """Zip and extract each CSV, assert `CsvFolder.landed` and `CsvFolder.listed` agree, and return the rows."""
    for archive_id, content in enumerate(contents):
        (folder / f"{archive_id}.zip").write_bytes(
            create_zip_bytes([(MEMBER_NAMES[table], content)])
        )
    extraction_results_df = extract_archives(
        list_archives(spark, str(folder)), f"{folder}/raw"
    )
    landed_rows = collect_sorted_rows(
        CsvFolder.landed(extraction_results_df, f"{folder}/raw").typed(table), *columns
    )
    assert (
        collect_sorted_rows(
            CsvFolder.listed(spark, f"{folder}/raw").typed(table), *columns
        )
        == landed_rows
    )
    return landed_rows


def test_maps_trailing_columns_of_multi_megabyte_header(spark, tmp_path):
    extra_columns = [f"{index}{'x' * 150_000}" for index in range(20)]
    content = (
        ",".join([*extra_columns, "seller_state", "seller_id\n"]) + "," * 20 + "VX,s1\n"
    )
    rows = load_landed_and_listed_rows(
        spark, tmp_path, "raw_sellers", [content], "seller_id", "seller_state"
    )
    assert rows == [("s1", "VX")]


@pytest.mark.parametrize(
    ("table", "columns"),
    [
        ("raw_order_reviews", ["review_id", "review_answer_timestamp"]),
        ("raw_order_items", ["order_id", "shipping_limit_date"]),
    ],
)
def test_parses_mixed_line_endings(spark, tmp_path, table, columns):
    records = "a,2024-01-01 10:00:00\r\n\r\nb,2024-01-01 10:00:00\nc,\r\n"
    contents = [
        ",".join(columns) + line_ending + records for line_ending in ("\n", "\r\n")
    ]
    timestamp = datetime(2024, 1, 1, 10)
    expected = [("a", timestamp), ("b", timestamp), ("c", None)] * 2
    assert_same_rows(
        load_landed_and_listed_rows(spark, tmp_path, table, contents, *columns),
        expected,
    )


def test_whitespace_only_lines_are_records_in_single_column_file(spark, tmp_path):
    contents = ["seller_id\n  \n\t\r\na\n", "seller_city,seller_id\nRio,b\n"]
    rows = load_landed_and_listed_rows(
        spark, tmp_path, "raw_sellers", contents, "seller_id"
    )
    assert rows == [("  ",), ("\t",), ("a",), ("b",)]


def test_preserves_bare_carriage_returns_in_fields(spark, tmp_path):
    content = 'order_id,review_id\r\na\rb,"c\r"\r\n'
    columns = ("order_id", "review_id")
    rows = load_landed_and_listed_rows(
        spark, tmp_path, "raw_order_reviews", [content], *columns
    )
    assert rows == [("a\rb", "c\r")]


def test_infers_schema_when_none_is_declared(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('stars,weight,note\n5,1.5,"a ""b""\nc"\n')
    notes_df = csv_files.read_with_inferred_schema(
        spark, str(tmp_path / "notes.csv"), multi_line=True
    )
    assert collect_sorted_rows(notes_df) == [(5, 1.5, 'a "b"\nc')]


def test_types_are_inferred_per_file(spark, data_dir):
    def matches_type(data_type, text):
        if data_type == "timestamp":
            return len(text) in (10, 19) and plain_csv.value(text, TIMESTAMP_TYPE)
        return re.fullmatch(
            r"[+-]?\d+" + (r"(\.\d+)?(e-?\d+)?" if data_type == "double" else ""), text
        )

    expected = Counter()
    for table, member in MEMBER_NAMES.items():
        for _, reader in plain_csv.files(data_dir, table):
            records = list(reader)
            for name in reader.fieldnames or ():
                values = [record[name] for record in records if record[name]]
                candidate_types = ("integer", "double", "timestamp")
                data_type = next(
                    (
                        t
                        for t in candidate_types
                        if all(matches_type(t, text) for text in values)
                    ),
                    "string",
                )
                expected[member, name, data_type if values else "empty"] += 1
    inferred_df = ingest.csv_schema_inference(spark, data_dir)
    assert_same_rows(
        collect_sorted_rows(inferred_df),
        [(*key, file_count) for key, file_count in expected.items()],
    )


def test_invalid_values_are_reported_and_records_quarantined(spark, data_dir, tmp_path):
    expected_counts, expected_records = Counter(), []
    for table, columns in RAW_TABLES.items():
        for archive_id, reader in plain_csv.files(data_dir, table):
            for record in reader:
                invalid_values = [
                    (archive_id, MEMBER_NAMES[table], name, record[name])
                    for name, data_type in columns.items()
                    if record.get(name)
                    and plain_csv.value(record[name], data_type) is None
                ]
                expected_counts.update(invalid_values)
                expected_records += [
                    (archive_id, [text or None for text in record.values()])
                ] * bool(invalid_values)
    report_df = ingest.csv_reject_report(spark, data_dir, str(tmp_path))
    assert_same_rows(
        collect_sorted_rows(report_df),
        [(*key, count) for key, count in expected_counts.items()],
    )
    quarantine_df = spark.read.parquet(
        str(tmp_path / "quarantine/csv_records/20250101_020000")
    )
    assert_same_rows(
        collect_sorted_rows(quarantine_df, "archive_id", "fields"), expected_records
    )


def test_daily_run_matches_rebuild_from_same_rows(spark, data_dir, tmp_path):
    for execution_id in ("20241231_020000", "20250101_020000"):
        stale_dir = tmp_path / f"out/raw/{execution_id}/orders_dataset.csv"
        stale_dir.mkdir(parents=True)
        (stale_dir / "99.csv").write_text(SINGLE_ORDER_CSV)
    tables = {
        name: [row for _, row in plain_csv.read_typed_rows(data_dir, name)]
        for name in RAW_TABLES
    }

    fact_df = refresh.daily_run_from_archives(spark, data_dir, str(tmp_path / "out"))
    assert_matches_sql(
        fact_df,
        sql.load_statement("fact_orders"),
        write_tables(tmp_path / "in", **tables),
    )
    (metrics,) = read_json_records(tmp_path / "out/metrics")
    assert metrics["inputs"] == {name: len(tables[name]) for name in metrics["inputs"]}


def test_supports_exporter_prefix_in_file_names(spark, tmp_path):
    (tmp_path / "shop_orders_dataset.csv").write_text(SINGLE_ORDER_CSV)
    metrics = refresh.full_refresh_from_csv(
        spark, str(tmp_path), name_prefix="shop_"
    ).first()
    assert (metrics.fact_orders_rows, metrics.loads_failed) == (1, 4)

    members = [
        ("shop_orders_dataset.csv", SINGLE_ORDER_CSV),
        ("sellers_dataset.csv", ""),
    ]
    (tmp_path / "7.zip").write_bytes(create_zip_bytes(members))
    extracted_df = ingest.archive_ingest(spark, str(tmp_path), name_prefix="shop_")
    assert collect_sorted_rows(extracted_df, "archive_id", "member_name") == [
        (7, "orders_dataset.csv")
    ]


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_manifest,
        ingest.raw_csv_load,
        ingest.csv_schema_inference,
        ingest.csv_reject_report,
        streams.stream_archive_ingest,
    ],
)
def test_name_prefix_does_not_change_ingest_results(spark, tmp_path, job):
    def run_with_prefix(prefix):
        member = (
            f"{prefix}order_reviews_dataset.csv",
            "review_id,review_score\nr,five\n",
        )
        archive_rows = [{"archive_id": 1, "content": create_zip_bytes([member])}]
        data_dir = write_tables(tmp_path / f"{prefix}in", dataset_archives=archive_rows)
        return collect_sorted_rows(job(spark, data_dir, name_prefix=prefix))

    assert run_with_prefix("shop_") == run_with_prefix("") != []


def test_streaming_archive_ingest_preserves_review_text(spark, data_dir):
    expected = plain_csv.read_typed_rows(data_dir, "raw_order_reviews")
    loaded_df = streams.stream_archive_ingest(spark, data_dir)
    assert_same_rows(
        collect_sorted_rows(loaded_df),
        [(archive_id, *row.values()) for archive_id, row in expected],
    )
