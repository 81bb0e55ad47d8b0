"""All pages, URLs and corrupt files in these tests are synthetic."""

import gzip
import hashlib
import io
import random
import re
from datetime import UTC, datetime

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from commerce_mart.llm import jobs, sql
from commerce_mart.llm.tables import PAGES_SCHEMA
from commerce_mart.llm.warc import (
    read_page_inventory,
    build_page_records,
    read_warc,
    write_warc,
)
from commerce_mart.llm.warc_format import (
    CorruptArchiveError,
    RecordReader,
    format_record,
    compress_gzip_member,
)
from commerce_mart.operators.frames import create_literal_df
from tests.llm.support import assert_matches_sql, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    get_query_plan,
    collect_sorted_rows,
    settings,
)

RECORD_LIKE_PAYLOAD = format_record({"WARC-Type": "response"}, b"inner") * 50
BLOCKS = [
    b"",
    b"\r\n",
    random.Random(0).randbytes(100_000),
    RECORD_LIKE_PAYLOAD,
    b"last",
]
RECORDS = [
    format_record({"WARC-Type": f"type {n}"}, block) for n, block in enumerate(BLOCKS)
]
ARCHIVE_VARIANTS = {
    "plain": b"".join(RECORDS),
    "sized members": b"".join(compress_gzip_member(record, 3) for record in RECORDS),
    "plain members": b"".join(map(gzip.compress, RECORDS)),
    "one member": gzip.compress(b"".join(RECORDS)),
}


def read_blocks(content, selected_indices):
    reader = RecordReader(io.BytesIO(content), 0, len(content))
    blocks = []
    while headers := reader.next_headers():
        read_or_skip = reader.read if len(blocks) in selected_indices else reader.skip
        blocks.append(read_or_skip(int(headers["content-length"])))
    return blocks


@pytest.fixture(scope="module")
def crawl_dir(spark, tmp_path_factory):
    warc_dir = tmp_path_factory.mktemp("crawl")
    rng = random.Random(0)
    rows = [
        (
            record_type,
            None if n % 7 == 0 else f"http://{'ab'[n % 2]}.example/{n}",
            rng.randbytes(20 * n),
        )
        for n, record_type in enumerate(["request", "response", "metadata"] * 120)
    ]
    records_df = create_literal_df(
        spark, rows, "record_type string, target_uri string, payload binary"
    )
    write_warc(records_df.coalesce(1), str(warc_dir))
    return str(warc_dir), records_df


@pytest.mark.parametrize("wanted", [(), (0, 2, 4), (1, 3), range(5)])
@pytest.mark.parametrize("packing", ARCHIVE_VARIANTS)
def test_reads_selected_blocks_and_skips_others(packing, wanted):
    expected = [block if n in wanted else None for n, block in enumerate(BLOCKS)]
    assert read_blocks(ARCHIVE_VARIANTS[packing], wanted) == expected


def test_members_are_valid_gzip_and_skipped_without_decompression():
    content = bytearray(ARCHIVE_VARIANTS["sized members"])
    assert gzip.decompress(content) == ARCHIVE_VARIANTS["plain"]
    content[20_000:90_000] = bytes(70_000)
    assert read_blocks(content, [4])[-1] == b"last"
    with pytest.raises(CorruptArchiveError):
        read_blocks(content, [2])


@pytest.mark.parametrize("wanted", [(), range(5)])
@pytest.mark.parametrize("packing", [*ARCHIVE_VARIANTS, "none"])
def test_corrupt_archive_raises_error(packing, wanted):
    with pytest.raises(CorruptArchiveError):
        read_blocks(ARCHIVE_VARIANTS.get(packing, b"not an archive")[:50_000], wanted)


def test_round_trip_job_matches_reference_sql(spark, sample_dir):
    inventory_df = jobs.warc_round_trip(spark, sample_dir)
    assert_matches_sql(
        inventory_df, sql.PAGE_INVENTORY, "pages", f"{sample_dir}/pages.parquet"
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_duplicate_payloads_of_at_least_1000_bytes_become_revisit_records(
    spark, tmp_path
):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = RECORD_LIKE_PAYLOAD.decode() * 900
    pages = [
        (1, "http://a.example/\r\nWARC-Type: forged", large_html, 3),
        (3, None, large_html, None),
        (3, None, large_html, None),
        (None, "", large_html, 3),
        (4, "u", small_html, None),
        (5, "u", small_html, None),
        (6, "u", None, None),
        (7, "u", "", None),
        (8, "u", huge_html, 9),
        (9, "u", huge_html, None),
        (10, "u", "\r\n\r\n\0😀", None),
    ]
    pages_df = with_conflicting_columns(
        create_literal_df(spark, [page[:3] for page in pages], PAGES_SCHEMA)
    )
    write_warc(
        build_page_records(pages_df, datetime(2025, 1, 1, 2, tzinfo=UTC)), str(tmp_path)
    )

    expected = []
    for page_id, _, html, original_id in pages:
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                record_type,
                original_id,
            )
        )
    assert_same_rows(
        collect_sorted_rows(read_page_inventory(spark, str(tmp_path))), expected
    )
    revisits_df = read_warc(spark, str(tmp_path), where="record_type = 'revisit'")
    assert (
        collect_sorted_rows(revisits_df, "date", "payload")
        == [("2025-01-01T02:00:00Z", b"")] * 3
    )


@pytest.mark.parametrize(
    "condition",
    [
        "record_type IN ('response', 'metadata') AND content_length >= 600",
        "NOT startswith(target_uri, 'http://a.') AND record_type <> 'request'",
        "target_uri IS NULL AND length(payload) > 99",
    ],
)
def test_predicate_pushdown_matches_spark_filter(spark, crawl_dir, condition):
    warc_dir, records_df = crawl_dir
    actual_df = read_warc(spark, warc_dir, where=condition)
    residual_filters = "".join(re.findall(r" Filter .*", get_query_plan(actual_df)))
    assert residual_filters and not re.search(
        "record_type|target_uri|content_length", residual_filters
    )
    expected_df = records_df.withColumn("content_length", F.length("payload")).filter(
        condition
    )
    assert (
        collect_sorted_rows(actual_df, *records_df.columns)
        == collect_sorted_rows(expected_df, *records_df.columns)
        != []
    )


def test_large_file_is_split_and_scan_is_reusable_across_filters(spark, crawl_dir):
    warc_dir, records_df = crawl_dir
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300k"}):
        actual_df = read_warc(spark, warc_dir, records_df.columns)
    assert actual_df.filter("record_type = 'request'").count() == 120
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(records_df)
    assert actual_df.select(F.spark_partition_id()).distinct().count() >= 4


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    records_df = spark.range(40, numPartitions=2).selectExpr("string(id) record_id")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        write_warc(
            records_df.mapInArrow(fail_first_attempt, records_df.schema), str(tmp_path)
        )
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path), ["record_id"])
    ) == collect_sorted_rows(records_df)


def test_handles_empty_input(spark, tmp_path):
    write_warc(
        build_page_records(create_literal_df(spark, [], PAGES_SCHEMA)),
        f"{tmp_path}/new",
    )
    assert read_page_inventory(spark, f"{tmp_path}/new").count() == 0
