"""Read CSV files whose columns may differ from file to file.

Spark applies a CSV schema by position and assumes all files share one header. This module reads all
files positionally in one scan, then joins each record to its file's header to resolve column names.
"""

from collections.abc import Collection, Iterator
from functools import partial
from itertools import chain, islice
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_mart.concurrency import run_concurrently
from commerce_mart.functions.casts import cast_columns
from commerce_mart.operators.frames import create_literal_df
from commerce_mart.operators.joins import skew_join
from commerce_mart.schemas import RAW_TABLES
from commerce_mart.sources.archives import MEMBER_NAMES, explode_extracted_files
from commerce_mart.sources.csv_text import read_header, read_records
from commerce_mart.sources.tables import Snapshot
from commerce_mart.storage import exists, qualify_path, get_task_file_system
from commerce_mart.workspace import spool

# Files with line breaks inside fields are not splittable, so only these tables are read as
# multiline. If a file is large, the records are rebalanced immediately after parsing.
MULTI_LINE_TABLES = frozenset({"raw_order_reviews"})
LARGE_FILE_BYTES = 256 << 20

# Broadcast a table's headers up to this size (roughly 100,000 files). Above it, the header join
# requires shuffling the records.
BROADCAST_HEADER_BYTES = 48 << 20

# Quotes are escaped by doubling; there is no other escape character.
_CSV_OPTIONS = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
_SCAN_SCHEMA = "source_file string, file_name string, fields array<string>"
_SURPLUS_FIELDS = 20_000
_WHOLE_FILE_BYTES_PER_TASK = 16 << 20
_RECORDS_PER_BATCH = 4096


class _FileStats(NamedTuple):
    """Statistics for a table's files: maximum column count and file size, and total sizes."""

    columns: int = 0
    largest_file: int = 0
    header_bytes: int = 0
    total_bytes: int = 0
    has_single_column_file: bool = False


class CsvFolder:
    """Reader for the CSV files of the eight raw tables. Construct with `landed` or `listed`.

    `headers` has one row per file: member_name, path, file_name, archive_id, byte_count and header.
    Files missing from `headers` produce no records.
    """

    def __init__(self, headers: DataFrame, path_prefix: str):
        self.headers = headers
        self._path_prefix = path_prefix
        row_bytes = F.octet_length(F.to_json(F.struct("*")))
        stats_df = headers.groupBy("member_name").agg(
            F.max(F.size("header")),
            F.max("byte_count"),
            F.sum(row_bytes),
            F.sum("byte_count"),
            F.bool_or(F.size("header") == 1),
        )
        stats_by_member = {
            member: _FileStats(*stats) for member, *stats in stats_df.collect()
        }
        self._extents = {
            table: stats_by_member.get(name, _FileStats())
            for table, name in MEMBER_NAMES.items()
        }

    @classmethod
    def landed(cls, extraction_results: DataFrame, folder: str) -> Self:
        """Build from the files `extract_archives` just wrote to `folder`, ignoring older ones."""
        file_name = F.format_string("%d.csv", "archive_id")
        files = (
            explode_extracted_files(extraction_results)
            .drop("sha256")
            .withColumn("file_name", file_name)
        )
        root = F.lit(qualify_path(extraction_results.sparkSession, folder))
        path = F.concat_ws("/", root, "member_name", "file_name")
        return cls(files.withColumn("path", path), f"{folder}/")

    @classmethod
    def listed(cls, spark: SparkSession, folder: str, name_prefix: str = "") -> Self:
        """Build from any `<name_prefix><table>_dataset.csv` files or directories in `folder`."""
        path_prefix = f"{folder}/{name_prefix}"
        paths = [path_prefix + name for name in MEMBER_NAMES.values()]
        binary_files = spark.read.format("binaryFile").load(
            [p for p in paths if exists(spark, p)]
        )
        member_pattern = rf"({'|'.join(MEMBER_NAMES.values())})(?:/[^/]+)?\z"
        files = binary_files.select(
            F.regexp_extract("path", member_pattern, 1).alias("member_name"),
            "path",
            "_metadata.file_name",
            F.regexp_extract("path", r"/(-?\d+)\.csv\z", 1)
            .try_cast("bigint")
            .alias("archive_id"),
            F.col("length").alias("byte_count"),
            F.udf(_read_header, "array<string>", useArrow=True)("path").alias("header"),
        )
        return cls(spool(files), path_prefix)

    def snapshot(self, reused_tables: Collection[str] = ()) -> Snapshot:
        """Return the typed raw tables, eagerly materializing `reused_tables` to parse them once."""

        def read_table(table: str) -> DataFrame:
            return self.typed(table).drop("archive_id")

        parse_tasks = {
            table: partial(spool, read_table(table)) for table in reused_tables
        }
        parsed = run_concurrently(self.headers.sparkSession, parse_tasks)
        return Snapshot(
            lambda table: parsed[table] if table in parsed else read_table(table)
        )

    def typed(self, table: str) -> DataFrame:
        """Return archive_id and the columns cast to their declared types. Failed casts are null."""
        columns = RAW_TABLES[table]
        return (
            self.records(table)
            .withColumns(cast_columns(columns))
            .select("archive_id", *columns)
        )

    def records(self, table: str) -> DataFrame:
        """Return `positional_records` plus declared columns as strings, null if empty or absent."""
        columns = RAW_TABLES[table]
        positions = {
            name: F.array_position("header", name).cast("int") - 1 for name in columns
        }
        records = self._join_headers(table, self.headers.withColumns(positions))
        return records.withColumns({name: F.get("fields", name) for name in columns})

    def positional_records(self, table: str) -> DataFrame:
        """Return each record's `fields` and source_file, joined to its file's `headers` row."""
        return self._join_headers(table, self.headers)

    def _join_headers(self, table: str, headers: DataFrame) -> DataFrame:
        table_headers = headers.filter(
            F.col("member_name") == MEMBER_NAMES[table]
        ).drop("path")
        if self._extents[table].header_bytes <= BROADCAST_HEADER_BYTES:
            table_headers = F.broadcast(table_headers)
        return skew_join(self._scan(table), table_headers, "file_name")

    def _scan(self, table: str) -> DataFrame:
        """Scan with Spark's splittable CSV reader where it is lossless, and with Python otherwise.

        Spark cannot distinguish a CR that ends a quoted field from one that ends a multiline
        record. It also skips lines of spaces, which are valid values in a single-column file.
        """
        spark = self.headers.sparkSession
        stats = self._extents[table]
        if not stats.columns:
            return create_literal_df(spark, [], _SCAN_SCHEMA)
        files = self.headers.filter(F.col("member_name") == MEMBER_NAMES[table])
        if table in MULTI_LINE_TABLES:
            return _scan_whole_files(files, stats)
        reader = spark.read.schema(
            ", ".join(f"_{i} string" for i in range(stats.columns))
        )
        reader = reader.option("maxColumns", stats.columns + _SURPLUS_FIELDS)
        records = reader.csv(
            self._path_prefix + MEMBER_NAMES[table], **_CSV_OPTIONS
        ).selectExpr(
            "_metadata.file_path AS source_file",
            "_metadata.file_name",
            "array(*) AS fields",
        )
        if not stats.has_single_column_file:
            return records
        single_column_files = files.filter(F.size("header") == 1)
        multi_column_records = skew_join(
            records, single_column_files.select("file_name"), "file_name", "left_anti"
        )
        return multi_column_records.unionByName(
            _scan_whole_files(single_column_files, stats)
        )


def read_with_inferred_schema(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read any CSV file in the same dialect, inferring its schema in an extra pass."""
    return spark.read.csv(path, inferSchema=True, multiLine=multi_line, **_CSV_OPTIONS)


def _read_header(path: str) -> list[str]:
    with _open(path) as stream:
        return read_header(stream)


def _scan_whole_files(files: DataFrame, stats: _FileStats) -> DataFrame:
    num_partitions = 1 + stats.total_bytes // _WHOLE_FILE_BYTES_PER_TASK
    partitioned_files = files.select("path", "file_name").repartition(
        num_partitions, "file_name"
    )
    records = partitioned_files.mapInArrow(_read_whole_files, _SCAN_SCHEMA)
    return (
        records.hint("rebalance") if stats.largest_file > LARGE_FILE_BYTES else records
    )


def _read_whole_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in chain.from_iterable(batch.to_pylist() for batch in batches):
        with _open(file["path"]) as stream:
            records = read_records(stream)
            while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                fields = [[field or None for field in record] for record in chunk]
                yield pa.record_batch(
                    {
                        "source_file": pa.repeat(file["path"], len(chunk)),
                        "file_name": pa.repeat(file["file_name"], len(chunk)),
                        "fields": pa.array(fields, pa.list_(pa.string())),
                    }
                )


def _open(path: str) -> pa.NativeFile:
    file_system, location = get_task_file_system(path)
    return file_system.open_input_stream(location, buffer_size=1 << 20)
