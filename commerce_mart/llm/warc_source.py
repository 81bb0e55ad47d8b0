"""The `warc` Spark data source, which reads and writes a directory of WARC files.

The reader plans partitions of about `partitionBytes`. Small files are combined, and a large file is
split at the record offsets in its `.offsets` sidecar file, if it has one. Filters on header columns
are pushed down and evaluated before a record's content block is read. Blocks of non-matching
records are skipped, as are all blocks if the schema includes neither http_headers nor payload. A
corrupt file raises an error instead of returning partial results. Read through `warc.read_warc`,
which prevents Spark from reusing one query's pushed filters in the next.

The writer creates one gzipped file per task, which stays hidden until the job commits.
"""

import io
import operator
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from commerce_mart.llm.warc_format import (
    BLANK_LINE,
    CorruptArchiveError,
    RecordReader,
    format_record,
    compress_gzip_member,
)
from commerce_mart.storage import get_task_file_system

HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
COLUMNS = {
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "bigint",
    "other_headers": "map<string, string>",
    "http_headers": "binary",
    "payload": "binary",
}
PARTITION_BYTES = 128 << 20

_OFFSET_INTERVAL_BYTES = 1 << 18
_BATCH_BYTES = 8 << 20
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}

# Evaluates a filter on a record's header columns with SQL three-valued logic (None is unknown).
Predicate = Callable[[dict], bool | None]


class WarcSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> ds.DataSourceReader:
        partition_bytes = int(self.options.get("partitionBytes", PARTITION_BYTES))
        return WarcReader(self._path(), schema, partition_bytes)

    def writer(self, schema: StructType, overwrite: bool) -> ds.DataSourceArrowWriter:
        if overwrite:
            raise ValueError(
                "archives are never replaced; append, or choose a new folder"
            )
        return WarcWriter(self._path(), int(self.options.get("compressionLevel", 3)))

    def _path(self) -> str:
        path = self.options["path"]
        return f"file:{path}" if path.startswith("/") else path


@dataclass
class ByteRangePartition(ds.InputPartition):
    ranges: list[tuple[str, int, int]]


class WarcReader(ds.DataSourceReader):
    def __init__(self, path: str, schema: StructType, partition_bytes: int):
        self.path = path
        self.schema = schema
        self.partition_bytes = partition_bytes
        self.predicates: list[Predicate] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        predicates = [_build_predicate(condition) for condition in filters]
        self.predicates = [predicate for predicate in predicates if predicate]
        return [
            condition
            for condition, predicate in zip(filters, predicates)
            if not predicate
        ]

    def partitions(self) -> list[ByteRangePartition]:
        partitions = [ByteRangePartition([])]
        remaining_bytes = self.partition_bytes
        for file, start, stop in self._pieces():
            if stop - start > remaining_bytes and partitions[-1].ranges:
                partitions.append(ByteRangePartition([]))
                remaining_bytes = self.partition_bytes
            remaining_bytes -= stop - start
            ranges = partitions[-1].ranges
            if ranges and ranges[-1][0] == file:
                _, start, _ = ranges.pop()
            ranges.append((file, start, stop))
        return partitions

    def read(self, partition: ByteRangePartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows = []
        buffered_bytes = 0
        for row in chain.from_iterable(
            self._records(*split) for split in partition.ranges
        ):
            rows.append(row)
            buffered_bytes += 1024 + len(row.get("payload", b""))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _pieces(self) -> Iterator[tuple[str, int, int]]:
        file_system, root = get_task_file_system(self.path)
        root_info = file_system.get_file_info(root)
        selector = fs.FileSelector(root, recursive=True)
        file_infos = (
            [root_info] if root_info.is_file else file_system.get_file_info(selector)
        )
        sizes = {info.path: info.size for info in file_infos if info.is_file}
        for file, size in sorted(sizes.items()):
            if (
                file.endswith((".warc", ".warc.gz"))
                and file.rpartition("/")[2][0] not in "._"
            ):
                offsets = []
                if size > self.partition_bytes and f"{file}.offsets" in sizes:
                    with file_system.open_input_file(f"{file}.offsets") as offsets_file:
                        offsets = list(map(int, offsets_file.read().split()))
                yield from (
                    (file, start, stop) for start, stop in pairwise([0, *offsets, size])
                )

    def _records(self, file: str, start: int, stop: int) -> Iterator[dict]:
        needs_block = not {"http_headers", "payload"}.isdisjoint(self.schema.names)
        header_names = {
            column: header.lower() for column, header in HEADER_COLUMNS.items()
        }
        with get_task_file_system(self.path)[0].open_input_file(file) as source:
            reader = RecordReader(io.BufferedReader(source, 1 << 20), start, stop)
            try:
                while headers := reader.next_headers():
                    row = {
                        column: headers.pop(name, None)
                        for column, name in header_names.items()
                    }
                    length = int(headers.pop("content-length"))
                    row.update(content_length=length, other_headers=headers)
                    matches_filters = all(
                        predicate(row) for predicate in self.predicates
                    )
                    if matches_filters and needs_block:
                        row.update(
                            _split_block(reader.read(length), row["content_type"])
                        )
                    else:
                        reader.skip(length)
                    if matches_filters:
                        yield row
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{file}: {error}") from None


@dataclass
class WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Accepts any of COLUMNS except content_length, which is derived from the content block."""

    def __init__(self, path: str, compression_level: int):
        self.path = path
        self.compression_level = compression_level

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        first_batch = next(iterator, None)
        if first_batch is None:
            return WarcCommitMessage([])
        file_system, root = get_task_file_system(self.path)
        file_system.create_dir(root)
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        offsets, size = [0], 0
        with file_system.open_output_stream(
            f"{root}/.{name}", None, buffer_size=1 << 20
        ) as stream:
            for row in _rows(chain([first_batch], iterator)):
                if size - offsets[-1] >= _OFFSET_INTERVAL_BYTES:
                    offsets.append(size)
                size += stream.write(
                    compress_gzip_member(_serialize_record(row), self.compression_level)
                )
        with file_system.open_output_stream(f"{root}/.{name}.offsets") as stream:
            stream.write("".join(f"{offset}\n" for offset in offsets[1:]).encode())
        return WarcCommitMessage([f"{name}.offsets", name])

    def commit(self, messages: list[WarcCommitMessage | None]) -> None:
        file_system, root = get_task_file_system(self.path)
        file_system.create_dir(root)
        for name in chain.from_iterable(message.names for message in messages):
            file_system.move(f"{root}/.{name}", f"{root}/{name}")

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        file_system, root = get_task_file_system(self.path)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            file_system.delete_file(f"{root}/.{name}")


def _build_predicate(condition: ds.Filter) -> Predicate | None:
    """Convert a filter to a predicate on record headers, or None if it cannot be pushed down."""
    if isinstance(condition, ds.Not):
        inner = _build_predicate(condition.child)
        return inner and (
            lambda row: None if (result := inner(row)) is None else not result
        )
    column, *nested_fields = condition.attribute
    if nested_fields or column not in (*HEADER_COLUMNS, "content_length"):
        return None
    match condition:
        case ds.IsNull():
            return lambda row: row[column] is None
        case ds.IsNotNull():
            return lambda row: row[column] is not None
        case ds.EqualNullSafe(value=value):
            return lambda row: row[column] == value
        case ds.In(value=values) if None not in values:
            return lambda row: None if row[column] is None else row[column] in values
    if compare := _COMPARISONS.get(type(condition)):
        return lambda row: (
            None if row[column] is None else compare(row[column], condition.value)
        )
    return None


def _split_block(block: bytes, content_type: str | None) -> dict:
    """Split an HTTP block into headers and raw payload. Any other block is entirely payload."""
    if not (content_type or "").lower().startswith("application/http"):
        return {"payload": block}
    http_headers, _, payload = block.partition(BLANK_LINE)
    return {"http_headers": http_headers, "payload": payload}


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _serialize_record(row: dict) -> bytes:
    standard_headers = (
        (header, row.get(column)) for column, header in HEADER_COLUMNS.items()
    )
    headers = chain(standard_headers, row.get("other_headers") or ())
    block = row.get("payload") or b""
    if row.get("http_headers") is not None:
        block = row["http_headers"] + BLANK_LINE + block
    return format_record(
        {name: value for name, value in headers if value is not None}, block
    )
