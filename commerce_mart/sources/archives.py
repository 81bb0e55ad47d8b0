"""Extract ZIP archives into the raw zone, one archive at a time per task.

Member `orders_dataset.csv` of archive 7 is written to `<folder>/orders_dataset.csv/7.csv`, so a
table's shards share a directory and archives cannot overwrite each other's files.
"""

import hashlib
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from io import BufferedReader, BytesIO
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from commerce_mart.operators.frames import repartition_if_small
from commerce_mart.schemas import RAW_TABLES
from commerce_mart.sources.csv_text import has_complete_header, read_header
from commerce_mart.sources.tables import read_input
from commerce_mart.storage import exists, qualify_path, get_task_file_system
from commerce_mart.workspace import spool

MEMBER_NAMES = {
    table: f"{table.removeprefix('raw_')}_dataset.csv" for table in RAW_TABLES
}

_CHUNK_BYTES = 1 << 20
_EXTRACTED_FILE_TYPE = pa.struct(
    {
        "member_name": pa.string(),
        "byte_count": pa.int64(),
        "sha256": pa.string(),
        "header": pa.list_(pa.string()),
    }
)
_EXTRACTION_RESULT_ARROW_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "files": pa.list_(_EXTRACTED_FILE_TYPE),
        "error": pa.string(),
    }
)
EXTRACTION_RESULT_SCHEMA = from_arrow_schema(_EXTRACTION_RESULT_ARROW_SCHEMA)


class UnreadableArchiveError(Exception):
    """The archive is truncated, corrupt, encrypted or not a ZIP file."""


class StorageReadError(Exception):
    """A file system read failed. The archive itself may still be valid."""


class _ArchiveStream(BufferedReader):
    def read(self, size: int = -1) -> bytes:
        try:
            return super().read(size)
        except OSError as exc:
            raise StorageReadError(str(exc)) from exc


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the dataset_archives table in `folder` if it exists; otherwise list the ZIP files."""
    if exists(spark, f"{folder}/dataset_archives.parquet"):
        return read_input(spark, folder, "dataset_archives")
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's ZIP files as (archive_id, path). They are not loaded, so any size works.

    A numeric file name, such as 7.zip, is used as the ID; any other name is hashed.
    """
    file_name = F.col("_metadata.file_name")
    parsed_id = F.regexp_extract(file_name, r"\A(0|-?[1-9]\d*)\.zip\z", 1).try_cast(
        "bigint"
    )
    files = spark.read.load(
        folder, format="binaryFile", pathGlobFilter="*.[zZ][iI][pP]"
    )
    return files.select(
        F.coalesce(parsed_id, F.xxhash64(file_name)).alias("archive_id"), "path"
    )


def extract_archives(
    archives: DataFrame, folder: str, name_prefix: str = ""
) -> DataFrame:
    """Eagerly extract the expected members of every archive into `folder`, byte for byte.

    `archives` has archive_id and either a binary `content` column or a `path`. If the exporter
    prepends `name_prefix` to member names, it is stripped on extraction.

    Returns one row per archive: archive_id, the extracted `files`, and the `error` if unreadable.
    """
    spark = archives.sparkSession
    source_df = archives.select(
        "archive_id", "content" if "content" in archives.columns else "path"
    )
    extract = partial(
        _extract_batches, folder=qualify_path(spark, folder), name_prefix=name_prefix
    )
    return spool(
        repartition_if_small(source_df).mapInArrow(extract, EXTRACTION_RESULT_SCHEMA)
    )


def explode_extracted_files(extraction_results: DataFrame) -> DataFrame:
    """Return one row per extracted file, with its archive_id."""
    return extraction_results.select("archive_id", F.inline("files"))


def _extract_batches(
    batches: Iterator[pa.RecordBatch], folder: str, name_prefix: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = get_task_file_system(folder)
    for batch in batches:
        results = []
        for index in range(batch.num_rows):
            (archive,) = batch.slice(index, 1).to_pylist()
            archive_id = archive["archive_id"]
            extracted_files = []
            error = None
            try:
                with _open_archive(archive) as source:
                    extracted_files = _extract_members(
                        _open_members(source, name_prefix),
                        archive_id,
                        file_system,
                        root,
                    )
            except UnreadableArchiveError as exc:
                error = str(exc)
            results.append(
                {"archive_id": archive_id, "files": extracted_files, "error": error}
            )
        yield pa.RecordBatch.from_pylist(results, _EXTRACTION_RESULT_ARROW_SCHEMA)


def _open_archive(archive: dict) -> BinaryIO:
    if "content" in archive:
        return BytesIO(archive["content"])
    file_system, path = get_task_file_system(archive["path"])
    return _ArchiveStream(file_system.open_input_file(path))


def _extract_members(
    members: Mapping[str, Iterator[bytes]],
    archive_id: int,
    file_system: fs.FileSystem,
    root: str,
) -> list[dict]:
    """Write members to hidden temporary files and rename them only after all checksums pass.

    Concurrent task attempts use different temporary paths. A restarted run reuses the same paths,
    overwriting any partial files left by the interrupted run.
    """
    attempt = TaskContext.get().attemptNumber()
    pending_renames: dict[str, str] = {}
    extracted_files = []
    try:
        for name, chunks in members.items():
            file_system.create_dir(f"{root}/{name}")
            temp_path = f"{root}/{name}/.{archive_id}.attempt-{attempt}"
            with file_system.open_output_stream(temp_path) as target:
                pending_renames[temp_path] = f"{root}/{name}/{archive_id}.csv"
                extracted_files.append(
                    {"member_name": name, **_write_member(chunks, target)}
                )
    except Exception:
        for temp_path in pending_renames:
            file_system.delete_file(temp_path)
        raise
    for temp_path, final_path in pending_renames.items():
        file_system.move(temp_path, final_path)
    return extracted_files


@contextmanager
def _translate_archive_errors() -> Iterator[None]:
    """Wrap any error in UnreadableArchiveError, as decompressors share no common exception type.

    Storage errors propagate unchanged so that the task fails and Spark retries it.
    """
    try:
        yield
    except StorageReadError:
        raise
    except Exception as exc:
        raise UnreadableArchiveError(repr(exc)) from exc


def _open_members(source: BinaryIO, name_prefix: str) -> dict[str, Iterator[bytes]]:
    """Return a lazily decompressing chunk iterator for each expected member in the archive."""
    with _translate_archive_errors():
        archive = zipfile.ZipFile(source)
    member_names = [
        name
        for name in MEMBER_NAMES.values()
        if name_prefix + name in archive.namelist()
    ]
    return {
        name: _iter_member_chunks(archive, name_prefix + name) for name in member_names
    }


def _iter_member_chunks(archive: zipfile.ZipFile, name: str) -> Iterator[bytes]:
    """Yield a member's content in chunks, using the last entry if the name is duplicated."""
    with _translate_archive_errors(), archive.open(name) as member:
        while chunk := member.read(_CHUNK_BYTES):
            yield chunk


def _write_member(chunks: Iterator[bytes], target: pa.NativeFile) -> dict:
    """Write the chunks and return the file's size, checksum and header to avoid a second read."""
    head = next(chunks, b"")
    while not has_complete_header(head) and (chunk := next(chunks, b"")):
        head += chunk
    digest = hashlib.sha256(head)
    byte_count = target.write(head)
    for chunk in chunks:
        digest.update(chunk)
        byte_count += target.write(chunk)
    header = read_header(BytesIO(head))
    return {"byte_count": byte_count, "sha256": digest.hexdigest(), "header": header}
