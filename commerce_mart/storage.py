"""File utilities that resolve the file system from the path."""

import uuid
from contextlib import ExitStack

from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that resolves identically on every executor."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = hadoop_fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a file written by `write_text_file`, or return '' if it does not exist."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not hadoop_fs.exists(hadoop_path):
        return ""
    stream = hadoop_fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_temporary_folder(
    spark: SparkSession, parent: str, scope: ExitStack | None = None
) -> str:
    """Create a temporary folder under `parent`, deleted when `scope` or the application exits."""
    path = f"{parent}/{uuid.uuid4().hex}"
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_fs.mkdirs(hadoop_path)
    hadoop_fs.deleteOnExit(hadoop_path)
    if scope is not None:
        scope.callback(hadoop_fs.cancelDeleteOnExit, hadoop_path)
        scope.callback(hadoop_fs.delete, hadoop_path, True)
    return path


def get_task_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `qualify_path` URI with Arrow, for Python tasks where Hadoop is unavailable."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")
