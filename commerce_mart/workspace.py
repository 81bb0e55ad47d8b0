"""Helpers for materializing intermediate results in the cluster's shared checkpoint folder.

Nothing here relies on executor-local disk or memory, so results survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from commerce_mart.storage import make_temporary_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SPOOL_SCOPE: ContextVar[ExitStack | None] = ContextVar("spool_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, defaulting to a temporary one in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="commerce-mart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/commerce-mart/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, or a scratch path for a trial run that leaves real tables untouched."""
    return output_dir or new_scratch_path(spark, "trial")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to compute it once and truncate its lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def spool(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet. Unlike `checkpoint`, this gives accurate size statistics.

    It also enables column pruning, and partition pruning for filters on `partition_by`.
    """
    spark = rows.sparkSession
    parent = f"{get_shared_folder(spark)}/commerce-mart/spool"
    folder = make_temporary_folder(spark, parent, _SPOOL_SCOPE.get())
    rows.write.parquet(f"{folder}/rows", partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


@contextmanager
def short_lived_spools() -> Iterator[None]:
    """On exit, delete the files that this thread wrote with `spool` inside the block."""
    with ExitStack() as scope:
        scope.callback(_SPOOL_SCOPE.reset, _SPOOL_SCOPE.set(scope))
        yield


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`, based on the underlying file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether Spark's estimate for `rows` is within spark.sql.autoBroadcastJoinThreshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def with_runtime_stats(rows: DataFrame) -> DataFrame:
    """Materialize `rows` if needed, so Spark picks a join strategy based on its actual size.

    Spark estimates an aggregate of a large table to be as large as the table, and shuffles the
    other side of a join before the actual size is known. Materializing the aggregate first avoids
    that shuffle when it is small enough to broadcast, and keeps the shuffle join otherwise.
    """
    return rows if is_broadcastable(rows) else spool(rows)
