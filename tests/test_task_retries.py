"""Retrying a partially completed task must not change visible output files or row counts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import TaskContext

from commerce_mart.mart.ingest import ingest
from commerce_mart.mart.rebuild import write_tables
from commerce_mart.operators.counting import RowCounter
from commerce_mart.runs import Run
from commerce_mart.sources.tables import Snapshot, read_input, read_snapshot
from tests.support import count_input_records, collect_sorted_rows, settings

RUN = Run.from_id("20250101_020000")


@pytest.fixture
def failing_once(spark, tmp_path):
    """Yield a DataFrame wrapper that fails each task's first attempt after emitting all rows."""
    failure_marker = tmp_path / "a task failed"

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise ConnectionError

    spark_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
        # Avoid repartitioning small inputs, which would put the failure in a separate stage.
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, spark_conf):
        yield lambda df: df.mapInArrow(fail_first_attempt, df.schema)
    assert failure_marker.exists()


def test_archives_are_ingested_once_on_retry(spark, sample_dir, tmp_path, failing_once):
    def run_ingest(archives, output_name):
        ingested_files = collect_sorted_rows(
            ingest(archives, str(tmp_path / output_name), RUN).files()
        )
        run_dir = tmp_path / output_name / "raw" / RUN.execution_id
        return ingested_files, {
            path.relative_to(run_dir) for path in run_dir.glob("*/[!.]*")
        }

    archives = read_input(spark, sample_dir, "dataset_archives")
    assert run_ingest(failing_once(archives), "retried") == run_ingest(
        archives, "undisturbed"
    )


def test_rows_are_written_and_counted_once_on_retry(
    spark, odd_dir, tmp_path, failing_once
):
    def write_and_collect(snapshot, output_name):
        counts = write_tables(spark, snapshot, str(tmp_path / output_name))
        table_dirs = sorted((tmp_path / output_name).iterdir())
        return counts, [
            collect_sorted_rows(spark.read.parquet(str(path))) for path in table_dirs
        ]

    snapshot = read_snapshot(spark, odd_dir)
    flaky = Snapshot(lambda table: failing_once(snapshot.table(table)))
    assert repr(write_and_collect(flaky, "retried")) == repr(
        write_and_collect(snapshot, "undisturbed")
    )


def test_rows_are_counted_once_after_shuffle_output_loss(spark, tmp_path):
    shuffle_done_marker = tmp_path / "shuffled"
    shuffle_lost_marker = tmp_path / "lost"

    def fail_after_shuffle_loss(batches):
        if not shuffle_done_marker.exists():
            shuffle_done_marker.touch()
            while not shuffle_lost_marker.exists():
                time.sleep(0.05)
            raise ConnectionError
        yield from batches

    counter = RowCounter(spark.range(100, numPartitions=4))
    shuffled_df = counter.rows.repartition(1).mapInArrow(
        fail_after_shuffle_loss, "id long"
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(shuffled_df.write.parquet, str(tmp_path / "out"))
        try:
            while not (shuffle_done_marker.exists() or future.done()):
                time.sleep(0.05)
            env = spark.sparkContext._jsc.sc().env()
            env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
        finally:
            shuffle_lost_marker.touch()
        future.result()
    assert counter.total() == 100
    assert count_input_records(spark, counter.total) == 100
