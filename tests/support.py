"""Helpers to build small input tables and to compare results."""

import io
import math
import uuid
import warnings
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from commerce_mart.plans.sql import expand
from commerce_mart.schemas import INPUT_TABLES, MONEY_TYPE, TIMESTAMP_TYPE, to_ddl

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    MONEY_TYPE: pa.decimal128(18, 2),
    TIMESTAMP_TYPE: pa.timestamp("us"),
}
SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def order(order_id: str | None, purchased_at: str | None, **overrides) -> dict:
    """Build a raw order row whose status defaults to shipped."""
    row = {
        "order_id": order_id,
        "order_purchase_timestamp": purchased_at,
        "order_status": "shipped",
    }
    return {**row, **overrides}


def create_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow input table from partial rows. Money and timestamp values may be strings."""
    rows = list(rows)
    assert {name for row in rows for name in row} <= set(INPUT_TABLES[table])
    columns = {}
    for name, data_type in INPUT_TABLES[table].items():
        values = [row.get(name) for row in rows]
        if data_type in (MONEY_TYPE, TIMESTAMP_TYPE):
            string_values = [None if value is None else str(value) for value in values]
            columns[name] = pa.array(string_values, pa.string()).cast(
                ARROW_TYPES[data_type]
            )
        else:
            columns[name] = pa.array(values, ARROW_TYPES[data_type])
    return pa.table(columns)


def create_input_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table, rows), to_ddl(INPUT_TABLES[table])
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(name, tables.pop(name, ())), folder / f"{name}.parquet"
        )
    assert not tables
    return str(folder)


def create_zip_bytes(
    members: Iterable[tuple[str, str | bytes]], compression=zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


@contextmanager
def settings(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_input_records(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and count the records its tasks read from files and other sources."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def count_shuffle_write_records(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run `action` and count the shuffle records its tasks write."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return [store.lastStageAttempt(stage_id) for stage_id in tracked_stage_ids]


def list_data_files(folder: Path) -> set[Path]:
    """Return the relative paths of a table's Parquet files, excluding hidden paths that readers skip."""
    paths = (path.relative_to(folder) for path in folder.rglob("*.parquet"))
    return {path for path in paths if not any(part[0] in "._" for part in path.parts)}


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query and return its rows. The query may reference the SQL library's statements."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(expand(sql)).fetchall()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(map(tuple, selected_df.collect()))


def sort_rows(rows: Iterable[Sequence]) -> list:
    """Sort rows by non-float values first so that floating-point error does not affect the order."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        floats = [value for value in row if isinstance(value, float)]
        return non_floats, [f"{value + 0:.6g}" for value in floats], floats

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, comparing doubles with a tolerance of 1e-9."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as DuckDB's result for `sql`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(str(data_type), str(data_type))
            for data_type in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types)), (
            df.dtypes,
            expected_types,
        )
        assert_same_rows(map(tuple, df.collect()), expected.fetchall())


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
