"""Profiling of landed CSV files and reports on the values that ingestion would reject."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_mart.functions import casts
from commerce_mart.functions.nulls import present
from commerce_mart.functions.numbers import total
from commerce_mart.functions.times import ISO_TIMESTAMP_PATTERN
from commerce_mart.operators.frames import create_literal_df, union_all
from commerce_mart.schemas import RAW_TABLES, TIMESTAMP_TYPE
from commerce_mart.sources.csv_files import CsvFolder
from commerce_mart.sources.tables import Snapshot


def compute_column_counts(raw: Snapshot) -> DataFrame:
    """Compute exact row, null and distinct counts per declared column, including empty tables."""
    table_columns = [
        (table, name) for table, columns in RAW_TABLES.items() for name in columns
    ]
    cells = union_all(
        _unpivot_columns(raw.table(table), table, table_columns) for table in RAW_TABLES
    )
    declared_columns = create_literal_df(
        cells.sparkSession,
        [(index, *table_column) for index, table_column in enumerate(table_columns)],
        "number int, table_name string, column_name string",
    )
    value_counts = union_all(
        [cells.groupBy("number", "value").count(), declared_columns]
    )
    column_counts = value_counts.groupBy("number").agg(
        *(F.max(name).alias(name) for name in ("table_name", "column_name")),
        total("count").alias("row_count"),
        total(F.when(F.isnull("value"), F.col("count"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
    return column_counts.drop("number")


def _unpivot_columns(
    df: DataFrame, table: str, table_columns: list[tuple[str, str]]
) -> DataFrame:
    """Unpivot into (column index, string value) rows. Adding zero normalizes -0.0 to 0.0."""
    stack_args = ", ".join(
        f"{table_columns.index((table, name))}, string({name}{' + 0' if dtype == 'double' else ''})"
        for name, dtype in df.dtypes
    )
    return df.selectExpr(f"stack({len(df.columns)}, {stack_args}) AS (number, value)")


def infer_column_types(files: CsvFolder) -> DataFrame:
    """Count files by inferred type for each archive member and column.

    Within a file, a column's type is the first of empty, integer, double and timestamp that
    matches all its values, falling back to string.
    """
    columns = ("file_name", "member_name", "header", "fields")
    record_dfs = [files.positional_records(table) for table in RAW_TABLES]
    # Add an all-null placeholder record per header so that header-only files are counted too.
    record_dfs.append(
        files.headers.withColumn("fields", F.array().cast("array<string>"))
    )
    cells = (
        union_all(df.select(*columns) for df in record_dfs)
        .select("file_name", "member_name", F.inline(F.arrays_zip("header", "fields")))
        .toDF("file_name", "member_name", "column_name", "text")
        .filter(present("column_name"))
    )
    text = F.col("text")
    is_timestamp = (
        casts.is_full_match(text, ISO_TIMESTAMP_PATTERN)
        & text.try_cast(TIMESTAMP_TYPE).isNotNull()
    )
    inferred_type = (
        F.when(F.count(text) == 0, "empty")
        .when(F.every(casts.is_full_match(text, casts.INTEGER)), "integer")
        .when(F.every(casts.is_full_match(text, casts.NUMBER)), "double")
        .when(F.every(text.isNull() | is_timestamp), "timestamp")
        .otherwise("string")
    )
    return (
        cells.groupBy("file_name", "member_name", "column_name")
        .agg(inferred_type.alias("inferred_type"))
        .groupBy("member_name", "column_name", "inferred_type")
        .agg(F.count("*").alias("file_count"))
    )


def find_rejected_records(files: CsvFolder) -> DataFrame:
    """Return full records, with their source, where a field fails to cast to its declared type.

    The `rejected` column lists the column_name and raw_value of each such field.
    """
    return union_all(
        _find_table_rejected_records(files.records(table), table)
        for table, columns in RAW_TABLES.items()
        if set(columns.values()) != {"string"}
    )


def _find_table_rejected_records(records: DataFrame, table: str) -> DataFrame:
    cast_failures = (
        F.when(
            F.col(name).isNotNull() & cast_value.isNull(),
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value")),
        )
        for name, cast_value in casts.cast_columns(RAW_TABLES[table]).items()
    )
    return records.select(
        "archive_id",
        "member_name",
        "source_file",
        "header",
        F.slice("fields", 1, F.size("header")).alias("fields"),
        F.array_compact(F.array(*cast_failures)).alias("rejected"),
    ).filter(F.size("rejected") > 0)


def count_rejected_values(rejected_records: DataFrame) -> DataFrame:
    """Count each rejected value per file and column in the output of `find_rejected_records`."""
    fields = rejected_records.select("archive_id", "member_name", F.inline("rejected"))
    return fields.groupBy(*fields.columns).agg(F.count("*").alias("field_count"))
