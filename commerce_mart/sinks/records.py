"""JSON run records, stored in one folder per execution ID."""

from pyspark.sql import DataFrame, SparkSession

from commerce_mart.runs import Run


def write_run_record(record: DataFrame, folder: str, run: Run) -> None:
    """Write the record for `run`. A retry overwrites it without affecting other runs."""
    record.write.mode("overwrite").json(
        f"{folder}/{run.execution_id}", ignoreNullFields=False
    )


def read_run_records(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the records of all runs."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).json(folder)
