"""Validate written tables by reading them back."""

import logging
from collections.abc import Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import SparkSession

from commerce_mart.concurrency import SPARK_ERRORS, run_concurrently
from commerce_mart.schemas import CURATED_TABLES
from commerce_mart.sinks.parquet import read_table_strict

log = logging.getLogger(__name__)


class TableAudit(NamedTuple):
    """Audit result for one table. Status is "ok" (has rows), "empty" or "unreadable"."""

    table_name: str
    row_count: int
    status: str


def audit_tables(spark: SparkSession, folder: str) -> list[TableAudit]:
    """Count the stored rows of the five curated tables, in separate jobs to isolate failures."""
    checks = {
        name: partial(_audit_table, spark, folder, name) for name in CURATED_TABLES
    }
    return list(run_concurrently(spark, checks).values())


def _audit_table(spark: SparkSession, folder: str, name: str) -> TableAudit:
    try:
        row_count = read_table_strict(
            spark, f"{folder}/{name}", CURATED_TABLES[name]
        ).count()
    except (*SPARK_ERRORS, FileNotFoundError) as error:
        log.warning("%s is unreadable: %s", name, str(error).partition("\n\tat ")[0])
        return TableAudit(name, 0, "unreadable")
    return TableAudit(name, row_count, "ok" if row_count else "empty")


def get_failed_tables(audits: Collection[TableAudit]) -> list[str]:
    """Return the names of unreadable or empty tables. A real export never leaves a table empty."""
    return [audit.table_name for audit in audits if audit.status != "ok"]
