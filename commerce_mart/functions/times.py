"""Helpers for timezone-naive timestamps. No result depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from commerce_mart.schemas import TIMESTAMP_TYPE

# A date, optionally followed by a space or T and HH:mm:ss. Year 0000 is rejected.
ISO_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp, ignoring surrounding spaces; null if malformed or out of range.

    The format is validated because Spark's cast also accepts '2024', '10:30' or a zone offset.
    """
    return F.when(
        text.rlike(rf"\A *{ISO_TIMESTAMP_PATTERN} *\z"), text.try_cast(TIMESTAMP_TYPE)
    )


def calendar_date(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date")


def week_start(timestamp_col: str) -> Column:
    """Return the Monday on or before a timestamp."""
    return F.trunc(calendar_date(timestamp_col), "week")


def month_start(timestamp_col: str) -> Column:
    return F.trunc(calendar_date(timestamp_col), "month")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the exact elapsed seconds; negative if `end_col` precedes `start_col`."""
    return (F.col(end_col) - F.col(start_col)).cast("decimal(20,6)")


def hours_between(start_col: str, end_col: str) -> Column:
    return seconds_between(start_col, end_col).cast("double") / 3600
