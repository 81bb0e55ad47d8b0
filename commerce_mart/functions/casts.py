"""Cast CSV string fields to their declared types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from commerce_mart.functions.times import ISO_TIMESTAMP_PATTERN
from commerce_mart.schemas import MONEY_TYPE, TIMESTAMP_TYPE, Columns

INTEGER = r"[+-]?\d+"
NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"

# The pattern a field must match to be cast. Spark's casts alone accept '1d' as a number and
# '2024' as a timestamp.
_TYPE_PATTERNS = {
    "int": NUMBER,
    MONEY_TYPE: NUMBER,
    "double": rf"{NUMBER}|(?i:nan|[+-]?inf(?:inity)?)",
    TIMESTAMP_TYPE: rf"{ISO_TIMESTAMP_PATTERN}(?:\.\d+)?",
}


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the regex `pattern`."""
    return text.rlike(rf"\A(?:{pattern})\z")


def cast_columns(schema: Columns) -> dict[str, Column]:
    """Return a cast expression for each non-string column. Invalid values become null."""
    return {
        name: _try_cast(F.col(name), dtype)
        for name, dtype in schema.items()
        if dtype != "string"
    }


def _try_cast(text: Column, dtype: str) -> Column:
    value = _parse_integer(text) if dtype == "int" else text.try_cast(dtype)
    return F.when(is_full_match(text, f" *(?:{_TYPE_PATTERNS[dtype]}) *"), value)


def _parse_integer(text: Column) -> Column:
    """Parse an integer, accepting 225.0 (as spreadsheets export it) but not 225.5."""
    number = text.try_cast("double")
    return F.when(number == F.rint(number), number.try_cast("int"))
