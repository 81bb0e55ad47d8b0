"""Text column expressions and helpers for passing through arbitrarily named columns."""

import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, using the much faster `lower` when the text is pure ASCII."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def text_digest() -> Column:
    """Return the SHA-256 hex digest of the text with A-Z lower-cased."""
    return F.sha2(lower_ascii(text_or_empty()), 256)


def split_words(text: Column) -> Column:
    """Split the text on ASCII whitespace, dropping empty tokens."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def exactly(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's columns."""
    return F.struct(*map(exactly, df.columns)).alias("row")


def exclude_replaced_columns(
    names: Sequence[str], added_names: Iterable[str]
) -> list[str]:
    """Return the `names` that are not in `added_names`, compared case-insensitively."""
    replaced_names = {name.lower() for name in added_names}
    return [name for name in names if name.lower() not in replaced_names]
