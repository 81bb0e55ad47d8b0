"""Text normalization for postal prefixes, labels and place names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX_LENGTH = 5

# Accented Portuguese letters and their ASCII equivalents.
ACCENTED_LETTERS = "áàâãéêíóôõúüç"
PLAIN_LETTERS = "aaaaeeiooouuc"


def pad_prefix(col_name: str) -> Column:
    """Left-pad a postal prefix to restore its leading zeros. Longer values are unchanged."""
    prefix = F.col(col_name)
    padded = F.lpad(prefix, PREFIX_LENGTH, "0")
    return F.when(F.length(prefix) < PREFIX_LENGTH, padded).otherwise(prefix)


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a status or type label."""
    return F.lower(F.trim(text))


def normalize_spelling(text: Column | str) -> Column:
    """Trim and lowercase text, and strip its accents."""
    return F.translate(normalize_label(text), ACCENTED_LETTERS, PLAIN_LETTERS)


def words(text: Column) -> Column:
    """Tokenize text into runs of letters, preserving order."""
    return F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)


def plain_words(text: Column) -> Column:
    """Tokenize text into lowercase words, stripping both precomposed and combining accents."""
    return words(F.regexp_replace(normalize_spelling(text), r"\p{M}", ""))
