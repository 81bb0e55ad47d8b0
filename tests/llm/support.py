"""Small synthetic corpora and helpers for the tests."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_mart.llm.tables import DOCUMENTS_SCHEMA
from commerce_mart.operators.frames import create_literal_df
from tests.support import SPARK_TYPES, assert_same_rows

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "row key digest score rate copies place winner words tags label ids root size _0 a.b".split()
EDGE_CASE_FRAGMENTS = [
    *"ab sdt'.,!<|>1 \n\t\r\x0b\0éÉßİΣ▁中😀",
    *(
        "\u0301",
        "\u0338",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "\ufffd",
        "\U0010ffff",
        "\x1c",
    ),
    *(
        "  ",
        "the",
        " of",
        "'ll",
        "'re",
        "ing",
        "<|endoftext|>",
        "<|startoftext|>",
        "<s>",
    ),
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def prose(dice: random.Random, word_count: int, letters: str = "aeinorst") -> str:
    words = [
        "".join(dice.choices(letters, k=dice.randint(2, 8))) for _ in range(word_count)
    ]
    sentences = (
        " ".join(words[start : start + 9]).capitalize()
        for start in range(0, word_count, 9)
    )
    return "".join(
        sentence + dice.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def junk(dice: random.Random, word_count: int) -> str:
    words = prose(dice, word_count).split()
    noisy_variants = (
        " ".join(word + dice.choice("#$%&") * 3 for word in words),
        " | ".join(words),
        " ".join(word.upper() + "!!!" for word in words),
    )
    return dice.choice(noisy_variants)


def make_edge_case_texts(count: int, max_fragments: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows covering nulls, empty and very long texts, ties and duplicates."""
    rng = random.Random(7)
    typical_text = prose(rng, 60)
    long_text = prose(rng, 30_000)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "É é",
        "é é",
        typical_text,
        typical_text.upper(),
        long_text,
        long_text + " x",
    ]
    texts += ["a" * 70_000, " " * 5_000, "la " * 3_000, "line\n\nline\nline \n"]
    texts += make_edge_case_texts(9, 60)
    edge_case_id_rows = [
        (50, typical_text),
        (50, typical_text),
        (50, "another text"),
        (-(2**63), "least"),
        (2**63 - 1, ""),
    ]
    null_id_rows = [
        (None, typical_text),
        (None, "no id"),
        (None, "no id"),
        (None, None),
    ]
    return [*enumerate(texts), *edge_case_id_rows, *null_id_rows]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text, ...) rows, padding missing columns with null."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    return create_literal_df(spark, padded_rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_matches_sql(
    result: DataFrame, sql: str, table: str, path: str | Path
) -> None:
    """Assert that `result` has the same schema and rows as running `sql` on `table` in DuckDB."""
    with duckdb.connect() as connection:
        parquet_glob = f"{path}/*.parquet" if Path(path).is_dir() else str(path)
        connection.read_parquet(parquet_glob).create_view(table)
        expected = connection.sql(sql)
        expected_types = [SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert result.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(map(tuple, result.collect()), expected.fetchall())
