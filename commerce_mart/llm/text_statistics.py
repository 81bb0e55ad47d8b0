"""Exact per-document text statistics, computed row by row with Spark SQL functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_mart.llm.columns import WORD_PATTERN, text_or_empty, split_words
from commerce_mart.operators.frames import repartition_if_small

WINDOW_WORDS = 5

# Matches a word from its first character that is not a lowercase letter. Every character of interest
# is in such a suffix, so the patterns below scan only these, a small fraction of typical prose.
_NON_LOWERCASE_TAIL = r"[^ \p{Ll}][^ ]*+"
_SYMBOLS = r"[#*$%&|<>]+"
_SENTENCE_END = r"[.!?。](?![^ ])"
# Matches any character other than a letter, digit or common punctuation, plus the rest of the word.
_IRREGULAR_WORD = r"""[^ \p{L}\p{M}\p{N}.,;:!?'"()\p{Pd}\p{Pi}\p{Pf}][^ ]*"""


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return doc_id and text statistics for each row.

    Words are split on ASCII whitespace. All counts are 0 for null or empty text.

    n_words, n_distinct_words, n_odd_words  words; distinct words; words with an unusual character
    word_chars, n_letters, n_capitals       code points in words; letters; uppercase letters
    n_symbols, n_sentences                  any of #*$%&|<>; words that end a sentence
    n_lines, n_dup_lines                    non-blank lines; those duplicating an earlier line
    n_repeat_words                          words covered by a 5-gram that occurs more than once
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Each intermediate column is referenced more than once, so Spark won't inline and recompute it.
    parsed_df = (
        repartition_if_small(docs.select("doc_id", text_or_empty().alias("text")))
        .select(
            "doc_id", split_words(F.col("text")).alias("words"), lines.alias("lines")
        )
        .withColumn("spaced", F.array_join("words", " "))
        .withColumn(
            "marked", _concat_matches(F.col("spaced"), _NON_LOWERCASE_TAIL, " ")
        )
        .withColumn("windows", _extract_ngrams(F.col("spaced")))
        .withColumn("ordered", _sort_if_has_duplicates(F.col("windows")))
        .withColumn("repeats", _find_duplicate_positions(F.col("ordered")))
    )
    suffixes = F.col("marked")
    word_count = F.size("words")
    word_chars = F.length("spaced") - F.greatest(word_count - 1, F.lit(0))
    metrics = {
        "n_words": word_count,
        "word_chars": word_chars,
        "n_symbols": F.length(_concat_matches(suffixes, _SYMBOLS)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words(F.col("repeats")),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_odd_words": F.regexp_count(suffixes, F.lit(_IRREGULAR_WORD)),
        "n_letters": word_chars
        - F.length(_concat_matches(suffixes, r"[^ \p{L}\p{M}]+")),
        "n_capitals": F.length(_concat_matches(suffixes, r"\p{Lu}+")),
        "n_sentences": F.regexp_count(suffixes, F.lit(_SENTENCE_END)),
    }
    return parsed_df.select(
        "doc_id", *(expr.cast("bigint").alias(name) for name, expr in metrics.items())
    )


def _concat_matches(text: Column, pattern: str, separator: str = "") -> Column:
    return F.array_join(F.regexp_extract_all(text, F.lit(pattern), 0), separator)


def _extract_ngrams(normalized_text: Column) -> Column:
    """Extract the n-gram starting at each word, using a lookahead to allow overlapping matches."""
    ngram_pattern = " ".join(["[^ ]++"] * WINDOW_WORDS)
    return F.regexp_extract_all(
        normalized_text, F.lit(rf"\G(?=({ngram_pattern}))[^ ]++ "), 1
    )


def _sort_if_has_duplicates(ngrams: Column) -> Column:
    """Return sorted (n-gram, position) pairs, or null if none repeat so most texts skip the sort."""
    indexed_ngrams = F.arrays_zip(
        ngrams.alias("window"), F.sequence(F.lit(1), F.size(ngrams)).alias("place")
    )
    return F.when(
        F.size(F.array_distinct(ngrams)) < F.size(ngrams), F.sort_array(indexed_ngrams)
    )


def _find_duplicate_positions(sorted_ngrams: Column) -> Column:
    def is_duplicate(entry: Column, index: Column) -> Column:
        prev_entry = F.get(sorted_ngrams, index - 1)
        next_entry = F.get(sorted_ngrams, index + 1)
        return (entry["window"] == prev_entry["window"]) | (
            entry["window"] == next_entry["window"]
        )

    return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["place"])


def _count_covered_words(positions: Column) -> Column:
    """Count the words covered by the n-grams starting at `positions`, which must be ascending."""

    def count_new_words(position: Column, index: Column) -> Column:
        return F.least(position - F.get(positions, index - 1), F.lit(WINDOW_WORDS))

    total = F.aggregate(
        F.transform(positions, count_new_words), F.lit(0), lambda acc, x: acc + x
    )
    return F.coalesce(total, F.lit(0))
