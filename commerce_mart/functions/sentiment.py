"""Message eligibility checks and lexicon-based sentiment scoring.

A verdict is a struct of ai_sentiment, ai_sentiment_score and ai_topics.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from commerce_mart.functions.text import words

MIN_MESSAGE_LENGTH = 20
MAX_TOPICS = 3
TOPIC_SEPARATOR = ", "

# Positive and negative verdicts score from 0.30 up to 0.95; neutral verdicts score 0.5.
MIN_SCORE_PERCENT = 30
MAX_SCORE_PERCENT = 95
NEUTRAL_SCORE = 0.5

_WHITE_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"


@dataclass(frozen=True)
class Lexicon:
    """Lowercase positive, negative and topic keywords. Topics are listed in priority order."""

    positive: tuple[str, ...]
    negative: tuple[str, ...]
    topics: tuple[str, ...]


# The default lexicon, for reviews in Portuguese.
PORTUGUESE_LEXICON = Lexicon(
    positive=(
        "bom",
        "boa",
        "ótimo",
        "ótima",
        "excelente",
        "perfeito",
        "adorei",
        "rápida",
    ),
    negative=(
        "ruim",
        "péssimo",
        "péssima",
        "horrível",
        "defeito",
        "quebrado",
        "atraso",
        "errado",
    ),
    topics=(
        "entrega",
        "qualidade",
        "preço",
        "atendimento",
        "embalagem",
        "produto",
        "prazo",
    ),
)


def is_eligible(message: Column) -> Column:
    """Return whether the trimmed message is longer than MIN_MESSAGE_LENGTH. Never null."""
    return F.coalesce(F.length(F.trim(message)) > MIN_MESSAGE_LENGTH, F.lit(False))


def has_min_content_length(message: Column) -> Column:
    """Return whether the message meets the minimum length after trimming any Unicode whitespace."""
    padding = f"[{_WHITE_SPACE}]*+"
    non_whitespace = f"[^{_WHITE_SPACE}]"
    return message.rlike(
        rf"(?s)\A{padding}.{{{MIN_MESSAGE_LENGTH - 1}}}{padding}{non_whitespace}"
    )


def verdict(sentiment: Column, score: Column, topics: Column) -> Column:
    """Build a verdict struct from a label, a score and an array of topics."""
    return F.struct(
        sentiment.alias("ai_sentiment"),
        score.alias("ai_sentiment_score"),
        F.array_join(topics, TOPIC_SEPARATOR).alias("ai_topics"),
    )


def neutral_verdict() -> Column:
    """Return the default verdict for a message that is mostly whitespace."""
    return verdict(
        F.lit("neutral"), F.lit(NEUTRAL_SCORE), F.array().cast("array<string>")
    )


def error_verdict() -> Column:
    """Return the fallback verdict for a message that the model did not answer."""
    return verdict(F.lit("error"), F.lit(0.0), F.array().cast("array<string>"))


def extract_lexicon_words(message: Column, lexicon: Lexicon) -> Column:
    """Return the message's tokens that appear in the lexicon, including duplicates."""
    vocabulary = lexicon.positive + lexicon.negative + lexicon.topics
    return F.filter(words(F.lower(message)), lambda word: word.isin(*vocabulary))


def count_matching_words(tokens: Column, keywords: tuple[str, ...]) -> Column:
    return F.array_size(F.filter(tokens, lambda word: word.isin(*keywords))).cast(
        "bigint"
    )


def lexicon_verdict(pos_count: Column, neg_count: Column, topics: Column) -> Column:
    """Build a verdict labelled by the majority polarity and scored by its relative margin."""
    margin = (MAX_SCORE_PERCENT - MIN_SCORE_PERCENT) * F.abs(pos_count - neg_count)
    score = (MIN_SCORE_PERCENT + F.floor(margin / (pos_count + neg_count + 1))) / 100
    label = F.when(pos_count > neg_count, "positive").when(
        pos_count < neg_count, "negative"
    )
    return verdict(
        label.otherwise("neutral"),
        F.when(pos_count == neg_count, NEUTRAL_SCORE).otherwise(score),
        F.slice(topics, 1, MAX_TOPICS),
    )
