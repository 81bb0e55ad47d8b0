"""Soft domain classification of documents: naive Bayes on hashed words, in pure Spark SQL."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_mart.llm.columns import text_or_empty, split_words
from commerce_mart.operators.frames import repartition_if_small
from commerce_mart.workspace import spool

# Together these bound the size of the weights table, which is broadcast.
WORD_BUCKETS = 1 << 16
MAX_DOMAINS = 64

_SMOOTHING = 0.5
# Log likelihoods are quantised to multiples of this, so their sums do not depend on row order.
_RESOLUTION = 1e-4


def text_key(group: Column) -> Column:
    """Build a null-safe join key from a row's id, text hash and `group`."""
    return F.struct("doc_id", _text_hash(), group.alias("group"))


@dataclass(frozen=True)
class DomainClassifier:
    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    weights: DataFrame  # one row per bucket, with its per-domain log likelihoods in `evidence`

    @classmethod
    def fit(cls, labelled: DataFrame, domain: Column) -> Self:
        """Fit on the word counts per `domain` of all `labelled` rows, skipping null domains.

        If there are no training rows, the model has a single domain named ''.
        """
        examples = labelled.select("text", domain.cast("string").alias("domain"))
        examples = examples.filter(F.col("domain").isNotNull())
        domain_sizes = dict(
            sorted(examples.groupBy("domain").count().take(MAX_DOMAINS + 1))
        ) or {"": 1}
        if len(domain_sizes) > MAX_DOMAINS:
            raise ValueError(
                f"more than {MAX_DOMAINS} domains; merge the small ones first"
            )

        domain_index = F.array_position(F.lit(list(domain_sizes)), F.col("domain")) - 1
        words_by_bucket = (
            repartition_if_small(examples.select("text", domain_index.alias("number")))
            .select("number", F.explode(split_words(text_or_empty())).alias("word"))
            .groupBy(_bucket("word").alias("bucket"))
        )
        count_cols = [f"in_{i}" for i in range(len(domain_sizes))]
        count_exprs = (
            F.count_if(F.col("number") == i).alias(name)
            for i, name in enumerate(count_cols)
        )
        counts = spool(words_by_bucket.agg(*count_exprs))
        smoothed = [F.col(name) + _SMOOTHING for name in count_cols]
        totals = counts.agg(*map(F.sum, smoothed)).first()
        log_likelihoods = [
            F.round(F.log(count / (total or 1)) / _RESOLUTION).cast("bigint")
            for count, total in zip(smoothed, totals)
        ]
        weights = counts.select("bucket", F.array(*log_likelihoods).alias("evidence"))
        return cls(
            tuple(domain_sizes), tuple(map(math.log, domain_sizes.values())), weights
        )

    def memberships(self, docs: DataFrame, group: Column) -> DataFrame:
        """Return n_rows, n_tokens (words) and per-domain posteriors for each `text_key`, as `key`.

        Naive Bayes assumes words are independent, which makes it overconfident. Dividing the log
        likelihood by the square root of the length spreads short and mixed texts over several
        domains. A text without words gets the priors: each domain's share of the labelled rows.
        """
        domain_indices = range(len(self.domains))
        texts = repartition_if_small(
            docs.select("doc_id", "text", _text_hash(), group.alias("group"))
        )
        words = texts.select(
            "*", F.posexplode_outer(split_words(text_or_empty())).alias("place", "word")
        )
        # A document's words are aggregated map-side, so only the sums are shuffled.
        sums = (
            words.join(
                F.broadcast(self.weights), _bucket("word") == F.col("bucket"), "left"
            )
            .groupBy("doc_id", "text_hash", "group")
            .agg(
                F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("n_rows"),
                F.count("word").alias("n_words"),
                *(
                    F.sum(F.col("evidence")[i]).alias(f"for_{i}")
                    for i in domain_indices
                ),
            )
        )
        temperature = (
            F.sqrt(F.col("n_words").cast("double") * F.col("n_rows")) / _RESOLUTION
        )
        scores = [
            F.coalesce(F.try_divide(f"for_{i}", temperature), F.lit(0.0))
            + self.log_priors[i]
            for i in domain_indices
        ]
        scored = sums.withColumn("scores", F.array(*scores))
        exp_scores = [F.exp(F.col("scores")[i] - F.col("best")) for i in domain_indices]
        return (
            scored.withColumn("best", F.array_max("scores"))
            .withColumn("all_odds", sum(exp_scores))
            .select(
                F.struct("doc_id", "text_hash", "group").alias("key"),
                "n_rows",
                F.expr("n_words div n_rows").alias("n_tokens"),
                F.array(
                    *(exp_score / F.col("all_odds") for exp_score in exp_scores)
                ).alias("posteriors"),
            )
        )


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty()).alias("text_hash")


def _bucket(word_col: str) -> Column:
    return F.hash(word_col).bitwiseAND(WORD_BUCKETS - 1)
