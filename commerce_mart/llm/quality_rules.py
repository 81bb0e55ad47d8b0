"""Quality filtering by weak supervision, using only built-in Spark SQL functions.

Requiring every rule to pass drops a good document whenever one rule is wrong. Instead, each rule
votes good or bad, or abstains. Expectation-maximisation estimates each rule's accuracy on good and
on bad documents from the agreement between rules, without labels (Dawid and Skene, 1979).
Documents are then classified by their posterior probability of being good.

The estimate covers all documents but runs on a bounded aggregate: the document count for each
combination of votes, which has at most 3 ** len(rules) rows.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_mart.llm.text_statistics import compute_text_statistics
from commerce_mart.workspace import spool

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 10

# Prior accuracy per class, weighted as _PRIOR_VOTES pseudo-counts. It breaks the symmetry between
# the two classes and stabilises the estimates when a corpus contains only one of them.
_PRIOR_ACCURACY = {GOOD: 0.98, BAD: 0.6}
_PRIOR_VOTES = 20
_MAX_ITERATIONS = 200

Votes = tuple[int, ...]


class Rule(NamedTuple):
    """SQL predicates on the `compute_text_statistics` columns. Abstains if neither is true."""

    good: str
    bad: str

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = {
    "symbols": Rule("n_symbols < 0.01 * word_chars", "n_symbols > 0.05 * word_chars"),
    "capitals": Rule("n_capitals < 0.1 * n_letters", "n_capitals > 0.5 * n_letters"),
    # The 40-character tolerance allows for short texts containing a few numbers or an address.
    "letters": Rule(
        "n_letters > 0.9 * word_chars", "n_letters + 40 < 0.7 * word_chars"
    ),
    "plain_words": Rule("n_odd_words < 0.1 * n_words", "n_odd_words > 0.25 * n_words"),
    "word_length": Rule(
        "word_chars > 4 * n_words AND word_chars < 7 * n_words",
        "word_chars < 2.5 * n_words OR word_chars > 12 * n_words",
    ),
    "sentences": Rule(
        "n_sentences * 40 > n_words", "(n_sentences + 1) * 100 < n_words"
    ),
    "vocabulary": Rule(
        "n_distinct_words > pow(n_words, 0.88)",
        "n_distinct_words <= least(n_words / 2, pow(n_words, 0.7) + 5)",
    ),
    "repeated_lines": Rule(
        "n_dup_lines = 0 AND n_lines > 2", "n_dup_lines > 0.5 * n_lines"
    ),
    "repeated_passages": Rule(
        "n_repeat_words < 0.05 * n_words", "n_repeat_words > 0.3 * n_words"
    ),
}


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene label model: the prior of the good class and each rule's per-class accuracy."""

    good_share: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    @classmethod
    def fit(cls, counts: Mapping[Votes, int], rule_count: int) -> Self:
        """Run expectation-maximisation on the document counts per combination of votes."""
        model = cls(
            0.5, *((_PRIOR_ACCURACY[label],) * rule_count for label in (GOOD, BAD))
        )
        for _ in range(_MAX_ITERATIONS):
            good_counts = {
                votes: count * model.posterior(votes) for votes, count in counts.items()
            }
            bad_counts = {
                votes: count - good_counts[votes] for votes, count in counts.items()
            }
            previous = model
            model = cls(
                (sum(good_counts.values()) + 1) / (sum(counts.values()) + 2),
                tuple(
                    _estimate_rule_accuracy(good_counts, i, GOOD)
                    for i in range(rule_count)
                ),
                tuple(
                    _estimate_rule_accuracy(bad_counts, i, BAD)
                    for i in range(rule_count)
                ),
            )
            if math.dist(model._estimates(), previous._estimates()) < 1e-9:
                break
        return model

    @cached_property
    def evidence(self) -> list[dict[int, float]]:
        """Log-likelihood ratio (good vs. bad) per rule and vote; zero for below-chance rules."""
        return [
            {
                BAD: min(0.0, math.log((1 - sensitivity) / specificity)),
                ABSTAIN: 0.0,
                GOOD: max(0.0, math.log(sensitivity / (1 - specificity))),
            }
            for sensitivity, specificity in zip(self.right_on_good, self.right_on_bad)
        ]

    def posterior(self, votes: Votes) -> float:
        evidence = sum(weights[vote] for weights, vote in zip(self.evidence, votes))
        return (1 + math.tanh((self._prior_log_odds() + evidence) / 2)) / 2

    def posterior_column(self, votes: Sequence[Column]) -> Column:
        log_odds = F.lit(self._prior_log_odds())
        for weights, vote in zip(self.evidence, votes):
            log_odds += F.lit(list(weights.values()))[vote - BAD]
        return (1 + F.tanh(log_odds / 2)) / 2

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _estimates(self) -> tuple[float, ...]:
        return self.good_share, *self.right_on_good, *self.right_on_bad


def apply_quality_rules(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return doc_id, text statistics, base_failed, kept, p_good and objections for each row.

    Texts with fewer than 10 words (including null and empty texts), or with over 20% of their words
    in repeated passages, are `base_failed` and never kept. The rest are kept if `p_good` is at least
    `threshold`. `objections` lists the rules that voted bad. Duplicate rows are counted separately,
    other columns are ignored, and empty input returns no rows.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules keep the table of votes small")
    statistics = spool(compute_text_statistics(docs))
    votes = [rule.vote() for rule in rules.values()]
    vote_counts = statistics.groupBy(F.array(*votes)).count().collect()
    model = LabelModel.fit(
        {tuple(pattern): count for pattern, count in sorted(vote_counts)}, len(rules)
    )

    p_good = model.posterior_column(votes)
    base_failed = (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    )
    failed_rules = (F.when(vote == BAD, name) for name, vote in zip(rules, votes))
    return statistics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (p_good >= threshold),
            "p_good": p_good,
            "objections": F.concat_ws(",", *failed_rules),
        }
    )


def _estimate_rule_accuracy(
    counts: Mapping[Votes, float], rule_idx: int, label: int
) -> float:
    """Estimate a rule's smoothed accuracy on documents of class `label`, excluding abstentions."""
    correct_votes = sum(
        count for votes, count in counts.items() if votes[rule_idx] == label
    )
    total_votes = sum(
        count for votes, count in counts.items() if votes[rule_idx] != ABSTAIN
    )
    return (correct_votes + _PRIOR_VOTES * _PRIOR_ACCURACY[label]) / (
        total_votes + _PRIOR_VOTES
    )
