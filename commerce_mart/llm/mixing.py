"""Resample a corpus to target mixture weights using soft domain assignments.

Document i has t_i tokens and posterior probability p_id for domain d. With sampling rate r_i, the
domain's expected token count is E_d = sum of r_i t_i p_id. The rates minimize

    sum over d of (E_d - target_d)^2 / (2 m_d),  subject to r_i >= 0,

where m_d is the domain's token count at rate 1. Sources can be weighted in the same fit: each is
treated as an additional domain with hard assignments.

Projected gradient descent starts from rate 1, so rates change no more than the targets require.
Each step is one aggregation over all documents. Per-source totals stay in a DataFrame, so any
number of sources is supported; only per-domain totals are collected. No Python runs on executors.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_mart.llm.columns import uniform_hash, row_struct
from commerce_mart.llm.domains import DomainClassifier, text_key
from commerce_mart.operators.joins import skew_join
from commerce_mart.workspace import spool

MAX_STEPS = 100
CONVERGENCE_TOLERANCE = 1e-4
_STEPS_PER_CHECKPOINT = 10
_SHORTEST_STEP, _LONGEST_STEP = 0.5, 10.0

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates for a corpus, which may be empty or have arbitrary extra columns.

    Rows with the same id, text and source (including nulls) are all counted and share one rate and
    random draw. A text without words adds no tokens and gets the rate implied by the domain priors.
    """

    docs: DataFrame
    key: Column
    rated: DataFrame
    target_tokens: Mapping[str, float]
    expected_tokens: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        classifier: DomainClassifier,
        weights: Mapping[str, float],
        token_budget: float | None = None,
        source_weights: DataFrame | None = None,
        max_steps: int = MAX_STEPS,
        tolerance: float = CONVERGENCE_TOLERANCE,
    ) -> Self:
        """Fit rates until each domain's error and the total source error are within tolerance.

        `tolerance` is a fraction of the token budget, which defaults to the corpus's token count.
        `weights` applies to the classifier's domains. `source_weights` has columns source and
        weight and is matched on the documents' `source`; weights for the same source are summed.
        Domains and sources without a weight keep their current share, and weights for those
        without tokens are ignored. Infeasible targets produce the closest fit and log a warning.
        """
        if any(weight < 0 for weight in weights.values()):
            raise ValueError("weights must not be negative")
        domains = classifier.domains
        group = F.lit(0) if source_weights is None else _source_hash()
        members = spool(classifier.memberships(docs, group))
        state = _DescentState.start(members, len(domains), source_weights, token_budget)

        current = state.totals()
        baseline = current.domains
        budget = sum(baseline) if token_budget is None else token_budget
        targets = [
            budget * share
            for share in _compute_target_shares(dict(zip(domains, baseline)), weights)
        ]
        target_totals = _Totals(targets)
        abs_tolerance = tolerance * max(budget, 1)
        # With each document's gradient divided by its token count, curvature is at most 1 for
        # domains alone. With sources it ranges from 0 to 2, which requires an adaptive step size.
        has_sources = source_weights is not None
        step_size = 2 / 3 if has_sources else 1.0
        for _ in range(max_steps):
            if current.distance(target_totals) <= abs_tolerance:
                break
            gradients = [
                (e - t) / max(m, 1)
                for e, t, m in zip(current.domains, targets, baseline)
            ]
            state = state.step(
                [step_size * g for g in gradients], step_size if has_sources else 0
            )
            previous, current = current, state.totals()
            if current.distance(previous) <= abs_tolerance / max_steps:
                break
            if has_sources:
                step_size *= current.best_stretch(previous, gradients, baseline)
                step_size = min(max(step_size, _SHORTEST_STEP), _LONGEST_STEP)
        if (error := current.distance(target_totals)) > abs_tolerance:
            log.warning(
                "the mix misses its targets by %.3g of %.3g tokens", error, budget
            )
        totals = (dict(zip(domains, tokens)) for tokens in (targets, current.domains))
        return cls(docs, text_key(group), state.rated(), *totals)

    def plan(self, seed: int = 0) -> DataFrame:
        """Return each row's doc_id, n_tokens, most likely domain, posteriors, rate and copies.

        `copies` is the rate after hash-based stochastic rounding, so its mean equals the rate.
        """
        domain_names = F.lit(list(self.target_tokens))
        argmax_idx = F.array_position("posteriors", F.array_max("posteriors")).cast(
            "int"
        )
        return skew_join(
            self.docs.select(self.key.alias("key")), self.rated, "key"
        ).select(
            "key.doc_id",
            "n_tokens",
            F.element_at(domain_names, argmax_idx).alias("domain"),
            "posteriors",
            "rate",
            _sample_copy_count(seed).alias("copies"),
        )

    def sample(self, seed: int = 0) -> DataFrame:
        """Return the resampled corpus, with each full row repeated `copies` times (see `plan`)."""
        copy_counts = self.rated.select(
            "key", _sample_copy_count(seed).alias("copies")
        ).filter(F.col("copies") > 0)
        keyed_docs = self.docs.select(row_struct(self.docs), self.key.alias("key"))
        copy_idx = F.explode(F.sequence(F.lit(1), "copies"))
        return (
            skew_join(keyed_docs, copy_counts, "key")
            .select("row", copy_idx)
            .select("row.*")
        )


def compute_smoothed_source_weights(docs: DataFrame, exponent: float) -> DataFrame:
    """Weight each source by its row count raised to `exponent`.

    An exponent below 1 keeps large sources from dominating. Rows with a null source get no weight
    and therefore keep their current share.
    """
    source_counts = docs.groupBy("source").count().dropna()
    return source_counts.select(
        "source", F.pow("count", F.lit(exponent)).alias("weight")
    )


class _Totals(NamedTuple):
    """Expected token counts per domain, plus three sums over all sources."""

    domains: Sequence[float]
    miss: float = 0.0  # sum of absolute errors from the target
    pull: float = (
        0.0  # sum of the last step's token decrease times the previous gradient
    )
    bend: float = (
        0.0  # sum of the squared token decrease divided by the baseline token count
    )

    def distance(self, other: Self) -> float:
        pairs = zip([*self.domains, self.miss], [*other.domains, other.miss])
        return max(abs(a - b) for a, b in pairs)

    def best_stretch(
        self, previous: Self, gradients: Sequence[float], baseline: Sequence[float]
    ) -> float:
        """Return the loss-minimizing multiplier for the last step (Barzilai and Borwein, 1988)."""
        deltas = [old - new for old, new in zip(previous.domains, self.domains)]
        slope = self.pull + sum(
            delta * gradient for delta, gradient in zip(deltas, gradients)
        )
        curvature = self.bend + sum(
            delta**2 / max(m, 1) for delta, m in zip(deltas, baseline)
        )
        return slope / curvature


@dataclass(frozen=True)
class _DescentState:
    """Gradient descent state: the last checkpointed rates plus pending per-source updates.

    A document's posteriors sum to 1, so one update per source and domain fully describes a step.
    """

    members: DataFrame  # domain memberships, with the source's `group` and the checkpointed `rate`
    sources: DataFrame  # group, pending `moves`; present/target/earlier/expected/by_domain tokens
    domain_count: int
    unstored_steps: int = 0

    @classmethod
    def start(
        cls,
        members: DataFrame,
        domain_count: int,
        weights: DataFrame | None,
        budget: float | None,
    ) -> Self:
        members = members.withColumns({"group": F.col("key.group"), "rate": F.lit(1.0)})
        sources = _with_targets(
            _sum_tokens_by_source(members, domain_count), weights, budget
        )
        initial_sources = sources.withColumns(
            {"moves": _empty_updates(), "earlier": F.col("expected")}
        )
        return cls(members, initial_sources, domain_count)

    def rated(self) -> DataFrame:
        def apply_update(rate: Column, update: Column) -> Column:
            terms = (
                F.col("posteriors")[d] * update[d] for d in range(self.domain_count)
            )
            return F.greatest(rate - sum(terms), F.lit(0.0))

        joined = skew_join(self.members, self.sources.select("group", "moves"), "group")
        return joined.withColumn(
            "rate", F.aggregate("moves", "rate", apply_update)
        ).drop("moves")

    def totals(self) -> _Totals:
        delta = F.col("earlier") - F.col("expected")
        terms = (
            *(F.col("by_domain")[domain] for domain in range(self.domain_count)),
            F.abs(F.col("expected") - F.col("target")),
            delta * _relative_to_present_tokens(F.col("earlier") - F.col("target")),
            delta * _relative_to_present_tokens(delta),
        )
        sums = self.sources.agg(*map(F.sum, terms)).first()
        *domain_tokens, error, slope, curvature = (total or 0.0 for total in sums)
        return _Totals(domain_tokens, error, slope, curvature)

    def step(self, domain_updates: Sequence[float], source_step_size: float) -> Self:
        state = self._stored() if self.unstored_steps == _STEPS_PER_CHECKPOINT else self
        gradient = _relative_to_present_tokens(F.col("expected") - F.col("target"))
        # Round away floating-point noise in the sums, which depends on task completion order.
        update = F.transform(
            F.lit(domain_updates), lambda x: F.round(x + source_step_size * gradient, 9)
        )
        updates = F.array_append("moves", update).alias("moves")
        previous_tokens = F.col("expected").alias("earlier")
        sources = state.sources.select(
            "group", "present", "target", previous_tokens, updates
        )
        next_state = replace(
            state, sources=sources, unstored_steps=state.unstored_steps + 1
        )
        token_totals = _sum_tokens_by_source(next_state.rated(), self.domain_count)
        return replace(next_state, sources=spool(token_totals.join(sources, "group")))

    def _stored(self) -> Self:
        sources = self.sources.withColumn("moves", _empty_updates())
        return type(self)(spool(self.rated()), sources, self.domain_count)


def _source_hash() -> Column:
    return F.xxhash64(F.col("source").cast("string"))


def _relative_to_present_tokens(tokens: Column) -> Column:
    return tokens / F.greatest("present", F.lit(1.0))


def _empty_updates() -> Column:
    return F.array().cast("array<array<double>>")


def _sum_tokens_by_source(rates: DataFrame, domain_count: int) -> DataFrame:
    tokens = F.col("rate") * F.col("n_rows") * F.col("n_tokens")
    by_domain = F.array(
        *(F.sum(tokens * F.col("posteriors")[d]) for d in range(domain_count))
    )
    return rates.groupBy("group").agg(
        F.sum(tokens).alias("expected"), by_domain.alias("by_domain")
    )


def _with_targets(
    sources: DataFrame, weights: DataFrame | None, budget: float | None
) -> DataFrame:
    """Add per-source `present` and `target` token counts, as in `_compute_target_shares`."""
    if weights is None:
        sources = sources.withColumn("weight", F.lit(None).cast("double"))
    else:
        summed_weights = weights.groupBy(_source_hash().alias("group")).agg(
            F.sum("weight").alias("weight")
        )
        sources = sources.join(summed_weights, "group", "left")
    sources = spool(sources)
    baseline = F.col("expected")
    weight = F.when(baseline > 0, F.col("weight").cast("double"))
    tokens_to_reweight = F.sum(F.when(weight.isNotNull(), baseline))
    total_tokens, tokens_per_weight, min_weight = sources.agg(
        F.sum(baseline),
        F.try_divide(tokens_to_reweight, F.sum(weight)),
        F.min("weight"),
    ).first()
    if (min_weight or 0) < 0:
        raise ValueError("weights must not be negative")
    scale = 1 if budget is None else budget / (total_tokens or 1)
    target = F.coalesce(weight * (tokens_per_weight or 0), baseline) * scale
    return sources.withColumns({"present": baseline, "target": target})


def _compute_target_shares(
    baseline: dict[str | None, float], weights: Mapping[str, float]
) -> list[float]:
    total_tokens = sum(baseline.values()) or 1
    active_weights = {
        name: weight for name, weight in weights.items() if baseline.get(name, 0) >= 1
    }
    tokens_per_weight = sum(baseline[name] for name in active_weights) / (
        sum(active_weights.values()) or 1
    )
    targets = {
        **baseline,
        **{name: weight * tokens_per_weight for name, weight in active_weights.items()},
    }
    return [count / total_tokens for count in targets.values()]


def _sample_copy_count(seed: int) -> Column:
    return F.floor(F.col("rate") + uniform_hash("key", F.lit(seed)))
