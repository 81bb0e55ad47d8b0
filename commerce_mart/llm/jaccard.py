"""Exact Jaccard similarity self-join on word n-grams via vertical partitioning (Rong et al., 2017).

Each text becomes the set of its distinct `width`-word n-grams, after lowercasing A-Z and splitting
on ASCII whitespace. A shorter text yields a single n-gram. A null or blank text has an empty set
and matches nothing, not even its exact duplicates. Rows are compared by text only, so two rows
with the same id can be in different components, and other columns are ignored. A null id
represents a component only if it has no non-null id. Empty input produces empty output.

The global n-gram ordering is partitioned into fragments, which splits each set into segments. For
a candidate pair, the overlap is computed per fragment and then summed. Fragments are disjoint, so
the sum is exact. Candidates are generated with prefix and positional filtering (Xiao et al.,
2008), which produce no false negatives.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_mart.llm.columns import (
    text_digest,
    uniform_hash,
    row_struct,
    text_or_empty,
)
from commerce_mart.llm.execution import releasing_shuffles
from commerce_mart.llm.shingles import BLOCK_BYTES, build_shingle_sets
from commerce_mart.operators.components import connected_components
from commerce_mart.operators.frames import create_literal_df
from commerce_mart.operators.joins import skew_join
from commerce_mart.workspace import spool

NGRAM_SIZE = 5
SIMILARITY_THRESHOLD = 0.8

_PIVOT_GROWTH_FACTOR = 32


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus prepared for a similarity self-join. Create an instance with `of`."""

    docs: DataFrame
    members: DataFrame  # doc_id and text digest of each input row
    sets: DataFrame  # see `build_shingle_sets`
    threshold: Fraction

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        width: int = NGRAM_SIZE,
        threshold: float = SIMILARITY_THRESHOLD,
        block_bytes: int = BLOCK_BYTES,
    ) -> Self:
        """Eagerly build the shingle sets. Two match if intersection / union >= `threshold`."""
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        byte_length = F.octet_length(text_or_empty()).alias("bytes")
        with releasing_shuffles(docs.sparkSession):
            members = spool(
                docs.select("doc_id", text_digest().alias("digest"), byte_length)
            )
            (total_bytes,) = members.agg(F.sum("bytes")).first()
            sets = spool(
                build_shingle_sets(
                    docs, width, exact_threshold, total_bytes or 0, block_bytes
                )
            )
        return cls(docs, members.drop("bytes"), sets, exact_threshold)

    def membership(self) -> DataFrame:
        """Return each row's doc_id and representative_id, the minimum id with the same text."""
        joined = skew_join(self.members, self._texts(), "digest")
        return joined.select("doc_id", F.col("least_id").alias("representative_id"))

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct texts: representative ids a and b, and `jaccard`.

        Unlike `components`, this is quadratic in the size of a near-duplicate cluster.
        """
        postings = self._postings().withColumn("root", F.col("set_id"))
        pairs = self._candidates(postings, postings).filter(F.col("a") < F.col("b"))
        edges = self._verified(pairs)
        for side in "ab":
            ids = self._texts().select(F.col("set_id").alias(side), "least_id")
            edges = (
                skew_join(edges, ids, side)
                .withColumn(side, F.col("least_id"))
                .drop("least_id")
            )
        sorted_ids = F.sort_array(F.array("a", "b"))
        return edges.select(
            sorted_ids[0].alias("a"), sorted_ids[1].alias("b"), "jaccard"
        )

    def components(self) -> DataFrame:
        """Return each row's doc_id, n_shingles and component_id (its component's minimum id)."""
        component_id = F.when(F.col("size") > 0, F.col("leader.least_id")).otherwise(
            F.col("doc_id")
        )
        return skew_join(self.members, self._leaders(), "digest").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            component_id.alias("component_id"),
        )

    def drop_near_copies(self) -> DataFrame:
        """Drop near-duplicates, keeping the full row with the minimum id in each component."""
        leader_keys = (
            self._leaders()
            .filter(F.col("size") > 0)
            .select(F.col("leader").alias("key"))
        )
        join_key = F.struct(
            F.col("doc_id").alias("least_id"), text_digest().alias("digest")
        )
        has_words = text_or_empty().rlike(r"\S")
        keyed_docs = self.docs.filter(has_words).select(
            row_struct(self.docs), join_key.alias("key")
        )
        row_number = F.row_number().over(Window.partitionBy("key").orderBy("row.text"))
        deduplicated = keyed_docs.withColumn("place", row_number).filter(
            F.col("place") == 1
        )
        representatives = deduplicated.join(leader_keys, "key", "left_semi").select(
            "row.*"
        )
        return representatives.union(self.docs.filter(~has_words))

    def _texts(self) -> DataFrame:
        min_ids = self.members.groupBy("digest").agg(F.min("doc_id").alias("least_id"))
        return self.sets.select("digest", "set_id", "size").join(min_ids, "digest")

    def _leaders(self) -> DataFrame:
        """Return each text's digest, size and `leader`, its component's minimum (id, digest)."""
        with releasing_shuffles(self.docs.sparkSession):
            texts = spool(_with_roots(self._texts(), self._roots()))
        # Sort null ids last.
        min_key = F.min(
            F.struct(F.isnull("least_id"), F.struct("least_id", "digest").alias("text"))
        )
        leaders = texts.groupBy("root").agg(min_key["text"].alias("leader"))
        return skew_join(texts, leaders, "root").select("digest", "size", "leader")

    def _roots(self) -> DataFrame:
        """Map each non-root set (`node`) to the `root` of its connected component.

        Pairs that are already connected need no verification, so pairs are processed in passes.
        For each prefix n-gram, a few of the sets containing it are chosen as pivots. They are
        compared with all the others not yet connected to them, then removed from its postings.
        The first pass uses only the most representative set, which connects a near-duplicate
        cluster of any size in linear time. Later passes use progressively more pivots, until no
        n-gram has candidate pairs left.
        """
        roots = create_literal_df(
            self.docs.sparkSession, [], "node bigint, root bigint"
        )
        postings, pivot_count = self._postings(), 1
        while True:
            active = spool(_with_pivots(_with_roots(postings, roots), pivot_count))
            (max_pending,) = active.agg(F.max("due")).first()
            if max_pending is None:
                return roots
            matches = spool(
                self._verified(self._candidates(active.filter("leads"), active))
            )
            if not matches.isEmpty():
                edges = matches.select(
                    F.col("root_a").alias("a"), F.col("root_b").alias("b")
                )
                roots = connected_components(edges.union(roots))
            if max_pending <= pivot_count:
                return roots
            postings = active.filter(~F.col("leads")).select(postings.columns)
            pivot_count *= _PIVOT_GROWTH_FACTOR

    def _postings(self) -> DataFrame:
        """Build the inverted index, with one row per prefix n-gram and set.

        `remaining` counts the set's n-grams from this position onward. `is_early` is true if that
        overlap would meet the threshold against a set of equal size. The rarest shared n-gram of
        a matching pair always has `is_early` set in the smaller set.
        """
        ngrams = self.sets.select("*", F.posexplode("prefix").alias("at", "gram"))
        remaining = F.col("size") - F.col("own") - F.col("at")
        is_early = self._suffices(remaining, "size", "size").alias("is_early")
        return ngrams.select(
            "gram", "set_id", "size", remaining.alias("remaining"), is_early
        )

    def _candidates(self, pivots: DataFrame, postings: DataFrame) -> DataFrame:
        """Return cross-component pairs that pass the positional filter on a shared n-gram."""

        def select_side(df: DataFrame, side: str) -> DataFrame:
            cols = (
                F.col(name).alias(f"{name}_{side}")
                for name in ("size", "remaining", "root")
            )
            return df.select("gram", F.col("set_id").alias(side), *cols)

        return (
            skew_join(select_side(postings, "b"), select_side(pivots, "a"), "gram")
            .filter(F.col("root_a") != F.col("root_b"))
            .filter(self._suffices(F.least("remaining_a", "remaining_b")))
            .select("a", "b", "size_a", "size_b", "root_a", "root_b")
            .distinct()
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's per-fragment overlaps and return the pairs that meet the threshold."""

        def explode_segments(side: str) -> DataFrame:
            segment = F.posexplode("segments").alias("fragment", f"segment_{side}")
            return self.sets.filter(F.size("prefix") > 0).select(
                F.col("set_id").alias(side), segment
            )

        # A pivot can be a hot key. Join it last, when the skew is visible in the shuffle sizes.
        with_b_segments = skew_join(pairs, explode_segments("b"), "b")
        partial_overlap = F.size(F.array_intersect("segment_a", "segment_b"))
        overlap = F.col("overlap")
        return (
            skew_join(with_b_segments, explode_segments("a"), ["a", "fragment"])
            .groupBy(pairs.columns)
            .agg(F.sum(partial_overlap).alias("overlap"))
            .filter(self._suffices(overlap))
            .withColumn(
                "jaccard", overlap / (F.col("size_a") + F.col("size_b") - overlap)
            )
        )

    def _suffices(
        self, overlap: Column, size_a: str = "size_a", size_b: str = "size_b"
    ) -> Column:
        union_size = F.col(size_a) + F.col(size_b) - overlap
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = skew_join(df, roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.withColumn("root", F.coalesce("root", "set_id"))


def _with_pivots(postings: DataFrame, pivot_count: int) -> DataFrame:
    """Return postings of n-grams that could still merge components, flagging pivots in `leads`.

    Every cross-component match has a set outside the n-gram's largest component and a set with
    `is_early`, so only the smaller of these two groups must serve as pivots; `due` is its size.
    If `due` is at most `pivot_count`, the whole group is selected. Otherwise the most
    representative set is selected and the remaining pivots are sampled.
    """
    representative_key = F.struct(F.col("remaining") / F.col("size"), "set_id")
    component_stats = postings.groupBy("gram", "root").agg(
        F.count("*").alias("sets"),
        F.count_if("is_early").alias("early"),
        F.max(representative_key).alias("typical"),
    )
    ngram_stats = component_stats.groupBy("gram").agg(
        F.least(F.sum("sets") - F.max("sets"), F.sum("early")).alias("due"),
        F.sum("early").alias("early"),
        F.max(F.struct("sets", "root"))["root"].alias("largest"),
        F.max("typical")["set_id"].alias("typical"),
    )
    not_in_largest = F.col("root") != F.col("largest")
    is_pending = F.when(F.col("due") == F.col("early"), F.col("is_early")).otherwise(
        not_in_largest
    )
    is_sampled = is_pending & (uniform_hash("set_id") * F.col("due") < pivot_count - 1)
    is_selected = is_sampled | (F.col("set_id") == F.col("typical"))
    is_pivot = F.when(F.col("due") <= pivot_count, is_pending).otherwise(is_selected)
    active = skew_join(postings, ngram_stats.filter(F.col("due") > 0), "gram")
    return active.select(*postings.columns, "due", is_pivot.alias("leads"))
