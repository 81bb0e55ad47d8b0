"""Exact deduplication with separate handling of heavy hitters.

Texts are duplicates if they are identical after lower-casing A-Z; null is treated as empty. The row
with the largest doc_id in each group is kept. Null ids rank lowest, and exactly one row is kept on
a tie. Other columns are ignored regardless of their names, and empty input produces no rows.

Boilerplate can be a third of a crawl, and shuffling by digest would send all of it to one task.
To avoid this skew, a Misra-Gries sketch finds the frequent digests, an exact count verifies them,
and the ids to keep are broadcast, so those duplicates are resolved map-side. The rest is shuffled.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commerce_mart.llm.columns import text_digest, row_struct
from commerce_mart.operators.joins import skew_join
from commerce_mart.workspace import spool

HEAVY_HITTER_SHARE = 0.001

# With k counters the sketch undercounts by at most 3.5 / k of all rows, and reports an item once
# its count exceeds that error. Eight counters per possible heavy hitter rule out false negatives.
_COUNTERS_PER_HITTER = 8
_MERGE_BUCKETS = 64


def mark_exact_duplicates(
    docs: DataFrame, heavy_hitter_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Flag duplicates, returning doc_id, keep_id, group_size, kept and text_sha256 for each row."""
    digests = _compute_digests(docs)
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, heavy_hitter_share))
    infrequent = digests.join(heavy_hitters, "digest", "left_anti")
    marked = digests.join(heavy_hitters, "digest").unionByName(
        skew_join(infrequent, _aggregate_duplicate_groups(infrequent), "digest")
    )
    return marked.select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_id") == F.col("winner.row_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, heavy_hitter_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Deduplicate, keeping all columns. Heavy hitters are filtered by doc_id before the shuffle."""
    heavy_hitters = F.broadcast(
        find_heavy_hitters(_compute_digests(docs), heavy_hitter_share)
    )
    hashed_docs = docs.select(row_struct(docs), text_digest().alias("digest"))
    candidates = hashed_docs.join(heavy_hitters, "digest", "left").filter(
        F.col("winner").isNull()
        | F.col("winner.doc_id").eqNullSafe(F.col("row.doc_id"))
    )
    rank_window = Window.partitionBy("digest").orderBy(
        F.desc("row.doc_id"), F.xxhash64("row.text")
    )
    ranked = candidates.select("row", F.row_number().over(rank_window).alias("place"))
    return ranked.filter(F.col("place") == 1).select("row.*")


def find_heavy_hitters(digests: DataFrame, heavy_hitter_share: float) -> DataFrame:
    """Return the duplicate groups that hold more than `heavy_hitter_share` of all rows.

    There are fewer than 1 / heavy_hitter_share such groups.
    """
    candidates = _find_frequent_digests(
        digests, math.ceil(_COUNTERS_PER_HITTER / heavy_hitter_share)
    )
    candidate_groups = _aggregate_duplicate_groups(
        digests.join(F.broadcast(candidates), "digest", "left_semi")
    )
    return spool(
        candidate_groups.filter(
            F.col("group_size") > max(1, heavy_hitter_share * digests.count())
        )
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    """Materialise the digests, so texts are hashed once and row ids are stable in later passes."""
    row_id = F.monotonically_increasing_id().alias("row_id")
    return spool(docs.select("doc_id", text_digest().alias("digest"), row_id))


def _aggregate_duplicate_groups(digests: DataFrame) -> DataFrame:
    canonical_row = F.max(F.struct("doc_id", "row_id")).alias("winner")
    return digests.groupBy("digest").agg(
        canonical_row, F.count("*").alias("group_size")
    )


def _find_frequent_digests(digests: DataFrame, num_counters: int) -> DataFrame:
    """Return up to `num_counters` candidates from approx_top_k's mergeable Misra-Gries sketch.

    Each task keeps that many counters and decrements them all when none is free. The per-task
    sketches are first merged in buckets, so that no single task has to read them all.
    """
    sketch_size = F.lit(num_counters)
    buckets = digests.withColumn(
        "lane", F.spark_partition_id() % _MERGE_BUCKETS
    ).groupBy("lane")
    sketch = F.call_function("approx_top_k_accumulate", F.col("digest"), sketch_size)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("summary"), sketch_size
    )
    top_k = F.call_function("approx_top_k_estimate", merged_sketch, sketch_size)
    # Put all buckets in a single group, because an ungrouped merge fails on empty input.
    all_sketches = buckets.agg(sketch.alias("summary")).groupBy(F.col("lane") >= 0)
    return all_sketches.agg(top_k.alias("top")).select(
        F.explode("top.item").alias("digest")
    )
