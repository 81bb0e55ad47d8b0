"""Build the word n-gram (shingle) sets of a corpus for a set similarity join.

Each n-gram is identified by a 64-bit hash, and the hash space is range-partitioned into fragments.
Prefix filtering relies on similar sets sharing one of their first few n-grams in ascending order
of frequency, so each n-gram's document frequency is counted exactly over all distinct texts:

1. Texts are hash-partitioned into blocks. Each block emits its n-gram counts by fragment.
2. Each fragment sums the counts and returns a frequency bucket for each n-gram to its block.
3. Each block splits its sets into prefixes and segments. A set whose prefix contains only n-grams
   unique to it cannot match another set, and is stored without either. This is the common case.

Each (block, fragment) pair is shuffled as one row of packed integers, at five bytes per n-gram.
There are as many fragments as blocks, so beyond roughly a terabyte these rows become small and
per-row overhead matters. Larger blocks delay this, at about 30 bytes of memory per byte of text.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_mart.llm.arrays import (
    WordBatch,
    to_binary_array,
    to_byte_buffer,
    count_pairs,
    to_list_array,
    lengths_to_offsets,
    hash_ngrams,
)
from commerce_mart.llm.columns import lower_ascii, text_or_empty
from commerce_mart.operators.frames import deduplicate_within_batches

BLOCK_BYTES = 8 << 20
NUM_FRAGMENTS = 8

_SHINGLE_SETS_SCHEMA = (
    "digest string, set_id bigint, size bigint, own bigint,"
    " prefix array<bigint>, segments array<array<bigint>>"
)


def build_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, text_bytes: int, block_bytes: int
) -> DataFrame:
    """Return one shingle set per distinct text. `text_bytes` estimates their total size.

    digest, set_id  the text's `text_digest` and a unique numeric ID
    size, own       number of distinct n-grams, and how many are known to occur in no other text
    prefix          the prefix n-grams not counted in `own`, in ascending order of frequency
    segments        all n-grams not counted in `own`, split into NUM_FRAGMENTS hash ranges;
                    the segments are empty if `prefix` is empty
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(2 * parallelism, math.ceil(text_bytes / block_bytes))
    lowercase_df = docs.select(lower_ascii(text_or_empty()).alias("text"))
    blocks_df = (
        deduplicate_within_batches(lowercase_df)
        .withColumn("digest", F.sha2("text", 256))
        .withColumn("block", F.pmod(F.hash("digest"), F.lit(num_blocks)))
        .repartition("block")
        .distinct()
    )

    def count_block_ngrams(texts: pa.Table) -> pa.Table:
        return _Block.of(texts, width).counts_by_fragment(num_blocks)

    def build_block_sets(texts: pa.Table, frequencies: pa.Table) -> pa.Table:
        freq_buckets, _ = to_byte_buffer(
            frequencies.sort_by("fragment")["rarity"].combine_chunks()
        )
        return _Block.of(texts, width).sets(freq_buckets, threshold)

    counts_df = blocks_df.groupBy("block").applyInArrow(
        count_block_ngrams, "fragment int, sender int, tags binary, counts binary"
    )
    frequencies_df = counts_df.groupBy("fragment").applyInArrow(
        _compute_frequency_buckets, "fragment int, sender int, rarity binary"
    )
    return (
        blocks_df.groupBy("block")
        .cogroup(frequencies_df.groupBy("sender"))
        .applyInArrow(build_block_sets, _SHINGLE_SETS_SCHEMA)
    )


@dataclass(frozen=True)
class _Block:
    """The shingle sets of one block, independent of input row order."""

    number: int
    digests: pa.ChunkedArray
    grams: np.ndarray  # distinct n-gram hashes in the block, sorted ascending
    owners: np.ndarray  # set index of each (set, n-gram) pair
    codes: np.ndarray  # index into `grams` of each (set, n-gram) pair

    @classmethod
    def of(cls, texts: pa.Table, width: int) -> Self:
        texts = texts.sort_by("digest")
        words = WordBatch.between_spaces(texts["text"].combine_chunks())
        set_indices, hashes = hash_ngrams(words.hashes(), words.offsets, width)
        ngrams, codes = np.unique(hashes, return_inverse=True)
        set_indices, codes, _ = count_pairs(set_indices, codes)
        return cls(
            texts["block"][0].as_py(), texts["digest"], ngrams, set_indices, codes
        )

    def counts_by_fragment(self, num_fragments: int) -> pa.Table:
        """Pack n-gram counts per fragment, keyed by 32-bit hash. Collisions only inflate counts."""
        sizes = np.bincount(
            _assign_fragments(self.grams, num_fragments), minlength=num_fragments
        )
        nonempty_fragments = np.flatnonzero(sizes)
        offsets = lengths_to_offsets(sizes[nonempty_fragments])
        counts = np.bincount(self.codes).clip(max=255).astype(np.uint8)
        return pa.table(
            {
                "fragment": nonempty_fragments.astype(np.int32),
                "sender": np.full(len(nonempty_fragments), self.number, np.int32),
                "tags": to_binary_array(self.grams.astype(np.uint32), 4 * offsets).cast(
                    pa.binary()
                ),
                "counts": to_binary_array(counts, offsets).cast(pa.binary()),
            }
        )

    def sets(self, freq_buckets: np.ndarray, threshold: Fraction) -> pa.Table:
        set_count = len(self.digests)
        is_shared = freq_buckets[self.codes] > 0
        set_indices = self.owners[is_shared]
        codes = self.codes[is_shared]
        sizes = np.bincount(self.owners, minlength=set_count)
        singleton_counts = sizes - np.bincount(set_indices, minlength=set_count)
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        prefix_sizes = np.where(
            sizes > 0, sizes - min_overlap + 1 - singleton_counts, 0
        ).clip(min=0)

        is_candidate = prefix_sizes[set_indices] > 0
        set_indices = set_indices[is_candidate]
        codes = codes[is_candidate]
        codes_by_frequency = codes[
            np.lexsort((codes, freq_buckets[codes], set_indices))
        ]
        in_prefix = (
            np.arange(len(set_indices)) - np.searchsorted(set_indices, set_indices)
            < prefix_sizes[set_indices]
        )
        segment_ids = set_indices * NUM_FRAGMENTS + _assign_fragments(
            self.grams[codes], NUM_FRAGMENTS
        )
        signed_hashes = self.grams.view(np.int64)
        segments = to_list_array(
            signed_hashes[codes],
            lengths_to_offsets(
                np.bincount(segment_ids, minlength=set_count * NUM_FRAGMENTS)
            ),
        )
        return pa.table(
            {
                "digest": self.digests,
                "set_id": self.number << 32 | np.arange(set_count),
                "size": sizes,
                "own": singleton_counts,
                "prefix": to_list_array(
                    signed_hashes[codes_by_frequency[in_prefix]],
                    lengths_to_offsets(prefix_sizes),
                ),
                "segments": to_list_array(
                    segments, NUM_FRAGMENTS * np.arange(set_count + 1)
                ),
            }
        )


def _compute_frequency_buckets(received: pa.Table) -> pa.Table:
    """Return a one-byte log-frequency bucket per n-gram, in input order. A count of 1 maps to 0."""
    hash_bytes, _ = to_byte_buffer(received["tags"].combine_chunks())
    counts, offsets = to_byte_buffer(received["counts"].combine_chunks())
    _, codes = np.unique(hash_bytes.view(np.uint32), return_inverse=True)
    freq_buckets = (6 * np.log2(np.bincount(codes, counts))).astype(np.uint8)[codes]
    packed_buckets = to_binary_array(freq_buckets, offsets).cast(pa.binary())
    return received.select(["fragment", "sender"]).append_column(
        "rarity", packed_buckets
    )


def _assign_fragments(ngrams: np.ndarray, num_fragments: int) -> np.ndarray:
    """Assign each n-gram to one of `num_fragments` equal ranges of the hash space."""
    return (ngrams >> np.uint64(32)).astype(np.int64) * num_fragments >> 32
