"""Feature extraction for the quality classifier: hashed words, text structure and metadata."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from commerce_mart.llm.arrays import (
    WordBatch,
    to_byte_buffer,
    count_pairs,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
    hash_ngrams,
)
from commerce_mart.llm.factorisation import SparseRows

WORD_BUCKETS = 1 << 14
METADATA_BUCKETS = 1 << 10

# Byte classes whose relative frequency in a text is used as a feature.
_BYTE_CLASSES = (
    bytes(range(ord("A"), ord("Z") + 1)),
    bytes(range(0x80, 0x100)),
    b"0123456789",
    b".,;:",
    b"!?",
    b"#$%&*+/<=>@[\\]^_{|}~",
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 8
# Bins in each statistic's piecewise linear encoding, which lets its effect be non-linear.
_NUM_BINS = 8
# A text's word features have unit L2 norm. This scale gives its other features comparable weight.
_SCALE = 0.25

FEATURE_COUNT = WORD_BUCKETS + METADATA_BUCKETS + _NUM_STATISTICS * _NUM_BINS


def extract_document_features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Return one sparse feature row per full text. `metadata` holds each document's hash buckets."""
    words = WordBatch.between_spaces(texts)
    hashes = words.hashes()
    word_rows, word_buckets, counts = count_pairs(
        offsets_to_segment_ids(words.offsets),
        (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64),
    )
    frequencies = np.sqrt(counts / np.diff(words.offsets)[word_rows])

    metadata_buckets = metadata.flatten().to_numpy()
    metadata_rows = offsets_to_segment_ids(
        lengths_to_offsets(metadata.value_lengths().to_numpy())
    )

    bin_values = _NUM_BINS * _compute_structural_features(texts, words, hashes)[
        :, :, None
    ] - np.arange(_NUM_BINS)
    bin_values = bin_values.clip(0, 1).reshape(len(texts), _NUM_STATISTICS * _NUM_BINS)
    bin_rows, bin_ids = np.nonzero(bin_values)

    rows = np.concatenate([word_rows, metadata_rows, bin_rows])
    features = [
        word_buckets,
        WORD_BUCKETS + metadata_buckets,
        WORD_BUCKETS + METADATA_BUCKETS + bin_ids,
    ]
    values = [
        frequencies,
        np.full(len(metadata_buckets), _SCALE),
        _SCALE * bin_values[bin_rows, bin_ids],
    ]
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        np.concatenate(features).astype(np.int32)[order],
        np.concatenate(values).astype(np.float32)[order],
        lengths_to_offsets(np.bincount(rows, minlength=len(texts))),
    )


def _compute_structural_features(
    texts: pa.Array, words: WordBatch, hashes: np.ndarray
) -> np.ndarray:
    """Compute language-independent text statistics, each scaled to roughly [0, 1]."""
    vocab_bytes, vocab_offsets = to_byte_buffer(words.distinct)
    lengths = np.diff(vocab_offsets)
    word_count = np.diff(words.offsets)
    byte_count = words.total(lengths)
    per_word = 1 / np.maximum(word_count, 1)
    per_byte = 1 / np.maximum(byte_count, 1)

    def compute_byte_ratio(byte_class: bytes) -> np.ndarray:
        is_member = np.isin(np.arange(256), list(byte_class)).astype(np.int32)
        return (
            words.total(sum_segments(is_member[vocab_bytes], vocab_offsets)) * per_byte
        )

    def compute_duplicate_ngram_ratio(n: int) -> np.ndarray:
        row_ids, ngram_hashes = hash_ngrams(hashes, words.offsets, n)
        row_ids, _, counts = count_pairs(
            row_ids, (ngram_hashes >> np.uint64(32)).astype(np.int64)
        )
        return np.bincount(row_ids, counts - 1, len(texts)) * per_word

    return np.column_stack(
        [
            *(np.sqrt(compute_byte_ratio(byte_class)) for byte_class in _BYTE_CLASSES),
            np.log2(1 + word_count) / 16,
            byte_count * per_word / 16,
            words.total(lengths == 1) * per_word,
            words.total(lengths <= 3) * per_word,
            np.sqrt(pc.count_substring(texts, "\n").to_numpy() * per_word),
            compute_duplicate_ngram_ratio(1),
            compute_duplicate_ngram_ratio(2),
            compute_duplicate_ngram_ratio(4),
        ]
    )
