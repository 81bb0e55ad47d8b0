"""Vectorised operations on text batches stored as flat arrays, avoiding per-word Python loops."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Takes each byte and the next byte, and returns a mask of where a text may be split between them.
CutRule = Callable[[np.ndarray, np.ndarray], np.ndarray]

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of each segment. An empty segment sums to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def count_pairs(
    segment_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (segment id, 32-bit code) pairs and their counts."""
    pairs = np.sort(segment_ids << 32 | codes)
    run_starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    return (
        pairs[run_starts] >> 32,
        pairs[run_starts] & 0xFFFFFFFF,
        np.diff(run_starts, append=len(pairs)),
    )


def iter_batch_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive (start, stop) ranges of total size at most `limit`, or one larger item."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, stop
        start = stop


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def append_to_lists(lists: pa.ListArray, value: int) -> pa.ListArray:
    """Append `value` to every list."""
    offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
    values = np.insert(lists.flatten().to_numpy(), offsets[1:], value)
    return to_list_array(values, offsets + np.arange(len(offsets)))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and each text's offset into them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets; the inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words of a text batch, so expensive work runs on `distinct` only."""

    distinct: pa.Array
    codes: np.ndarray  # index into `distinct` for each word of each text
    offsets: np.ndarray  # start offset into `codes` for each text

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace, dropping empty tokens."""
        split = pc.ascii_split_whitespace(texts)
        tokens = split.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        offsets = lengths_to_offsets(non_empty)[
            lengths_to_offsets(split.value_lengths().to_numpy())
        ]
        return cls._of(tokens if non_empty.all() else tokens.filter(non_empty), offsets)

    @classmethod
    def cut(cls, texts: pa.Array, rule: CutRule) -> Self:
        """Split texts wherever `rule` allows. The split is lossless and preserves whitespace."""
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = rule(data[:-1], data[1:])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).view(pa.large_string())
        return cls._of(words, np.searchsorted(boundaries, offsets))

    @classmethod
    def _of(cls, words: pa.Array, offsets: np.ndarray) -> Self:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def total(self, counts_by_code: np.ndarray) -> np.ndarray:
        """Given one count per distinct word, sum the counts over each text's words."""
        return sum_segments(counts_by_code.astype(np.int64)[self.codes], self.offsets)

    def concatenate(self, lists_by_code: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct word, concatenate the lists of each text's words."""
        lists = lists_by_code.take(self.codes)
        return to_list_array(
            lists.flatten(),
            lengths_to_offsets(lists.value_lengths().to_numpy())[self.offsets],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return hashes[self.codes]


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each word n-gram.

    A text with fewer than `ngram_size` words yields a single n-gram, unless it is empty.
    """
    segment_ids = offsets_to_segment_ids(offsets)
    remaining = offsets[1:][segment_ids] - np.arange(len(hashes))
    ngram_hashes = hashes.copy()
    for step in range(1, ngram_size):
        ngram_hashes = (ngram_hashes ^ ngram_hashes >> np.uint64(29)) * _GOLDEN_RATIO
        ngram_hashes[:-step] += hashes[step:] * (remaining[:-step] > step)
    is_complete = remaining >= np.minimum(np.diff(offsets), ngram_size)[segment_ids]
    return segment_ids[is_complete], ngram_hashes[is_complete]
