"""Exact token counts, with large documents encoded in overlapping chunks.

The tokenizers library needs about 100 times a text's size in memory, so large documents are
encoded one chunk at a time. Chunks start and end at arbitrary characters, so their first and last
tokens may be wrong. Adjacent chunks are therefore spliced at a shared boundary between pre-tokens
(the spans that are encoded independently), which is provably also a boundary in the full text:

- The left chunk is correct up to the boundary, because the pre-tokenizer pattern looks no further
  ahead than the next pre-token or an added token, and the boundary precedes these.
- The right chunk is correct from the boundary onwards, because the pattern has no lookbehind.

If an overlap has no shared boundary, e.g. inside a very long word, it is doubled until it has one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from commerce_mart.llm.execution import map_texts
from commerce_mart.llm.word_cache import CachingTokenizer

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 128


def count_tokens(
    docs: DataFrame,
    tokenizer: CachingTokenizer,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns, n_bytes and n_tokens for each row, without a shuffle.

    BOS and EOS tokens are not counted, and both counts are 0 for null or empty text. Duplicate rows
    are counted separately, and empty input returns no rows. Texts that fit in one chunk need no
    offsets and are counted from the cache. If the tokenizer's boundaries cannot be guaranteed, all
    texts are counted that way.
    """
    if chunk_chars < 1 or overlap_chars < 1:
        raise ValueError("chunks and overlaps need at least one character")
    get_worker_tokenizer = tokenizer.on_workers(docs.sparkSession)

    def count_batch(texts: pa.Array) -> list:
        tokenizer = get_worker_tokenizer()
        needs_chunking = (
            pc.utf8_length(texts).to_numpy() > chunk_chars
        ) & tokenizer.splits_locally
        token_counts = tokenizer.count(pc.if_else(needs_chunking, "", texts))
        for i in np.flatnonzero(needs_chunking):
            token_counts[i] = count_in_chunks(
                texts[i].as_py(), tokenizer, chunk_chars, overlap_chars
            )
        return [pc.binary_length(texts).cast(pa.int64()), token_counts]

    return map_texts(docs, count_batch, "n_bytes bigint, n_tokens bigint", keep)


@dataclass(frozen=True)
class _Chunk:
    stop: int
    token_count: int
    boundaries: (
        np.ndarray
    )  # pre-token start offsets in the text, excluding unstable trailing ones
    tokens_before: np.ndarray  # number of tokens in the chunk before each boundary

    def tokens_up_to(self, boundary: int) -> int:
        return int(self.tokens_before[np.searchsorted(self.boundaries, boundary)])


def count_in_chunks(
    text: str, tokenizer: CachingTokenizer, chunk_chars: int, overlap_chars: int
) -> int:
    """Count the tokens in `text`, holding only two chunks in memory at a time."""
    splice_offset = total_tokens = skipped_tokens = 0
    overlap = overlap_chars
    left = _encode(text, 0, chunk_chars, tokenizer)
    while left.stop < len(text):
        right = _encode(
            text,
            max(splice_offset, left.stop - overlap),
            left.stop + chunk_chars,
            tokenizer,
        )
        shared_boundaries = np.intersect1d(left.boundaries, right.boundaries)
        if len(shared_boundaries) and shared_boundaries[-1] > splice_offset:
            splice_offset = int(shared_boundaries[-1])
            total_tokens += left.tokens_up_to(splice_offset) - skipped_tokens
            left = right
            skipped_tokens = right.tokens_up_to(splice_offset)
            overlap = overlap_chars
        else:
            overlap *= 2
            left = _encode(text, splice_offset, left.stop + overlap, tokenizer)
            skipped_tokens = 0
    return total_tokens + left.token_count - skipped_tokens


def _encode(text: str, start: int, stop: int, tokenizer: CachingTokenizer) -> _Chunk:
    encoding = tokenizer.library.encode(text[start:stop], add_special_tokens=False)
    spans = start + np.array(encoding.offsets, np.int64).reshape(-1, 2)
    pretoken_starts = np.flatnonzero(np.diff(encoding.word_ids)) + 1
    # Normalisation can expand one character across two pre-tokens; never split between those.
    pretoken_starts = pretoken_starts[
        spans[pretoken_starts, 0] >= spans[pretoken_starts - 1, 1]
    ]
    max_added_token_len = max(map(len, tokenizer.added_tokens), default=0)
    stable_starts = pretoken_starts[
        spans[pretoken_starts, 0] <= stop - max_added_token_len
    ][:-2]
    return _Chunk(stop, len(spans), spans[stable_starts, 0], stable_starts)
