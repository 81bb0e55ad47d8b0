"""A word-level cache for the `tokenizers` library, so each distinct word is encoded only once.

A tokenizer splits text with a pre-tokenization pattern and encodes each part independently. Text
can therefore be split wherever the pattern always splits, regardless of context, and the token IDs
of the words concatenated. These safe split points are known for the two common patterns. Any other
tokenizer falls back to encoding whole texts.
"""

import json
import os
import re
import string
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from commerce_mart.llm.arrays import (
    WordBatch,
    iter_batch_ranges,
    to_list_array,
    lengths_to_offsets,
)

CACHE_BYTES = 64 << 20
_BYTES_PER_CALL = 1 << 17
# Neither pattern splits a matching word, and each of its characters is normalised independently.
_PLAIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]*")

# Config of tokenizers that lowercase text, drop whitespace and add end-of-word markers.
_WORD_LEVEL_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


class CachingTokenizer:
    """Produces the IDs of `encode(text, add_special_tokens=False)`, without truncation or padding.

    The cache stops growing at CACHE_BYTES, by which point it already contains the frequent words.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self.splits_locally = _has_context_independent_splits(config)
        self.added_tokens = [token["content"] for token in config["added_tokens"]]
        self._definition = definition
        self._may_cut = _build_safe_split_table(self.added_tokens) & self.splits_locally
        self._library = None
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    @classmethod
    def from_file(cls, path: str) -> Self:
        return cls(Path(path).read_text(encoding="utf-8"))

    def on_workers(self, spark: SparkSession) -> Callable[[], Self]:
        """Return a getter for the worker-local tokenizer, whose cache is reused across tasks."""
        cls = type(self)
        broadcast = spark.sparkContext.broadcast({"definition": self._definition})

        def get_worker_tokenizer() -> Self:
            if "tokenizer" not in broadcast.value:
                # Spark already runs a task on every core.
                os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
                broadcast.value["tokenizer"] = cls(broadcast.value["definition"])
            return broadcast.value["tokenizer"]

        return get_worker_tokenizer

    @property
    def library(self) -> Tokenizer:
        if self._library is None:
            self._library = Tokenizer.from_str(self._definition)
            self._library.no_truncation()
            self._library.no_padding()
        return self._library

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = self._cut(texts)
        return words.concatenate(self._look_up(words.distinct))

    def count(self, texts: pa.Array) -> np.ndarray:
        words = self._cut(texts)
        return words.total(self._look_up(words.distinct).value_lengths().to_numpy())

    def _cut(self, texts: pa.Array) -> WordBatch:
        can_split = self._may_cut.ravel()
        return WordBatch.cut(
            texts, lambda left, right: can_split[left.astype("u2") << 8 | right]
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # Build the hash table on the batch, which is much smaller than the cache.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        ranges = iter_batch_ranges(
            pc.binary_length(new_words).to_numpy(), _BYTES_PER_CALL
        )
        ids = pa.concat_arrays(
            [self._ids, *(self._ask(new_words[start:stop]) for start, stop in ranges)]
        )
        if ids.nbytes + self._words.nbytes + new_words.nbytes <= CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _ask(self, words: pa.Array) -> pa.ListArray:
        """Encode uncached words. Plain words go directly to the model, which is 3x as fast."""
        encode = self.library.encode_batch_fast
        tokenize = self.library.model.tokenize
        translation_table = self._plain_spellings()

        def encode_word(word: str) -> list[int]:
            if translation_table and _PLAIN_WORD.fullmatch(word):
                return [
                    token.id for token in tokenize(word.translate(translation_table))
                ]
            return encode([word], add_special_tokens=False)[0].ids

        token_ids = list(map(encode_word, words.to_numpy(zero_copy_only=False)))
        offsets = lengths_to_offsets(np.fromiter(map(len, token_ids), np.int64))
        return to_list_array(
            np.fromiter(chain.from_iterable(token_ids), np.int32), offsets
        )

    def _plain_spellings(self) -> dict[int, str]:
        """Map plain-word characters to their normalised, pre-tokenized form; empty if unsafe."""
        if not self.splits_locally or any(
            map(_PLAIN_WORD.fullmatch, self.added_tokens)
        ):
            return {}
        normalise = (
            self.library.normalizer.normalize_str if self.library.normalizer else str
        )
        pre_tokenize = self.library.pre_tokenizer.pre_tokenize_str
        chars = filter(_PLAIN_WORD.fullmatch, map(chr, range(256)))
        return {
            ord(c): "".join(part for part, _ in pre_tokenize(normalise(c)))
            for c in chars
        }


def _has_context_independent_splits(config: dict) -> bool:
    """Return whether the tokenizer's splits are known to be independent of preceding text."""
    normaliser = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = (
        not normaliser
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    is_word_level = (
        normaliser.get("normalizers") == _WORD_LEVEL_NORMALISERS
        and pre_tokenizer.get("pretokenizers") == _WORD_LEVEL_PRE_TOKENIZERS
    )
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    needs_context = any(
        token[flag] for token in config["added_tokens"] for flag in flags
    )
    return (
        (is_byte_level or is_word_level)
        and not needs_context
        and not config["model"].get("dropout")
    )


def _build_safe_split_table(added_tokens: list[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that both patterns always split."""
    can_split = np.zeros((256, 256), bool)
    whitespace_last_bytes = {
        chr(c).encode()[-1] for c in range(0x3001) if chr(c).isspace()
    }
    non_whitespace_bytes = sorted(set(range(0x21, 0xC0)) - whitespace_last_bytes)
    can_split[np.ix_(non_whitespace_bytes, list(b" \n"))] = True
    can_split[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    for token in map(str.encode, added_tokens):
        can_split[list(token[:-1]), list(token[1:])] = False
    return can_split
