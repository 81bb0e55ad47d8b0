"""An array-backed SentencePiece BPE model for batch encoding and decoding.

Supports models with identity normalization, a dummy space prefix and byte fallback. The
sentencepiece library is only used to load the model file on the driver.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from commerce_mart.llm.arrays import (
    WordBatch,
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    append_to_lists,
)
from commerce_mart.llm.merges import ABSORBED, MergeTable

SPACE_MARK = "▁"

# Python decodes each invalid UTF-8 byte to one of these surrogates; SentencePiece emits U+FFFD.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)


@dataclass(frozen=True)
class PieceModel:
    """Lookup tables for a SentencePiece BPE model.

    A symbol is either a piece id or `size` plus the code point of an out-of-vocabulary character.
    """

    size: int
    end_id: int
    symbol_of_character: np.ndarray
    neighbours: np.ndarray  # code point pairs that are adjacent in at least one piece
    merges: MergeTable
    id_of_byte: np.ndarray
    is_control: np.ndarray
    surfaces: (
        pa.Array
    )  # decoded bytes for each id, followed by their start-of-text variants

    @classmethod
    def of(cls, processor) -> Self:
        """Build the lookup tables from a `sentencepiece.SentencePieceProcessor`."""
        vocab_size = processor.vocab_size()
        pieces, byte_ids, surfaces = {}, {}, []
        for piece_id in range(vocab_size):
            text = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                byte_ids[int(text[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(text[3:-1]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                pieces[text] = piece_id
                surfaces.append(text.encode())
        if len(byte_ids) != 256 or any(" " in text.lstrip(" ") for text in pieces):
            raise ValueError(
                "the model must have byte pieces, and no piece may span two words"
            )

        def get_symbol(text: str) -> int | None:
            return pieces.get(text, vocab_size + ord(text) if len(text) == 1 else None)

        scores = {
            piece_id: processor.get_score(piece_id) for piece_id in pieces.values()
        }
        ranks = {
            score: rank
            for rank, score in enumerate(sorted({*scores.values()}, reverse=True))
        }
        merges = {
            pair: (ranks[scores[piece_id]], piece_id)
            for text, piece_id in pieces.items()
            for split_idx in range(1, len(text))
            if None
            not in (
                pair := (get_symbol(text[:split_idx]), get_symbol(text[split_idx:]))
            )
        }
        max_code_point = max(ord(text) for text in pieces if len(text) == 1)
        bigrams = {ord(a) << 32 | ord(b) for text in pieces for a, b in pairwise(text)}
        start_surfaces = [
            s.removeprefix(b" ") if i in scores else s for i, s in enumerate(surfaces)
        ]
        return cls(
            size=vocab_size,
            end_id=processor.eos_id(),
            symbol_of_character=np.array(
                [get_symbol(chr(c)) for c in range(max_code_point + 1)], np.int32
            ),
            neighbours=np.array(sorted(bigrams)),
            merges=MergeTable.of(merges),
            id_of_byte=np.array([byte_ids[value] for value in range(256)], np.int32),
            is_control=np.array(
                [processor.is_control(piece_id) for piece_id in range(vocab_size)]
            ),
            surfaces=pa.array(surfaces + start_surfaces, pa.large_binary()),
        )

    def encode(self, texts: pa.Array, add_end: bool = True) -> pa.ListArray:
        """Encode each text to token ids. An empty text yields only the EOS id, if requested."""
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        words = WordBatch.cut(
            prefixed, lambda before, after: (before != 32) & (after == 32)
        )
        ids = words.concatenate(self._encode_words(words.distinct))
        return append_to_lists(ids, self.end_id) if add_end else ids

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, replacing invalid UTF-8 bytes with U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.int32)
        if ((ids < 0) | (ids >= self.size)).any():
            raise ValueError("an id is null or outside the vocabulary")
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        is_control = self.is_control[ids]

        # A control token ends a byte sequence, so a UTF-8 continuation byte after it is invalid.
        after_control = np.flatnonzero(is_control[:-1]) + 1
        is_continuation = np.isin(ids[after_control], self.id_of_byte[0x80:0xC0])
        ids[after_control[is_continuation]] = self.id_of_byte[0xFF]

        content_idx = np.append(np.flatnonzero(~is_control), len(ids))
        first_content_idx = content_idx[np.searchsorted(content_idx, offsets[:-1])]
        ids[first_content_idx[first_content_idx < offsets[1:]]] += self.size

        data, id_offsets = to_byte_buffer(self.surfaces.take(ids))
        texts = to_binary_array(data, id_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [text.translate(_INVALID_BYTE_REPLACEMENTS) for text in escaped],
                pa.string(),
            )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(words)
        is_lead_byte = data & 0xC0 != 0x80
        byte_to_char = np.cumsum(is_lead_byte) - 1
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.int32
        )
        lookup = self.symbol_of_character
        symbols = np.where(
            code_points < len(lookup),
            lookup.take(code_points, mode="clip"),
            self.size + code_points,
        )

        # Split between characters that are never adjacent in a piece, as no merge can join them.
        pairs = code_points[:-1].astype(np.int64) << 32 | code_points[1:]
        is_start = np.ones(len(code_points), bool)
        is_start[1:] = (
            self.neighbours.take(self.neighbours.searchsorted(pairs), mode="clip")
            != pairs
        )
        is_start[byte_to_char[offsets[:-1]]] = True

        merged = self.merges.merge(symbols, is_start)[byte_to_char]
        is_byte_fallback = merged >= self.size
        output_mask = is_byte_fallback | is_lead_byte & (merged != ABSORBED)
        ids = np.where(is_byte_fallback, self.id_of_byte[data], merged)[output_mask]
        return to_list_array(ids, lengths_to_offsets(output_mask)[offsets])
