"""Tokenisation and span feature extraction for PII detection.

Features use token shapes and a few cue words rather than name lists or a vocabulary, so they
generalise across languages.
"""

import re
import zlib
from collections.abc import Sequence

import numpy as np

from commerce_mart.llm.pii_patterns import LUHN_DOUBLED
from commerce_mart.llm.semi_crf import FEATURE_COUNT, Lattice, segment_starts

TOKEN_PATTERN = re.compile(r"[^\W_]+|\S")

# Cue words that precede or occur within PII, plus those that indicate non-PII numbers.
CUES = {
    "title": "mr mrs ms miss dr prof herr frau mme monsieur madame señor señora sra",
    "name": "name signed nombre nom",
    "phone": "phone tel telephone call mobile fax telefon téléphone teléfono",
    "card": "card visa mastercard karte carte tarjeta",
    "id": "ssn passport cpf dni",
    "secret": "token key apikey password passwd secret bearer",
    "birth": "born dob birthday geboren",
    "street": "street road avenue lane boulevard rd ave",
    "way": "rue calle avenida",
    "at": "at",
    "dot": "dot",
    "domain": "com org net edu gov",
    "reference": "order invoice isbn version commit checksum ref page",
}

_WORD_TO_CUE = {word: cue for cue, words in CUES.items() for word in words.split()}
_HEX = re.compile(r"[0-9a-f]+|[0-9A-F]+")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_lattice(windows: Sequence[Sequence[re.Match]]) -> Lattice:
    """Build the feature lattice for all candidate spans in the given token windows."""
    lengths = np.array([len(window) for window in windows])
    token_attrs = np.zeros((len(windows), lengths.max() + 1, 8), np.uint64)
    attrs_by_word = {
        word: _extract_token_attributes(word)
        for word in {t[0] for window in windows for t in window}
    }
    for row, window in zip(token_attrs, windows):
        prev_chars = (t.string[t.start() - 1 : t.start()] for t in window)
        row[: len(window)] = [
            (*attrs_by_word[t[0]], bool(c.strip())) for t, c in zip(window, prev_chars)
        ]
    shape, coarse_shape, cue, digits, exceeds_octet, luhn, luhn_shifted, no_space = (
        np.moveaxis(token_attrs, -1, 0)
    )

    num_tokens = token_attrs.shape[1]
    starts = segment_starts(num_tokens).clip(0)
    length_idx = (
        np.arange(starts.shape[1], dtype=np.uint64) + np.zeros_like(shape)[:, :, None]
    )

    def shift(values: np.ndarray, offset: int) -> np.ndarray:
        return np.pad(values, ((0, 0), (4, 4)))[:, 4 + offset : 4 + offset + num_tokens]

    def sum_spans(values: np.ndarray) -> np.ndarray:
        prefix_sums = values.cumsum(axis=1)
        return prefix_sums[:, :, None] - (prefix_sums - values)[:, starts]

    def hash_spans(values: np.ndarray) -> np.ndarray:
        """Hash each span's ordered values together with its whitespace positions."""
        token_hashes = _combine_hashes(
            length_idx,
            values[:, starts],
            shift(no_space, 1)[:, starts] * (length_idx > 0),
        )
        return token_hashes.cumsum(axis=2)

    preceding_cue = np.zeros_like(cue)
    for offset in range(-4, 0):
        preceding_cue = np.where(shift(cue, offset), shift(cue, offset), preceding_cue)
    odd_parity = digits.cumsum(axis=1) % 2 == 1
    checksum = np.where(
        odd_parity[:, :, None],
        sum_spans(np.where(odd_parity, luhn, luhn_shifted)),
        sum_spans(np.where(odd_parity, luhn_shifted, luhn)),
    )
    digit_count = sum_spans(digits).clip(max=25)
    context = preceding_cue[:, starts]
    is_luhn_valid = (digit_count >= 12) & (checksum % 10 == 0)
    token_class = np.where(cue, cue, coarse_shape)
    shape_hash = hash_spans(shape)
    class_hash = hash_spans(token_class)
    return Lattice(
        lengths,
        first=_hash_features(
            1,
            (shape,),
            (token_class,),
            (preceding_cue,),
            (no_space, shift(token_class, -1)),
            (shift(token_class, -2), shift(token_class, -1)),
            (no_space, shift(no_space, -1), shift(digits, -2) > 0),
        ),
        last=_hash_features(
            2,
            (shape,),
            (token_class,),
            (shift(no_space, 1), shift(token_class, 1)),
            (shift(no_space, 1), shift(no_space, 2), shift(digits, 2) > 0),
        ),
        inside=_hash_features(3, (token_class, no_space)),
        whole=_hash_features(
            4,
            (length_idx,),
            (shape_hash,),
            (shape_hash, context),
            (class_hash,),
            (class_hash, context),
            (class_hash, sum_spans(exceeds_octet) > 0),
            (digit_count, context),
            (digit_count, is_luhn_valid),
            (shape_hash, is_luhn_valid),
            (class_hash, is_luhn_valid, context),
        ),
    )


def _extract_token_attributes(token: str) -> tuple[int, ...]:
    """Return the token's numeric attributes.

    These are the hashed fine shape, coarse shape and cue, the digit count, whether it is a number
    too long or too large for an IPv4 octet, and the Luhn sums for both digit alignments.
    """
    if token.isascii() and token.isdigit():
        coarse_shape, length = "0", min(len(token), 20)
    elif token.isalpha():
        coarse_shape = (
            "a"
            if token.islower()
            else "Aa" if token.istitle() else "A" * token.isupper()
        )
        length = min(len(token), 3)
    elif token.isalnum():
        coarse_shape, length = "a0" if len(token) < 8 else "a0a0", len(
            token
        ).bit_length()
    else:
        coarse_shape, length = token, 1
    shape = f"{coarse_shape} {length} {coarse_shape.startswith('a0') and bool(_HEX.fullmatch(token))}"
    cue = _WORD_TO_CUE.get(token.lower(), "")
    digits = [int(digit) for digit in token[::-1]] if coarse_shape == "0" else []
    doubled = [LUHN_DOUBLED[digit] for digit in digits]
    return (
        *(zlib.crc32(name.encode()) for name in (shape, f"<{coarse_shape}>", cue)),
        len(digits),
        bool(digits) and (len(digits) > 3 or int(token) > 255),
        sum(digits[::2]) + sum(doubled[1::2]),
        sum(doubled[::2]) + sum(digits[1::2]),
    )


def _hash_features(group_id: int, *templates: tuple[np.ndarray, ...]) -> np.ndarray:
    hashes = [
        _combine_hashes(100 * group_id + idx, *parts)
        for idx, parts in enumerate(templates)
    ]
    return (np.stack(hashes, axis=-1) & np.uint64(FEATURE_COUNT - 1)).astype(np.intp)


def _combine_hashes(seed: int | np.ndarray, *parts: np.ndarray) -> np.ndarray:
    hashes = seed << 40
    for part in parts:
        hashes = (hashes + part.astype(np.uint64, copy=False) + 1) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes
