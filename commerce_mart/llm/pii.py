"""Detect and redact personally identifiable information (PII).

Regex patterns detect fixed-format PII, and their spans are always retained. A semi-Markov CRF adds
free-form and context-dependent entities: obfuscated email addresses, local phone numbers, IPv6 and
postal addresses, ID and account numbers, secrets, names with titles and birth dates.

Each of these contains or closely follows an anchor: a digit, an at sign or a cue word. The full
text is scanned for anchors, and the spans around every anchor are the model's candidates.
"""

import random
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import islice
from typing import NamedTuple, Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from commerce_mart.llm.execution import map_texts
from commerce_mart.llm.pii_examples import Example, generate_synthetic_examples
from commerce_mart.llm.pii_features import CUES, TOKEN_PATTERN, build_lattice
from commerce_mart.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from commerce_mart.llm.semi_crf import MAX_SEGMENT_LENGTH, Lattice, Segment, SemiCrf

PII_KINDS = (*PATTERN_KINDS, "id", "iban", "secret", "person", "address", "birthdate")
TRAINING_EXAMPLES = 8_000

_ANCHOR_WORDS = "|".join(
    " ".join(CUES[cue] for cue in ("title", "name", "dot")).split()
)
_ANCHOR = re.compile(rf"(?i)[0-9@]+|[\[(]at[\])]|\b(?:{_ANCHOR_WORDS})\b")
_WORD_END = re.compile(r"\S*")
_CONTEXT_CHARS = 80
_WINDOW_TOKENS = 120
_MARGIN_TOKENS = MAX_SEGMENT_LENGTH + 5
_WINDOW_BATCH_SIZE = 64
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "learned": pa.bool_(),
        }
    )
)


class _Window(NamedTuple):
    """Tokens decoded as one sequence. Only spans starting at a token index in `own` are emitted."""

    row: int
    tokens: list[re.Match]
    own: range


@dataclass(frozen=True)
class SpanModel:
    crf: SemiCrf

    @classmethod
    def fit(
        cls, examples: Iterable[Example], max_examples: int = TRAINING_EXAMPLES
    ) -> Self:
        """Train on at most `max_examples` short texts annotated with PII_KINDS spans.

        Spans that are not token-aligned or exceed MAX_SEGMENT_LENGTH tokens are ignored.
        """
        non_empty = (
            example for example in examples if TOKEN_PATTERN.search(example[0])
        )
        # Batch texts of similar length together to reduce padding.
        by_length = sorted(
            islice(non_empty, max_examples),
            key=lambda e: len(TOKEN_PATTERN.findall(e[0])),
        )
        batches = list(_batched(by_length, _WINDOW_BATCH_SIZE))
        random.Random(0).shuffle(batches)
        return cls(SemiCrf.fit(map(_build_training_batch, batches), len(PII_KINDS)))

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        spans_by_row = [[] for _ in texts]
        windows = (
            window
            for row, text in enumerate(texts)
            for window in _iter_windows(row, text)
        )
        for batch in _batched(windows, _WINDOW_BATCH_SIZE):
            lattice = build_lattice([window.tokens for window in batch])
            for window_idx, start, stop, label in self.crf.decode(lattice):
                row, tokens, emit_range = batch[window_idx]
                if start in emit_range:
                    span = Span(
                        PII_KINDS[label - 1],
                        tokens[start].start(),
                        tokens[stop - 1].end(),
                    )
                    spans_by_row[row].append(span)
        return spans_by_row


@cache
def default_span_model() -> SpanModel:
    """Return the cached default model. The first call trains it on synthetic data in a few seconds."""
    return SpanModel.fit(generate_synthetic_examples(seed=0))


def detect_pii(
    docs: DataFrame,
    model: SpanModel,
    redact: bool = False,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns and each row's PII `spans`, sorted by start and then kind.

    Each span has kind, start, end and `learned`, which is false for regex matches. Model spans
    covered by a regex match are dropped. Null and empty texts have no spans. If `redact` is set, a
    `redacted` column holds the text with each span replaced by a tag such as <EMAIL>. Rows are
    processed independently with no shuffle: duplicates get the same spans, empty input no rows.
    """

    def detect_batch(texts: pa.Array) -> list[pa.Array]:
        anchored_texts = pc.if_else(
            pc.match_substring_regex(texts, _ANCHOR.pattern), texts, ""
        )
        candidate_texts = anchored_texts.to_pylist()
        spans = list(map(_merge_spans, candidate_texts, model.spans(candidate_texts)))
        columns = [pa.array(spans, _SPANS_TYPE)]
        if redact:
            columns.append(
                pa.array(map(_redact_spans, texts.to_pylist(), spans), pa.string())
            )
        return columns

    schema = "spans array<struct<kind: string, start: int, end: int, learned: boolean>>"
    return map_texts(
        docs, detect_batch, f"{schema}, redacted string" if redact else schema, keep
    )


def _merge_spans(text: str, learned: list[Span]) -> list[tuple]:
    pattern_spans = find_pattern_spans(text)
    candidates = [(*span, False) for span in pattern_spans] + [
        (*span, True) for span in learned
    ]
    candidates.sort(key=lambda span: (span[1], span[3]))
    spans, max_pattern_end = [], 0
    for kind, start, end, is_learned in candidates:
        if not is_learned:
            max_pattern_end = max(max_pattern_end, end)
        if not is_learned or end > max_pattern_end:
            spans.append((kind, start, end, is_learned))
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _iter_windows(row: int, text: str) -> Iterator[_Window]:
    """Yield token windows around the anchors, splitting long ranges into overlapping windows."""
    for start, stop in _iter_anchor_ranges(text):
        tokens, emit_start = [], 0
        for token in TOKEN_PATTERN.finditer(text, start, stop):
            if len(tokens) == _WINDOW_TOKENS:
                yield _Window(
                    row, tokens, range(emit_start, _WINDOW_TOKENS - _MARGIN_TOKENS)
                )
                tokens = tokens[-2 * _MARGIN_TOKENS :]
                emit_start = _MARGIN_TOKENS
            tokens.append(token)
        yield _Window(row, tokens, range(emit_start, len(tokens)))


def _iter_anchor_ranges(text: str) -> Iterator[tuple[int, int]]:
    start = stop = 0
    for anchor in _ANCHOR.finditer(text):
        if anchor.start() - _CONTEXT_CHARS > stop:
            if stop:
                yield start, stop
            start = anchor.start() - _CONTEXT_CHARS
        if anchor.end() + _CONTEXT_CHARS > stop:
            stop = _WORD_END.match(text, anchor.end() + _CONTEXT_CHARS).end()
    if stop:
        yield start, stop


def _build_training_batch(examples: list[Example]) -> tuple[Lattice, list[Segment]]:
    windows = [list(TOKEN_PATTERN.finditer(text)) for text, _ in examples]
    entities = []
    for window_idx, (tokens, (_, spans)) in enumerate(zip(windows, examples)):
        starts = {token.start(): token_idx for token_idx, token in enumerate(tokens)}
        stops = {token.end(): token_idx + 1 for token_idx, token in enumerate(tokens)}
        entities += (
            (window_idx, starts[start], stops[end], 1 + PII_KINDS.index(kind))
            for kind, start, end in spans
            if start in starts
            and end in stops
            and stops[end] - starts[start] <= MAX_SEGMENT_LENGTH
        )
    return build_lattice(windows), entities


def _batched(items: Iterable, size: int) -> Iterator[list]:
    iterator = iter(items)
    while batch := list(islice(iterator, size)):
        yield batch
