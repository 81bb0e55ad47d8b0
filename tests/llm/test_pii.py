"""All names, numbers, addresses and secrets in these tests are synthetic."""

import hashlib
import random
import re
from itertools import islice

import numpy as np
import pytest

from commerce_mart.llm import jobs
from commerce_mart.llm.pii import default_span_model, detect_pii
from commerce_mart.llm.pii_examples import generate_synthetic_examples
from commerce_mart.llm.pii_features import TOKEN_PATTERN, build_lattice
from commerce_mart.llm.pii_patterns import find_pattern_spans
from commerce_mart.llm.semi_crf import FEATURE_COUNT, SemiCrf
from commerce_mart.llm.tables import read_documents
from tests.llm.support import documents, make_edge_case_rows, prose
from tests.support import collect_sorted_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def reference_spans(text):
    def is_valid(pii_type, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn_sum = sum(
            sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
        )
        if pii_type == "ip":
            return max(map(int, match.split("."))) <= 255
        if pii_type == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return pii_type == "email" or 9 <= len(digits) <= 15

    spans = [
        (pii_type, *match.span())
        for pii_type, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def enumerate_segmentations(num_tokens, num_entity_types):
    """Yield every segmentation as a list of (start, stop, label), limiting label 0 to single tokens."""
    if num_tokens == 0:
        yield []
    for start in range(num_tokens):
        for label in range(0 if start == num_tokens - 1 else 1, num_entity_types + 1):
            yield from (
                [*prefix, (start, num_tokens, label)]
                for prefix in enumerate_segmentations(start, num_entity_types)
            )


def reference_score(crf, lattice, segments):
    labels = [0, *(label for _, _, label in segments), 0]
    score = crf.transitions[labels[:-1], labels[1:]].sum(dtype=float)
    for start, stop, label in segments:
        features = [
            *lattice.first[0, start],
            *lattice.last[0, stop - 1],
            *lattice.inside[0, start:stop].ravel(),
            *lattice.whole[0, stop - 1, stop - start - 1],
        ]
        score += crf.weights[features, label - 1].sum(dtype=float) if label else 0
    return score


def make_random_crf(seed):
    rng = np.random.default_rng(seed)
    shapes = ((FEATURE_COUNT, 2), (3, 3))
    return SemiCrf(*(rng.normal(0, 0.3, shape).astype(np.float32) for shape in shapes))


def test_linear_time_search_matches_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"ab_@@..-+ ()é01",
        "25",
        "256",
        "1.2.",
        "4111 1111 ",
        "1111-1111",
        "+1 555 ",
        "x.y",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 14)))
        assert sorted(find_pattern_spans(text)) == sorted(reference_spans(text)), text


@pytest.mark.parametrize("seed", range(5))
def test_decode_returns_highest_scoring_segmentation(seed):
    crf = make_random_crf(seed)
    lattice = build_lattice(
        [list(TOKEN_PATTERN.finditer(text)) for text in ("a 1-b C", "x " * 9)]
    )
    best_segmentation = max(
        enumerate_segmentations(5, 2),
        key=lambda segments: reference_score(crf, lattice, segments),
    )
    decoded = [entity[1:] for entity in crf.decode(lattice) if entity[0] == 0]
    assert decoded == [segment for segment in best_segmentation if segment[2]]


def test_negative_log_likelihood_gradient_matches_finite_difference():
    crf = make_random_crf(0)
    perturbation = make_random_crf(1)
    lattice = build_lattice([[*TOKEN_PATTERN.finditer("a 1-b")]])
    gold_segments = [(0, 1, 0), (1, 3, 2), (3, 4, 2)]

    def compute_loss(step):
        perturbed_crf = SemiCrf(
            crf.weights + step * perturbation.weights,
            crf.transitions + step * perturbation.transitions,
        )
        scores = [
            reference_score(perturbed_crf, lattice, segments)
            for segments in enumerate_segmentations(4, 2)
        ]
        return np.logaddexp.reduce(scores) - reference_score(
            perturbed_crf, lattice, gold_segments
        )

    weight_grads, transition_grads = crf.slopes(
        lattice, [(0, *entity) for entity in gold_segments[1:]]
    )
    directional_derivative = (weight_grads * perturbation.weights).sum() + (
        transition_grads * perturbation.transitions
    ).sum()
    assert directional_derivative == pytest.approx(
        (compute_loss(0.01) - compute_loss(-0.01)) / 0.02, abs=2e-3
    )


def test_precision_and_recall_on_held_out_examples():
    texts, gold_spans = zip(*islice(generate_synthetic_examples(seed=1), 1_500))
    predicted_spans = default_span_model().spans(texts)
    true_positives = sum(
        len({*predicted} & {*gold})
        for predicted, gold in zip(predicted_spans, gold_spans)
    )
    assert true_positives >= 0.95 * max(
        sum(map(len, predicted_spans)), sum(map(len, gold_spans))
    )


def test_model_redacts_pii_missed_by_patterns_without_false_positives(spark):
    expected_redactions = {
        "😀 write to ana.lima@example.org today": "😀 write to <EMAIL> today",
        "write to ana [at] example [dot] org today": "write to <EMAIL> today",
        "you can reach us on (415) 555-0132 after six": "you can reach us on <PHONE> after six",
        "from 2001:db8::8a2e:7334 and 192.0.2.7.": "from <IP> and <IP>.",
        "paid with 4111 1111 1111 1111, thanks": "paid with <CARD>, thanks",
        'set token = "9f86d081884c7d659a2feaa0c55ad015" here': 'set token = "<SECRET>" here',
        "ask Dr. Maria Souza about it": "ask Dr. <PERSON> about it",
        "they live at 221 Baker Street now": "they live at <ADDRESS> now",
        "the SSN: 078-05-1120 is on file": "the SSN: <ID> is on file",
        "who was born on 1984-03-12 in town": "who was born on <BIRTHDATE> in town",
    }
    non_pii_texts = [
        "released on 2024-03-12 as version 2.0.1",
        "order 123456789 cost $1,299.00 in 2019",
        "the name of the street is long",
        "999.1.2.3 is no address",
        "The end.\n1219538112535717 Fails its check",
    ]
    expected_redactions |= dict(zip(non_pii_texts, non_pii_texts))
    docs_df = documents(spark, enumerate(expected_redactions))
    redacted_df = detect_pii(docs_df, default_span_model(), redact=True, keep=["text"])
    assert (
        dict(collect_sorted_rows(redacted_df, "text", "redacted"))
        == expected_redactions
    )


def test_each_span_is_detected_once_in_long_dense_text():
    pii_dense_text = "call (415) 555-0132 or else " * 300
    text = prose(random.Random(0), 50_000, "bcfguy") + " " + pii_dense_text
    (spans,) = default_span_model().spans([text])
    assert [text[start:end] for _, start, end in spans] == ["(415) 555-0132"] * 300


def test_job_reports_all_pattern_spans_and_ignores_plain_prose(spark, sample_dir):
    report_df = jobs.report_pii(spark, sample_dir).join(
        read_documents(spark, sample_dir), "doc_id"
    )
    for row in report_df.collect():
        spans = reference_spans(row.text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == pii_type for span in spans) for pii_type in PATTERNS
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]", row.text) or not row.spans


def test_handles_edge_case_rows_long_tokens_and_empty_input(
    spark, odd_documents, no_documents
):
    model = default_span_model()
    assert len(detect_pii(odd_documents, model, redact=True).collect()) == len(
        make_edge_case_rows()
    )
    pathological_texts = [
        "7" * 200_000,
        "a" * 200_000 + "@",
        "0" * 9_000 + ".1.2.3",
        None,
    ]
    pii_df = detect_pii(documents(spark, enumerate(pathological_texts)), model)
    pattern_spans_df = pii_df.selectExpr("doc_id", "inline(spans)").filter(
        "not learned"
    )
    assert collect_sorted_rows(pattern_spans_df) == [(2, "ip", 0, 9_006, False)]
    assert detect_pii(no_documents, model).count() == 0
