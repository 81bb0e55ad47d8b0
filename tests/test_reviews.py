"""Test the review fact table and sentiment scorers with synthetic messages and model responses."""

import io
import json
import urllib.error
import urllib.request
import uuid
from functools import partial
from itertools import islice

import pytest

from commerce_mart.functions.sentiment import Lexicon
from commerce_mart.inference import batch
from commerce_mart.inference.backends import HttpBackend
from commerce_mart.inference.batch import BatchModel, ModelOutageError, score_with_model
from commerce_mart.mart import reviews
from commerce_mart.plans import curated, scoring
from commerce_mart.sources.tables import read_snapshot
from tests.support import (
    create_input_df,
    count_input_records,
    collect_sorted_rows,
    write_tables,
)

SENTIMENT_COLUMNS = ("ai_sentiment", "ai_sentiment_score", "ai_topics")
MODEL_RESPONSE = '{"sentiment": "positive", "score": 0.9, "topics": ["cor", "troca"]}'


def make_review_rows(*messages):
    return [
        {"review_id": f"r{n:03}", reviews.MESSAGE_COL: text}
        for n, text in enumerate(messages)
    ]


def create_reviews_df(spark, *messages):
    return create_input_df(spark, "raw_order_reviews", make_review_rows(*messages))


def collect_sentiment_results(fact_df):
    return [
        row[1:] for row in collect_sorted_rows(fact_df, "review_id", *SENTIMENT_COLUMNS)
    ]


@pytest.fixture
def calls(tmp_path):
    """Return two functions: one records a call from a Spark task, the other lists recorded calls."""
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def record_call(text):
        (calls_dir / uuid.uuid4().hex).write_text(text, encoding="utf-8")

    return record_call, lambda: sorted(
        path.read_text(encoding="utf-8") for path in calls_dir.iterdir()
    )


def test_lexicon_scoring_returns_label_score_and_topics(spark):
    fact_df = reviews.score_with_lexicon(
        create_reviews_df(
            spark,
            "Produto ótimo, entrega no prazo, bom preço.",
            "QUALIDADE RUIM E ATENDIMENTO PÉSSIMO.",
            "Embalagem boa, mas veio com defeito.",
            "bombom otimo, sem palavras conhecidas",
            "nada " * 3000 + "quebrado",
            "\t" * 18 + "bom",
            " " + "x" * 20 + " ",
            None,
        )
    )
    assert collect_sentiment_results(fact_df) == [
        ("positive", 0.73, "entrega, preço, produto"),
        ("negative", 0.73, "qualidade, atendimento"),
        ("neutral", 0.5, "embalagem"),
        ("neutral", 0.5, ""),
        ("negative", 0.62, ""),
        ("neutral", 0.5, ""),
        (None, None, None),
        (None, None, None),
    ]


def test_scoring_accepts_custom_lexicon(spark):
    english_lexicon = Lexicon(
        positive=("great",), negative=(), topics=("price", "size")
    )
    fact_df = reviews.score_with_lexicon(
        create_reviews_df(spark, "Great size, great price, ruim"), english_lexicon
    )
    assert collect_sentiment_results(fact_df) == [("positive", 0.73, "price, size")]


def test_scorer_is_called_once_per_eligible_message(spark, calls):
    record_call, get_calls = calls

    def scorer(message):
        record_call(message)
        return MODEL_RESPONSE if message.startswith("a") else "no idea"

    fact_df = reviews.score_with_function(
        create_reviews_df(spark, "a" * 21, "b" * 21, "short", None), scorer
    )
    assert (
        collect_sentiment_results(fact_df)
        == [("positive", 0.9, "cor, troca")] + [(None, None, None)] * 3
    )
    assert get_calls() == ["a" * 21, "b" * 21]


def test_scorer_calls_do_not_exceed_budget(spark, calls):
    record_call, get_calls = calls
    messages = [f"mensagem comprida número {n:02}" for n in range(40)]
    repartitioned_df = create_reviews_df(spark, *messages, "short").repartition(4)
    score_fn = partial(
        reviews.score_with_function,
        scorer=lambda message: record_call(message) or MODEL_RESPONSE,
    )
    assert (
        len(reviews.score_within_budget(repartitioned_df, 5, score_fn).collect()) == 41
    )
    assert get_calls() == messages[:5]


def test_reviews_over_budget_remain_unscored(spark):
    duplicates_df = create_input_df(
        spark, "raw_order_reviews", make_review_rows("x" * 21) * 3
    )
    fact_df = reviews.score_within_budget(duplicates_df, 2)
    assert collect_sorted_rows(fact_df, reviews.MESSAGE_COL, "ai_sentiment") == [
        ("x" * 21, "neutral"),
        ("x" * 21, "neutral"),
        ("x" * 21, None),
    ]


@pytest.mark.parametrize("budget", [0, 7, 150, 1_000])
def test_budgeted_scoring_preserves_all_reviews(spark, odd_dir, budget):
    raw_df = read_snapshot(spark, odd_dir).reviews
    fully_scored_df = reviews.score_with_lexicon(raw_df)
    fact_df = reviews.score_within_budget(raw_df, budget)
    assert collect_sorted_rows(fact_df, *reviews.REVIEW_COLUMNS) == collect_sorted_rows(
        fully_scored_df, *reviews.REVIEW_COLUMNS
    )
    scored_count, eligible_count = (
        df.filter("ai_sentiment is not null").count()
        for df in (fact_df, fully_scored_df)
    )
    assert scored_count == min(budget, eligible_count)


def test_model_is_called_once_per_prompt_and_retried_only_after_failure(
    spark, tmp_path, calls
):
    record_call, get_calls = calls

    def backend(prompt, *, max_tokens, temperature, fails_on=None):
        message = prompt.split('"')[1]
        record_call(f"{message[-1]} {len(message)} {max_tokens} {temperature}")
        if message[-1] == fails_on:
            raise TimeoutError
        return f"Claro!\n```json\n{MODEL_RESPONSE}\n```"

    raw_df = create_reviews_df(
        spark, "a" * 900, "a" * 900, "b" * 21, "\t" * 21, "short"
    )
    log_path = str(tmp_path / "log")
    scored_row = ("positive", 0.9, "cor, troca")
    skipped_rows = [("neutral", 0.5, ""), (None, None, None)]

    failing_model = BatchModel(
        partial(backend, fails_on="b"), log_path, tasks=1, prompts_per_task=1
    )
    fact_df = score_with_model(raw_df, failing_model)
    assert (
        collect_sentiment_results(fact_df)
        == collect_sentiment_results(fact_df)
        == [scored_row, scored_row, ("error", 0.0, ""), *skipped_rows]
    )
    assert get_calls() == ["a 900 400 0.1", "b 21 400 0.1"]

    fact_df = score_with_model(raw_df, BatchModel(backend, log_path))
    assert collect_sentiment_results(fact_df) == [
        scored_row,
        scored_row,
        scored_row,
        *skipped_rows,
    ]
    assert get_calls() == ["a 900 400 0.1", "b 21 400 0.1", "b 21 400 0.1"]


def test_non_text_response_fails_only_its_own_row(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", raw_order_reviews=make_review_rows("a" * 21, "b" * 21)
    )
    fact_df = scoring.hosted_model_scoring(
        spark,
        data_dir,
        lambda prompt, **_: {} if "aaa" in prompt else MODEL_RESPONSE,
        str(tmp_path),
    )
    assert collect_sentiment_results(fact_df) == [
        ("error", 0.0, ""),
        ("positive", 0.9, "cor, troca"),
    ]
    assert spark.read.parquet(str(tmp_path / "fact_reviews")).count() == 2


def test_model_outage_raises_and_preserves_existing_fact_table(
    spark, odd_dir, tmp_path
):
    def unreachable_backend(prompt, **_):
        raise ConnectionError

    original_rows = collect_sorted_rows(
        curated.fact_reviews(spark, odd_dir, str(tmp_path))
    )
    with pytest.raises(ModelOutageError, match="model calls failed"):
        scoring.hosted_model_scoring(spark, odd_dir, unreachable_backend, str(tmp_path))
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "fact_reviews")))
        == original_rows
    )

    fact_df = scoring.hosted_model_scoring(
        spark, odd_dir, lambda prompt, **_: MODEL_RESPONSE, str(tmp_path)
    )
    assert collect_sorted_rows(fact_df, *reviews.REVIEW_COLUMNS) == [
        row[:4] for row in original_rows
    ]


def test_requests_truncate_messages_only_when_limit_is_set(spark, tmp_path):
    data_dir = write_tables(tmp_path, raw_order_reviews=make_review_rows("ç" * 900))
    assert scoring.model_requests(spark, data_dir).first().prompt.count("ç") == 900
    assert scoring.model_requests(spark, data_dir, 30).first().prompt.count("ç") == 30


def create_prompts_df(spark, count):
    return spark.range(count).selectExpr("string(id) prompt")


def test_rows_read_do_not_increase_with_batch_count(spark, tmp_path):
    def count_rows_read(num_batches):
        model = BatchModel(
            lambda prompt, **_: prompt,
            f"{tmp_path}/{num_batches}",
            1,
            1,
            1_000 // num_batches,
        )
        return count_input_records(
            spark, lambda: model.ask(create_prompts_df(spark, 1_000))
        )

    assert 0 < count_rows_read(num_batches=10) == count_rows_read(num_batches=2)


def test_resumed_run_skips_completed_batches(spark, tmp_path, calls, monkeypatch):
    record_call, get_calls = calls
    model = BatchModel(
        lambda prompt, **_: record_call(prompt) or "", f"{tmp_path}/log", 1, 1, 10
    )
    iter_batches = batch._in_waves

    def interrupt_after_three_batches(prompts_df, num_batches):
        yield from islice(iter_batches(prompts_df, num_batches), 3)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(batch, "_in_waves", interrupt_after_three_batches)
        model.ask(create_prompts_df(spark, 80))
    assert 0 < len(get_calls()) < 80
    assert (
        model.ask(create_prompts_df(spark, 80)).filter("reply = ''").count()
        == len(get_calls())
        == 80
    )


def test_response_body_with_duplicate_keys_is_accepted(spark, tmp_path):
    text = json.dumps(MODEL_RESPONSE)
    bodies = [
        '{"id":"a","id":"b","content":[{"text":%s}],"usage":{"input_tokens":3,"x":1,"x":2}}'
        % text,
        '{"content":[{"type":"a","type":"b","text":%s},7]}' % text,
        '{"id":"a","id":"b","content":[{"text":5}]}',
        "{'id':'a','content':[{'text':%s}]}" % text,
        json.dumps({"content": [json.dumps({"text": MODEL_RESPONSE})]}),
    ]
    call_metadata = {"http_status": 200, "called_at": "2024-01-01 09:00:00"}
    data_dir = write_tables(
        tmp_path,
        raw_order_reviews=make_review_rows(*["x" * 21] * 5),
        model_replies=[
            {**call_metadata, "call_id": n, "review_id": f"r{n:03}", "body": body}
            for n, body in enumerate(bodies)
        ],
    )
    expected = [("positive", 0.9, "cor, troca")] * 2 + [("error", 0.0, "")] * 3
    assert (
        collect_sentiment_results(scoring.model_reply_parsing(spark, data_dir))
        == expected
    )
    assert (
        collect_sentiment_results(scoring.fact_reviews_from_replies(spark, data_dir))
        == expected
    )
    health_df = scoring.model_call_health(spark, data_dir)
    assert collect_sorted_rows(health_df, "outcome", "calls", "input_tokens") == [
        ("no_reply", 3, 0),
        ("scored", 2, 3),
    ]


@pytest.mark.parametrize(
    ("statuses", "succeeds"),
    [([200], True), ([429, 503, 200], True), ([400], False), ([500, 500, 500], False)],
)
def test_http_backend_retries_only_transient_errors(monkeypatch, statuses, succeeds):
    sent_payloads = []

    def fake_urlopen(request, timeout):
        sent_payloads.append(json.loads(request.data))
        if (status := statuses[len(sent_payloads) - 1]) != 200:
            raise urllib.error.HTTPError(request.full_url, status, "", {}, None)
        return io.BytesIO(b'{"content": [{"text": "oi"}]}')

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    backend = HttpBackend(
        "https://model.invalid",
        extra_fields={"model": "m"},
        retries=2,
        first_pause_seconds=0,
    )
    if succeeds:
        assert backend("olá", max_tokens=5, temperature=0.5) == "oi"
    else:
        with pytest.raises(urllib.error.HTTPError):
            backend("olá", max_tokens=5, temperature=0.5)
    user_message = {"role": "user", "content": "olá"}
    expected_payload = {
        "model": "m",
        "max_tokens": 5,
        "temperature": 0.5,
        "messages": [user_message],
    }
    assert sent_payloads == [expected_payload] * len(statuses)
