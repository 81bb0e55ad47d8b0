import json
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from commerce_mart.llm import jobs, token_counts, word_cache
from commerce_mart.llm.tables import read_documents, get_tokenizer_path
from commerce_mart.llm.token_counts import count_in_chunks, count_tokens
from commerce_mart.llm.word_cache import CachingTokenizer
from tests.llm.support import make_edge_case_texts, documents, make_edge_case_rows
from tests.support import assert_same_rows, collect_sorted_rows

BY_BYTES = "byte_bpe_50k.json"
BY_WORDS = "word_bpe_49k.json"


def read_tokenizer_definition(filename: str) -> str:
    return Path(get_tokenizer_path(filename)).read_text(encoding="utf-8")


def reference_token_ids(definition: str, texts) -> list[list[int]]:
    encodings = Tokenizer.from_str(definition).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def test_job_matches_reference_tokenizer(spark, sample_dir):
    docs = read_documents(spark, sample_dir).collect()
    expected = [
        (doc.doc_id, len(doc.text.encode()), len(ids), len(ids) > 512)
        for doc, ids in zip(
            docs,
            reference_token_ids(
                read_tokenizer_definition(BY_BYTES), [doc.text for doc in docs]
            ),
        )
    ]
    assert_same_rows(
        collect_sorted_rows(jobs.report_token_counts(spark, sample_dir)), expected
    )


@pytest.mark.parametrize("cache_bytes", [0, 50_000, 1 << 26])
@pytest.mark.parametrize("name", [BY_BYTES, BY_WORDS])
def test_cached_word_encoding_matches_full_text_encoding(
    name, cache_bytes, monkeypatch
):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", cache_bytes)
    tokenizer = CachingTokenizer(read_tokenizer_definition(name))
    texts = make_edge_case_texts(6_000, 20)
    assert tokenizer.splits_locally
    batches = (
        tokenizer.encode(pa.array(texts)[start : start + 500])
        for start in range(0, 6_000, 500)
    )
    assert pa.concat_arrays(batches).to_pylist() == reference_token_ids(
        read_tokenizer_definition(name), texts
    )


@pytest.mark.parametrize("name", [BY_BYTES, BY_WORDS])
def test_all_latin_character_pairs_match_reference_tokenizer(name):
    latin_chars = [chr(code_point) for code_point in range(0x20, 0x100)]
    texts = [
        " ".join(first + second for second in latin_chars) for first in latin_chars
    ]
    encoded = CachingTokenizer(read_tokenizer_definition(name)).encode(pa.array(texts))
    assert encoded.to_pylist() == reference_token_ids(
        read_tokenizer_definition(name), texts
    )


@pytest.mark.parametrize(("chunk", "overlap"), [(1, 1), (23, 7), (60, 40)])
@pytest.mark.parametrize("name", [BY_BYTES, BY_WORDS])
def test_chunked_counts_match_full_text_counts(name, chunk, overlap):
    tokenizer = CachingTokenizer(read_tokenizer_definition(name))
    texts = [
        *make_edge_case_texts(250, 200),
        *(unit * 300 for unit in ("a", " ", "'s", "''s", "1", "é")),
    ]
    counts = [count_in_chunks(text, tokenizer, chunk, overlap) for text in texts]
    assert counts == list(
        map(len, reference_token_ids(read_tokenizer_definition(name), texts))
    )


def test_overlap_grows_only_when_no_boundary_is_found(monkeypatch):
    tokenizer = CachingTokenizer(read_tokenizer_definition(BY_BYTES))
    original_encode = token_counts._encode
    chunk_sizes = []

    def encode_spy(text, start, stop, tokenizer):
        chunk_sizes.append(stop - start)
        return original_encode(text, start, stop, tokenizer)

    monkeypatch.setattr(token_counts, "_encode", encode_spy)
    count_in_chunks("some words " * 1_000, tokenizer, 500, 64)
    assert max(chunk_sizes) == 564
    count_in_chunks(
        "some words " * 100 + "x" * 3_000 + " more" * 2_000, tokenizer, 500, 64
    )
    assert 3_000 < max(chunk_sizes) < 8_000 and chunk_sizes[-1] == 564


def test_unsupported_tokenizer_falls_back_to_full_text_encoding(spark):
    tokenizer_config = json.loads(read_tokenizer_definition(BY_BYTES))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    definition = json.dumps(tokenizer_config)
    texts = make_edge_case_texts(30, 80)
    counts_df = count_tokens(
        documents(spark, enumerate(texts)), CachingTokenizer(definition), 10, 5
    )
    expected = enumerate(map(len, reference_token_ids(definition, texts)))
    assert_same_rows(collect_sorted_rows(counts_df, "doc_id", "n_tokens"), expected)


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    tokenizer, (doc_ids, texts) = CachingTokenizer(
        read_tokenizer_definition(BY_BYTES)
    ), zip(*make_edge_case_rows())
    byte_counts = (len((text or "").encode()) for text in texts)
    expected = zip(
        doc_ids,
        byte_counts,
        map(len, reference_token_ids(read_tokenizer_definition(BY_BYTES), texts)),
    )
    assert_same_rows(
        collect_sorted_rows(count_tokens(odd_documents, tokenizer)), expected
    )
    assert count_tokens(no_documents, tokenizer).count() == 0
