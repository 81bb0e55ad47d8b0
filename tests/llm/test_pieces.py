import hashlib
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from commerce_mart.llm import jobs, merges
from commerce_mart.llm.pieces import decode_pieces, encode_pieces, load_piece_model
from commerce_mart.llm.tables import read_documents, get_tokenizer_path
from commerce_mart.operators.frames import create_literal_df
from tests.llm.support import make_edge_case_texts, make_edge_case_rows
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=get_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def model():
    return load_piece_model(get_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE))


def test_round_trip_job_matches_sentencepiece(spark, sample_dir, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc in read_documents(spark, sample_dir).collect():
        ids = library.encode(doc.text or "", add_eos=True)
        serialized_ids = " ".join(map(str, ids))
        expected.append(
            (
                doc.doc_id,
                len(ids),
                sha256_hex(serialized_ids),
                sha256_hex(library.decode(ids)),
            )
        )
    assert_same_rows(
        collect_sorted_rows(jobs.sentencepiece_round_trip(spark, sample_dir)), expected
    )


@pytest.mark.parametrize("longest_in_passes", [3, 256, 10_000])
def test_multi_pass_and_heap_encoding_match_sentencepiece(
    library, model, monkeypatch, longest_in_passes
):
    monkeypatch.setattr(merges, "LONGEST_IN_PASSES", longest_in_passes)
    rng = random.Random(0)
    repetitive_texts = [
        unit * count + "x"
        for unit in (" ", "a", "=", "ab", "- ")
        for count in range(70)
    ]
    long_words = ["".join(rng.choices("etaoin", k=600)) for _ in range(5)]
    unicode_texts = [
        "".join(chr(rng.randrange(0xD800)) for _ in range(30)) for _ in range(200)
    ]
    texts = [
        *make_edge_case_texts(3_000, 25),
        *repetitive_texts,
        *long_words,
        *unicode_texts,
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, add_eos=True
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(library, model):
    rng = random.Random(0)
    byte_ids = [library.piece_to_id(f"<0x{value:02X}>") for value in " é中😀".encode()]
    candidate_ids = [
        0,
        1,
        2,
        *byte_ids,
        *library.encode("a  the   end"),
        library.piece_to_id("▁"),
    ]
    id_lists = [rng.choices(candidate_ids, k=rng.randint(0, 6)) for _ in range(5_000)]
    decoded = model.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]
    with pytest.raises(ValueError, match="vocabulary"):
        model.decode(pa.array([[model.size]]))


def test_edge_case_rows_round_trip(odd_documents, library, model):
    encoded_df = encode_pieces(odd_documents, model, keep=["doc_id", "ids", "a.b"])
    assert encoded_df.columns == ["doc_id", "a.b", "ids"]
    expected = [
        (doc_id, ids := library.encode(text or "", add_eos=True), library.decode(ids))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(
        collect_sorted_rows(decode_pieces(encoded_df, model, keep=["doc_id", "ids"])),
        expected,
    )


def test_handles_null_ids_and_empty_input(spark, no_documents, model):
    missing_ids_df = create_literal_df(
        spark, [(1, None), (2, [])], "doc_id bigint, ids array<int>"
    )
    assert collect_sorted_rows(decode_pieces(missing_ids_df, model)) == [
        (1, ""),
        (2, ""),
    ]
    assert encode_pieces(no_documents, model, with_decoded=True).count() == 0
