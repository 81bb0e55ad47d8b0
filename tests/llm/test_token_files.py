import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from commerce_mart.llm import jobs, token_files
from commerce_mart.llm.arrays import lengths_to_offsets
from commerce_mart.llm.patched_blocks import pack_blocks, unpack_blocks
from commerce_mart.llm.tables import read_documents, get_tokenizer_path
from commerce_mart.llm.token_files import read_token_files, write_token_files
from commerce_mart.llm.token_shard import TokenShard, write_shard
from commerce_mart.llm.word_cache import CachingTokenizer
from tests.llm.support import documents, make_edge_case_rows
from tests.support import assert_same_rows, collect_sorted_rows

TOKENIZER_FILENAME = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILENAME))
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        2,
    ]


@pytest.fixture(scope="module")
def tokenizer():
    return CachingTokenizer.from_file(get_tokenizer_path(TOKENIZER_FILENAME))


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.integers(0, 9) | st.integers(0, 70_000) | st.integers(0, 2**32 - 1),
        max_size=60,
    ),
    st.integers(1, 9),
    st.sampled_from([0, 50, 90, 100]),
)
def test_pack_unpack_round_trip(numbers, repeats, percentile):
    values = np.array(numbers * repeats, np.uint32)
    packed, block_sizes = pack_blocks(values, percentile)
    assert len(packed) == block_sizes.sum()
    assert (
        unpack_blocks(packed, lengths_to_offsets(block_sizes)[:-1])[
            : len(values)
        ].tolist()
        == values.tolist()
    )


def test_outlier_is_patched_without_increasing_block_bit_width():
    values = 1_000 + np.arange(128) % 4
    values[5] = 1_000 + (300 << 2) + 1
    header = (1_000).to_bytes(4, "little") + bytes([2, 1, 2])
    bit_planes = bytes([0b01010101] * 16 + [0b00110011] * 16)
    assert pack_blocks(values)[0] == header + bit_planes + bytes([5]) + (300).to_bytes(
        2, "little"
    )


def test_shard_supports_range_reads_and_rejects_truncated_files():
    ids = np.random.default_rng(0).integers(50_000, size=700)
    sink = pa.BufferOutputStream()
    batches = [([7], [ids[:100]]), ([None, 9], [ids[100:101], ids[101:]])]
    assert write_shard(sink, (map(pa.array, batch) for batch in batches)) == (3, 700)

    content = sink.getvalue()
    shard = TokenShard(pa.BufferReader(content))
    assert (shard.doc_ids.to_pylist(), shard.starts.tolist()) == (
        [7, None, 9],
        [0, 100, 101, 700],
    )
    for start, stop in [(0, 700), (127, 129), (128, 256), (699, 700), (256, 256)]:
        assert shard.read(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="complete"):
        TokenShard(pa.BufferReader(content[:-1]))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_export_job_matches_reference_tokenizer_in_doc_id_order(
    spark, sample_dir, tmp_path, ids_of
):
    expected, token_offset = [], 0
    for doc in read_documents(spark, sample_dir).orderBy("doc_id").collect():
        ids = ids_of(doc.text)
        expected.append(
            (doc.doc_id, token_offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        token_offset += len(ids)
    assert_same_rows(
        collect_sorted_rows(jobs.export_token_files(spark, sample_dir, str(tmp_path))),
        expected,
    )
    shards = list(tmp_path.glob("*.tokens"))
    assert (
        len(shards) > 1
        and sum(shard.stat().st_size for shard in shards) < 2.3 * token_offset
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_edge_case_rows_round_trip_and_orphan_files_are_ignored(
    spark, odd_documents, tmp_path, tokenizer, ids_of
):
    write_token_files(odd_documents, str(tmp_path), tokenizer, end_id=2)
    # Simulate a partial shard left behind by a lost executor.
    (tmp_path / "shard-000000-lost.tokens").write_bytes(b"half a sh")

    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = [(doc_id, ids_of(text)) for doc_id, text in make_edge_case_rows()]
    assert_same_rows([(row.doc_id, row.ids) for row in stored_rows], expected)
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id or 0)
    )
    with pytest.raises(FileExistsError):
        write_token_files(odd_documents, str(tmp_path), tokenizer, end_id=2)


def test_task_retry_after_write_does_not_duplicate_rows(
    spark, tmp_path, tokenizer, monkeypatch
):
    def write_then_fail_first_attempt(*args):
        counts = write_shard(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError
        return counts

    monkeypatch.setattr(token_files, "write_shard", write_then_fail_first_attempt)
    write_token_files(
        documents(spark, [(2, "b"), (1, "a")]), str(tmp_path), tokenizer, end_id=2
    )
    assert len(list(tmp_path.glob("*.tokens"))) == 2
    assert collect_sorted_rows(
        read_token_files(spark, str(tmp_path)), "doc_id", "start"
    ) == [(1, 0), (2, 2)]


def test_handles_empty_input(spark, no_documents, tmp_path, tokenizer):
    assert (
        write_token_files(no_documents, str(tmp_path), tokenizer, end_id=2).count() == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
