import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from commerce_mart.llm.jobs import SENTENCEPIECE_MODEL_FILE
from commerce_mart.llm.tables import LABELS_SCHEMA, get_tokenizer_path
from commerce_mart.operators.frames import create_literal_df
from commerce_mart.workspace import spool
from tests.llm.support import (
    documents,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

EXACT_COPY, NEAR_COPY = 1_001, 1_002


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write a synthetic corpus: IDs 0-149 are high quality (mostly one language), 150-179 low quality."""
    data_dir = tmp_path_factory.mktemp("pipeline")
    rng = random.Random(0)
    rows = [(n, prose(rng, 120), "en") for n in range(135)]
    rows += [(n, prose(rng, 120, "bcdfuy"), "de") for n in range(135, 150)]
    rows += [(n, junk(rng, 120), "en") for n in range(150, 180)]
    rows += [
        (EXACT_COPY, rows[1][1].lower(), "en"),
        (NEAR_COPY, rows[2][1] + " Ende.", "en"),
    ]
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(n, int(n < 150), 0) for n in range(180)]
    create_literal_df(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    input_dtypes = docs_df.dtypes
    text_by_id = dict(docs_df.select("doc_id", "text").collect())
    stage_id_counts = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = spool(stage(spark, docs_df, corpus_dir))
        stage_id_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )

    filtered, exact_deduped, near_deduped, mixed, encoded = stage_id_counts
    assert filtered == Counter([*range(150), EXACT_COPY, NEAR_COPY])
    assert (filtered - exact_deduped, exact_deduped - near_deduped) == (
        {1: 1},
        {NEAR_COPY: 1},
    )
    assert set(mixed) < set(near_deduped) and encoded == mixed
    assert sum(mixed[n] for n in range(135, 150)) / mixed.total() == pytest.approx(
        1 / 3, abs=0.06
    )
    assert docs_df.filter("not lossless").isEmpty()
    reference_tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    assert all(
        row.ids == reference_tokenizer.encode(text_by_id[row.doc_id], add_eos=True)
        for row in docs_df.collect()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(
    spark, corpus_dir, odd_documents, name, stage
):
    output_ids = {
        row.doc_id for row in stage(spark, odd_documents, corpus_dir).collect()
    }
    assert output_ids and output_ids <= {
        doc_id for doc_id, _ in make_edge_case_rows()
    }, name


def test_pipeline_handles_empty_corpus(spark, no_documents, tmp_path):
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    create_literal_df(spark, [], LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (tokens_df.columns, tokens_df.count()) == (
        ["doc_id", "ids", "n_tokens", "lossless"],
        0,
    )
