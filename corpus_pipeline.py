"""Pipeline that turns raw documents into training tokens: filter, deduplicate, mix and encode.

Each stage takes the session, the previous stage's output, and the data folder. All but the last
return rows of their input with the schema unchanged. Null texts are treated as empty, ids may be
null or duplicated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_mart.llm.columns import text_or_empty
from commerce_mart.llm.exact_dedup import drop_exact_duplicates
from commerce_mart.llm.execution import releasing_shuffles
from commerce_mart.llm.jaccard import JaccardJoin
from commerce_mart.llm.jobs import (
    SENTENCEPIECE_MODEL_FILE,
    fit_mixture,
    fit_quality_model,
)
from commerce_mart.llm.pieces import encode_pieces, load_piece_model
from commerce_mart.llm.tables import read_documents, get_tokenizer_path
from commerce_mart.workspace import spool


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter `docs` with a quality classifier trained on the labelled documents in `sf_dir`."""
    return fit_quality_model(spark, sf_dir).drop_rejected(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return JaccardJoin.of(docs, width=5, threshold=0.8).drop_near_copies()


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match language weights and smooth the source mix."""
    return fit_mixture(docs).sample()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize `docs` into doc_id, ids (ending in EOS), n_tokens and a `lossless` round-trip flag."""
    model = load_piece_model(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    texts = docs.select("doc_id", "text", F.xxhash64(text_or_empty()).alias("original"))
    return encode_pieces(
        texts, model, with_decoded=True, keep=["doc_id", "original"]
    ).select(
        "doc_id",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        (F.xxhash64("decoded") == F.col("original")).alias("lossless"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("ngram_jaccard_join", keep_one_near_copy),
    ("domain_mixing", mix_to_weights),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            docs = spool(stage(spark, docs, sf_dir))
    return docs
