"""Jobs that run an operator on a full table in a data directory, reporting one row per input row.

Reports contain counts and digests instead of texts and token ids, which keeps them small and makes
runs easy to compare.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_mart.llm.domains import DomainClassifier
from commerce_mart.llm.exact_dedup import mark_exact_duplicates
from commerce_mart.llm.jaccard import JaccardJoin
from commerce_mart.llm.mixing import Mixture, compute_smoothed_source_weights
from commerce_mart.llm.pieces import encode_pieces, load_piece_model
from commerce_mart.llm.pii import default_span_model, detect_pii
from commerce_mart.llm.pii_patterns import PATTERN_KINDS
from commerce_mart.llm.quality_model import QUALITY_THRESHOLD, QualityModel, is_held_out
from commerce_mart.llm.quality_rules import apply_quality_rules
from commerce_mart.llm.tables import (
    read_documents,
    read_labels,
    read_pages,
    get_tokenizer_path,
)
from commerce_mart.llm.token_counts import count_tokens
from commerce_mart.llm.token_files import read_token_files, write_token_files
from commerce_mart.llm.warc import read_page_inventory, build_page_records, write_warc
from commerce_mart.llm.word_cache import CachingTokenizer
from commerce_mart.workspace import resolve_output_folder

LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
SOURCE_EXPONENT = 0.5
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each document, which of its exact duplicates is retained."""
    return mark_exact_duplicates(read_documents(spark, data_dir))


def quality_classifier(
    spark: SparkSession, data_dir: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    scored = fit_quality_model(spark, data_dir).score(read_documents(spark, data_dir))
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def domain_mixing(
    spark: SparkSession,
    data_dir: str,
    domain: str = "lang",
    weights: Mapping[str, float] = LANGUAGE_WEIGHTS,
    source_exponent: float = SOURCE_EXPONENT,
) -> DataFrame:
    """Return the per-document sampling plan for the target domain and source weights."""
    return fit_mixture(
        read_documents(spark, data_dir), domain, weights, source_exponent
    ).plan()


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with an EOS token, decode it, and report digests of both results."""
    model = load_piece_model(
        get_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    return encode_pieces(
        read_documents(spark, data_dir), model, with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def export_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents to binary token files, then read them back and report on each."""
    output_path = resolve_output_folder(spark, output_dir)
    tokenizer = CachingTokenizer.from_file(
        get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    )
    write_token_files(read_documents(spark, data_dir), output_path, tokenizer, end_id)
    reloaded = read_token_files(spark, output_path, as_bytes=True)
    return reloaded.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def report_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans. The counts and digest cover pattern matches only."""
    detections = detect_pii(read_documents(spark, data_dir), default_span_model())
    pattern_spans = F.filter("spans", lambda span: ~span["learned"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(items, ",")

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def report_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    context_length: int = 512,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed `context_length`."""
    tokenizer = CachingTokenizer.from_file(
        get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    counts = count_tokens(read_documents(spark, data_dir), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > context_length)


def report_rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality by a weighted vote of heuristic rules."""
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    scored = apply_quality_rules(read_documents(spark, data_dir))
    return scored.select("doc_id", *base_cols, "kept", "p_good", "objections")


def ngram_jaccard_join(
    spark: SparkSession, data_dir: str, width: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Cluster documents into connected components by n-gram Jaccard similarity."""
    return JaccardJoin.of(
        read_documents(spark, data_dir), width, threshold
    ).components()


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and report on each."""
    output_path = resolve_output_folder(spark, output_dir)
    write_warc(build_page_records(read_pages(spark, data_dir)), output_path)
    return read_page_inventory(spark, output_path)


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the labels in `data_dir`, excluding the held-out set."""
    train_labels = read_labels(spark, data_dir).filter(~is_held_out())
    return QualityModel.fit(
        read_documents(spark, data_dir), train_labels, metadata=["n_chars"]
    )


def fit_mixture(
    docs: DataFrame,
    domain: str = "lang",
    weights: Mapping[str, float] = LANGUAGE_WEIGHTS,
    source_exponent: float = SOURCE_EXPONENT,
) -> Mixture:
    """Fit a corpus mixture, training the classifier on rows labeled in the `domain` column."""
    classifier = DomainClassifier.fit(docs, F.col(domain))
    source_weights = (
        None
        if domain == "source"
        else compute_smoothed_source_weights(docs, source_exponent)
    )
    return Mixture.fit(docs, classifier, weights, source_weights=source_weights)
