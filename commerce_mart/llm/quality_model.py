"""Document quality scoring with a factorisation machine.

The model is trained on a bounded sample of labelled documents, then scores each full text within
its input partition, without a shuffle. Null and empty texts are still scored, from their metadata
alone. Duplicate rows get the same score, and a model trained without labels scores every row 0.5.
Extra columns are ignored unless listed in `metadata`, and empty input returns no rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from commerce_mart.llm.arrays import to_list_array, lengths_to_offsets
from commerce_mart.llm.columns import exactly, row_struct
from commerce_mart.llm.execution import map_texts
from commerce_mart.llm.factorisation import FactorisationMachine, SparseRows
from commerce_mart.llm.quality_features import (
    FEATURE_COUNT,
    METADATA_BUCKETS,
    extract_document_features,
)
from commerce_mart.workspace import spool

MAX_TRAINING_ROWS = 10_000
FACTOR_RANK = 8
# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
QUALITY_THRESHOLD = 0.3


def is_held_out() -> Column:
    """Flag a deterministic 20% of document IDs as the test split. Null IDs are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


@dataclass(frozen=True)
class QualityModel:
    machine: FactorisationMachine
    metadata: Sequence[str]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        max_training_rows: int = MAX_TRAINING_ROWS,
        rank: int = FACTOR_RANK,
    ) -> Self:
        """Train on the text and `metadata` columns to predict `labels` (doc_id, quality 0 or 1).

        At most `max_training_rows` documents are sampled by ID hash, which bounds the data that is
        broadcast and collected. Other label values are ignored, and multiple labels for the same
        ID are averaged.
        """
        sample_key = F.xxhash64("doc_id")
        labels_by_doc = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
        sampled_labels = (
            labels_by_doc.agg(F.avg("quality").alias("label"))
            .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
            .orderBy(sample_key)
            .limit(max_training_rows)
        )
        inputs = docs.select(
            "doc_id", "text", _hash_metadata(docs, metadata).alias("tags")
        )
        examples = map_texts(
            inputs.join(F.broadcast(sampled_labels), "doc_id"),
            _extract_feature_lists,
            "features array<int>, amounts array<float>",
            keep=["doc_id", "label"],
            beside=[F.col("tags")],
        )
        # Reapply the limit, because a doc_id can match any number of rows.
        sample = (
            spool(examples)
            .orderBy(sample_key, F.xxhash64("features"))
            .limit(max_training_rows)
        )
        table = sample.toArrow()
        features, values = (
            table[name].combine_chunks() for name in ("features", "amounts")
        )
        rows = SparseRows(
            features.flatten().to_numpy(),
            values.flatten().to_numpy(),
            lengths_to_offsets(features.value_lengths().to_numpy()),
        )
        machine = FactorisationMachine.fit(
            rows, table["label"].to_numpy(), FEATURE_COUNT, rank
        )
        return cls(machine, metadata)

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the `keep` columns and `score`, the probability that each document is good."""
        return self._score(docs, _hash_metadata(docs, self.metadata), keep)

    def drop_rejected(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Filter to rows that score at least `threshold`, preserving all input columns."""
        inputs = docs.select(
            row_struct(docs), "text", _hash_metadata(docs, self.metadata).alias("tags")
        )
        scored = self._score(inputs, F.col("tags"), ["row"])
        return scored.filter(F.col("score") >= threshold).select("row.*")

    def _score(
        self, docs: DataFrame, buckets: Column, keep: Sequence[str]
    ) -> DataFrame:
        return map_texts(
            docs,
            partial(_score_batch, self.machine),
            "score double",
            keep,
            beside=[buckets],
        )


def _hash_metadata(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Hash each metadata value, including nulls, to a bucket. Numbers are log2-binned first."""

    def hash_column(name: str) -> Column:
        value = exactly(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.floor(F.log2(value))
        return F.pmod(F.hash(F.lit(name), value), F.lit(METADATA_BUCKETS))

    return F.array(*map(hash_column, metadata)).cast("array<int>")


def _score_batch(
    machine: FactorisationMachine, texts: pa.Array, buckets: pa.ListArray
) -> list:
    return [machine.probabilities(extract_document_features(texts, buckets))]


def _extract_feature_lists(
    texts: pa.Array, buckets: pa.ListArray
) -> list[pa.ListArray]:
    rows = extract_document_features(texts, buckets)
    return [
        to_list_array(rows.features, rows.offsets),
        to_list_array(rows.values, rows.offsets),
    ]
