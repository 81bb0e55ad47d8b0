"""SentencePiece encoding and decoding for DataFrames, matching the library's output exactly.

Rows are processed independently within their partitions, so there is no shuffle and duplicate rows
or ids need no special handling. Null text is encoded as an empty string, and null ids decode to ''.
Only the columns in `keep` are passed through. Empty input produces empty output.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from commerce_mart.llm.execution import map_columns, map_texts
from commerce_mart.llm.piece_model import PieceModel

# Any normalizer would alter part of this: whitespace, a ligature, a full-width letter or an accent.
_PROBE_TEXT = "  Two  spaces,\ta ﬁne Ａ and cafe\u0301 \n"


def load_piece_model(path: str) -> PieceModel:
    """Load a .model file and validate that its pieces and a probe text encode as in the library."""
    processor = SentencePieceProcessor(model_file=path)
    model = PieceModel.of(processor)
    probes = [_PROBE_TEXT, " ".join(processor.id_to_piece(list(range(model.size))))]
    if model.encode(pa.array(probes), add_end=False).to_pylist() != processor.encode(
        probes
    ):
        raise ValueError(
            f"{path} is not a plain BPE model that leaves its text unnormalised"
        )
    return model


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    add_end: bool = True,
    with_decoded: bool = False,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each text without truncation, returning the `keep` columns and `ids`.

    If `with_decoded` is set, also decode the ids into a `decoded` column in the same pass.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = model.encode(texts, add_end)
        return [ids, model.decode(ids)] if with_decoded else [ids]

    output_schema = (
        "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    )
    return map_texts(docs, encode_batch, output_schema, keep)


def decode_pieces(
    encoded: DataFrame, model: PieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode `ids`, returning the `keep` columns and `decoded`. Fails on out-of-vocabulary ids."""
    ids = F.coalesce("ids", F.array())
    return map_columns(
        encoded, [ids], lambda batch: [model.decode(batch)], "decoded string", keep
    )
