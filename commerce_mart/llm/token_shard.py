"""A file format for token IDs that supports range reads without decompressing the whole file.

    blocks     the concatenated token IDs of all documents, in patched (PFOR) blocks of 128
    index      an 8-byte start offset per block, followed by the end offset of the last block
    documents  per document: its ID, a validity flag for the ID, and its token count
    footer     the index offset, block count, document count and MAGIC

All integers are little-endian.
"""

import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from commerce_mart.llm.arrays import lengths_to_offsets
from commerce_mart.llm.patched_blocks import (
    BLOCK_SIZE,
    PERCENTILE,
    pack_blocks,
    unpack_blocks,
)

MAGIC = b"TOKPFOR1"

_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("length", "<u4")])
_FOOTER_FORMAT = "<qqq8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)


def write_shard(
    sink: pa.NativeFile,
    batches: Iterable[tuple[pa.Array, pa.ListArray]],
    percentile: float = PERCENTILE,
) -> tuple[int, int]:
    """Stream batches of (document IDs, token IDs) to `sink`; return document and token counts."""
    size_arrays = []
    doc_arrays = [np.empty(0, _DOCUMENT_DTYPE)]
    pending = np.empty(0, np.uint32)

    def write_blocks(token_ids: np.ndarray) -> None:
        packed, block_sizes = pack_blocks(token_ids, percentile)
        sink.write(packed)
        size_arrays.append(block_sizes)

    for doc_ids, token_lists in batches:
        entries = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
        entries["doc_id"] = doc_ids.fill_null(0).to_numpy()
        entries["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        entries["length"] = token_lists.value_lengths().to_numpy()
        doc_arrays.append(entries)
        pending = np.concatenate(
            [pending, token_lists.flatten().to_numpy().astype(np.uint32)]
        )
        full_blocks, pending = np.split(
            pending, [len(pending) // BLOCK_SIZE * BLOCK_SIZE]
        )
        write_blocks(full_blocks)
    write_blocks(pending)

    index = lengths_to_offsets(np.concatenate(size_arrays))
    doc_table = np.concatenate(doc_arrays)
    sink.write(index.astype("<i8").tobytes())
    sink.write(doc_table.tobytes())
    sink.write(
        struct.pack(_FOOTER_FORMAT, index[-1], len(index) - 1, len(doc_table), MAGIC)
    )
    return len(doc_table), int(doc_table["length"].sum())


class TokenShard:
    """Shard reader. Document `doc_ids[i]` spans token offsets `starts[i]` up to `starts[i + 1]`."""

    def __init__(self, source: pa.NativeFile):
        footer = source.read_at(_FOOTER_BYTES, max(0, source.size() - _FOOTER_BYTES))
        if len(footer) < _FOOTER_BYTES or not footer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        index_offset, num_blocks, num_documents, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        metadata = source.read_at(source.size() - index_offset, index_offset)
        self._source = source
        self._index = np.frombuffer(metadata, "<i8", num_blocks + 1)
        doc_table = np.frombuffer(
            metadata, _DOCUMENT_DTYPE, num_documents, self._index.nbytes
        )
        self.doc_ids = pa.array(doc_table["doc_id"].copy(), mask=~doc_table["has_id"])
        self.starts = lengths_to_offsets(doc_table["length"])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs in [start, stop), reading only the blocks that contain them."""
        first_block = start // BLOCK_SIZE
        offsets = self._index[first_block : -(-stop // BLOCK_SIZE) + 1]
        packed = self._source.read_at(int(offsets[-1] - offsets[0]), int(offsets[0]))
        return unpack_blocks(packed, offsets[:-1] - offsets[0])[
            start % BLOCK_SIZE : stop - first_block * BLOCK_SIZE
        ]
