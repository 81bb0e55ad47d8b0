"""Patched frame-of-reference (PFOR) compression of uint32 values (Zukowski et al., 2006).

A block stores 128 values as deltas from their minimum. The deltas are bit-packed at the width
required by a chosen percentile, so a few outliers do not widen the whole block. Values that do not
fit are stored as exceptions and patched in after unpacking. The little-endian block layout is:

    4 bytes            minimum value
    1 byte each        bit width, exception count, bytes per exception
    16 bytes per bit   bit planes of the 128 deltas, least significant first
    1 byte each        exception positions
    1 to 4 bytes each  exception high bits (those beyond the bit width)

All blocks in a batch are built together as the rows of a matrix, with unused cells masked out.
"""

import math

import numpy as np

BLOCK_SIZE = 128
PERCENTILE = 90

_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("count", "u1"), ("patch_bytes", "u1")]
)
_PLANE_BYTES = BLOCK_SIZE // 8


def pack_blocks(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[bytes, np.ndarray]:
    """Return concatenated blocks and their byte sizes, padding the last with its final value."""
    blocks = np.append(values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE))
    blocks = blocks.astype(np.uint32).reshape(-1, BLOCK_SIZE)
    headers = np.zeros(len(blocks), _HEADER)
    headers["minimum"] = blocks.min(axis=1)
    deltas = blocks - headers["minimum"][:, None]
    cutoff_rank = max(1, math.ceil(BLOCK_SIZE * percentile / 100))
    headers["width"] = _bit_length(np.sort(deltas, axis=1)[:, cutoff_rank - 1])

    high_bits = deltas >> headers["width"][:, None]
    rows, cols = np.nonzero(high_bits)
    headers["count"] = np.bincount(rows, minlength=len(blocks))
    headers["patch_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    masks = _used_byte_masks(headers)
    header_bytes, planes, positions, patches = (
        np.zeros(mask.shape, np.uint8) for mask in masks
    )
    header_bytes[:] = headers.view(np.uint8).reshape(header_bytes.shape)
    for bit in range(planes.shape[1]):
        if bit % 8 == 0:
            byte = (deltas >> bit).astype(np.uint8)
        planes[:, bit] = np.packbits(byte & 1 << bit % 8).reshape(-1, _PLANE_BYTES)
    positions[masks[2]] = cols
    patches[masks[2]] = (
        high_bits[rows, cols].astype("<u4").view(np.uint8).reshape(-1, 4)
    )

    mask = _concat_sections(masks)
    return _concat_sections([header_bytes, planes, positions, patches])[
        mask
    ].tobytes(), mask.sum(axis=1)


def unpack_blocks(packed: bytes, offsets: np.ndarray) -> np.ndarray:
    """Decode consecutive blocks, given the byte offset of each block in `packed`."""
    data = np.frombuffer(packed, np.uint8)
    headers = data[offsets[:, None] + np.arange(_HEADER.itemsize)].ravel().view(_HEADER)
    masks = _used_byte_masks(headers)
    mask = _concat_sections(masks)
    matrix = np.zeros(mask.shape, np.uint8)
    matrix[mask] = data
    sections = np.split(
        matrix, np.cumsum([_column_count(part) for part in masks[:-1]]), axis=1
    )
    _, planes, positions, patches = (
        a.reshape(b.shape) for a, b in zip(sections, masks)
    )

    deltas = np.zeros((len(headers), BLOCK_SIZE), np.uint32)
    for shift in range(0, planes.shape[1], 8):
        byte = np.zeros(deltas.size, np.uint8)
        for bit in range(shift, min(shift + 8, planes.shape[1])):
            byte |= np.unpackbits(planes[:, bit]) * np.uint8(1 << bit - shift)
        deltas |= byte.reshape(-1, BLOCK_SIZE).astype(np.uint32) << shift

    rows, _ = np.nonzero(masks[2])
    high_bits = patches[masks[2]].ravel().view("<u4")
    deltas[rows, positions[masks[2]]] |= high_bits << headers["width"][rows]
    return (deltas + headers["minimum"][:, None]).ravel()


def _used_byte_masks(headers: np.ndarray) -> list[np.ndarray]:
    """Return per-block byte masks for the header, bit planes, exception positions and patches."""

    def make_prefix_mask(lengths: np.ndarray, max_length: int) -> np.ndarray:
        return np.arange(max_length) < lengths[:, None]

    plane_mask = make_prefix_mask(
        headers["width"], int(headers["width"].max(initial=0))
    )
    exception_mask = make_prefix_mask(
        headers["count"], int(headers["count"].max(initial=0))
    )
    return [
        np.ones((len(headers), _HEADER.itemsize), bool),
        np.repeat(plane_mask[:, :, None], _PLANE_BYTES, axis=2),
        exception_mask,
        exception_mask[:, :, None]
        & make_prefix_mask(headers["patch_bytes"], 4)[:, None, :],
    ]


def _concat_sections(sections: list[np.ndarray]) -> np.ndarray:
    return np.hstack(
        [section.reshape(len(section), _column_count(section)) for section in sections]
    )


def _column_count(section: np.ndarray) -> int:
    return math.prod(section.shape[1:])


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
