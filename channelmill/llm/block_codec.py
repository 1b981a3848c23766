"""Patched frame-of-reference (PFOR) codec for unsigned 32-bit integers (Zukowski et al., 2006), in blocks of 128.

Block layout (little-endian):

    header: minimum (4 bytes), bit width (1), exception count (1), bytes per exception's high bits (1)
    low `width` bits of each residual (value minus minimum): one 16-byte plane per bit, least significant first
    positions of the exceptions, the residuals that need more than `width` bits (1 byte each)
    high bits of the exceptions: one plane per byte, least significant first
"""

from __future__ import annotations

import math

import numpy as np

from channelmill.llm.documents import sizes_to_offsets

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("upper_bytes", "u1")]
)
_BIT_PLANE_BYTES = BLOCK_SIZE // 8


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode one or more full blocks, returning the encoded bytes and each block's size.

    Each block's bit width is chosen to fit at least the fraction `percentile` of its residuals.
    """
    blocks = values.astype("<u4", copy=False).reshape(-1, BLOCK_SIZE)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    residuals = blocks - headers["minimum"][:, None]
    headers["width"] = _bit_length(
        np.sort(residuals, axis=1)[:, math.ceil(percentile * BLOCK_SIZE) - 1]
    )
    high_bits = residuals >> headers["width"][:, None]
    headers["exceptions"] = np.count_nonzero(high_bits, axis=1)
    headers["upper_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    rows, positions = np.nonzero(high_bits)
    exceptions = np.zeros((2, len(blocks), headers["exceptions"].max()), np.uint32)
    exceptions[
        :, rows, np.arange(len(rows)) - sizes_to_offsets(headers["exceptions"])[rows]
    ] = (positions, high_bits[rows, positions])
    fields = [
        headers.view(np.uint8).reshape(len(blocks), -1),
        *(
            np.packbits(residuals & (1 << bit) != 0, axis=1, bitorder="little")
            for bit in range(headers["width"].max())
        ),
        exceptions[0].astype(np.uint8),
        *((exceptions[1] >> 8 * byte).astype(np.uint8) for byte in range(4)),
    ]
    used_mask = np.hstack(_used_byte_masks(headers))
    return np.hstack(fields)[used_mask], used_mask.sum(axis=1)


def decode_blocks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the contiguous blocks that make up `data`, given their starting byte `offsets`."""
    headers = data[offsets[:, None] + np.arange(_HEADER_DTYPE.itemsize)].view(
        _HEADER_DTYPE
    )[:, 0]
    masks = _used_byte_masks(headers)
    used_mask = np.hstack(masks)
    padded = np.zeros(used_mask.shape, np.uint8)
    padded[used_mask] = data
    _, bit_planes, positions, *byte_planes = np.hsplit(
        padded, np.cumsum([mask.shape[1] for mask in masks[:-1]])
    )
    residuals = np.zeros((len(offsets), BLOCK_SIZE), "<u4")
    for bit in range(headers["width"].max()):
        plane = np.unpackbits(
            bit_planes[:, bit * _BIT_PLANE_BYTES : (bit + 1) * _BIT_PLANE_BYTES],
            axis=1,
            bitorder="little",
        )
        residuals |= plane.astype(np.uint32) << bit
    rows, slots = np.nonzero(masks[2])
    high_bits = sum(
        plane[rows, slots].astype(np.uint32) << 8 * byte
        for byte, plane in enumerate(byte_planes)
    )
    residuals[rows, positions[rows, slots]] |= high_bits << headers["width"][rows]
    return (residuals + headers["minimum"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _used_byte_masks(headers: np.ndarray) -> list[np.ndarray]:
    """Return per-field masks of the bytes each block uses, with fields padded to their maximum size across blocks."""
    exception_mask = (
        np.arange(headers["exceptions"].max()) < headers["exceptions"][:, None]
    )
    return [
        np.ones((len(headers), _HEADER_DTYPE.itemsize), bool),
        np.repeat(
            np.arange(headers["width"].max()) < headers["width"][:, None],
            _BIT_PLANE_BYTES,
            axis=1,
        ),
        exception_mask,
        *(
            exception_mask & (byte < headers["upper_bytes"])[:, None]
            for byte in range(4)
        ),
    ]
