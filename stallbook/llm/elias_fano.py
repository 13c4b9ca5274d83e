"""Elias-Fano encoding of a non-decreasing integer sequence, with random access.

`n` values spanning a range of `u` take less than `n * (3.4 + log2(u / n))` bits, including the
directory. Each value's low bits are stored verbatim. Its high bits plus its index give the position
of a set bit in a bit vector, so finding the `i`-th set bit (*select*) recovers them.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_BLOCK_BYTES = 32
_BLOCK_BITS = 8 * _BLOCK_BYTES

# Header fields: first value, value count, block count and low-bit width.
_HEADER = "<qIIB"


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence. The select directory `ones_before` counts set bits before each block."""

    first: int
    count: int
    low_width: int
    low: np.ndarray
    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty, non-decreasing sequence of 64-bit integers."""
        if not len(values) or (values[1:] < values[:-1]).any():
            raise ValueError(
                "there must be at least one value, and none below the one before it"
            )
        offsets = (values - values[0]).view(np.uint64)
        low_width = max((int(offsets[-1]) // len(values)).bit_length() - 1, 0)
        low = (offsets[:, None] >> np.arange(low_width, dtype=np.uint64)) & np.uint64(1)
        set_bits = (offsets >> np.uint64(low_width)).astype(np.int64) + np.arange(
            len(values)
        )
        high = np.zeros((set_bits[-1] // _BLOCK_BITS + 1, _BLOCK_BITS), bool)
        high.flat[set_bits] = True
        ones_before = set_bits.searchsorted(np.arange(len(high)) * _BLOCK_BITS).astype(
            "<u4"
        )
        packed = np.packbits(low.astype(bool)), np.packbits(high, axis=1)
        return cls(int(values[0]), len(values), low_width, *packed, ones_before)

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        """Deserialize a sequence produced by `to_bytes`."""
        header = stream.read(struct.calcsize(_HEADER))
        first, count, block_count, low_width = struct.unpack(_HEADER, header)
        low = np.frombuffer(stream.read((count * low_width + 7) // 8), np.uint8)
        high = np.frombuffer(stream.read(block_count * _BLOCK_BYTES), np.uint8)
        ones_before = np.frombuffer(stream.read(block_count * 4), "<u4", block_count)
        return cls(
            first, count, low_width, low, high.reshape(block_count, -1), ones_before
        )

    def to_bytes(self) -> bytes:
        """Serialize the header, low bits, bit vector and select directory."""
        header = struct.pack(
            _HEADER, self.first, self.count, len(self.blocks), self.low_width
        )
        return b"".join([header, self.low, self.blocks, self.ones_before])

    def take(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at `indexes`. Each costs one directory search and one block scan."""
        block = self.ones_before.searchsorted(indexes, side="right") - 1
        ranks = np.unpackbits(self.blocks[block], axis=1).cumsum(
            axis=1, dtype=np.uint16
        )
        bit_offset = (ranks <= (indexes - self.ones_before[block])[:, None]).sum(axis=1)
        high = (block * _BLOCK_BITS + bit_offset - indexes).astype(np.uint64)

        positions = indexes[:, None] * self.low_width + np.arange(self.low_width)
        bits = ((self.low[positions // 8] >> (7 - positions % 8)) & 1).astype(np.uint64)
        low = (bits << np.arange(self.low_width, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64
        )
        return ((high << np.uint64(self.low_width)) | low).view(np.int64) + self.first
