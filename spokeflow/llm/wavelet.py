"""Wavelet matrix: an integer sequence stored as bit planes that can be queried without decoding."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from spokeflow.llm.batches import sizes_to_offsets

BLOCK_BITS = 512


class BitPlane:
    """A packed bit vector with rank and select. The only index overhead is one count per 512-bit block."""

    def __init__(self, packed: bytes, size: int):
        self.packed, self.size = packed, size
        self._blocks = np.zeros((size // BLOCK_BITS + 1, BLOCK_BITS // 8), np.uint8)
        self._blocks.reshape(-1)[: len(packed)] = np.frombuffer(packed, np.uint8)
        self._ones_before = sizes_to_offsets(
            np.bitwise_count(self._blocks.view("<u8")).sum(axis=1)
        )
        self.zeros = size - int(self._ones_before[-1])

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        return np.unpackbits(
            self._blocks.reshape(-1), count=self.size, bitorder="little"
        ).view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return self._blocks.reshape(-1)[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block_idx, bit_offsets = np.divmod(positions, BLOCK_BITS)
        mask_widths = np.clip(
            bit_offsets[:, None] - np.arange(0, BLOCK_BITS, 64), 0, 64
        ).astype(np.uint64)
        masks = ~(~np.uint64(0) << mask_widths)
        local_ranks = np.bitwise_count(self._blocks.view("<u8")[block_idx] & masks).sum(
            axis=1, dtype=np.int64
        )
        return self._ones_before[block_idx] + local_ranks

    def select(self, bit: int, ordinals: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` for each zero-based n in ``ordinals``."""
        block_ranks = (
            self._ones_before
            if bit
            else np.arange(len(self._ones_before)) * BLOCK_BITS - self._ones_before
        )
        block_idx = np.searchsorted(block_ranks, ordinals, "right") - 1
        block_bytes = self._blocks[block_idx] if bit else ~self._blocks[block_idx]
        byte_idx, local_ordinals = _locate_ordinals(
            np.bitwise_count(block_bytes), ordinals - block_ranks[block_idx]
        )
        bits = np.unpackbits(
            block_bytes[np.arange(len(block_idx)), byte_idx, None],
            axis=1,
            bitorder="little",
        )
        return (
            block_idx * BLOCK_BITS
            + byte_idx * 8
            + _locate_ordinals(bits, local_ordinals)[0]
        )


class WaveletMatrix:
    """One plane per bit, most significant first. After each plane, values are stably partitioned with zeros first."""

    def __init__(self, planes: Sequence[bytes], size: int):
        self.size = size
        self.planes = [BitPlane(packed, size) for packed in planes]

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        """Build a matrix from non-negative integers, with one plane per bit of the maximum value."""
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        planes = []
        for shift in reversed(range(max_value.bit_length())):
            bits = values & (1 << shift) != 0
            planes.append(np.packbits(bits, bitorder="little").tobytes())
            values = np.concatenate((values.compress(~bits), values.compress(bits)))
        return cls(planes, len(values))

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation, starting from the last plane."""
        values = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            parent_values = np.empty_like(values)
            parent_values[np.flatnonzero(~bits)] = values[: plane.zeros]
            parent_values[np.flatnonzero(bits)] = values[plane.zeros :] | (1 << shift)
            values = parent_values
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            ranks = plane.rank(positions)
            values = values << 1 | bits
            positions = np.where(bits, plane.zeros + ranks, positions - ranks)
        return values

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``value`` in the range ``[start, end)``."""
        lower, upper = self._descend(value, start, self.size if end is None else end)
        return upper - lower

    def occurrences(self, value: int) -> np.ndarray:
        """Return all positions of ``value`` in ascending order."""
        positions = np.arange(*self._descend(value, 0, self.size))
        for start in range(0, len(positions), 1 << 14):
            chunk = positions[start : start + (1 << 14)]
            for shift, plane in enumerate(reversed(self.planes)):
                bit = value >> shift & 1
                chunk[:] = plane.select(bit, chunk - plane.zeros * bit)
        return positions

    def _descend(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Map the occurrences of ``value`` in ``[start, end)`` to their range after the final permutation."""
        if not 0 <= value < 1 << len(self.planes) or start >= end:
            return 0, 0
        bounds = np.clip([start, end], 0, self.size)
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            ranks = plane.rank(bounds)
            bounds = plane.zeros + ranks if value >> shift & 1 else bounds - ranks
        return int(bounds[0]), int(bounds[1])


def _locate_ordinals(
    counts: np.ndarray, ordinals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``counts``, return the column containing the given ordinal and the offset within that column."""
    is_before = np.cumsum(counts, axis=1, dtype=np.int16) <= ordinals[:, None]
    return is_before.sum(axis=1), ordinals - (counts * is_before).sum(
        axis=1, dtype=np.int64
    )
