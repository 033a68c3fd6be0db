"""Wavelet matrix that stores the token ids of one shard.

The matrix has one bit plane per bit of an id, most significant first. Between planes, the ids are stably partitioned
with the 0 bits first. Rank and select map a position to the next or previous plane, so the same structure supports
access, count and locate queries, each in one step per plane.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK


class BitPlane:
    """Bit vector with rank and select. The rank index, one count per 512-bit block, is built lazily."""

    def __init__(self, packed: bytes, length: int):
        self.packed, self.length = packed, length

    def bits(self) -> np.ndarray:
        return np.unpackbits(
            np.frombuffer(self.packed, np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    @cached_property
    def _blocks(self) -> np.ndarray:
        n_blocks = self.length // _BLOCK_BITS + 1
        return np.frombuffer(
            self.packed.ljust(n_blocks * _BLOCK_BITS // 8, b"\0"), "<u8"
        ).reshape(n_blocks, -1)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return np.concatenate(
            [[0], np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64).cumsum()]
        )

    @property
    def n_zeros(self) -> int:
        return self.length - int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.packed, np.uint8)[positions // 8] >> (positions % 8) & 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        blocks, offsets = np.divmod(positions, _BLOCK_BITS)
        n_bits = np.clip(
            offsets[:, None] - 64 * np.arange(_WORDS_PER_BLOCK), 0, 64
        ).astype(np.uint64)
        masks = (np.uint64(1) << n_bits) - np.uint64(1)
        return self._ones_before[blocks] + np.bitwise_count(
            self._blocks[blocks] & masks
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of `bit` with the given zero-based ranks."""
        n_before = (
            self._ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(self._ones_before)) - self._ones_before
        )
        blocks, inverse = np.unique(
            np.searchsorted(n_before, ranks, "right") - 1, return_inverse=True
        )
        matches = np.flatnonzero(
            np.unpackbits(self._blocks[blocks].view(np.uint8), bitorder="little") == bit
        )
        starts = np.searchsorted(matches, _BLOCK_BITS * inverse)
        return (
            _BLOCK_BITS * blocks[inverse]
            + matches[starts + ranks - n_before[blocks[inverse]]] % _BLOCK_BITS
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions with the given bits to their positions on the next plane."""
        ranks = self.rank(positions)
        return np.where(bits, self.n_zeros + ranks, positions - ranks)


class WaveletMatrix:
    def __init__(self, planes: Sequence[bytes], length: int):
        self.planes = [BitPlane(packed, length) for packed in planes]
        self.length = length

    @classmethod
    def of(cls, ids: np.ndarray, n_planes: int) -> WaveletMatrix:
        planes = []
        for shift in reversed(range(n_planes)):
            bits = ids & (1 << shift) != 0
            planes.append(np.packbits(bits, bitorder="little").tobytes())
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(planes, len(ids))

    def decode(self) -> np.ndarray:
        """Decode all ids by inverting each stable partition, starting from the last plane."""
        ids = np.zeros(self.length, np.min_scalar_type(2 ** len(self.planes) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            partitioned_ids = ids
            ids = np.empty_like(ids)
            ids[np.flatnonzero(~bits)] = partitioned_ids[: plane.n_zeros]
            ids[np.flatnonzero(bits)] = partitioned_ids[plane.n_zeros :] | (1 << shift)
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            ids = 2 * ids + bits
            positions = plane.descend(positions, bits)
        return ids

    def count(self, tokens: np.ndarray) -> np.ndarray:
        """Return the number of occurrences of each token."""
        starts, ends = self._runs(tokens)
        return ends - starts

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of a token in ascending order."""
        (start,), (end,) = self._runs(np.array([token]))
        positions = np.arange(start, end)
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token >> shift & 1
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def first_occurrences(self, tokens: np.ndarray) -> np.ndarray:
        """Return the first position of each token. Every token must occur at least once."""
        positions, _ = self._runs(tokens)
        for shift, plane in enumerate(reversed(self.planes)):
            for bit in (0, 1):
                mask = (tokens >> shift & 1) == bit
                positions[mask] = plane.select(
                    bit, positions[mask] - bit * plane.n_zeros
                )
        return positions

    def _runs(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's [start, end) range after the last plane, where its occurrences are contiguous."""
        starts = np.zeros(len(tokens), np.int64)
        ends = np.where(tokens >> len(self.planes), 0, self.length)
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bits = tokens >> shift & 1
            starts = plane.descend(starts, bits)
            ends = plane.descend(ends, bits)
        return starts, ends
