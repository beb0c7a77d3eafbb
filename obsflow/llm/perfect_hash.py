"""Minimal perfect hash function that maps n distinct keys to slots 0 to n - 1 without storing the keys.

Based on Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017). Keys are hashed into
a bit array. Keys without a collision set their bit, and colliding keys are rehashed into the next, smaller level. A
key's slot is its bit's rank (the number of set bits before it). Lookups average fewer than two probes at any size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

_BITS_PER_KEY = 2
_MAX_LEVELS = 64
# A 64-bit word of the bit array, and the number of set bits in all preceding words.
_WORD_DTYPE = np.dtype([("bits", "<u8"), ("rank", "<u8")])
_HEADER_BYTES = 8 * (_MAX_LEVELS + 1)
# Takes (indices, dtype, byte offset) and returns those elements of the array stored at that offset.
GatherFn = Callable[[np.ndarray, np.dtype, int], np.ndarray]


def build_perfect_hash(digests: np.ndarray) -> bytes:
    """Build a perfect hash of distinct digests (two ``uint64`` each), serialised as level offsets, then the words."""
    levels = []
    level_offsets = np.zeros(_MAX_LEVELS + 1, "<u8")
    while len(digests):
        if len(levels) == _MAX_LEVELS:
            raise ValueError("The keys of a perfect hash function must be distinct")
        num_words = -(-_BITS_PER_KEY * len(digests) // 64)
        positions = _bit_positions(digests, len(levels), num_words)
        is_unique = np.bincount(positions, minlength=64 * num_words) == 1
        levels.append(np.packbits(is_unique, bitorder="little").tobytes())
        level_offsets[len(levels) :] += np.uint64(num_words)
        digests = digests[~is_unique[positions]]
    table = np.zeros(int(level_offsets[-1]), _WORD_DTYPE)
    table["bits"] = np.frombuffer(b"".join(levels), "<u8")
    table["rank"][1:] = np.bitwise_count(table["bits"][:-1]).cumsum()
    return level_offsets.tobytes() + table.tobytes()


def make_bytes_gather(buffer: bytes) -> GatherFn:
    """Return a gather function that reads from an in-memory buffer."""
    return lambda indices, dtype, offset: np.frombuffer(
        buffer, dtype, indices.max(initial=-1) + 1, offset
    )[indices]


@dataclass(frozen=True)
class PerfectHash:
    """Reader for a serialised perfect hash function. Lookups read only the words they probe."""

    gather: GatherFn
    bounds: list[int]

    @classmethod
    def open(cls, gather: GatherFn) -> PerfectHash:
        """Open the hash function stored at byte offset 0."""
        return cls(
            gather,
            gather(np.arange(1), np.dtype(("<u8", _MAX_LEVELS + 1)), 0)[0].tolist(),
        )

    @property
    def size(self) -> int:
        """The serialised size in bytes."""
        return _HEADER_BYTES + _WORD_DTYPE.itemsize * self.bounds[-1]

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Look up each key's slot. A key outside the original key set maps to -1 or to another key's slot."""
        slots = np.full(len(digests), -1)
        pending = np.arange(len(digests))
        for level, (start, end) in enumerate(pairwise(self.bounds)):
            if start == end or not len(pending):
                break
            word_idx, bit_idx = np.divmod(
                _bit_positions(digests[pending], level, end - start), 64
            )
            words = self.gather(start + word_idx, _WORD_DTYPE, _HEADER_BYTES)
            bit_mask = np.uint64(1) << bit_idx.astype(np.uint64)
            is_set = words["bits"] & bit_mask != 0
            slots[pending[is_set]] = (
                words["rank"] + np.bitwise_count(words["bits"] & (bit_mask - 1))
            )[is_set]
            pending = pending[~is_set]
        return slots


def _bit_positions(digests: np.ndarray, level: int, num_words: int) -> np.ndarray:
    mixed = digests[:, 0] + np.uint64(level) * (digests[:, 1] | 1)
    # The shifts and multipliers come from the SplitMix64 finaliser.
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> 31)) % np.uint64(64 * num_words)).astype(np.int64)
