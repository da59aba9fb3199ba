"""Vectorised bit mixing and lookup for arrays of 64-bit hashes."""

from dataclasses import dataclass

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def random_hashes(count: int, seed: int) -> np.ndarray:
    """Return the first ``count`` values of a seeded sequence, reproducible across machines."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA + np.uint64(seed)
    )


@dataclass(eq=False)
class HashIndex:
    """Maps distinct hashes to dense ids in sorted order. A lookup miss usually costs one read."""

    keys: np.ndarray

    def __post_init__(self):
        self.keys = np.unique(np.asarray(self.keys, np.uint64))
        self._mask = (1 << max(16, (16 * len(self.keys)).bit_length())) - 1
        self._occupied = np.zeros(self._mask + 1, bool)
        self._occupied[self._slots(self.keys)] = True

    def __len__(self) -> int:
        return len(self.keys)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and the ids of the ``hashes`` that are in the index."""
        positions = np.flatnonzero(self._occupied.take(self._slots(hashes)))
        ids = np.searchsorted(self.keys, hashes[positions]).clip(max=len(self) - 1)
        is_match = self.keys[ids] == hashes[positions]
        return positions[is_match], ids[is_match]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the id of each hash, or ``len(self)`` for hashes that are not in the index."""
        ids = np.full(len(hashes), len(self), np.int32)
        positions, matched_ids = self.find(hashes)
        ids[positions] = matched_ids
        return ids

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & self._mask
