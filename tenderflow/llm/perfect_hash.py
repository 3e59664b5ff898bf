"""Minimal perfect hashing for a static set of byte strings, using hash-and-displace.

Keys are hashed into buckets. Largest first, each bucket gets the first seed that maps all its keys
to free slots, so n keys fill exactly n slots (Belazzougui, Botelho and Dietzfelbinger, 2009).
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenderflow.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    counts_to_offsets,
    mix64,
    span_hashes,
)

_SEEDS_PER_TRIAL = 64


def _hash_keys(keys: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(keys)
    return span_hashes(data, offsets[:-1], np.diff(offsets))


def _displace(hashes: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    return (mix64(hashes + seeds.astype(np.uint64) * GOLDEN_GAMMA) % size).astype(
        np.int64
    )


def _find_collision_free_seed(
    hashes: np.ndarray, occupied: np.ndarray
) -> tuple[int, np.ndarray]:
    """Return the smallest seed that maps the hashes to distinct free slots, and those slots."""
    for base_seed in count(0, _SEEDS_PER_TRIAL):
        slots = _displace(
            hashes,
            np.arange(base_seed, base_seed + _SEEDS_PER_TRIAL)[:, None],
            len(occupied),
        )
        for trial in np.flatnonzero(~occupied[slots].any(axis=1)):
            if len(set(slots[trial].tolist())) == len(hashes):
                return base_seed + trial, slots[trial]


@dataclass(frozen=True)
class PerfectHash:
    """Hash table with `keys` and `values` in slot order.

    A negative seed directly encodes the slot of a single-key bucket.
    """

    seeds: np.ndarray
    keys: pa.Array
    values: np.ndarray

    @classmethod
    def of(cls, mapping: dict[bytes, int]) -> "PerfectHash":
        """Build the table for non-empty keys with non-negative values."""
        keys = pa.array(list(mapping), pa.binary())
        size = len(mapping)
        hashes = _hash_keys(keys)
        if len(np.unique(hashes)) < size:
            raise ValueError("Two keys have the same 64-bit hash.")
        buckets = (hashes % size).astype(np.int64)
        bucket_sizes = np.bincount(buckets, minlength=size)
        by_bucket = np.argsort(buckets, kind="stable")
        offsets = counts_to_offsets(bucket_sizes)
        seeds = np.zeros(size, np.int32)
        slot_to_key = np.zeros(size, np.int64)
        occupied = np.zeros(size, bool)
        for bucket in np.argsort(-bucket_sizes, kind="stable")[
            : np.count_nonzero(bucket_sizes > 1)
        ]:
            key_indices = by_bucket[offsets[bucket] : offsets[bucket + 1]]
            seeds[bucket], slots = _find_collision_free_seed(
                hashes[key_indices], occupied
            )
            slot_to_key[slots], occupied[slots] = key_indices, True
        singletons = np.flatnonzero(bucket_sizes == 1)
        free_slots = np.flatnonzero(~occupied)
        seeds[singletons], slot_to_key[free_slots] = (
            ~free_slots,
            by_bucket[offsets[singletons]],
        )
        values = np.fromiter(mapping.values(), np.int32, size)
        return cls(seeds, keys.take(slot_to_key), values[slot_to_key])

    def lookup(self, strings: pa.Array) -> np.ndarray:
        """Look up each non-empty string with a single probe, returning -1 for missing keys."""
        hashes = _hash_keys(strings)
        size = len(self.seeds)
        seeds = self.seeds[hashes % size]
        slots = np.where(seeds < 0, ~seeds, _displace(hashes, seeds, size))
        is_key = pc.equal(self.keys.take(slots), strings).to_numpy(zero_copy_only=False)
        return np.where(is_key, self.values[slots], -1)
