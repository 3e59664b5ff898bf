"""Shingle sets and one-permutation MinHash signatures for a batch of texts.

Each shingle is hashed once into a bin, and each bin keeps its minimum hash. An empty bin probes the
others in its own fixed random order and copies the first non-empty one (optimal densification,
Shrivastava 2017). The probability that two sets match in a bin equals their Jaccard similarity.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenderflow.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    flatten_bytes,
    owners,
    run_starts,
    mix64,
    span_hashes,
)
from tenderflow.llm.splitting import runs


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as 64-bit hashes in ascending order.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words`
    words produces a single shingle of all its words, and a text without words produces none.
    """
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    starts, lengths, word_offsets = runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    word_hashes = span_hashes(data, starts, lengths)
    words_remaining = word_offsets[owners(word_offsets) + 1] - np.arange(
        len(word_hashes)
    )
    shingles = word_hashes
    for step in range(1, shingle_words):
        extended = mix64(shingles) + np.roll(word_hashes, -step)
        shingles = np.where(words_remaining > step, extended, shingles)
    return [
        distinct(text_shingles[: max(len(text_shingles) - shingle_words + 1, 1)])
        for text_shingles in np.split(mix64(shingles), word_offsets[1:-1])
    ]


def probe_order(n_bins: int) -> np.ndarray:
    """Build the densification probe table, where [source, bin] is `attempt * n_bins + source`.

    `attempt` is the step at which `bin` probes `source`, and each bin probes itself first. The
    minimum over non-empty sources identifies the bin to copy, which avoids looping over attempts.
    """
    random_keys = mix64(
        np.arange(1, n_bins * n_bins + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    random_keys[:: n_bins + 1] = 0
    attempts = random_keys.reshape(n_bins, n_bins).argsort(axis=0).argsort(axis=0)
    return (attempts * n_bins + np.arange(n_bins)[:, None]).astype(np.int32)


def compute_signature(shingles: np.ndarray, probe_table: np.ndarray) -> np.ndarray:
    """Compute the densified signature of an ascending shingle set; all zeros if it is empty."""
    n_bins = len(probe_table)
    min_hashes = np.zeros(n_bins, np.uint64)
    if not len(shingles):
        return min_hashes
    bin_ids = ((shingles >> 32) * n_bins >> 32).view(np.int64)
    is_bin_start = run_starts(bin_ids)
    min_hashes[bin_ids[is_bin_start]] = shingles[is_bin_start]
    return min_hashes[probe_table[bin_ids[is_bin_start]].min(axis=0) % n_bins]


def band_buckets(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Compute the LSH bucket for each signature and band by hashing the band's index and values."""
    position_salts = np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    return (
        mix64(signatures + position_salts)
        .reshape(len(signatures), bands, -1)
        .sum(axis=2)
    )
