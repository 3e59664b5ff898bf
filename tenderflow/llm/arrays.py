"""Numpy and Arrow steps that tasks use to work on many texts at once."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in portions of about this size, which bounds a task's working arrays.
CHUNK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each element of some consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, one range after the other."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order. Sorting beats `np.unique` on many integers."""
    ordered = np.sort(values)
    return ordered[run_starts(ordered)]


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Probabilities from log odds, without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def chunk_slices(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to `limit` at most; a larger item stands alone."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Non-null texts in portions of about `limit` bytes. No text is cut."""
    return (
        texts[rows] for rows in chunk_slices(pc.binary_length(texts).to_numpy(), limit)
    )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rows in portions whose non-null `text` takes about `limit` bytes."""
    for batch in batches:
        for rows in chunk_slices(pc.binary_length(batch["text"]).to_numpy(), limit):
            yield batch[rows]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets of the texts in them."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Values cut into lists at the given offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of unsigned 64-bit numbers in which every bit affects all others."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, the first byte lowest."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each non-empty span of bytes, which are read eight at a time."""
    if not len(starts):
        return np.empty(0, np.uint64)
    counts = (lengths + 7) // 8
    within = 8 * concat_ranges(0, counts)
    left = np.repeat(lengths, counts) - within
    surplus_bits = (8 * np.maximum(8 - left, 0)).view(np.uint64)
    values = mix64(
        sliding_uint64(data)[np.repeat(starts, counts) + within] << surplus_bits
    )
    placed = mix64(values + left.view(np.uint64) * GOLDEN_GAMMA)
    return np.add.reduceat(placed, counts_to_offsets(counts)[:-1])
