"""Find repeated substrings in a shard of byte strings using the Burrows-Wheeler transform (BWT).

Suffix array intervals are extended by breadth-first backward search. Intervals at depth d identify
exactly the adjacent suffixes whose longest common prefix (LCP) is d bytes, so LCP values are found
in increasing order (Beller, Gog, Ohlebusch and Schnattinger, 2013). The search stops at the minimum
match length: adjacent suffixes still unresolved by then share at least that many bytes.
"""

import numpy as np

from tenderflow.llm.arrays import concat_ranges, run_starts

# Byte values are incremented by one to reserve 0 for the string terminator.
TERMINATOR = 0


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array, treating terminators as distinct symbols ordered by position.

    Each pass packs the position and as many ranks as fit into a 64-bit key, then sorts the keys.
    """
    size = len(symbols)
    positions = np.arange(size, dtype=np.uint64)
    position_bits = size.bit_length()
    terminator_positions = np.flatnonzero(symbols == TERMINATOR)
    rank = symbols.astype(np.uint64) + (len(terminator_positions) - 1)
    rank[terminator_positions] = np.arange(len(terminator_positions))
    prefix_length = 1
    while True:
        rank_bits = max(int(rank.max()).bit_length(), 1)
        ranks_per_key = (64 - position_bits) // rank_bits
        if ranks_per_key < 2:
            raise ValueError(f"A shard of {size} bytes is too large to sort.")
        keys = rank.copy()
        for offset in range(
            prefix_length, prefix_length * ranks_per_key, prefix_length
        ):
            keys <<= rank_bits
            keys[: max(size - offset, 0)] |= rank[offset:]
        keys = np.sort(keys << position_bits | positions)
        suffixes = (keys & (1 << position_bits) - 1).view(np.int64)
        is_new_rank = run_starts(keys >> position_bits)
        if is_new_rank.all():
            return suffixes
        rank[suffixes] = np.cumsum(is_new_rank, dtype=np.uint64) - 1
        prefix_length *= ranks_per_key


def bounded_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each BWT row with the previous row, capped at `max_lcp`."""
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    first_column = bwt[symbol_order]
    is_boundary = np.append(
        run_starts(first_column) | (first_column == TERMINATOR), True
    )

    # The LF mapping takes each row one step backwards. A symbol's previous and next occurrences
    # determine whether a row is its first or last occurrence within an interval.
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[symbol_order] = np.arange(size)
    prev_occurrence[symbol_order] = np.where(
        is_boundary[:-1], -1, np.roll(symbol_order, 1)
    )
    next_occurrence[symbol_order] = np.where(
        is_boundary[1:], size, np.roll(symbol_order, -1)
    )

    lcp = np.where(is_boundary, 0, max_lcp)
    boundaries = np.flatnonzero(is_boundary)
    left, right = boundaries[:-1], boundaries[1:]
    for depth in range(1, max_lcp):
        widths = right - left
        rows = concat_ranges(left, widths)
        # Intervals at the same depth are disjoint, so endpoints stay paired when sorted separately.
        left = np.sort(
            lf_mapping[rows[prev_occurrence[rows] < np.repeat(left, widths)]]
        )
        right = (
            np.sort(lf_mapping[rows[next_occurrence[rows] >= np.repeat(right, widths)]])
            + 1
        )
        is_unresolved = lcp[right] == max_lcp
        left = left[is_unresolved]
        right = right[is_unresolved]
        lcp[right] = depth
        if not len(right):
            break
    return lcp[:-1]


def find_repeated_ranges(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (string index, start, stop) arrays covering all repeats of `min_length` bytes."""
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], TERMINATOR)
    suffixes = suffix_array(symbols)
    match_rows = np.flatnonzero(
        bounded_lcp_array(symbols[suffixes - 1], min_length) == min_length
    )
    is_repeat_start = np.zeros(len(symbols), bool)
    is_repeat_start[suffixes[match_rows]] = is_repeat_start[
        suffixes[match_rows - 1]
    ] = True
    starts, stops = (
        np.flatnonzero(np.diff(is_repeat_start, prepend=False)).reshape(-1, 2).T
    )
    string_starts = offsets[:-1] + np.arange(len(offsets) - 1)
    string_indices = np.searchsorted(string_starts, starts, "right") - 1
    base_offsets = string_starts[string_indices]
    return string_indices, starts - base_offsets, stops - 1 + min_length - base_offsets
