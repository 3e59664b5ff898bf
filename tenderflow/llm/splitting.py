"""Vectorized word splitting and pre-tokenization for byte-level tokenizers."""

import re
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenderflow.llm.arrays import (
    binary_array,
    flatten_bytes,
    counts_to_offsets,
    concat_ranges,
)

# The byte-level BPE pre-tokenization regex, and the contractions it matches separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4

# Unicode whitespace characters.
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def _classify_code_points(code_points: Iterable[int]) -> np.ndarray:
    characters = pa.array(map(chr, code_points), pa.string())
    masks = (
        pc.utf8_is_alpha(characters),
        pc.utf8_is_numeric(characters),
        pc.match_substring_regex(characters, _WHITESPACE_PATTERN),
    )
    return np.select(
        list(map(np.asarray, masks)), [LETTER, NUMBER, SPACE], OTHER
    ).astype(np.uint8)


# Precompute character classes for the most common code points, including General Punctuation.
_COMMON_CHAR_CLASSES = _classify_code_points(range(0x2100))
_ASCII_CHAR_CLASSES = _COMMON_CHAR_CLASSES[:128].tobytes().ljust(256, b"\0")


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Map each byte of valid UTF-8 to the class of the character it belongs to."""
    classes = np.frombuffer(bytearray(data).translate(_ASCII_CHAR_CLASSES), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    encoded = data[non_ascii]
    code_points = np.frombuffer(
        encoded.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    char_classes = _COMMON_CHAR_CLASSES.take(code_points, mode="clip")
    is_rare = code_points >= len(_COMMON_CHAR_CLASSES)
    if is_rare.any():
        distinct, inverse = np.unique(code_points[is_rare], return_inverse=True)
        char_classes[is_rare] = _classify_code_points(distinct)[inverse]
    classes[non_ascii] = char_classes[np.cumsum(encoded >= 0xC0) - 1]
    return classes


def _pre_token_boundaries(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a `SPLIT_PATTERN` match. No match crosses `boundaries`.

    The pattern reduces to three rules, which NumPy applies ten times faster than a regex.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries] = True
    split_mask = is_boundary.copy()
    classes = _classify_bytes(data)

    # Split where the character class changes, except that a space attaches to the next token.
    class_changed = classes[1:] != classes[:-1]
    split_mask[1:-1] |= class_changed & (data[:-1] != ord(" "))

    # Split before the last character of a whitespace run that is followed by non-whitespace.
    last_space = np.flatnonzero(
        class_changed & (classes[:-1] == SPACE) & ~is_boundary[1:-1]
    )
    while (is_continuation := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation
    split_mask[last_space] = True

    # A contraction at the start of a match forms its own pre-token.
    apostrophes = np.flatnonzero(split_mask[:-1] & (data == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        split_mask[matches + 1] = False
        split_mask[matches + len(contraction)] = True
    return split_mask


def _find_all(
    data: np.ndarray, offsets: np.ndarray, strings: Sequence[str]
) -> np.ndarray:
    """Return the (start, stop) span of each match within a text, preferring the longest string."""
    spans = []
    if strings:
        longest_first = sorted(
            (string.encode() for string in strings), key=len, reverse=True
        )
        pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        raw = data.tobytes()
        for start, stop in zip(
            offsets[:-1].tolist(), offsets[1:].tolist(), strict=True
        ):
            spans += [match.span() for match in pattern.finditer(raw, start, stop)]
    return np.array(spans, np.int64).reshape(-1, 2)


def pre_tokenize(
    texts: pa.Array, special_tokens: Sequence[str] = ()
) -> tuple[pa.Array, np.ndarray]:
    """Return all `SPLIT_PATTERN` matches as bytes, and the offsets of each text's matches.

    Each special token is a single pre-token, and the text on either side is split independently.
    """
    data, offsets = flatten_bytes(texts)
    starts, stops = _find_all(data, offsets, special_tokens).T
    split_mask = _pre_token_boundaries(data, np.concatenate([offsets, starts, stops]))
    split_mask[concat_ranges(starts + 1, stops - starts - 1)] = False
    boundaries = np.flatnonzero(split_mask)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and lengths of True runs in `mask`, and the offsets of each text's runs."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    lengths = np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts
    return starts, lengths, np.searchsorted(starts, offsets)


def word_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased bytes, a mask of alphanumeric bytes, and the text offsets."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    return data, _classify_bytes(data) <= NUMBER, offsets


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all alphanumeric words as lowercased bytes, and the offsets of each text's words."""
    data, is_alnum, offsets = word_bytes(texts)
    _, lengths, word_offsets = runs(is_alnum, offsets)
    return binary_array(data[is_alnum], counts_to_offsets(lengths)), word_offsets
