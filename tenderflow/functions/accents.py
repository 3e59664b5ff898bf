"""Accent folding: Unicode NFKD normalization with combining marks removed.

Spark has no built-in Unicode normalization. Removing the marks makes canonical reordering
irrelevant, so each character can be mapped independently. The mapping is generated from
`unicodedata` and applied with built-in functions, which avoids a Python UDF.
"""

import unicodedata
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    floor,
    length,
    lit,
    map_from_arrays,
    octet_length,
    regexp_extract_all,
    split,
    substring,
    transform,
    translate,
    try_element_at,
    when,
)

# No character beyond the first three planes decomposes or combines.
_FOLDABLE_RANGE = range(0x80, 0x30000)
_END_OF_LATIN = chr(0x370)
_SEPARATOR = "|"

# Hangul syllables decompose algorithmically into these jamo (Unicode Standard, section 3.12).
_HANGUL_SYLLABLES = range(0xAC00, 0xD7A4)
_LEADING_JAMO = range(0x1100, 0x1113)
_VOWEL_JAMO = range(0x1161, 0x1176)
_TRAILING_JAMO = range(0x11A8, 0x11C3)


class _FoldTables(NamedTuple):
    simple_from: (
        str  # characters that fold to one character, followed by those to delete
    )
    simple_to: str
    expansions: dict[str, str]  # multi-character folds, such as ligatures and fractions
    may_expand: str  # regex character class covering the expansions and Hangul


@cache
def _build_fold_tables() -> _FoldTables:
    simple_folds, deletions, expansions = {}, [], {}
    for char in map(chr, _FOLDABLE_RANGE):
        if unicodedata.decomposition(char) or unicodedata.combining(char):
            decomposed = unicodedata.normalize("NFKD", char)
            base_chars = [
                part for part in decomposed if unicodedata.combining(part) == 0
            ]
            if not base_chars:
                deletions.append(char)
            else:
                (simple_folds if len(base_chars) == 1 else expansions)[char] = "".join(
                    base_chars
                )
    latin_chars = "".join(char for char in expansions if char < _END_OF_LATIN)
    return _FoldTables(
        simple_from="".join([*simple_folds, *deletions]),
        simple_to="".join(simple_folds.values()),
        expansions=expansions,
        # Exclude ASCII first so most characters skip the long character class.
        may_expand=rf"[\P{{ASCII}}&&[{latin_chars}{_END_OF_LATIN}-\x{{10ffff}}]]",
    )


def _decompose_hangul(char: Column) -> Column:
    """Decompose a Hangul syllable into jamo. Return null for any other character."""
    leads, vowels, tails = (
        lit("".join(map(chr, jamo)))
        for jamo in (_LEADING_JAMO, _VOWEL_JAMO, _TRAILING_JAMO)
    )
    syllable_index = F.ascii(char) - _HANGUL_SYLLABLES.start
    tail_index = syllable_index % (len(_TRAILING_JAMO) + 1)
    lead_vowel_index = floor(syllable_index / (len(_TRAILING_JAMO) + 1))
    return when(
        syllable_index.between(0, len(_HANGUL_SYLLABLES) - 1),
        concat(
            substring(leads, floor(lead_vowel_index / len(_VOWEL_JAMO)) + 1, 1),
            substring(vowels, lead_vowel_index % len(_VOWEL_JAMO) + 1, 1),
            when(tail_index > 0, substring(tails, tail_index, 1)).otherwise(""),
        ),
    )


def _expand_multichar_folds(text: Column, tables: _FoldTables) -> Column:
    """Expand characters that fold to multiple characters, skipping strings that have none."""
    sources, targets = (
        split(lit(_SEPARATOR.join(strings)), f"[{_SEPARATOR}]")
        for strings in (tables.expansions.keys(), tables.expansions.values())
    )
    expansions = map_from_arrays(sources, targets)
    segments = regexp_extract_all(
        text, lit(f"{tables.may_expand}|[^{tables.may_expand}]+"), 0
    )
    expanded = transform(
        segments,
        lambda segment: when(length(segment) > 1, segment).otherwise(
            coalesce(
                try_element_at(expansions, segment), _decompose_hangul(segment), segment
            )
        ),
    )
    return when(text.rlike(tables.may_expand), array_join(expanded, "")).otherwise(text)


def fold_accents(text: Column) -> Column:
    """Fold accents and compatibility forms: É to E, ﬁ to fi, null to ''. œ is unchanged."""
    tables = _build_fold_tables()
    is_ascii = octet_length(text) == length(text)
    folded = translate(
        _expand_multichar_folds(text, tables), tables.simple_from, tables.simple_to
    )
    return when(~is_ascii, folded).otherwise(coalesce(text, lit("")))
