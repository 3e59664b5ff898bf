"""Column functions for descriptions, names and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    greatest,
    initcap,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    substring,
    trim,
    try_reflect,
    when,
    zip_with,
)

from tenderflow.functions.accents import fold_accents

# Unicode whitespace and the four ASCII separators. Matches no-break but not zero-width spaces.
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
HTML_TAG_PATTERN = r"<[^>]+>"
WORD_PATTERN = r"[a-z]{3,}"

# Regex flags for Unicode-aware keyword matching that is case-insensitive but accent-sensitive.
KEYWORD_FLAGS = "(?iU)"


def normalize_whitespace(text: Column) -> Column:
    """Collapse every run of whitespace to one space and trim both ends."""
    # Skip single plain spaces to avoid rebuilding text that is already normalized.
    pattern = f"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}++|(?<! ))"
    return trim(regexp_replace(text, pattern, " "))


def trim_whitespace(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return regexp_replace(
        text, rf"\A{WHITESPACE_PATTERN}++|{WHITESPACE_PATTERN}++\z", ""
    )


def strip_html(text: Column) -> Column:
    """Replace HTML tags, and any other text between < and >, with a space. Entities are kept."""
    return when(
        text.contains("<"), regexp_replace(text, HTML_TAG_PATTERN, " ")
    ).otherwise(text)


def clean_description(text: Column) -> Column:
    """Strip HTML tags and normalize whitespace, preserving case and accents."""
    return normalize_whitespace(strip_html(text))


def capitalize(text: Column) -> Column:
    """Capitalize the first character and lowercase the rest."""
    first = substring(text, 1, 1)
    rest = substring(text, 2, length(text))
    return concat(initcap(first), lower(rest))


def label_key(text: Column) -> Column:
    """Build a match key for a label by trimming, lowercasing and folding accents."""
    return fold_accents(lower(trim_whitespace(text)))


def name_key(name: Column) -> Column:
    """Build a match key for a name: fold accents, lowercase and keep only ASCII alphanumerics."""
    return regexp_replace(lower(fold_accents(name)), "[^a-z0-9]+", "")


def words(text: Column) -> Column:
    """Tokenize into lowercase, unaccented words of three or more letters. Null yields []."""
    return regexp_extract_all(lower(fold_accents(text)), lit(WORD_PATTERN), 0)


def word_bigrams(tokens: Column) -> Column:
    """Return the space-separated bigrams of a token array."""
    num_bigrams = greatest(size(tokens) - 1, lit(0))
    left = F.slice(tokens, 1, num_bigrams)
    right = F.slice(tokens, 2, num_bigrams)
    return zip_with(left, right, lambda first, second: concat_ws(" ", first, second))


def is_valid_keyword(keyword: Column) -> Column:
    """Check whether a keyword compiles as a Java regex. Return null for null input."""
    pattern = concat(lit(KEYWORD_FLAGS), keyword)
    compiled = try_reflect(lit("java.util.regex.Pattern"), lit("compile"), pattern)
    return when(keyword.isNotNull(), compiled.isNotNull())
