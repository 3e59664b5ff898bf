"""Document fingerprinting by winnowing, using only Spark SQL functions and no shuffle.

Every k-gram of tokens gets a rolling hash, and the minimum of every `window` consecutive hashes is
kept (the rightmost on ties). Two texts with `window + k - 1` consecutive tokens in common therefore
share a fingerprint, whose positions locate the match (Schleimer, Wilkerson and Aiken, 2003).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_remove,
    array_union,
    bitwise_not,
    coalesce,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_replace,
    shiftleft,
    size,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from tenderflow.llm.corpus import let, sanitized_text

# Scripts written without spaces between words: Thai and Lao, kana, and Han.
_UNSPACED_SCRIPT_PATTERN = r"[\x{0e00}-\x{0eff}\x{3040}-\x{30ff}\x{3400}-\x{9fff}]"

_LOW_32_BITS_MASK = 2**32 - 1


def tokenize(text: Column) -> Column:
    """Split text into lowercase words, or single characters for scripts written without spaces."""
    spaced = regexp_replace(
        lower(coalesce(text, lit(""))), _UNSPACED_SCRIPT_PATTERN, " $0 "
    )
    return array_remove(split(spaced, r"\s+"), "")


def _sliding_window_element(values: Column, width: int, offset: int = 0) -> Column:
    """Return the element at `offset` in each `width`-sized window. Short arrays form one window."""
    return F.slice(values, offset + 1, greatest(size(values) - width + 1, lit(1)))


def _kgram_hashes(token_hashes: Column, k: int) -> Column:
    """Compute each k-gram's rolling hash by shifting left one bit and XORing in the next token.

    Unlike addition, XOR cannot overflow. Spark SQL has no array scan, so all positions advance
    together, one token per step, which gives the same values as a single pass.
    """

    def update_hash(acc: Column, token_hash: Column) -> Column:
        return shiftleft(acc, 1).bitwiseXOR(coalesce(token_hash, lit(0)))

    hashes = _sliding_window_element(token_hashes, k)
    for offset in range(1, k):
        hashes = zip_with(
            hashes, _sliding_window_element(token_hashes, k, offset), update_hash
        )
    return hashes


def select_minima(hashes: Column, window: int) -> Column:
    """Return `position` and `hash` of each window's rightmost minimum, deduplicated, in text order.

    Hashes are compared by their upper 32 bits. The lower 32 bits of the sort key hold the inverted
    position, so a window's minimum key also breaks ties and encodes its position.
    """

    def to_sort_key(value: Column, position: Column) -> Column:
        return value.bitwiseOR(_LOW_32_BITS_MASK).bitwiseXOR(position)

    def select_min_keys(keys: Column) -> Column:
        def get_window_min(key: Column, start: Column) -> Column:
            next_keys = [get(keys, start + offset) for offset in range(1, window)]
            return least(key, *next_keys) if next_keys else key

        return array_distinct(
            transform(_sliding_window_element(keys, window), get_window_min)
        )

    def build_fingerprints(values: Column) -> Column:
        def to_fingerprint(key: Column) -> Column:
            position = bitwise_not(key).bitwiseAND(_LOW_32_BITS_MASK).cast("int")
            return struct(
                position.alias("position"), get(values, position).alias("hash")
            )

        return transform(
            let(transform(values, to_sort_key), select_min_keys), to_fingerprint
        )

    return let(hashes, build_fingerprints)


def winnow(text: Column, k: int = 3, window: int = 6) -> Column:
    """Return a text's fingerprints as an array of `position` (0-based token index) and `hash`.

    A text shorter than one k-gram is padded, a text shorter than one window has a single
    fingerprint, and a null or blank text has none.
    """
    if k < 1 or window < 1:
        raise ValueError("k and window must be at least 1.")
    token_hashes = transform(tokenize(text), lambda token: xxhash64(token))
    return select_minima(
        let(token_hashes, lambda hashes: _kgram_hashes(hashes, k)), window
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two arrays of fingerprint hashes, or 1 if both are empty."""
    intersection = array_intersect(left, right)
    union = array_union(left, right)
    return coalesce(try_divide(size(intersection), size(union)), lit(1.0))


def fingerprint_documents(
    documents: DataFrame, k: int = 3, window: int = 6
) -> DataFrame:
    """Add or replace the `fingerprints` column, computed from each row's full text.

    Null and blank texts get an empty array, and the cost is linear in text length. Rows are
    processed independently, so duplicates are preserved and empty input returns no rows.
    """
    return documents.withColumn("fingerprints", winnow(sanitized_text(), k, window))
