"""Symmetric-delete fuzzy matching of strings at most one typo apart, without a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    sequence,
    substr,
    transform,
    xxhash64,
)

from tenderflow.operators.joins import lookup_join
from tenderflow.sources.scratch import materialize


def _deletion_variant_hashes(text: Column) -> Column:
    """Return the hashes of a string and of each of its single-character deletions."""

    def hash_deletion_at(index: Column) -> Column:
        return xxhash64(concat(left(text, index), substr(text, index + 2)))

    return array_distinct(transform(sequence(lit(0), length(text)), hash_deletion_at))


def fuzzy_join(
    df: DataFrame, text_col: str, lookup_df: DataFrame, lookup_col: str
) -> DataFrame:
    """Join distinct rows whose strings are equal after deleting at most one character from each.

    This covers any single insertion, deletion, substitution or adjacent transposition. Only rows
    that share a deletion variant are paired.
    """
    variants_df = materialize(
        lookup_df.withColumn(
            "_variant", explode(_deletion_variant_hashes(col(lookup_col)))
        ),
        "variants",
    )
    probes_df = df.withColumn(
        "_variant", explode(_deletion_variant_hashes(col(text_col)))
    )
    return (
        lookup_join(probes_df, variants_df, ["_variant"], [text_col])
        .drop("_variant")
        .distinct()
    )
