"""Joins that handle data skew by broadcasting or by salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tenderflow.operators.sizing import fits_broadcast, shuffle_partitions

# Minimum number of hash buckets for skew detection; scales up with the shuffle partition count.
MIN_BUCKETS = 4096
BUCKETS_PER_PARTITION = 8

# Hot buckets are salted so that each salt covers at most 1/4 of an average shuffle partition.
SALTS_PER_PARTITION = 4


def _compute_salt_counts(facts: DataFrame, bucket: Column, total_salts: int) -> Column:
    """Eagerly count `facts` and return a power-of-two salt count for each `_bucket`'s row share."""
    bucket_counts = facts.groupBy(bucket).count().collect()
    rows_per_salt = sum(count for _, count in bucket_counts) / total_salts
    cases = []
    for num_salts in (2 << power for power in range(total_salts.bit_length())):
        bucket_ids = [
            str(n)
            for n, count in bucket_counts
            if num_salts / 2 < count / rows_per_salt <= num_salts
        ]
        cases.append(
            f"WHEN _bucket IN ({', '.join(bucket_ids) or -1}) THEN {num_salts}"
        )
    return expr(f"CASE {' '.join(cases)} ELSE 1 END")


def drop_singleton_keys(
    facts: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Prefilter a self-join by dropping rows whose key occurs only once, in a single shuffle.

    Hot buckets are salted by `spread_by` and left unfiltered, so their singleton keys are retained.
    """
    num_partitions = shuffle_partitions(facts)
    bucket = pmod(
        xxhash64(*keys), max(MIN_BUCKETS, BUCKETS_PER_PARTITION * num_partitions)
    )
    is_hot = (
        _compute_salt_counts(facts, bucket, SALTS_PER_PARTITION * num_partitions) > 1
    )
    return (
        facts.withColumn("_bucket", bucket)
        .withColumn("_salt", when(is_hot, F.hash(*spread_by)))
        .withColumn("_rows", F.count("*").over(Window.partitionBy(*keys, "_salt")))
        .filter("_rows > 1 OR _salt IS NOT NULL")
        .drop("_bucket", "_salt", "_rows")
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Run a shuffle join that salts each key in proportion to its share of `facts`.

    Rows are counted per hash bucket rather than per key, so counting shuffles very little data
    and the collected result is bounded by the shuffle partition count. Only lookup rows in hot
    buckets are replicated.
    """
    num_partitions = shuffle_partitions(facts)
    key_hash = xxhash64(*keys)
    bucket = pmod(key_hash, max(MIN_BUCKETS, BUCKETS_PER_PARTITION * num_partitions))
    salts_per_bucket = _compute_salt_counts(
        facts, bucket, SALTS_PER_PARTITION * num_partitions
    )
    num_salts = col("_slices")

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        hashed = df.withColumns({"_key_hash": key_hash, "_bucket": bucket})
        salted = hashed.withColumn("_slices", salts_per_bucket).withColumn(
            "_salt", salt
        )
        return salted.drop("_bucket", "_slices")

    salted_facts = with_salt(facts, pmod(xxhash64(*spread_by), num_salts))
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    # Put the hash first: sorting on a number is much faster than on strings with a common prefix.
    return salted_facts.join(
        replicated_lookup, ["_key_hash", *keys, "_salt"], how
    ).drop("_key_hash", "_salt")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `facts`, which may be skewed, to `lookup`, which has few rows per key.

    A small lookup is broadcast; a large one uses a salted shuffle join. `spread_by` names columns
    of `facts` that vary within a join key. Salts are derived from them deterministically, so a
    retried task sends its rows to the same partitions. Join keys must have the same type on both
    sides. For a null-safe join, wrap the keys in a struct.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the lookup rows that are copied.")
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    if facts.isStreaming:
        # A stream cannot be counted in advance, but its trigger limits the micro-batch size.
        return facts.join(lookup, list(keys), how)
    return salted_join(facts, lookup, keys, spread_by, how)
