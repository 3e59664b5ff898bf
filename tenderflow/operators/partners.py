"""Compute each member's exact distinct count of partners: other members it shares a group with.

Enumerating the pairs in a group of 100,000 members would produce ten billion rows. Instead, members
are indexed, each group is encoded as one bitmap per block of 32,768 indices, and a member's partners
are the set bits in the union of its groups' bitmaps. The count is computed only once for members
with identical sets of groups.

A bitmap takes 4 KB regardless of cardinality, so, as in a compressed bitmap, sparse blocks store
their member indices directly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    conv,
    count,
    getbit,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from tenderflow.operators.joins import lookup_join, salted_join
from tenderflow.sources.scratch import materialize

# A group's block is stored as a bitmap above this member count. Does not affect results.
MAX_SPARSE = 16

_BITMAP_KEYS = ["group", "block"]


def _index_members(memberships: DataFrame) -> DataFrame:
    """Assign each `member` a `block`, a `bit` and a 128-bit digest of its groups (`kind`)."""
    digest = struct(
        *(bit_xor(xxhash64(lit(n), "group")).alias(f"h{n}") for n in (1, 2))
    )
    return (
        memberships.groupBy("member")
        .agg(digest.alias("kind"))
        .withColumn("number", monotonically_increasing_id() + 1)
        .withColumn("block", bitmap_bucket_number("number"))
        .withColumn("bit", bitmap_bit_position("number"))
    )


def _has_bit(bitmap: Column, bit: Column) -> Column:
    byte = substring(bitmap, (shiftright(bit, 3) + 1).cast("int"), 1)
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1


def count_partners(memberships: DataFrame, max_sparse: int = MAX_SPARSE) -> DataFrame:
    """Return (member, partners) counts, given the `shared_groups` of distinct memberships."""
    members = materialize(_index_members(memberships), "members")
    indexed = lookup_join(
        memberships.select("group", "member"), members, ["member"], ["group"]
    )
    block_density = indexed.groupBy(*_BITMAP_KEYS).agg(
        (count("*") > max_sparse).alias("dense")
    )
    block_members = materialize(
        lookup_join(indexed, block_density, _BITMAP_KEYS, ["member"]), "cells"
    )

    representatives = (
        members.groupBy("kind").agg(F.min("member").alias("member")).select("member")
    )
    digest_groups = lookup_join(
        block_members, representatives, ["member"], ["group"], "left_semi"
    )
    digest_groups = materialize(digest_groups.select("kind", "group"), "visits")

    # The optimizer cannot estimate bitmap sizes, so hint a sort-merge join to prevent a broadcast.
    bitmaps = (
        block_members.filter("dense")
        .groupBy(*_BITMAP_KEYS)
        .agg(bitmap_construct_agg("bit").alias("bits"))
    )
    merged_bitmaps = (
        salted_join(digest_groups, bitmaps.hint("merge"), ["group"], ["kind"], "inner")
        .groupBy("kind", "block")
        .agg(bitmap_or_agg("bits").alias("bits"))
    )
    sparse_bits = block_members.filter("NOT dense").select(*_BITMAP_KEYS, "bit")
    sparse_only_bits = (
        lookup_join(digest_groups, sparse_bits, ["group"], ["kind"])
        .select("kind", "block", "bit")
        .distinct()
        .join(merged_bitmaps.hint("merge"), ["kind", "block"], "left")
        .filter(col("bits").isNull() | ~_has_bit(col("bits"), col("bit")))
    )
    partner_counts = (
        merged_bitmaps.select("kind", bitmap_count("bits").alias("met"))
        .union(sparse_only_bits.select("kind", lit(1)))
        .groupBy("kind")
        .agg((F.sum("met") - 1).alias("partners"))
    )
    return lookup_join(members, partner_counts, ["kind"], ["member"]).select(
        "member", "partners"
    )
