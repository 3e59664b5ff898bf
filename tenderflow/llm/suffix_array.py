"""A distributed suffix array over symbol sequences, built using only DataFrame operations.

Each suffix is a row with its `document`, start position `pos`, first `symbol`, the number of
symbols `remaining` to the end of the sequence, and the total sequence `length`.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    inline,
    lead,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    zip_with,
)

from tenderflow.llm.corpus import store
from tenderflow.operators.joins import lookup_join

# monotonically_increasing_id() stores the partition ID above this many low-order bits.
_ROW_BITS = 33


def _with_monotonic_id(
    df: DataFrame, order_by: Sequence[str], id_col: str
) -> DataFrame:
    """Add increasing, non-consecutive IDs in sort order, materializing them to keep them stable."""
    return store(
        df.orderBy(*order_by).withColumn(id_col, monotonically_increasing_id()), id_col
    )


def _with_next_rank(ranked: DataFrame, span: int) -> DataFrame:
    """Add and materialize `next`: the rank of the suffix `span` symbols ahead, or -1 if none."""
    lead_rank = lead("rank", span).over(Window.partitionBy("document").orderBy("pos"))
    next_rank = when(col("remaining") > span, lead_rank).otherwise(-1)
    return store(ranked.withColumn("next", next_rank), "ranks")


def rank_suffixes(suffixes: DataFrame) -> DataFrame:
    """Add `ranks` by prefix doubling: the ranks of each suffix's first 1, 2, 4, ... symbols.

    Each array ends at the first prefix that covers the whole suffix, so the arrays preserve suffix
    ordering and equality. Fully ranked sequences are excluded from later iterations.
    """
    current = _with_next_rank(
        suffixes.selectExpr("*", "symbol AS rank", "array(symbol) AS ranks"), 1
    )
    max_length = current.agg(F.max("length")).first()[0] or 0
    finished, span = [], 1
    while span < max_length:
        finished.append(current.filter(col("length") <= span))
        active = current.filter(col("length") > span)
        pairs = _with_monotonic_id(
            active.select("rank", "next").distinct(), ["rank", "next"], "doubled"
        )
        new_ranks = when(col("remaining") > span, array_append("ranks", col("doubled")))
        reranked = lookup_join(
            active, pairs, ["rank", "next"], ["document", "pos"]
        ).withColumns({"rank": col("doubled"), "ranks": coalesce(new_ranks, "ranks")})
        span *= 2
        current = _with_next_rank(reranked.drop("doubled"), span)
    return store(
        reduce(DataFrame.unionByName, finished, current).drop("rank", "next"), "ranked"
    )


def _with_preceding_max(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Add each value's maximum over all rows with a lower `index`. Values must increase with it.

    The window is partitioned by sort block. Maxima from earlier blocks are broadcast, since they
    take one row per block and are therefore bounded by the number of shuffle partitions.
    """
    blocks = df.withColumn("block", shiftright("index", _ROW_BITS))
    block_window = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    row_window = block_window.partitionBy("block").orderBy("index")
    preceding_block_max = (
        blocks.groupBy("block")
        .agg(*(F.max(value).alias(name) for name, value in values.items()))
        .withColumns({name: F.max(name).over(block_window) for name in values})
    )
    max_cols = {
        name: coalesce(F.max(v).over(row_window), name) for name, v in values.items()
    }
    return (
        blocks.join(broadcast(preceding_block_max), "block")
        .withColumns(max_cols)
        .drop("block")
    )


def _extend_lcp_by_level(
    neighbours: DataFrame, ranked: DataFrame, level: int
) -> DataFrame:
    """Extend `common` by 2**level where the next 2**level symbols of both `sides` match."""
    blocks = ranked.filter(col("remaining") >= 1 << level).select(
        "document", "pos", col("ranks")[level].alias("rank")
    )
    probes = neighbours.select("*", inline("sides")).withColumn(
        "pos", expr("pos + common")
    )
    ranks_match = (count("rank") == 2) & (F.min("rank") == F.max("rank"))
    return (
        probes.join(blocks, ["document", "pos"], "left")
        .groupBy("index", "sides", "common")
        .agg(when(ranks_match, 1 << level).otherwise(0).alias("step"))
        .selectExpr("index", "sides", "common + step AS common")
    )


def build_suffix_array(ranked: DataFrame) -> DataFrame:
    """Build the suffix array, with one entry per distinct suffix (`ranks`) ordered by `index`.

    Each entry has its `first` occurrence, its number of `copies`, and `common`, the length of its
    longest common prefix (LCP) with the previous entry. The first differing rank bounds the LCP
    between two powers of two, and lower-level ranks determine the remaining bits.
    """
    entries = ranked.groupBy("ranks").agg(
        F.min(struct("document", "pos")).alias("first"), count("*").alias("copies")
    )
    entry = struct("index", "ranks", "first.document", "first.pos")
    neighbours = _with_preceding_max(
        _with_monotonic_id(entries, ["ranks"], "index"), {"previous": entry}
    )
    matches = zip_with("ranks", "previous.ranks", lambda left, right: left == right)
    levels = coalesce(array_size(F.filter(matches, lambda is_equal: is_equal)), lit(0))
    lower_bound = floor(F.pow(2, levels - 1)).cast("int")
    lcp_bounds = store(neighbours.withColumn("common", lower_bound), "neighbours")

    max_bound = lcp_bounds.agg(F.max("common")).first()[0] or 0
    sides = array("first", struct("previous.document", "previous.pos")).alias("sides")
    pairs = lcp_bounds.select("index", sides, "common")
    refined = pairs.limit(0)
    for level in reversed(range(max_bound.bit_length() - 1)):
        new_pairs = pairs.filter(col("common") == 2 << level)
        refined = _extend_lcp_by_level(refined.union(new_pairs), ranked, level)
    exact_lcp = lcp_bounds.join(
        refined.selectExpr("index", "common AS exact"), "index", "left"
    )
    columns = ["index", "ranks", "first", "copies", "coalesce(exact, common) AS common"]
    return store(exact_lcp.selectExpr(*columns), "suffix-array")


def with_interval_starts(entries: DataFrame, depths: Sequence[int]) -> DataFrame:
    """Add `interval_D` for each depth D: the start index of the entry's interval at that depth.

    An interval is a maximal range of the suffix array whose entries share their first D symbols.
    """
    starts = {f"interval_{d}": when(col("common") < d, col("index")) for d in depths}
    return _with_preceding_max(entries, starts).withColumns(
        {name: coalesce(start, name) for name, start in starts.items()}
    )
