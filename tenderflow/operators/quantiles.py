"""Exact quantiles for groups that are too large for one task.

Spark's built-in `median` and `percentile` keep all of a group's distinct values in one task's
memory. This module uses a histogram to find the narrow buckets containing the target ranks, and
sorts only the distinct values in those buckets. Unless the whole input fits in one task, the
buckets are refined twice more, which limits each to roughly ten thousand distinct doubles.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct

from tenderflow.operators.sizing import fits_one_task

# Buckets per unit of log |value| in each pass. Values in a first-pass bucket differ by under 1%.
RESOLUTIONS = (2**7, 2**23, 2**39)

# Upper bound on |ln |x|| for any finite, nonzero double.
_LOG_RANGE = 746


def _bucket(resolution: int) -> str:
    """Return SQL for a log-scale bucket index that is non-decreasing in the value."""
    magnitude = f"least(ln(abs(_value)), {_LOG_RANGE}) + {_LOG_RANGE}"
    return f"floor(sign(_value) * ({magnitude}) * {resolution})"


def _rank(level: float) -> str:
    """Return SQL for the 0-based, possibly fractional rank of a quantile within its group."""
    return f"((valued_rows - 1) * {float(level)!r}D)"


def _contains_rank(rank: str, start_rank: str, size: str) -> str:
    return f"({start_rank} <= {rank} AND {rank} < {start_rank} + {size})"


def _is_target_bucket(levels: Iterable[float]) -> str:
    """Return a SQL predicate for buckets that contain a target rank.

    The null bucket also matches, so that groups with only null values are preserved.
    """
    ranks = [
        f"{bound}({_rank(level)})" for level in levels for bound in ("floor", "ceil")
    ]
    return " OR ".join(
        [
            "_size = 0",
            *(_contains_rank(rank, "_bucket_rank", "_size") for rank in ranks),
        ]
    )


def _find_target_buckets(
    value_counts_df: DataFrame, levels: Iterable[float]
) -> DataFrame:
    """Return up to two buckets per group and level, with their starting ranks and group totals."""
    window_prefix = (
        "PARTITION BY _group ORDER BY _bucket ROWS BETWEEN UNBOUNDED PRECEDING"
    )
    running_window = f"({window_prefix} AND CURRENT ROW)"
    full_window = f"({window_prefix} AND UNBOUNDED FOLLOWING)"
    return (
        value_counts_df.groupBy("_group", "_bucket")
        .agg(
            expr("sum(_copies) AS _rows"),
            expr("if(_bucket IS NULL, 0, sum(_copies)) AS _size"),
            expr("sum(_value * _copies) AS _sum"),
        )
        .selectExpr(
            "struct(_bucket, _group) AS _slot",
            "_size",
            f"sum(_size) OVER {running_window} - _size AS _bucket_rank",
            f"sum(_rows) OVER {full_window} AS rows",
            f"sum(_size) OVER {full_window} AS valued_rows",
            f"sum(_sum) OVER {full_window} AS total",
        )
        .filter(_is_target_bucket(levels))
    )


def _refine_buckets(
    candidates_df: DataFrame, levels: Iterable[float], resolution: int
) -> DataFrame:
    """Rebucket at a finer resolution and keep the values in buckets that contain a target rank."""
    rebucketed_df = candidates_df.withColumn(
        "_bucket", expr(_bucket(resolution))
    ).withColumn("_slot", struct("_bucket", "_bucket_rank", "_group"))
    parent_window = "PARTITION BY _slot._group, _slot._bucket_rank ORDER BY _slot"
    rank_offset = f"sum(_size) OVER ({parent_window}) - _size"
    target_buckets_df = (
        rebucketed_df.groupBy("_slot", "valued_rows")
        .agg(expr("sum(if(_value IS NULL, 0, _copies)) AS _size"))
        .selectExpr("*", f"_slot._bucket_rank + {rank_offset} AS _bucket_rank")
        .filter(_is_target_bucket(levels))
    )
    return rebucketed_df.drop("_bucket_rank").join(
        target_buckets_df.select("_slot", "_bucket_rank"), "_slot"
    )


def _interpolate_quantile(level: float) -> str:
    rank = _rank(level)
    lower, upper = (
        f"max(if({_contains_rank(f'{bound}({rank})', '_value_rank', '_copies')}, _value, NULL))"
        for bound in ("floor", "ceil")
    )
    interpolated = f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))"
    return f"if({lower} = {upper}, {lower}, {interpolated})"


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, levels: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles per group. `value_col` must not contain NaN.

    Returns the keys, `rows` (row count), `valued_rows` and `total` (count and sum of the non-null
    values) and one column per entry of `levels`. Null keys are grouped like any other value.
    Without keys, the result always has exactly one row.

    The input is scanned once, and duplicate values are pre-aggregated before the shuffle.
    """
    coarse_resolution, *finer_resolutions = (
        RESOLUTIONS[:1] if fits_one_task(df) else RESOLUTIONS
    )
    value_counts_df = (
        df.groupBy(*keys, col(value_col).cast("double").alias("_value"))
        .agg(expr("count(*) AS _copies"))
        .select(
            "*",
            struct(*keys).alias("_group"),
            expr(f"{_bucket(coarse_resolution)} AS _bucket"),
        )
    )
    target_buckets_df = _find_target_buckets(value_counts_df, levels.values())
    candidates_df = value_counts_df.selectExpr(
        "*", "struct(_bucket, _group) AS _slot"
    ).join(target_buckets_df if keys else broadcast(target_buckets_df), "_slot")
    for resolution in finer_resolutions:
        candidates_df = _refine_buckets(candidates_df, levels.values(), resolution)
    # Only a few buckets per group remain, so the ranking and final aggregation share one shuffle.
    rank_offset = (
        "sum(_copies) OVER (PARTITION BY _group, _bucket ORDER BY _value) - _copies"
    )
    repartitioned_df = candidates_df.repartition("_group" if keys else 1)
    ranked_df = repartitioned_df.selectExpr(
        "*", f"_bucket_rank + {rank_offset} AS _value_rank"
    )
    # Return the keys as an aggregate to block predicate pushdown. A caller's filter on them would
    # otherwise be pushed into one side of the join above, so the sides couldn't share their input.
    stats_df = (ranked_df.groupBy("_group") if keys else ranked_df).agg(
        expr("first(_group) AS _keys"),
        expr("coalesce(max(rows), 0) AS rows"),
        expr("coalesce(max(valued_rows), 0) AS valued_rows"),
        expr("max(total) AS total"),
        *(
            expr(_interpolate_quantile(level)).alias(name)
            for name, level in levels.items()
        ),
    )
    return stats_df.select("_keys.*", "rows", "valued_rows", "total", *levels)
