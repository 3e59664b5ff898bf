"""Broadcast and partitioning decisions based on the query planner's size estimates."""

from pyspark.sql import DataFrame

# Parquet's default row group size. A row group is the smallest file split that a task can read.
ROW_GROUP_BYTES = 128 * 1024 * 1024


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `df` is within `spark.sql.autoBroadcastJoinThreshold`."""
    max_bytes = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return max_bytes >= 0 and _estimate_size_bytes(df) <= max_bytes


def fits_one_task(df: DataFrame) -> bool:
    """Whether all that `df` reads is within `spark.sql.files.maxPartitionBytes`."""
    max_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return (
        sum(sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))
        <= max_bytes
    )


def _repartition_across_cores(df: DataFrame, key: str) -> DataFrame:
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a table that may be one row group across all cores, before costly per-row work.

    Larger tables are already split by the scan and are not shuffled.
    """
    return (
        df
        if _estimate_size_bytes(df) > ROW_GROUP_BYTES
        else _repartition_across_cores(df, key)
    )


def rebalance_for_write(df: DataFrame, key: str, source_df: DataFrame) -> DataFrame:
    """Rebalance for a write partitioned by `key`: one file per small key, many per hot key.

    For a tiny `source_df`, the rebalance hint would coalesce all rows into one task that writes
    every file sequentially, so the rows are repartitioned across all cores instead.
    """
    return (
        _repartition_across_cores(df, key)
        if fits_broadcast(source_df)
        else df.hint("rebalance", key)
    )
