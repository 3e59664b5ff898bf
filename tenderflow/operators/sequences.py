"""A skew-resistant `lead` over sequenced rows that avoids putting an entire key in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, floor, greatest, lag, lead, lit, struct

from tenderflow.operators.ranking import first_per_group

BLOCK_SIZE = 4096


def with_next_row(
    df: DataFrame,
    key: str,
    sequence_col: str,
    columns: Sequence[str],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add `next`: a struct of `sequence_col` and `columns` from the next row with the same key.

    `df` must have one row per key and integer sequence number. Each key's rows are sorted in blocks
    of consecutive numbers, and the first row of each later block is copied into the preceding block
    so that `lead` works across boundaries. Typical keys fit in one block and need no copies.
    """
    block = greatest(floor(col(sequence_col) / block_size), lit(0))
    later_blocks_df = df.filter(col(sequence_col) >= block_size).withColumn(
        "_block", block
    )
    previous_block = lag("_block", default=0).over(
        Window.partitionBy(key).orderBy(sequence_col)
    )
    boundary_rows_df = first_per_group(
        later_blocks_df, [key, "_block"], [sequence_col]
    ).withColumns({"_block": previous_block, "_lent": lit(True)})
    block_window = Window.partitionBy(key, "_block").orderBy(sequence_col)
    return (
        df.withColumns({"_block": block, "_lent": lit(False)})
        .unionByName(boundary_rows_df)
        .withColumn("next", lead(struct(sequence_col, *columns)).over(block_window))
        .filter(~col("_lent"))
        .drop("_block", "_lent")
    )
