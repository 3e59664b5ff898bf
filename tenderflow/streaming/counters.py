"""Persistent running totals with idempotent updates, so replayed batches are not double-counted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit

from tenderflow.sources.keyed_table import KeyedTable


def add_to_counters(table: KeyedTable, batch_id: int, deltas_df: DataFrame) -> None:
    """Add `deltas_df` to the totals from before this batch and commit only the affected keys."""
    counter_fields = [field for field in table.schema if field.name not in table.keys]
    updates_df = deltas_df.withColumn("_touched", lit(True))
    totals_df = (
        updates_df.unionByName(table.read(before=batch_id), allowMissingColumns=True)
        .groupBy(*table.keys)
        .agg(
            bool_or("_touched").alias("_touched"),
            *(
                F.sum(field.name).cast(field.dataType).alias(field.name)
                for field in counter_fields
            ),
        )
    )
    table.commit(batch_id, totals_df.filter("_touched"))
