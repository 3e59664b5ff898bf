"""Maintain a table of the latest cleaned version of each contract using streaming upserts."""

from pyspark.sql import DataFrame, SparkSession

from tenderflow.operators.feed import get_latest_messages, version_precedence
from tenderflow.schema import FEED_SCHEMA
from tenderflow.sources import files
from tenderflow.sources.keyed_table import KeyedTable
from tenderflow.sources.snapshots import empty_dataframe
from tenderflow.streaming.runner import TriggerConfig, for_each_batch, read_feed


def open_latest_contracts_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the contracts table, which keeps the highest version regardless of batch order."""
    schema = get_latest_messages(empty_dataframe(spark, FEED_SCHEMA)).schema
    return KeyedTable(
        spark,
        files.join(output_dir, "contracts"),
        ["uid"],
        schema,
        [version_precedence()],
    )


def upsert_contracts(
    spark: SparkSession,
    feed: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert contracts from the feed and return the table when the stream ends.

    Each batch writes only its own latest version of each contract. No streaming state or lookups
    are needed, so apart from occasional compaction, the cost is independent of the table size.
    """
    table = open_latest_contracts_table(spark, output_dir)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.commit(batch_id, get_latest_messages(batch_df))

    for_each_batch(read_feed(spark, feed, pace), upsert_batch, output_dir, pace)
    return table.read()
