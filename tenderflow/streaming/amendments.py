"""Track amendments to a contract's amount or duration, handling out-of-order versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct

from tenderflow.functions.numbers import nan_to_null, repair_amount
from tenderflow.operators.ranking import first_per_group
from tenderflow.operators.sequences import with_next_row
from tenderflow.sources import files
from tenderflow.sources.keyed_table import KeyedTable
from tenderflow.streaming.runner import (
    TriggerConfig,
    computed_once,
    for_each_batch,
    read_feed,
)

VERSION_KEY = ("uid", "modification_id")
TERMS = ("montant", "dureeMois")

# Each row stores the next known version's terms in `next`, which a late-arriving version may update.
VERSIONS_SCHEMA = """
    uid string, modification_id int, message_id bigint, montant double, dureeMois double,
    next struct<modification_id: int, montant: double, dureeMois: double>
"""


def _open_versions_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, files.join(output_dir, "versions"), VERSION_KEY, VERSIONS_SCHEMA
    )


def _compute_version_upserts(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return versions that are new, come from an earlier message, or have a changed successor."""
    existing_df = stored_df.withColumnRenamed("next", "_stored_next").withColumn(
        "_is_stored", lit(True)
    )
    candidates_df = existing_df.unionByName(incoming_df, allowMissingColumns=True)
    versions_df = first_per_group(
        candidates_df, VERSION_KEY, ["message_id", desc("_is_stored")]
    )
    with_next_df = with_next_row(versions_df, "uid", "modification_id", TERMS)
    next_changed = ~col("next").eqNullSafe(col("_stored_next"))
    return with_next_df.filter(col("_is_stored").isNull() | next_changed)


def read_amendment_changes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the stored versions whose amount or duration differs from the previous version."""
    next_version = col("next")
    terms_unchanged = struct(*TERMS).eqNullSafe(
        next_version.dropFields("modification_id")
    )
    return (
        _open_versions_table(spark, output_dir)
        .read()
        .filter(next_version.isNotNull() & ~terms_unchanged)
        .select(
            "uid",
            next_version["modification_id"].alias("modification_id"),
            col("modification_id").alias("previous_version"),
            col("montant").alias("old_amount"),
            next_version["montant"].alias("new_amount"),
            col("dureeMois").alias("old_months"),
            next_version["dureeMois"].alias("new_months"),
        )
    )


def track_amendments(
    spark: SparkSession,
    feed: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert contract versions per micro-batch and return the changes when the stream ends."""
    versions_table = _open_versions_table(spark, output_dir)

    def upsert_versions(batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(batch_df.select("uid").distinct()) as uids_df:
            versions_table.commit(
                batch_id,
                _compute_version_upserts(
                    batch_df, versions_table.read(before=batch_id, only=uids_df)
                ),
            )

    stream_df = (
        read_feed(spark, feed, pace)
        .dropna(subset=list(VERSION_KEY))
        .select(
            *VERSION_KEY,
            "message_id",
            repair_amount(col("montant")).alias("montant"),
            nan_to_null(col("dureeMois")).alias("dureeMois"),
        )
    )
    for_each_batch(stream_df, upsert_versions, output_dir, pace)
    return read_amendment_changes(spark, output_dir)
