"""Emit one alert per saved search and contract as soon as a matching message is published."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from tenderflow.jobs.subscriptions import scan_saved_searches
from tenderflow.operators.cleaning import (
    filter_current_versions,
    drop_null_keys,
    repair_values,
)
from tenderflow.operators.expiry import expiring_within
from tenderflow.operators.saved_searches import match_searches
from tenderflow.sources import files
from tenderflow.sources.sinks import sink_parquet
from tenderflow.sources.snapshots import empty_dataframe, read_parquet
from tenderflow.streaming.runner import TriggerConfig, for_each_batch, read_feed

LOG_FOLDER = "alerts"
ALERT_SCHEMA = "search_id bigint, uid string, message_id bigint, alerted_at timestamp, batch bigint"

# Deduplication state never expires, so store it on disk in RocksDB rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any STATE_SETTINGS that are not already set on the session."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def first_matches(feed: DataFrame, searches: DataFrame) -> DataFrame:
    """Return a stream of (search, contract) pairs that match for the first time.

    Deduplicate with an aggregation rather than `dropDuplicates`, so messages for a hot key are
    partially aggregated before the shuffle. All rows in a micro-batch share one timestamp, even on
    replay, so a pair is new if and only if its first-seen and last-seen timestamps are equal.
    """
    candidates = repair_values(
        expiring_within(filter_current_versions(drop_null_keys(feed)))
    )
    return (
        match_searches(candidates, searches)
        .withColumn("_seen_at", current_timestamp())
        .groupBy("search_id", "uid")
        .agg(
            F.min("message_id").alias("message_id"),
            F.min("_seen_at").alias("alerted_at"),
            F.max("_seen_at").alias("_seen_at"),
        )
        .filter(col("alerted_at") == col("_seen_at"))
        .drop("_seen_at")
    )


def read_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all alerts emitted so far."""
    log_path = files.join(output_dir, LOG_FOLDER)
    if not files.exists(spark, log_path):
        return empty_dataframe(spark, ALERT_SCHEMA)
    return read_parquet(spark, log_path, schema=ALERT_SCHEMA)


def alert_searches(
    spark: SparkSession,
    feed: str,
    searches: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append new alerts to the log, partitioned by batch, and return the log once caught up.

    The saved searches are read when the stream starts.
    """

    def write_batch(alerts: DataFrame, batch_id: int) -> None:
        sink_parquet(alerts, files.join(output_dir, LOG_FOLDER, f"batch={batch_id}"))

    new_alerts = first_matches(
        read_feed(spark, feed, pace), scan_saved_searches(spark, searches)
    )
    with _use_state_store_settings(spark):
        for_each_batch(new_alerts, write_batch, output_dir, pace)
    return read_alerts(spark, output_dir)
