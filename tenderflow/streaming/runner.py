"""Structured Streaming helpers for reading the feed and processing micro-batches."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tenderflow.errors import InputError
from tenderflow.schema import FEED_SCHEMA
from tenderflow.sources import files

logger = logging.getLogger(__name__)

CHECKPOINT_FOLDER = "_checkpoint"

# By default Spark silently skips a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a file stream.

    Without an `interval` (such as '5 minutes'), the stream processes all available files and stops.
    """

    files_per_batch: int = 1000
    interval: str | None = None


def create_file_stream_reader(
    spark: SparkSession, schema: str, config: TriggerConfig
) -> DataStreamReader:
    """Create a stream reader that ingests every unprocessed file, regardless of its age."""
    reader = spark.readStream.schema(schema)
    return reader.options(
        maxFilesPerTrigger=config.files_per_batch, maxFileAge=_MAX_FILE_AGE
    )


def read_feed(
    spark: SparkSession, path: str, config: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Read feed messages as a stream from a Parquet directory or a single Parquet file."""
    if not files.exists(spark, path):
        raise InputError(f"Feed not found: {path}")
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so build a glob matching only this file.
        pattern = f"{files.escape_glob(path[:-1])}[{files.escape_glob(path[-1])}]"
    else:
        pattern = files.escape_glob(path)
    return create_file_stream_reader(spark, FEED_SCHEMA, config).parquet(pattern)


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], object],
    output_dir: str,
    config: TriggerConfig,
) -> None:
    """Call `handler` with each micro-batch and its 1-based batch ID until the stream ends.

    After a restart, the last batch may be replayed with the same rows and ID.
    """

    def run_batch(rows: DataFrame, batch_id: int) -> None:
        handler(rows, batch_id + 1)
        logger.info("Stored batch %d in %s", batch_id + 1, output_dir)

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(run_batch)
        .option("checkpointLocation", files.join(output_dir, CHECKPOINT_FOLDER))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
