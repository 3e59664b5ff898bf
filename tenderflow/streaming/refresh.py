"""Watch the landing directory and run one refresh per new snapshot."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tenderflow.jobs.refresh import refresh
from tenderflow.operators.cleaning import clean_full
from tenderflow.operators.expiry import opportunities, run_summary
from tenderflow.schema import REFRESH_REQUIRED_COLUMNS, RUN_SUMMARY_SCHEMA
from tenderflow.sources import files
from tenderflow.sources.landing import (
    MARKER_PATTERN,
    noted_day,
    read_marker,
    list_markers,
)
from tenderflow.sources.sinks import sink_run_summary
from tenderflow.sources.snapshots import empty_dataframe, scan_snapshot
from tenderflow.streaming.runner import (
    TriggerConfig,
    create_file_stream_reader,
    for_each_batch,
)

HISTORY_FOLDER = "history"
HISTORY_SCHEMA = f"snapshot_day date, {RUN_SUMMARY_SCHEMA}"

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _list_processed_days(spark: SparkSession, output_dir: str) -> set[date]:
    history_paths = files.glob_paths(
        spark, files.join(output_dir, HISTORY_FOLDER), "[0-9]*.json"
    )
    return {
        date.fromisoformat(files.name(path).removesuffix(".json"))
        for path in history_paths
    }


def _summarize_snapshot(spark: SparkSession, snapshot_path: str) -> DataFrame:
    raw_df = scan_snapshot(spark, snapshot_path, REFRESH_REQUIRED_COLUMNS)
    clean_df = clean_full(raw_df)
    return run_summary(raw_df, clean_df, opportunities(clean_df), datetime.now(UTC))


def _process_snapshot(
    spark: SparkSession, marker_path: str, output_dir: str, publish: bool
) -> None:
    """Optionally publish a snapshot, then write its run summary to the history."""
    if publish:
        summary_df = refresh(spark, marker_path, output_dir)
    else:
        summary_df = _summarize_snapshot(spark, read_marker(spark, marker_path))
    day = noted_day(marker_path).isoformat()
    entry_df = summary_df.select(lit(day).alias("snapshot_day"), "*")
    sink_run_summary(entry_df, files.join(output_dir, HISTORY_FOLDER, f"{day}.json"))


def _process_pending_snapshots(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> None:
    """Process each snapshot missing from the history, publishing it only if it is the latest yet."""
    processed_days = _list_processed_days(spark, output_dir)
    for marker_path in list_markers(spark, landing_dir):
        if (day := noted_day(marker_path)) not in processed_days:
            processed_days.add(day)
            _process_snapshot(
                spark, marker_path, output_dir, publish=day == max(processed_days)
            )


def read_refresh_history(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one run summary per snapshot day. `is_published` flags the currently published day."""
    processed_days = _list_processed_days(spark, output_dir)
    if not processed_days:
        return empty_dataframe(spark, f"{HISTORY_SCHEMA}, is_published boolean")
    reader = spark.read.schema(HISTORY_SCHEMA)
    history_df = reader.json(
        files.join(files.escape_glob(output_dir), HISTORY_FOLDER), multiLine=True
    )
    return history_df.withColumn(
        "is_published", col("snapshot_day") == max(processed_days)
    )


def watch_landing(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Refresh `output_dir` as snapshots arrive and return the history when the stream ends.

    The stream reads marker files rather than data files, so each snapshot is processed in full
    and with its own schema, regardless of its file count. A micro-batch only acts as a trigger:
    pending work is derived from the markers and the history, independent of batch boundaries.
    """
    pattern = files.join(files.escape_glob(landing_dir), MARKER_PATTERN)
    markers_df = create_file_stream_reader(spark, _FILE_SCHEMA, pace).load(
        pattern, format="binaryFile"
    )
    for_each_batch(
        markers_df,
        lambda *_: _process_pending_snapshots(spark, landing_dir, output_dir),
        output_dir,
        pace,
    )
    _process_pending_snapshots(spark, landing_dir, output_dir)
    return read_refresh_history(spark, output_dir)
