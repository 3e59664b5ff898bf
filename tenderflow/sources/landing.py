"""Marker files that register each day's snapshot in the landing directory.

The marker `DAY.landed` is written once a snapshot is complete, and contains its path. An empty
marker refers to the sibling `DAY.parquet`. A snapshot without a marker is treated as incomplete.
"""

from datetime import date

from pyspark.sql import SparkSession

from tenderflow.errors import InputError
from tenderflow.schema import REFRESH_REQUIRED_COLUMNS
from tenderflow.sources import files
from tenderflow.sources.snapshots import scan_table

MARKER_SUFFIX = ".landed"
MARKER_PATTERN = f"[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]{MARKER_SUFFIX}"


def noted_day(note: str) -> date:
    """Parse the snapshot date from a marker path."""
    return date.fromisoformat(files.name(note).removesuffix(MARKER_SUFFIX))


def read_marker(spark: SparkSession, note: str) -> str:
    """Return the snapshot path that a marker points to."""
    return (
        files.read_text(spark, note).strip()
        or note.removesuffix(MARKER_SUFFIX) + ".parquet"
    )


def resolve_snapshot_path(spark: SparkSession, path: str) -> str:
    """Resolve a snapshot or marker path to the snapshot path, checking that it is complete.

    A truncated file has no footer and fails on read, but missing part files in a directory go
    undetected. A directory therefore needs a `_SUCCESS` marker or a landing marker.
    """
    if path.endswith(MARKER_SUFFIX) and files.is_file(spark, path):
        return read_marker(spark, path)
    marker_path = path.rstrip("/").removesuffix(".parquet") + MARKER_SUFFIX
    if files.is_committed(spark, path) or not files.exists(spark, path):
        return path
    if files.is_file(spark, marker_path):
        if files.qualify_path(
            spark, read_marker(spark, marker_path)
        ) == files.qualify_path(spark, path):
            return path
    raise InputError(
        f"Snapshot may not have landed completely: {path} has no {files.SUCCESS_MARKER} file. "
        "Once it is whole, announce it with the land job."
    )


def write_marker(
    spark: SparkSession, snapshot: str, landing_dir: str, day: date
) -> str:
    """Mark a snapshot as complete for `day` and return the marker path."""
    marker_path = files.join(landing_dir, f"{day}{MARKER_SUFFIX}")
    files.write_text(spark, marker_path, files.qualify_path(spark, snapshot) + "\n")
    return marker_path


def land_snapshot(
    spark: SparkSession, snapshot: str, landing_dir: str, day: date
) -> None:
    """Validate a snapshot for the refresh job and register it for `day` without moving it."""
    scan_table(spark, snapshot, "Snapshot", REFRESH_REQUIRED_COLUMNS)
    write_marker(spark, snapshot, landing_dir, day)


def list_markers(spark: SparkSession, landing_dir: str) -> list[str]:
    """List all landing marker paths, one per day, newest first."""
    return sorted(
        files.glob_paths(spark, landing_dir, MARKER_PATTERN),
        key=noted_day,
        reverse=True,
    )


def find_latest_marker(spark: SparkSession, landing_dir: str) -> str:
    """The note of the newest snapshot that has landed completely."""
    markers = list_markers(spark, landing_dir)
    if not markers:
        raise InputError(f"No snapshot has landed in {landing_dir}")
    return markers[0]
