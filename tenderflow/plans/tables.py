"""Input tables for the named queries, stored as `NAME.parquet` in a single directory."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tenderflow.operators.cleaning import (
    clean_full,
    drop_null_keys,
    identified_contracts,
)
from tenderflow.operators.expiry import opportunities_in_snapshot
from tenderflow.sources import files
from tenderflow.sources.landing import write_marker
from tenderflow.sources.scratch import new_scratch_path
from tenderflow.sources.snapshots import scan_snapshot, scan_table

SNAPSHOT = "awards_raw"
PRIOR_SNAPSHOT = "awards_prior"
FEED = "awards_feed"
CSV_EDITION = "awards_csv"
FIRMS = "firms"
ACTIVITY_CATEGORIES = "naf_cpv"
SAVED_SEARCHES = "saved_searches"
SECTOR_LABELS = "sector_labels"
MODEL_REPLIES = "model_replies"

# As-of dates of the two snapshots, and the timestamp of the nightly run.
SNAPSHOT_DAY = date(2026, 9, 14)
PRIOR_SNAPSHOT_DAY = date(2026, 9, 7)
RUN_TIME = datetime(2026, 9, 14, 4, 30, tzinfo=UTC)


def path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the named table."""
    return files.join(data_dir, f"{name}.parquet")


def landed(spark: SparkSession, data_dir: str, name: str = SNAPSHOT) -> str:
    """Write a snapshot's landing marker and return its path. Input tables are assumed complete."""
    day = {SNAPSHOT: SNAPSHOT_DAY, PRIOR_SNAPSHOT: PRIOR_SNAPSHOT_DAY}[name]
    return write_marker(
        spark, path(data_dir, name), new_scratch_path(spark, "landing"), day
    )


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table as stored."""
    return scan_table(spark, path(data_dir, name))


def load_raw_snapshot(
    spark: SparkSession, data_dir: str, name: str = SNAPSHOT
) -> DataFrame:
    """Load a raw snapshot."""
    return scan_snapshot(spark, path(data_dir, name))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current snapshot and apply all cleaning steps."""
    return clean_full(load_raw_snapshot(spark, data_dir))


def opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the opportunities in the current snapshot."""
    return opportunities_in_snapshot(load_raw_snapshot(spark, data_dir))


def load_opportunities_with_uid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the opportunities in the current snapshot that have a non-null uid."""
    return opportunities_in_snapshot(drop_null_keys(load_raw_snapshot(spark, data_dir)))


def contracts(spark: SparkSession, data_dir: str, name: str = SNAPSHOT) -> DataFrame:
    """Load a snapshot's repaired contracts that have a non-null uid, keeping all columns."""
    return identified_contracts(load_raw_snapshot(spark, data_dir, name))
