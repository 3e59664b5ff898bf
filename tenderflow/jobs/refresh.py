"""Nightly refresh job that rebuilds the clean table, the opportunities and the run summary.

Each step overwrites its output and reads only the snapshot or an earlier step's output, so an
interrupted run is safe to rerun. The summary is written last and replaced atomically, so its
timestamp always reflects the last completed run.
"""

import logging
from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tenderflow.operators.cleaning import clean_full
from tenderflow.operators.expiry import opportunities, run_summary
from tenderflow.schema import DEPARTMENT, MONTHS_LEFT, REFRESH_REQUIRED_COLUMNS
from tenderflow.sources.landing import resolve_snapshot_path
from tenderflow.sources.published import DataFolder, scan_run_summary
from tenderflow.sources.sinks import sink_parquet, sink_run_summary
from tenderflow.sources.snapshots import scan_snapshot

logger = logging.getLogger(__name__)


def publish_contracts(raw: DataFrame, folder: DataFolder) -> DataFrame:
    """Overwrite the clean contracts table in `folder` and return the stored table."""
    return sink_parquet(clean_full(raw), folder.contracts)


def publish_opportunities(contracts: DataFrame, folder: DataFolder) -> DataFrame:
    """Overwrite the opportunities table in `folder` and return the stored table.

    Each file is sorted by the search filter columns to enable data skipping.
    """
    opportunities_df = opportunities(contracts)
    sort_columns = [
        name for name in (DEPARTMENT, MONTHS_LEFT) if name in opportunities_df.columns
    ]
    return sink_parquet(
        opportunities_df.sortWithinPartitions(*sort_columns), folder.opportunities
    )


def run_refresh_steps(
    spark: SparkSession, snapshot: str, output_dir: str, now: datetime | None = None
) -> Iterator[str]:
    """Run the refresh one step at a time, yielding each output path after it is written."""
    raw_df = scan_snapshot(
        spark, resolve_snapshot_path(spark, snapshot), REFRESH_REQUIRED_COLUMNS
    )
    folder = DataFolder(output_dir)
    contracts_df = publish_contracts(raw_df, folder)
    yield folder.contracts
    opportunities_df = publish_opportunities(contracts_df, folder)
    yield folder.opportunities
    summary_df = run_summary(
        raw_df, contracts_df, opportunities_df, now or datetime.now(UTC)
    )
    sink_run_summary(summary_df, folder.run_summary)
    yield folder.run_summary


def refresh(
    spark: SparkSession, snapshot: str, output_dir: str, now: datetime | None = None
) -> DataFrame:
    """Publish a landed snapshot to `output_dir` and return the stored run summary.

    `snapshot` is a file, a directory with a success marker, or a landing manifest. It is validated
    before anything is written. `now` defaults to the current UTC time.
    """
    for path in run_refresh_steps(spark, snapshot, output_dir, now):
        logger.info("Published %s", path)
    return scan_run_summary(spark, DataFolder(output_dir).run_summary)
