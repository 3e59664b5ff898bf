"""Profile the contents, data quality and freshness of a raw snapshot."""

import logging

from pyspark.sql import SparkSession

from tenderflow.jobs.delivery import Report, Section, write_report
from tenderflow.operators import profiling
from tenderflow.schema import MONTHS_LEFT, ROW_NO
from tenderflow.sources.snapshots import scan_snapshot

logger = logging.getLogger(__name__)


def explore(
    spark: SparkSession, snapshot: str, output_dir: str | None = None
) -> Report:
    """Profile a snapshot before cleaning, skipping outputs that depend on a missing column."""
    raw_df = scan_snapshot(spark, snapshot)
    report = {
        "measures": Section(
            "Measures", profiling.compute_snapshot_measures(raw_df), ["measure"]
        ),
        "columns": Section(
            "Columns and types", profiling.profile_shape(raw_df), ["position"]
        ),
        "first_rows": Section("First rows", profiling.preview_rows(raw_df), [ROW_NO]),
    }
    if MONTHS_LEFT in raw_df.columns:
        expiring_df = profiling.profile_expiring(raw_df)
        report["expiring_examples"] = Section(
            "Rows ending within 12 months", expiring_df, [ROW_NO]
        )
    else:
        logger.warning(
            "%s has no column %s, so expiring contracts are not shown. "
            "The as-of job finds them from award date and duration.",
            snapshot,
            MONTHS_LEFT,
        )
    if "objet" in raw_df.columns:
        sample_df = profiling.sample_texts(raw_df)
        report["sampled_descriptions"] = Section(
            "Descriptions drawn at random", sample_df, [ROW_NO]
        )
    return write_report(report, output_dir)
