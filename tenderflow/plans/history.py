"""Queries that track contract changes across snapshots and amendments."""

from pyspark.sql import DataFrame, SparkSession

from tenderflow.analytics import changes, versions
from tenderflow.plans import tables


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contracts added, removed or changed since the prior snapshot."""
    prior_df = tables.contracts(spark, data_dir, tables.PRIOR_SNAPSHOT)
    return changes.snapshot_changes(prior_df, tables.contracts(spark, data_dir))


def opportunity_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the week-over-week change in opportunity counts by department and reason."""
    prior_df = tables.contracts(spark, data_dir, tables.PRIOR_SNAPSHOT)
    return changes.opportunity_turnover(prior_df, tables.contracts(spark, data_dir))


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's versions with their validity intervals (SCD Type 2)."""
    return versions.version_history(tables.load_raw_snapshot(spark, data_dir))


def amendment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each amended contract's amount, duration and holders with its initial award."""
    return versions.amendment_drift(tables.load_raw_snapshot(spark, data_dir))
