"""Queries that profile a raw snapshot before cleaning."""

from pyspark.sql import DataFrame, SparkSession

from tenderflow.jobs.explore import explore
from tenderflow.jobs.volumes import count_volumes
from tenderflow.operators import profiling
from tenderflow.plans import tables
from tenderflow.sources.scratch import new_scratch_path


def scan_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw snapshot with its stored schema and row numbers."""
    return tables.load_raw_snapshot(spark, data_dir)


def explore_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job and return its size, completeness, freshness and amount metrics."""
    report = explore(
        spark,
        tables.path(data_dir, tables.SNAPSHOT),
        new_scratch_path(spark, "explore"),
    )
    return report["measures"].rows


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot's schema with its row and column counts."""
    return profiling.profile_shape(tables.load_raw_snapshot(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's type and missing and distinct counts; flag those too sparse to keep."""
    return profiling.profile_columns(tables.load_raw_snapshot(spark, data_dir))


def profile_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of missing values per column, in descending order."""
    return profiling.profile_null_rates(tables.load_raw_snapshot(spark, data_dir))


def profile_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest publication and award dates."""
    return profiling.profile_freshness(tables.load_raw_snapshot(spark, data_dir))


def profile_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and distinct contract count."""
    return profiling.profile_key_cardinality(tables.load_raw_snapshot(spark, data_dir))


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw value counts for the version flag and categorical columns."""
    return profiling.profile_value_counts(tables.load_raw_snapshot(spark, data_dir))


def profile_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, min, max and exact quantiles of the raw amounts."""
    return profiling.profile_distribution(tables.load_raw_snapshot(spark, data_dir))


def profile_nonpositive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw amounts that are zero or negative."""
    return profiling.profile_nonpositive(tables.load_raw_snapshot(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three rows in source order."""
    return profiling.preview_rows(tables.load_raw_snapshot(spark, data_dir))


def expiring_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten current rows expiring within 12 months, with the total match count."""
    return profiling.profile_expiring(tables.load_raw_snapshot(spark, data_dir))


def sample_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 15 raw descriptions."""
    return profiling.sample_texts(tables.load_raw_snapshot(spark, data_dir))


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema and null rate drift since the prior snapshot."""
    prior_df = tables.load_raw_snapshot(spark, data_dir, tables.PRIOR_SNAPSHOT)
    return profiling.profile_drift(prior_df, tables.load_raw_snapshot(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct contract, buyer and holder counts per publication month and year."""
    snapshot_path = tables.path(data_dir, tables.SNAPSHOT)
    return count_volumes(spark, snapshot_path, new_scratch_path(spark, "sketches"))
