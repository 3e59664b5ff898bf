"""Queries that detect data quality issues that remain after cleaning."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenderflow.analytics import buyers, deadlines, prices, versions
from tenderflow.plans import tables


def remaining_months_check(
    spark: SparkSession, data_dir: str, as_of: date = tables.SNAPSHOT_DAY
) -> DataFrame:
    """Compare published remaining months with values recomputed from award date and duration."""
    return deadlines.remaining_months_check(tables.contracts(spark, data_dir), as_of)


def version_flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts whose latest-version flag is missing, stale or set on multiple versions."""
    return versions.version_flag_conflicts(tables.load_raw_snapshot(spark, data_dir))


def duplicate_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate contracts declared under different uids."""
    return versions.duplicate_declarations(tables.contracts(spark, data_dir))


def buyer_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality issue counts and median publication delay per buyer."""
    return buyers.buyer_quality_scorecard(tables.load_raw_snapshot(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amounts that are within the valid range but are outliers for their CPV class."""
    return prices.amount_outliers(tables.contracts(spark, data_dir))
