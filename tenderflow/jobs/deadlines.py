"""Jobs that compute contract deadlines as of a given date (default: today in UTC)."""

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tenderflow.analytics import deadlines, timeline
from tenderflow.operators.cleaning import identified_contracts
from tenderflow.schema import CLEANING_REQUIRED_COLUMNS, MONTHS_LEFT
from tenderflow.sources.snapshots import scan_snapshot

logger = logging.getLogger(__name__)


def _date_or_today(day: date | None) -> date:
    return day or datetime.now(UTC).date()


def _contracts(spark: SparkSession, snapshot: str) -> DataFrame:
    required_columns = (*CLEANING_REQUIRED_COLUMNS, "dureeMois", MONTHS_LEFT)
    return identified_contracts(scan_snapshot(spark, snapshot, required_columns))


def opportunities_as_of(
    spark: SparkSession, snapshot: str, snapshot_day: date, as_of: date | None = None
) -> DataFrame:
    """Return point-in-time opportunities, using the contract versions published by `as_of`."""
    raw_df = scan_snapshot(spark, snapshot, timeline.TIMELINE_REQUIRED_COLUMNS)
    if MONTHS_LEFT not in raw_df.columns:
        logger.warning(
            "%s has no column %s; months left come from dates.", snapshot, MONTHS_LEFT
        )
    return timeline.opportunities_as_of(raw_df, snapshot_day, [_date_or_today(as_of)])


def check_months(
    spark: SparkSession, snapshot: str, as_of: date | None = None
) -> DataFrame:
    """Compare the published remaining months with those derived from award date and duration."""
    return deadlines.remaining_months_check(
        _contracts(spark, snapshot), _date_or_today(as_of)
    )


def overlooked(
    spark: SparkSession, snapshot: str, as_of: date | None = None
) -> DataFrame:
    """Return contracts expiring within 12 months that the published remaining months miss."""
    return deadlines.overlooked_opportunities(
        _contracts(spark, snapshot), _date_or_today(as_of)
    )
