"""Prospecting queries covering buyers, renewal dates, prices and competitors."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenderflow.analytics import (
    briefs,
    buyers,
    deadlines,
    firms,
    holders,
    precedents,
    prices,
    rivals,
    sectors,
    spending,
    timeline,
)
from tenderflow.plans import tables

# As-of dates before, on and after the snapshot date.
EXAMPLE_DAYS = (date(2024, 2, 29), tables.SNAPSHOT_DAY, date(2027, 3, 1))


def sector_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 contracts closest to expiry per department for each of four sectors."""
    return sectors.sector_watchlists(
        tables.load_opportunities_with_uid(spark, data_dir)
    )


def sector_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most distinctive search keywords per CPV division."""
    return sectors.sector_keywords(tables.contracts(spark, data_dir))


def sector_top_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent buyers per CPV class, with their next contract expiry."""
    return sectors.sector_top_buyers(tables.contracts(spark, data_dir))


def monthly_award_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly awards per CPV division, with rolling 12-month and prior-year values."""
    return sectors.monthly_award_trend(tables.contracts(spark, data_dir))


def expiry_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up opportunities by expiry month at department, region and overall level."""
    return deadlines.expiry_calendar(tables.opportunities(spark, data_dir))


def price_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact amount quartiles and the typical monthly price per CPV class and region."""
    return prices.price_benchmarks(tables.contracts(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p90 and p99 amounts per CPV division and overall."""
    return prices.approx_amount_quantiles(tables.contracts(spark, data_dir))


def similar_past_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each opportunity to a nearby expired contract with a near-duplicate description."""
    return precedents.similar_past_contracts(tables.contracts(spark, data_dir))


def buyer_openness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute competition metrics that indicate each buyer's openness to new suppliers."""
    return buyers.buyer_competition_metrics(tables.contracts(spark, data_dir))


def opportunity_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each opportunity with a benchmark price comparison and buyer competition metrics."""
    return briefs.opportunity_briefs(tables.contracts(spark, data_dir))


def overlooked_opportunities(
    spark: SparkSession, data_dir: str, as_of: date = tables.SNAPSHOT_DAY
) -> DataFrame:
    """Find contracts expiring within 12 months that the published remaining duration misses."""
    return deadlines.overlooked_opportunities(tables.contracts(spark, data_dir), as_of)


def opportunities_as_of(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return point-in-time opportunities from data published by `as_of` or each example date."""
    as_of_dates = [as_of] if as_of else EXAMPLE_DAYS
    return timeline.opportunities_as_of(
        tables.load_raw_snapshot(spark, data_dir), tables.SNAPSHOT_DAY, as_of_dates
    )


def opportunity_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most likely competitors for each opportunity."""
    firms_df = tables.read(spark, data_dir, tables.FIRMS)
    return rivals.opportunity_competitors(
        tables.load_raw_snapshot(spark, data_dir), firms_df
    )


def yearly_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual spend per CPV class and department, prorated over each contract's term."""
    return spending.yearly_running_spend(tables.contracts(spark, data_dir))


def sme_share_all_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of contracts and total amount by firm size, including co-holders."""
    return holders.sme_share_all_holders(tables.load_raw_snapshot(spark, data_dir))


def incumbent_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each holder's active contract portfolio expires within 12 months."""
    firms_df = tables.read(spark, data_dir, tables.FIRMS)
    return holders.incumbent_exposure(
        tables.load_raw_snapshot(spark, data_dir), firms_df
    )


def firm_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearby opportunities that best match each SME's business activity."""
    return firms.firm_matches(
        tables.load_opportunities_with_uid(spark, data_dir),
        tables.read(spark, data_dir, tables.FIRMS),
        tables.read(spark, data_dir, tables.ACTIVITY_CATEGORIES),
    )


def match_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate of the activity-to-category mapping against actual awards."""
    return firms.match_hit_rate(
        tables.contracts(spark, data_dir),
        tables.read(spark, data_dir, tables.FIRMS),
        tables.read(spark, data_dir, tables.ACTIVITY_CATEGORIES),
    )
