"""Record linkage queries for contracts, buyers and holders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenderflow.analytics import buyers, holders, lineage, timeline
from tenderflow.plans import tables

BACKTEST_DAYS = [date(year, 1, 1) for year in range(2018, 2026)]


def renewal_predecessors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each contract to its most likely predecessor and report holder and price changes."""
    return lineage.renewal_predecessors(tables.contracts(spark, data_dir))


def renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each opportunity's renewal chain back to the original contract."""
    return lineage.renewal_chains(tables.contracts(spark, data_dir))


def renewal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holder change rate and median amount ratio of renewals per CPV division."""
    return lineage.renewal_outcomes(tables.contracts(spark, data_dir))


def expiry_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether contracts due within 12 months had a higher retender rate than others."""
    raw_df = tables.load_raw_snapshot(spark, data_dir)
    return timeline.expiry_signal_backtest(raw_df, tables.SNAPSHOT_DAY, BACKTEST_DAYS)


def framework_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each call-off contract to its root framework agreement."""
    return lineage.framework_roots(tables.contracts(spark, data_dir))


def buyer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve buyer IDs that refer to the same entity."""
    return buyers.buyer_identities(tables.load_raw_snapshot(spark, data_dir))


def top_buyers_united(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 buyers after merging each buyer's IDs and name variants."""
    identities_df = buyer_identities(spark, data_dir)
    return buyers.top_buyers_united(tables.contracts(spark, data_dir), identities_df)


def holder_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find networks of firms connected by jointly held contracts."""
    return holders.holder_networks(tables.load_raw_snapshot(spark, data_dir))
