"""Queries for the full market report and its individual sections."""

from pyspark.sql import DataFrame, SparkSession

from tenderflow.jobs import report
from tenderflow.jobs.refresh import publish_contracts
from tenderflow.operators import market
from tenderflow.plans import tables
from tenderflow.sources.published import DataFolder
from tenderflow.sources.scratch import new_scratch_path


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table, run the report job on it and union the seven report sections."""
    folder = DataFolder(new_scratch_path(spark, "published"))
    publish_contracts(tables.load_raw_snapshot(spark, data_dir), folder)
    sections = report.market_report(
        spark, folder.contracts, new_scratch_path(spark, "market-report")
    )
    return report.build_overview(sections)


def market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract count, total amount and median amount."""
    return market.market_totals(tables.clean(spark, data_dir)).drop("position")


def top_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 buyers by total amount."""
    return market.top_buyers(tables.clean(spark, data_dir)).drop("position")


def by_contract_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract count and median amount per contract type."""
    return market.by_contract_type(tables.clean(spark, data_dir)).drop("position")


def holder_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of contracts won by small, mid-sized and large firms."""
    return market.holder_category_share(tables.clean(spark, data_dir)).drop("position")


def expiring_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of contracts expiring within 12 months."""
    return market.expiring_totals(tables.opportunities(spark, data_dir)).drop(
        "position"
    )


def sector_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 cleaning services contracts closest to expiry."""
    return market.sector_opportunities(tables.opportunities(spark, data_dir)).drop(
        "position"
    )


def expiring_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 departments by number of expiring contracts."""
    return market.expiring_by_department(tables.opportunities(spark, data_dir)).drop(
        "position"
    )
