"""Queries for example opportunity searches and users' saved searches."""

from pyspark.sql import DataFrame, SparkSession

from tenderflow.errors import NoOpportunitiesError
from tenderflow.jobs import search as search_job, subscriptions
from tenderflow.jobs.refresh import refresh
from tenderflow.operators import relevance, saved_searches, search
from tenderflow.operators.search import SearchFilters
from tenderflow.plans import tables
from tenderflow.sources.published import load_opportunities
from tenderflow.sources.scratch import new_scratch_path

CLEANING_SEARCH = SearchFilters(keyword="nettoyage")
LARGE_AND_NEAR_SEARCH = SearchFilters(max_months=6, min_amount=50_000)
REGIONAL_SEARCH = SearchFilters(
    keyword="nettoyage|informatique|ÉCOLE|^travaux",
    departments=("Aubrelle", "Brévanne", "Cérigne", "Dorvèze", "Élorne"),
    max_months=9,
    min_amount=10_000,
)


def _found(spark: SparkSession, data_dir: str, filters: SearchFilters) -> DataFrame:
    return search.search(tables.opportunities(spark, data_dir), filters)


def opportunity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the data, run the search job with all four filters, and return the matches."""
    folder = new_scratch_path(spark, "published")
    refresh(spark, tables.landed(spark, data_dir), folder, tables.RUN_TIME)
    try:
        result = search_job.run_search(
            spark, folder, REGIONAL_SEARCH, new_scratch_path(spark, "search")
        )
    except NoOpportunitiesError:
        return load_opportunities(spark, folder)
    return result.matches


def department_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct departments available as search filter options."""
    return search.department_values(tables.opportunities(spark, data_dir))


def filter_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opportunities in any department matching cleaning, IT, school or works keywords."""
    return search.filter_keyword(
        tables.opportunities(spark, data_dir), REGIONAL_SEARCH.keyword
    )


def filter_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all opportunities in the five departments of the regional search."""
    opportunities_df = tables.opportunities(spark, data_dir)
    return search.filter_departments(opportunities_df, REGIONAL_SEARCH.departments)


def filter_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opportunities that expire within nine months."""
    return search.filter_horizon(
        tables.opportunities(spark, data_dir), REGIONAL_SEARCH.max_months
    )


def filter_min_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opportunities worth at least 10,000 euros."""
    opportunities_df = tables.opportunities(spark, data_dir)
    return search.filter_min_amount(opportunities_df, REGIONAL_SEARCH.min_amount)


def search_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, total amount and median amount of cleaning-service opportunities."""
    return search.search_kpis(_found(spark, data_dir, CLEANING_SEARCH))


def search_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 departments by count of large contracts expiring within six months."""
    filters = LARGE_AND_NEAR_SEARCH
    return search.search_breakdown(
        _found(spark, data_dir, filters), filters.departments
    )


def search_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaning-service opportunities with display column names, earliest expiry first."""
    return search.search_listing(_found(spark, data_dir, CLEANING_SEARCH))


def search_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export cleaning-service opportunities to CSV and read the export back."""
    matches_df = _found(spark, data_dir, CLEANING_SEARCH)
    return search_job.export_search_result(
        matches_df, new_scratch_path(spark, "export")
    )


def saved_search_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for each saved search."""
    searches_df = tables.read(spark, data_dir, tables.SAVED_SEARCHES)
    return saved_searches.saved_search_kpis(
        tables.opportunities(spark, data_dir), searches_df
    )


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 opportunities per saved search, using accent-insensitive fuzzy matching."""
    searches_df = tables.read(spark, data_dir, tables.SAVED_SEARCHES)
    return relevance.rank_opportunities(
        tables.load_opportunities_with_uid(spark, data_dir), searches_df
    )


def saved_search_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each saved search's results to a separate CSV and read the exports back."""
    exports_df = subscriptions.export_saved_searches(
        tables.opportunities(spark, data_dir),
        tables.path(data_dir, tables.SAVED_SEARCHES),
        new_scratch_path(spark, "exports"),
    )
    return exports_df.select("search_id", "uid", "dureeRestanteMois", "montant")


def weekly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each saved search's matches among this week's new opportunities."""
    return subscriptions.weekly_alerts(
        spark,
        tables.path(data_dir, tables.SNAPSHOT),
        tables.path(data_dir, tables.PRIOR_SNAPSHOT),
        tables.path(data_dir, tables.SAVED_SEARCHES),
        new_scratch_path(spark, "alerts"),
        tables.SNAPSHOT_DAY,
    )
