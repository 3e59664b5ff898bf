"""Search the published opportunities and build the data for a results page."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tenderflow.errors import InputError, NoOpportunitiesError
from tenderflow.functions.text import is_valid_keyword
from tenderflow.jobs.delivery import Report, Section, write_report
from tenderflow.jobs.subscriptions import scan_saved_searches
from tenderflow.operators import search
from tenderflow.operators.relevance import rank_opportunities
from tenderflow.session import run_concurrently
from tenderflow.sources import files
from tenderflow.sources.published import last_refresh_time, load_opportunities
from tenderflow.sources.scratch import materialize
from tenderflow.sources.served import ServedTable
from tenderflow.sources.sinks import sink_csv
from tenderflow.sources.snapshots import require_columns

EXPORT_NAME = "matches.csv"
SEARCH_REQUIRED_COLUMNS = (
    "uid",
    "objet",
    "montant",
    "dureeRestanteMois",
    "acheteur_departement_nom",
)


@dataclass(frozen=True)
class SearchOutcome:
    """Matching opportunities, the report built from them, and the last refresh timestamp."""

    matches: DataFrame
    report: Report
    refreshed_at: str | None


def load_published_opportunities(
    spark: SparkSession, data_dir: str, extra: Sequence[str] = ()
) -> DataFrame:
    """Load opportunities from a data folder or served table, raising if there are none."""
    opportunities_df = load_opportunities(spark, data_dir, extra)
    table = ServedTable(spark, data_dir)
    has_opportunities = (
        table.has_opportunities() if table.base() else not opportunities_df.isEmpty()
    )
    if not has_opportunities:
        raise NoOpportunitiesError(
            f"No data to search: {data_dir} holds no opportunities. Run the refresh job first."
        )
    return require_columns(
        opportunities_df, SEARCH_REQUIRED_COLUMNS, f"The data in {data_dir}"
    )


def _validate_keyword(spark: SparkSession, keyword: str) -> None:
    if (
        not spark.sql("SELECT 1")
        .select(is_valid_keyword(lit(keyword.strip())))
        .first()[0]
    ):
        raise InputError(f"The keyword {keyword!r} is not a valid regular expression.")


def export_search_result(result_df: DataFrame, output_dir: str) -> DataFrame:
    """Export all columns to CSV under their original names and return the data read back."""
    return sink_csv(result_df, files.join(output_dir, EXPORT_NAME))


def run_search(
    spark: SparkSession,
    data_dir: str,
    filters: search.SearchFilters,
    output_dir: str | None = None,
    extra: Sequence[str] = (),
) -> SearchOutcome:
    """Search a data folder. If `output_dir` is set, write the report and export the matches as CSV.

    `extra` lists additional stored columns to include, such as a served table's `message_id`.
    """
    _validate_keyword(spark, filters.keyword)
    matches_df = search.search(
        load_published_opportunities(spark, data_dir, extra), filters
    )
    if output_dir is not None:
        matches_df = materialize(matches_df, "matches")
    refreshed_at = last_refresh_time(spark, data_dir)
    refreshed_at_col = lit(refreshed_at).cast("string")
    kpis_df = search.search_kpis(matches_df).withColumn("date_maj", refreshed_at_col)
    breakdown_df = search.search_breakdown(matches_df, filters.departments)
    report = {
        "indicators": Section("Key figures", kpis_df),
        "breakdown": Section("Matches by department", breakdown_df, ["position"]),
        "listing": Section(
            "Contracts found", search.search_listing(matches_df), ["Mois restants"]
        ),
    }
    if output_dir is not None:
        report, _ = run_concurrently(
            spark,
            lambda: write_report(report, output_dir),
            lambda: export_search_result(matches_df, output_dir),
        )
    return SearchOutcome(matches_df, report, refreshed_at)


def ranked_search(
    spark: SparkSession, data_dir: str, filters: search.SearchFilters, top: int = 15
) -> DataFrame:
    """Return the most relevant opportunities using fuzzy, accent-insensitive keyword matching."""
    query_df = spark.range(1).select(
        col("id").alias("search_id"),
        lit(filters.keyword).alias("keyword"),
        lit(list(filters.departments)).cast("array<string>").alias("departments"),
        lit(filters.max_months).alias("max_months"),
        lit(float(filters.min_amount)).alias("min_amount"),
    )
    opportunities_df = load_published_opportunities(spark, data_dir)
    ranked_df = rank_opportunities(opportunities_df, query_df, top).select(
        "position", "score", "uid"
    )
    return ranked_df.join(opportunities_df, "uid").orderBy("position")


def rank_saved_searches(
    spark: SparkSession, data_dir: str, searches: str, top: int = 15
) -> DataFrame:
    """Return the most relevant opportunities for each saved search."""
    searches_df = scan_saved_searches(spark, searches)
    return rank_opportunities(
        load_published_opportunities(spark, data_dir), searches_df, top
    )
