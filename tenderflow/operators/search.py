"""Opportunity search by keyword, department, remaining duration and amount."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, desc, lit

from tenderflow.errors import InputError
from tenderflow.operators.cleaning import select_present
from tenderflow.operators.keywords import matches_keyword
from tenderflow.operators.quantiles import exact_quantiles
from tenderflow.operators.ranking import numbered, top_rows
from tenderflow.schema import DEPARTMENT, HORIZON_MONTHS, MONTHS_LEFT

# Listing columns in display order, mapped to their user-facing headings.
LISTING_HEADINGS = {
    "dureeRestanteMois": "Mois restants",
    "objet": "Objet du marché",
    "acheteur_nom": "Acheteur",
    "acheteur_departement_nom": "Département",
    "montant": "Montant (€)",
    "nature": "Nature",
}


@dataclass(frozen=True)
class SearchFilters:
    """Filter criteria for a search. The defaults match every opportunity."""

    keyword: str = ""
    departments: Sequence[str] = ()
    max_months: float = HORIZON_MONTHS
    min_amount: float = 0

    def __post_init__(self) -> None:
        if not 1 <= self.max_months <= HORIZON_MONTHS:
            raise InputError(
                f"The horizon must be 1 to {HORIZON_MONTHS} months: {self.max_months}"
            )


def department_values(opportunities_df: DataFrame) -> DataFrame:
    """Return the distinct departments available as filter options, numbered in code-point order."""
    return numbered(
        opportunities_df.select(DEPARTMENT).dropna().distinct(), [DEPARTMENT]
    )


def filter_keyword(df: DataFrame, keyword: str = "") -> DataFrame:
    """Keep rows whose description contains a regex match (case-insensitive, accent-sensitive).

    The keyword is trimmed, and a blank keyword disables the filter.
    """
    pattern = keyword.strip()
    return df.filter(matches_keyword(col("objet"), pattern)) if pattern else df


def filter_departments(df: DataFrame, departments: Sequence[str] = ()) -> DataFrame:
    """Filter by exact match on the buyer's department. An empty list disables the filter."""
    return df.filter(col(DEPARTMENT).isin(*departments)) if departments else df


def filter_horizon(df: DataFrame, max_months: float = HORIZON_MONTHS) -> DataFrame:
    """Keep contracts with at most `max_months` left."""
    return df.filter(col(MONTHS_LEFT) <= max_months)


def filter_min_amount(df: DataFrame, min_amount: float = 0) -> DataFrame:
    """Keep amounts of at least `min_amount`. If it isn't positive, keep all, including nulls."""
    return df.filter(col("montant") >= min_amount) if min_amount > 0 else df


def search(opportunities_df: DataFrame, filters: SearchFilters) -> DataFrame:
    """Return the opportunities that pass all four filters."""
    return (
        opportunities_df.transform(filter_horizon, filters.max_months)
        .transform(filter_min_amount, filters.min_amount)
        .transform(filter_departments, filters.departments)
        .transform(filter_keyword, filters.keyword)
    )


def search_kpis(results_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute match count, total amount (0 if no amounts) and exact median, overall or per key."""
    return exact_quantiles(results_df, keys, "montant", {"median_amount": 0.5}).select(
        *keys,
        col("rows").alias("matches"),
        coalesce("total", lit(0.0)).alias("total_amount"),
        "median_amount",
    )


def search_breakdown(
    results_df: DataFrame, departments: Sequence[str] = (), n: int = 15
) -> DataFrame:
    """Return the top `n` departments by match count, in ascending order for a bar chart.

    A single-department search returns no rows, since there is nothing to compare.
    """
    top_departments_df = (
        results_df.filter(col(DEPARTMENT).isNotNull())
        .groupBy(DEPARTMENT)
        .agg(count("*").alias("matches"))
        .orderBy(desc("matches"), DEPARTMENT)
        .limit(0 if len(set(departments)) == 1 else n)
    )
    return top_rows(top_departments_df, ["matches", DEPARTMENT], n)


def search_listing(results_df: DataFrame) -> DataFrame:
    """Return all results with display headings, sorted by earliest expiry."""
    sorted_df = results_df.orderBy(MONTHS_LEFT, asc_nulls_last("uid"))
    listing_df = select_present(sorted_df, tuple(LISTING_HEADINGS))
    return listing_df.withColumnsRenamed(LISTING_HEADINGS)
