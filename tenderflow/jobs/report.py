"""Market report job that runs seven standard queries against the stored clean table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tenderflow.jobs.delivery import Report, Section, write_report
from tenderflow.operators import market
from tenderflow.schema import OPPORTUNITY_COLUMNS
from tenderflow.sources.published import register_contracts_view
from tenderflow.sources.snapshots import require_columns

REPORT_REQUIRED_COLUMNS = tuple(
    name for name in OPPORTUNITY_COLUMNS if name != "acheteur_region_nom"
)

# Maps each section's columns to (label, contracts, figure) in the combined overview table.
OVERVIEW_COLUMNS = {
    "market_totals": ("NULL", "nb_marches", "total_milliards_eur"),
    "top_buyers": ("acheteur_nom", "nb_marches", "total_millions_eur"),
    "by_contract_type": ("nature", "nb_marches", "montant_median_eur"),
    "holder_category_share": ("titulaire_categorie", "nb_marches", "pourcentage"),
    "expiring_totals": ("NULL", "nb_marches_a_venir", "enjeu_milliards_eur"),
    "sector_opportunities": ("objet_court", "NULL", "montant_eur"),
    "expiring_by_department": ("departement", "nb_marches_a_venir", "NULL"),
}


def market_report(
    spark: SparkSession,
    clean_table: str,
    output_dir: str | None = None,
    keyword: str = market.CLEANING_KEYWORD,
    cpv_prefix: str | None = market.CLEANING_CPV_PREFIX,
) -> Report:
    """Build the seven report sections and register the clean table as the SQL view `marches`.

    `keyword` and `cpv_prefix` select the sector for the `sector_opportunities` section.
    """
    clean_df = require_columns(
        register_contracts_view(spark, clean_table),
        REPORT_REQUIRED_COLUMNS,
        "The clean table",
    )
    results = {
        "market_totals": (
            "Contracts and their total amount",
            market.market_totals(clean_df),
        ),
        "top_buyers": ("Largest buyers", market.top_buyers(clean_df)),
        "by_contract_type": ("Contracts by type", market.by_contract_type(clean_df)),
        "holder_category_share": (
            "Share won by firm size",
            market.holder_category_share(clean_df),
        ),
        "expiring_totals": (
            "Contracts ending within 12 months",
            market.expiring_totals(clean_df),
        ),
        "sector_opportunities": (
            f"Soonest-ending contracts for '{keyword}'",
            market.sector_opportunities(clean_df, keyword, cpv_prefix),
        ),
        "expiring_by_department": (
            "Departments with the most opportunities",
            market.expiring_by_department(clean_df),
        ),
    }
    report = {
        name: Section(title, df, ["position"]) for name, (title, df) in results.items()
    }
    return write_report(report, output_dir)


def build_overview(report: Report) -> DataFrame:
    """Union the seven sections into one table of (section, position, label, contracts, figure)."""
    section_dfs = (
        report[name].rows.selectExpr(
            f"{number} AS section",
            "position",
            f"CAST({label_expr} AS string) AS label",
            f"CAST({count_expr} AS bigint) AS contracts",
            f"CAST({metric_expr} AS double) AS figure",
        )
        for number, (name, (label_expr, count_expr, metric_expr)) in enumerate(
            OVERVIEW_COLUMNS.items(), 1
        )
    )
    return reduce(DataFrame.unionByName, section_dfs).orderBy("section", "position")
