"""The seven standard market queries over the clean table.

Each result is sorted and numbered in `position`. Counts include contracts with a null amount;
sums and medians ignore them. Ties are broken by name or uid, so results are deterministic.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    lower,
    substring,
)

from tenderflow.operators.expiry import expiring_within
from tenderflow.operators.quantiles import exact_quantiles
from tenderflow.operators.ranking import numbered, top_rows
from tenderflow.schema import HORIZON_MONTHS, MONTHS_LEFT

TOP_N = 15
SHORT_DESCRIPTION_LENGTH = 70

# Keyword and CPV code prefix for the example sector, cleaning services.
CLEANING_KEYWORD = "nettoyage"
CLEANING_CPV_PREFIX = "9091"


def _to_billions(euros: Column) -> Column:
    return F.round(euros / 1e9, 1)


def market_totals(clean: DataFrame) -> DataFrame:
    """Return the contract count, total amount in billions and exact median amount."""
    return exact_quantiles(clean, [], "montant", {"median": 0.5}).select(
        col("rows").alias("nb_marches"),
        _to_billions(col("total")).alias("total_milliards_eur"),
        F.round("median").alias("montant_median_eur"),
        lit(1).alias("position"),
    )


def top_buyers(clean: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top `n` buyers by total amount rounded to millions, excluding null names."""
    buyers = (
        clean.filter(col("acheteur_nom").isNotNull())
        .groupBy("acheteur_nom")
        .agg(
            count("*").alias("nb_marches"),
            F.round(F.sum("montant") / 1e6).alias("total_millions_eur"),
        )
    )
    return top_rows(buyers, [desc_nulls_last("total_millions_eur"), "acheteur_nom"], n)


def by_contract_type(clean: DataFrame) -> DataFrame:
    """Return the contract count and exact median amount per contract type, by descending count."""
    type_stats = exact_quantiles(clean, ["nature"], "montant", {"median": 0.5}).select(
        "nature",
        col("rows").alias("nb_marches"),
        F.round("median").alias("montant_median_eur"),
    )
    return numbered(type_stats, [desc("nb_marches"), asc_nulls_last("nature")])


def holder_category_share(clean: DataFrame) -> DataFrame:
    """Return the percentage of contracts by the first holder's size category, excluding nulls."""
    total_contracts = F.sum("nb_marches").over(Window.partitionBy())
    shares = (
        clean.filter(col("titulaire_categorie").isNotNull())
        .groupBy("titulaire_categorie")
        .agg(count("*").alias("nb_marches"))
        .withColumn(
            "pourcentage", F.round(100 * col("nb_marches") / total_contracts, 1)
        )
    )
    return numbered(shares, [desc("nb_marches"), "titulaire_categorie"])


def expiring_totals(clean: DataFrame, months: float = HORIZON_MONTHS) -> DataFrame:
    """Return the number of expiring contracts and their total amount in billions."""
    return expiring_within(clean, months).agg(
        count("*").alias("nb_marches_a_venir"),
        _to_billions(F.sum("montant")).alias("enjeu_milliards_eur"),
        lit(1).alias("position"),
    )


def sector_opportunities(
    clean: DataFrame,
    keyword: str = CLEANING_KEYWORD,
    cpv_prefix: str | None = CLEANING_CPV_PREFIX,
    n: int = TOP_N,
) -> DataFrame:
    """Return the `n` contracts in a sector that expire soonest.

    A contract belongs to the sector if its description contains `keyword` (a case-insensitive
    literal match), or if its CPV code starts with `cpv_prefix`, when one is given.
    """
    in_sector = lower("objet").contains(keyword.lower())
    if cpv_prefix:
        in_sector = col("codeCPV").startswith(cpv_prefix) | in_sector
    candidates = expiring_within(clean).filter(in_sector)
    return top_rows(candidates, [MONTHS_LEFT, asc_nulls_last("uid")], n).select(
        "dateNotification",
        F.round(MONTHS_LEFT).alias("mois_restants"),
        "acheteur_nom",
        F.round("montant").alias("montant_eur"),
        substring("objet", 1, SHORT_DESCRIPTION_LENGTH).alias("objet_court"),
        "position",
    )


def expiring_by_department(clean: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the `n` departments with the most expiring contracts."""
    departments = (
        expiring_within(clean)
        .filter(col("acheteur_departement_nom").isNotNull())
        .groupBy(col("acheteur_departement_nom").alias("departement"))
        .agg(count("*").alias("nb_marches_a_venir"))
    )
    return top_rows(departments, [desc("nb_marches_a_venir"), "departement"], n)
