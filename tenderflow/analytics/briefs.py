"""Opportunities enriched with price benchmarks and buyer competition metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tenderflow.analytics.buyers import buyer_competition_metrics
from tenderflow.analytics.prices import price_benchmarks
from tenderflow.functions.codes import cpv_class
from tenderflow.operators.expiry import expiring_within
from tenderflow.operators.joins import lookup_join
from tenderflow.sources.scratch import materialize

_BRIEF_COLUMNS = (
    "uid",
    "montant",
    "codeCPV",
    "dureeMois",
    "dureeRestanteMois",
    "offresRecues",
    "acheteur_id",
    "acheteur_departement_nom",
    "acheteur_region_nom",
    "titulaire_id",
    "titulaire_categorie",
    "titulaire_departement_nom",
)


def opportunity_briefs(contracts: DataFrame) -> DataFrame:
    """Return one row per opportunity with the metrics needed for a bid decision.

    `price_index` is the amount divided by the median for its CPV class and region. The two shares
    are buyer-level metrics. Metrics that depend on a missing class, region or buyer are null.
    """
    facts = materialize(contracts.select(*_BRIEF_COLUMNS), "contracts")
    market_keys = ["cpv_class", "acheteur_region_nom"]
    benchmarks = price_benchmarks(facts).select(
        *market_keys, col("p50").alias("typical_amount")
    )
    opportunities = expiring_within(facts).withColumn(
        "cpv_class", cpv_class(col("codeCPV"))
    )
    enriched = lookup_join(
        opportunities, benchmarks, market_keys, spread_by=["uid"], how="left"
    )
    return lookup_join(
        enriched, buyer_competition_metrics(facts), ["acheteur_id"], ["uid"], "left"
    ).select(
        "uid",
        "dureeRestanteMois",
        "montant",
        "typical_amount",
        (col("montant") / col("typical_amount")).alias("price_index"),
        "acheteur_id",
        "sme_share",
        "single_bid_share",
    )
