"""Buyer entity resolution, competition metrics and data quality scorecards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    length,
    struct,
    try_divide,
    when,
)

from tenderflow.functions import apply_column_rule
from tenderflow.functions.dates import is_placeholder_date, repair_dates
from tenderflow.functions.numbers import coerce_numeric, is_out_of_range
from tenderflow.functions.text import name_key
from tenderflow.operators.cleaning import deduplicate_current_rows, drop_null_keys
from tenderflow.operators.graphs import find_connected_components, shared_groups
from tenderflow.operators.joins import lookup_join
from tenderflow.operators.quantiles import exact_quantiles
from tenderflow.operators.ranking import top_rows
from tenderflow.schema import SMALL_FIRM
from tenderflow.sources.scratch import materialize


def buyer_competition_metrics(contracts: DataFrame) -> DataFrame:
    """Compute SME, local and single-bid award shares and supplier concentration per buyer.

    Each share excludes contracts where its indicator is null. Concentration is the Herfindahl
    index of the amounts awarded to each holder: 1 when a single firm wins the entire amount.
    """
    bid_count = col("offresRecues")
    indicators = {
        "sme_share": col("titulaire_categorie") == SMALL_FIRM,
        "local_share": col("titulaire_departement_nom")
        == col("acheteur_departement_nom"),
        "single_bid_share": when(bid_count >= 1, bid_count == 1),
    }
    awarded_amount = when(col("titulaire_id").isNotNull(), col("montant"))
    shares = (
        try_divide(F.sum(f"{name}_yes"), F.sum(f"{name}_of")).alias(name)
        for name in indicators
    )
    return (
        contracts.dropna(subset=["acheteur_id"])
        .groupBy("acheteur_id", "titulaire_id")
        .agg(
            count("*").alias("contracts"),
            F.sum(awarded_amount).alias("won"),
            *(
                count_if(indicator).alias(f"{name}_yes")
                for name, indicator in indicators.items()
            ),
            *(
                count(indicator).alias(f"{name}_of")
                for name, indicator in indicators.items()
            ),
        )
        .groupBy("acheteur_id")
        .agg(
            F.sum("contracts").alias("contracts"),
            *shares,
            (F.sum(col("won") ** 2) / F.sum("won") ** 2).alias("concentration"),
        )
    )


def buyer_quality_scorecard(raw_snapshot: DataFrame) -> DataFrame:
    """Compute raw data quality issue counts and median days from award to publication per buyer.

    The delay is measured on initial awards only, since amendments are legitimately published later.
    """
    quality_checks = {
        "placeholder_dates": is_placeholder_date(col("dateNotification")),
        "out_of_range_amounts": is_out_of_range(col("montant")),
        "missing_months": coerce_numeric(col("dureeRestanteMois")).isNull(),
    }
    publication_date = apply_column_rule(repair_dates, "datePublicationDonnees")
    award_date = apply_column_rule(repair_dates, "dateNotification")
    check_results = materialize(
        deduplicate_current_rows(drop_null_keys(raw_snapshot)).select(
            struct("acheteur_id").alias("buyer"),
            when(
                col("modification_id") == 0, datediff(publication_date, award_date)
            ).alias("delay"),
            *(check.alias(name) for name, check in quality_checks.items()),
        ),
        "findings",
    )
    issue_counts = check_results.groupBy("buyer").agg(
        *(count_if(name).alias(name) for name in quality_checks)
    )
    delays = exact_quantiles(
        check_results, ["buyer"], "delay", {"median_delay_days": 0.5}
    )
    return issue_counts.join(delays, "buyer").select(
        "buyer.acheteur_id",
        col("rows").alias("contracts"),
        *quality_checks,
        "median_delay_days",
    )


def buyer_identities(raw_snapshot: DataFrame) -> DataFrame:
    """Resolve each buyer's IDs to a canonical `buyer_key`, the smallest of those IDs.

    Two IDs are linked when they share a normalized name and a department. Links are transitive,
    so they span any number of name and ID changes.
    """
    department = col("acheteur_departement_code")
    name = col("name")
    match_key = when(
        (length(name) > 0) & department.isNotNull(), struct(name, department)
    )
    buyer_aliases = (
        raw_snapshot.select("acheteur_id", "acheteur_nom", department)
        .dropna(subset=["acheteur_id"])
        .distinct()
        .withColumn("name", apply_column_rule(name_key, "acheteur_nom"))
        .select(match_key.alias("group"), col("acheteur_id").alias("member"))
    )
    memberships = materialize(buyer_aliases, "buyer-names")
    buyers = find_connected_components(
        memberships.select("member").distinct(), shared_groups(memberships)
    )
    return buyers.toDF("acheteur_id", "buyer_key", "buyer_ids")


def top_buyers_united(
    contracts: DataFrame, identities: DataFrame, n: int = 15
) -> DataFrame:
    """Return the top `n` buyers by total amount after entity resolution by `buyer_identities`.

    Each buyer is labeled with the most frequent name on its contracts.
    """
    totals = [
        F.sum("contracts").alias("contracts"),
        F.sum("total_amount").alias("total_amount"),
    ]
    totals_by_alias = contracts.groupBy("acheteur_id", "acheteur_nom").agg(
        count("*").alias("contracts"), F.sum("montant").alias("total_amount")
    )
    name = col("acheteur_nom")
    most_frequent_name = F.min(when(name.isNotNull(), struct(-col("contracts"), name)))
    buyers = (
        lookup_join(
            totals_by_alias, identities, ["acheteur_id"], spread_by=["acheteur_nom"]
        )
        .groupBy("buyer_key", "buyer_ids", "acheteur_nom")
        .agg(*totals)
        .groupBy("buyer_key", "buyer_ids")
        .agg(most_frequent_name["acheteur_nom"].alias("acheteur_nom"), *totals)
    )
    return top_rows(buyers, [F.round("total_amount").desc_nulls_last(), "buyer_key"], n)
