"""Contract holder analytics, including the co-holders omitted from the cleaned table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, when

from tenderflow.functions.numbers import (
    is_expiring,
    nan_to_null,
    repair_amount,
    sum_or_zero,
)
from tenderflow.operators.cleaning import (
    contract_holders,
    filter_current_versions,
    drop_null_keys,
    identified_contracts,
)
from tenderflow.operators.graphs import find_connected_components, shared_groups
from tenderflow.operators.joins import lookup_join
from tenderflow.operators.partners import count_partners
from tenderflow.operators.ranking import first_per_group
from tenderflow.schema import ROW_NO
from tenderflow.session import run_concurrently
from tenderflow.sources.scratch import materialize


def sme_share_all_holders(raw_snapshot: DataFrame) -> DataFrame:
    """Aggregate contracts by firm size with first-holder, any-holder and equal-split attribution.

    Amounts use the equal split. Holders are pre-aggregated to one row per contract and firm size
    before the window is applied, so contracts with many holders do not cause skew.
    """
    holders = first_per_group(
        filter_current_versions(drop_null_keys(raw_snapshot)),
        ["uid", "titulaire_id"],
        [ROW_NO],
    )
    contract_window = Window.partitionBy("uid")
    return (
        holders.groupBy("uid", "titulaire_categorie")
        .agg(
            count("*").alias("holders"),
            F.min(ROW_NO).alias("first_row"),
            min_by(repair_amount(col("montant")), ROW_NO).alias("amount"),
        )
        .select(
            "titulaire_categorie",
            (col("first_row") == F.min("first_row").over(contract_window)).alias(
                "is_first"
            ),
            (col("holders") / F.sum("holders").over(contract_window)).alias("share"),
            min_by("amount", "first_row").over(contract_window).alias("amount"),
        )
        .groupBy("titulaire_categorie")
        .agg(
            count_if("is_first").alias("first_contracts"),
            count("*").alias("any_contracts"),
            F.sum("share").alias("shared_contracts"),
            sum_or_zero(col("share") * col("amount")).alias("shared_amount"),
        )
    )


def incumbent_exposure(raw_snapshot: DataFrame, firms: DataFrame) -> DataFrame:
    """Compute the count and value of contracts expiring within a year for each active holder.

    A shared contract counts in full for each holder, using the contract-level amount and
    remaining months.
    """
    months_left = col("dureeRestanteMois")
    active_contracts = (
        identified_contracts(raw_snapshot)
        .filter(nan_to_null(months_left) > 0)
        .select("uid", is_expiring(months_left).alias("is_due"), "montant")
    )
    exposure = (
        lookup_join(
            contract_holders(raw_snapshot),
            active_contracts,
            ["uid"],
            spread_by=["titulaire_id"],
        )
        .groupBy("titulaire_id")
        .agg(
            count("*").alias("running"),
            count_if("is_due").alias("expiring"),
            sum_or_zero(when(col("is_due"), col("montant"))).alias("expiring_amount"),
        )
    )
    firm_names = firms.select(col("siret").alias("titulaire_id"), "firm_name")
    return exposure.join(firm_names, "titulaire_id", "left").select(
        "titulaire_id", "firm_name", "running", "expiring", "expiring_amount"
    )


def holder_networks(raw_snapshot: DataFrame) -> DataFrame:
    """Return each holder's connected component and direct partner count in the co-holder graph."""
    memberships = contract_holders(raw_snapshot).toDF("group", "member")
    shared_contracts = shared_groups(memberships)
    components, partner_counts = run_concurrently(
        raw_snapshot.sparkSession,
        lambda: find_connected_components(
            memberships.select("member").distinct(), shared_contracts
        ),
        lambda: materialize(count_partners(shared_contracts), "partners"),
    )
    return (
        components.join(partner_counts, "member", "left")
        .fillna(0, ["partners"])
        .toDF("titulaire_id", "network_key", "network_size", "partners")
    )
