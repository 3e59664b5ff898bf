"""Match firms to contracts using the NAF activity to CPV category probability table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, substring, try_divide, when

from tenderflow.functions.codes import activity_code, cpv_code
from tenderflow.functions.numbers import nan_to_null
from tenderflow.operators.joins import lookup_join
from tenderflow.operators.ranking import top_per_group
from tenderflow.schema import SMALL_FIRM


def likely_categories(naf_cpv: DataFrame) -> DataFrame:
    """Return the maximum probability per (activity, cpv_code), considering only positive values."""
    return (
        naf_cpv.filter(nan_to_null(col("probability")) > 0)
        .groupBy(activity_code(col("naf_code")).alias("activity"), "cpv_code")
        .agg(F.max("probability").alias("probability"))
    )


def firm_matches(
    opportunities: DataFrame, firms: DataFrame, naf_cpv: DataFrame, n: int = 10
) -> DataFrame:
    """Return each SME's top `n` opportunities in its department, by probability and then expiry.

    Firms with the same activity and department have the same matches, so the ranking is computed
    once per pair. Only the `n` earliest-expiring opportunities in a category can qualify. This
    avoids a cross join between a department's firms and its opportunities.
    """
    expiry_order = ["dureeRestanteMois", "uid"]
    candidates = opportunities.select(
        col("acheteur_departement_nom").alias("department"),
        substring("codeCPV", 1, 8).alias("cpv_code"),
        *expiry_order,
    ).dropna()
    earliest_expiring = top_per_group(
        candidates, ["department", "cpv_code"], expiry_order, n
    ).drop("position")
    scored = lookup_join(
        earliest_expiring, likely_categories(naf_cpv), ["cpv_code"], spread_by=["uid"]
    )
    segment_keys = ["activity", "department"]
    top_matches = top_per_group(
        scored, segment_keys, [desc("probability"), *expiry_order], n
    )
    small_firms = firms.filter(col("size_class") == SMALL_FIRM).select(
        "siret", activity_code(col("naf_code")).alias("activity"), "department"
    )
    return lookup_join(
        small_firms, top_matches, segment_keys, spread_by=["siret"]
    ).select("siret", "position", "uid", "probability", "dureeRestanteMois")


def match_hit_rate(
    contracts: DataFrame, firms: DataFrame, naf_cpv: DataFrame
) -> DataFrame:
    """Compute, per activity, the share of CPV-coded wins whose category `naf_cpv` predicts."""
    activities = firms.dropna(subset=["naf_code"]).select(
        "siret", activity_code(col("naf_code")).alias("activity")
    )
    wins = contracts.groupBy(
        col("titulaire_id").alias("siret"), cpv_code(col("codeCPV")).alias("cpv_code")
    ).count()
    wins_with_activity = lookup_join(
        wins, activities, ["siret"], spread_by=["cpv_code"]
    )
    scored_wins = lookup_join(
        wins_with_activity,
        likely_categories(naf_cpv),
        ["activity", "cpv_code"],
        ["siret"],
        "left",
    )

    def count_non_null_wins(column: str) -> Column:
        return F.sum(when(col(column).isNotNull(), col("count")).otherwise(0))

    return (
        scored_wins.groupBy("activity")
        .agg(
            F.sum("count").alias("contracts"),
            count_distinct("siret").alias("winners"),
            count_non_null_wins("cpv_code").alias("coded"),
            count_non_null_wins("probability").alias("hits"),
        )
        .withColumn("hit_rate", try_divide("hits", "coded"))
    )
