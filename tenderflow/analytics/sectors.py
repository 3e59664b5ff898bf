"""Sector analytics: watchlists, keywords, top buyers and monthly award trends."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    lower,
    month,
    struct,
    trunc,
    when,
    year,
)

from tenderflow.functions import apply_column_rule
from tenderflow.functions.codes import cpv_class, cpv_division
from tenderflow.functions.numbers import is_expiring, sum_or_zero
from tenderflow.functions.text import words
from tenderflow.operators.ranking import top_per_group
from tenderflow.sources.scratch import materialize

# Maps each watched sector's keyword to an optional CPV code prefix that also identifies it.
WATCHED_SECTORS = {
    "nettoyage": "9091",
    "informatique": None,
    "formation": None,
    "restauration": None,
}


def _match_type(keyword: str, cpv_prefix: str | None) -> Column:
    keyword_match = col("_text").contains(keyword.lower())
    code_match = col("codeCPV").startswith(cpv_prefix) if cpv_prefix else lit(False)
    return (
        when(keyword_match & code_match, "both")
        .when(keyword_match, "keyword")
        .when(code_match, "code")
    )


def sector_watchlists(
    opportunities: DataFrame,
    sectors: Mapping[str, str | None] = WATCHED_SECTORS,
    n: int = 15,
) -> DataFrame:
    """Return the `n` earliest-expiring opportunities per sector and department."""
    match_exprs = (
        struct(
            lit(keyword).alias("sector"),
            _match_type(keyword, prefix).alias("matched_by"),
        )
        for keyword, prefix in sectors.items()
    )
    group_keys = ["sector", "acheteur_departement_nom"]
    detail_cols = ["uid", "dureeRestanteMois", "montant", "matched_by"]
    matches = (
        opportunities.withColumn("_text", lower("objet"))
        .select("*", inline(array(*match_exprs)))
        .dropna(subset=["acheteur_departement_nom", "matched_by"])
    )
    earliest_expiring = top_per_group(
        matches, group_keys, ["dureeRestanteMois", "uid"], n
    )
    return earliest_expiring.select(*group_keys, "position", *detail_cols)


def sector_keywords(contracts: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` most discriminative words for each CPV division.

    Each word is ranked by its F1 score as a search term for the division's contracts. There are at
    most 100 divisions, which bounds both the broadcast and each word's window partition.
    """
    # Append an empty-string sentinel so the same aggregation also counts contracts per division.
    tokens = array_append(array_distinct(apply_column_rule(words, "objet")), "")
    word_counts = materialize(
        contracts.withColumn("division", cpv_division(col("codeCPV")))
        .filter(col("division").isNotNull())
        .select("division", explode(tokens).alias("word"))
        .groupBy("division", "word")
        .agg(count("*").alias("hits")),
        "word-counts",
    )
    division_sizes = word_counts.groupBy("division").agg(F.max("hits").alias("_size"))
    scored = (
        word_counts.withColumn(
            "word_contracts", F.sum("hits").over(Window.partitionBy("word"))
        )
        .join(broadcast(division_sizes), "division")
        .withColumn("score", 2 * col("hits") / (col("word_contracts") + col("_size")))
        .filter(col("word") != "")
    )
    top_keywords = top_per_group(scored, ["division"], [desc("score"), "word"], n)
    return top_keywords.select(
        "division", "position", "word", "hits", "word_contracts", "score"
    )


def sector_top_buyers(contracts: DataFrame, n: int = 15) -> DataFrame:
    """Return the top `n` buyers by contract count per CPV class, with their next expiry."""
    months_left = col("dureeRestanteMois")
    months_to_expiry = when(is_expiring(months_left), months_left)
    buyers = (
        contracts.withColumn("cpv_class", cpv_class(col("codeCPV")))
        .dropna(subset=["cpv_class", "acheteur_id"])
        .groupBy("cpv_class", "acheteur_id")
        .agg(
            count("*").alias("contracts"),
            F.sum("montant").alias("total_amount"),
            count(months_to_expiry).alias("opportunities"),
            F.min(months_to_expiry).alias("soonest_months"),
        )
    )
    top_buyers = top_per_group(
        buyers, ["cpv_class"], [desc("contracts"), "acheteur_id"], n
    )
    return top_buyers.select("cpv_class", "position", *buyers.columns[1:])


def monthly_award_trend(contracts: DataFrame) -> DataFrame:
    """Aggregate awards by CPV division and month, with rolling 12-month and year-ago counts."""
    month_index = 12 * year("award_month") + month("award_month")
    division_window = Window.partitionBy("division").orderBy(month_index)
    award_count = F.sum("contracts")
    return (
        contracts.select(
            cpv_division(col("codeCPV")).alias("division"),
            trunc("dateNotification", "month").alias("award_month"),
            "montant",
        )
        .dropna(subset=["division", "award_month"])
        .groupBy("division", "award_month")
        .agg(
            count("*").alias("contracts"), sum_or_zero("montant").alias("total_amount")
        )
        .select(
            "*",
            award_count.over(division_window.rangeBetween(-11, 0)).alias(
                "rolling_year"
            ),
            coalesce(
                award_count.over(division_window.rangeBetween(-12, -12)), lit(0)
            ).alias("year_before"),
        )
    )
