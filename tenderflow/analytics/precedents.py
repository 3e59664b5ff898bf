"""Text similarity search over expired contracts to find reference prices for opportunities."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, sort_array, transform, xxhash64

from tenderflow.functions import apply_column_rule
from tenderflow.functions.numbers import is_expiring
from tenderflow.functions.text import words
from tenderflow.operators.joins import lookup_join
from tenderflow.operators.similarity import find_nearest_sets
from tenderflow.schema import ROW_NO
from tenderflow.sources.scratch import materialize


def similar_past_contracts(
    contracts: DataFrame, min_similarity: float = 0.5
) -> DataFrame:
    """Match each opportunity to a similar expired contract in its department with a known amount.

    Matches are scored by the Jaccard similarity of the descriptions' word sets. The search is
    approximate: about 99% of matches score within 0.1 of the true nearest neighbor.
    """
    months_left = col("dureeRestanteMois")
    is_precedent = (months_left <= 0) & col("montant").isNotNull()
    word_hashes = array_distinct(transform("words", lambda word: xxhash64(word)))
    tokenized = materialize(
        contracts.filter(is_precedent | is_expiring(months_left))
        .dropna(subset=["acheteur_departement_nom"])
        .withColumn("words", apply_column_rule(words, "objet"))
        .select(
            col("acheteur_departement_nom").alias("block"),
            is_precedent.alias("in_corpus"),
            col(ROW_NO).alias("id"),
            sort_array(word_hashes).alias("words"),
            "uid",
            "montant",
        ),
        "descriptions",
    )
    precedents = tokenized.filter("in_corpus").selectExpr(
        "id AS match_id", "uid AS past_uid", "montant AS past_amount"
    )
    matches = find_nearest_sets(tokenized, min_similarity)
    return lookup_join(matches, precedents, ["match_id"], spread_by=["id"]).select(
        "uid", "past_uid", "similarity", "past_amount"
    )
