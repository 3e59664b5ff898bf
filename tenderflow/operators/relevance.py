"""Typo-tolerant BM25 ranking of opportunities against search terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    explode,
    length,
    levenshtein,
    log,
    size,
)

from tenderflow.functions import apply_column_rule
from tenderflow.functions.text import words
from tenderflow.operators.joins import lookup_join
from tenderflow.operators.ranking import top_per_group
from tenderflow.operators.saved_searches import join_subscribers
from tenderflow.operators.spelling import fuzzy_join
from tenderflow.schema import DEPARTMENT, MONTHS_LEFT
from tenderflow.sources.scratch import materialize

# Standard BM25 parameters: k1 (term frequency saturation) and b (document length normalization).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

# Shorter terms must match exactly, since a single edit could turn them into a different word.
MIN_FUZZY_TERM_LENGTH = 6


def _fuzzy_match_terms(vocabulary_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Return (`word`, `term`) pairs that are equal, or one edit apart for long enough terms."""
    max_distance = (length("term") >= MIN_FUZZY_TERM_LENGTH).cast("int")
    pairs_df = fuzzy_join(vocabulary_df, "word", terms_df, "term")
    return pairs_df.filter(levenshtein("word", "term", 1).between(0, max_distance))


def _score_terms(documents_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Compute the BM25 `score` contribution of each `term` to each opportunity it matches."""
    doc_count, avg_doc_length = documents_df.agg(count("*"), avg(size("words"))).first()
    with_length_df = documents_df.withColumn("length", size("words"))
    postings_df = with_length_df.withColumn("word", explode("words"))
    term_matches_df = materialize(
        _fuzzy_match_terms(postings_df.select("word").distinct(), terms_df), "spellings"
    )
    term_freqs_df = materialize(
        lookup_join(postings_df.drop("words"), term_matches_df, ["word"], ["uid"])
        .groupBy(*documents_df.drop("words").columns, "length", "term")
        .agg(count("*").alias("hits")),
        "hits",
    )
    doc_freq, term_freq = count("*"), col("hits")
    idf_df = term_freqs_df.groupBy("term").agg(
        log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    )
    length_norm = SATURATION * (
        1 - LENGTH_WEIGHT + LENGTH_WEIGHT * col("length") / (avg_doc_length or 1)
    )
    score = col("rarity") * (SATURATION + 1) * term_freq / (term_freq + length_norm)
    return lookup_join(term_freqs_df, idf_df, ["term"], ["uid"]).withColumn(
        "score", score
    )


def rank_opportunities(
    opportunities_df: DataFrame, searches_df: DataFrame, n: int = 15
) -> DataFrame:
    """Return each search's `n` most relevant opportunities that pass its other three filters.

    Each keyword is tokenized into distinct terms, ignoring accents and any regex syntax between
    them. Each term is scored once and shared across searches. Ties are broken by earliest
    contract expiry. Opportunities with a null uid are excluded.
    """
    doc_columns = [
        "uid",
        MONTHS_LEFT,
        "montant",
        DEPARTMENT,
        apply_column_rule(words, "objet").alias("words"),
    ]
    documents_df = materialize(
        opportunities_df.dropna(subset=["uid"]).select(*doc_columns), "descriptions"
    )
    terms = array_distinct(apply_column_rule(words, "keyword"))
    search_terms_df = materialize(
        searches_df.withColumn("keyword", explode(terms)), "terms"
    )
    term_scores_df = _score_terms(
        documents_df, search_terms_df.selectExpr("keyword AS term").distinct()
    )
    total_scores_df = (
        join_subscribers(
            term_scores_df.withColumnRenamed("term", "_keyword"), search_terms_df
        )
        .groupBy("search_id", "uid", MONTHS_LEFT)
        .agg(F.sum("score").alias("score"))
    )
    top_df = top_per_group(
        total_scores_df,
        ["search_id"],
        [F.round("score", 6).desc(), MONTHS_LEFT, "uid"],
        n,
    )
    return top_df.select("search_id", "position", "uid", "score", MONTHS_LEFT)
