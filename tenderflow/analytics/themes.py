"""Discover recurring procurement themes from bigrams in contract descriptions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    posexplode,
    regexp_replace,
    replace,
    split,
    struct,
)

from tenderflow.functions import apply_column_rule
from tenderflow.functions.codes import cpv_division
from tenderflow.functions.numbers import is_expiring, sum_or_zero
from tenderflow.functions.text import word_bigrams, words
from tenderflow.operators.joins import lookup_join
from tenderflow.operators.ranking import first_per_group
from tenderflow.operators.spelling import fuzzy_join
from tenderflow.sources.scratch import materialize

# French articles, prepositions and conjunctions of three letters or more.
STOP_WORDS = [
    "aux",
    "avec",
    "dans",
    "des",
    "les",
    "par",
    "pour",
    "sans",
    "sous",
    "sur",
    "une",
]

# French accented letters and ligatures.
ACCENT_VARIANTS = {"a": "àâä", "c": "ç", "e": "éèêë", "i": "îï", "o": "ôö", "u": "ùûü"}
LIGATURES = {"œ": "oe", "æ": "ae"}


@dataclass(frozen=True)
class ThemeThresholds:
    """Thresholds a bigram must meet to qualify as a theme."""

    # Minimum contracts per theme. No threshold depends on the size of the table.
    min_contracts: int = 5
    # Drop a bigram as a typo if another one edit away is at least this many times as frequent.
    typo_ratio: float = 5.0
    # Minimum distinct buyers, which filters out place names.
    min_buyers: int = 3
    # Drop a bigram that spans the boundary between two phrases that are both at least this many
    # times as frequent, such as the end of a preamble and the start of the purchased item.
    seam_ratio: float = 1.25
    # Minimum share of contracts in one CPV division, which filters out boilerplate and site names.
    min_purity: float = 0.7


def _term_statistics(descriptions: DataFrame) -> DataFrame:
    """Return each bigram's contract count and top division, with the latter's buyers and share."""
    terms = array_distinct(word_bigrams(col("words")))
    per_division = (
        descriptions.select("division", "acheteur_id", explode(terms).alias("term"))
        .groupBy("term", "division")
        .agg(count("*").alias("uses"), count_distinct("acheteur_id").alias("buyers"))
    )
    top_division = F.max(struct("uses", "buyers", "division"))
    return per_division.groupBy("term").agg(
        F.sum("uses").alias("uses"),
        top_division["buyers"].alias("buyers"),
        top_division["division"].alias("division"),
        (F.max("uses") / F.sum("uses")).alias("purity"),
    )


def _drop_typos(phrases: DataFrame, bigrams: DataFrame, typo_ratio: float) -> DataFrame:
    reference_terms = bigrams.selectExpr("term AS usual", "uses AS usual_uses")
    matches = fuzzy_join(
        reference_terms, "usual", phrases.select("term", "uses"), "term"
    )
    typos = matches.filter(col("usual_uses") >= typo_ratio * col("uses")).select("term")
    return phrases.join(typos, "term", "left_anti")


def _drop_phrase_fragments(
    phrases: DataFrame, bigrams: DataFrame, freq_ratio: float
) -> DataFrame:
    def explode_words(df: DataFrame) -> DataFrame:
        return df.select("*", posexplode(split("term", " ")).alias("place", "word"))

    # Flip the position: a bigram's first word is the preceding bigram's second, and vice versa.
    overlapping = explode_words(bigrams).groupBy(
        "word", (1 - col("place")).alias("place")
    )
    neighbour_counts = overlapping.agg(F.max("uses").alias("neighbour_uses"))
    return (
        lookup_join(
            explode_words(phrases),
            neighbour_counts,
            ["word", "place"],
            ["term"],
            "left",
        )
        .groupBy(*phrases.columns)
        .agg(
            count_if(col("neighbour_uses") >= freq_ratio * col("uses")).alias(
                "commoner"
            )
        )
        .filter("commoner < 2")
    )


def _extract_theme_phrases(
    descriptions: DataFrame, thresholds: ThemeThresholds
) -> DataFrame:
    frequent_terms = _term_statistics(descriptions).filter(
        col("uses") >= thresholds.min_contracts
    )
    bigrams = materialize(frequent_terms, "terms")
    candidates = bigrams.filter(
        (col("buyers") >= thresholds.min_buyers)
        & (col("purity") >= thresholds.min_purity)
    )
    complete_phrases = _drop_phrase_fragments(
        candidates, bigrams, thresholds.seam_ratio
    )
    valid_phrases = _drop_typos(complete_phrases, bigrams, thresholds.typo_ratio)
    return valid_phrases.selectExpr("term AS theme", "division", "purity")


def _assign_themes(
    mentions: DataFrame, phrases: DataFrame, min_contracts: int
) -> DataFrame:
    """Assign each contract its earliest phrase among those that come first in enough contracts.

    Contracts whose phrase is below `min_contracts` fall back to their next qualifying phrase, so
    the remaining themes can only grow.
    """

    def get_first_mentions(themes: DataFrame) -> DataFrame:
        return first_per_group(
            lookup_join(mentions, themes, ["theme"], ["uid"]), ["uid"], ["at"]
        )

    theme_counts = get_first_mentions(phrases).groupBy(*phrases.columns).count()
    frequent_themes = theme_counts.filter(col("count") >= min_contracts).drop("count")
    return get_first_mentions(materialize(frequent_themes, "themes"))


def _content_words(text: Column) -> Column:
    """Expand ligatures, tokenize the text and remove stop words."""
    for ligature, letters in LIGATURES.items():
        text = regexp_replace(text, f"[{ligature}{ligature.upper()}]", letters)
    return F.filter(words(text), lambda word: ~word.isin(STOP_WORDS))


def _theme_regex(theme: Column) -> Column:
    """Build an accent-insensitive regex that matches a theme's two words in order."""
    for ligature, letters in LIGATURES.items():
        theme = replace(theme, lit(letters), lit(f"(?:{letters}|{ligature})"))
    for letter, variants in ACCENT_VARIANTS.items():
        theme = replace(theme, lit(letter), lit(f"[{letter}{variants}]"))
    return replace(theme, lit(" "), lit(".*"))


def description_themes(
    contracts: DataFrame, thresholds: ThemeThresholds = ThemeThresholds()
) -> DataFrame:
    """Return one row per theme with its top division, totals and shortest description.

    Descriptions name the purchased item before the site and the lot, so each contract is assigned
    to the first theme phrase in its text, at any position. Themes are more granular than CPV
    classes, and each includes a `keyword` regex for use in searches.
    """
    descriptions = materialize(
        contracts.select(
            "uid",
            "objet",
            "acheteur_id",
            "montant",
            is_expiring(col("dureeRestanteMois")).alias("is_due"),
            cpv_division(col("codeCPV")).alias("division"),
            apply_column_rule(_content_words, "objet").alias("words"),
        ),
        "descriptions",
    )
    with_division = descriptions.dropna(subset=["division"])
    phrases = materialize(_extract_theme_phrases(with_division, thresholds), "phrases")

    bigrams = word_bigrams(col("words"))
    mentions = descriptions.select("uid", posexplode(bigrams).alias("at", "theme"))
    themes = _assign_themes(mentions, phrases, thresholds.min_contracts)
    return (
        themes.join(descriptions.drop("division", "words"), "uid")
        .groupBy("theme", "division", "purity")
        .agg(
            count("*").alias("contracts"),
            count_if("is_due").alias("opportunities"),
            sum_or_zero("montant").alias("total_amount"),
            F.min(struct(length("objet"), "objet"))["objet"].alias("example"),
        )
        .withColumn("keyword", _theme_regex(col("theme")))
    )
