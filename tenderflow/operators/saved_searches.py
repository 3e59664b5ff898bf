"""Evaluation of all saved searches in a single pass over the opportunities.

A saved search has the four fields of `SearchFilters`; a null field disables that filter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    lit,
    nanvl,
    regexp_like,
    transform,
    when,
)

from tenderflow.functions.numbers import is_expiring
from tenderflow.functions.text import KEYWORD_FLAGS, is_valid_keyword, trim_whitespace
from tenderflow.operators.cleaning import drop_null_keys, identified_contracts
from tenderflow.operators.expiry import opportunities_in_snapshot
from tenderflow.operators.joins import lookup_join
from tenderflow.operators.keywords import (
    REPEATED_GROUP_PATTERN,
    matches_keyword,
    matches_keyword_nonrecursive,
)
from tenderflow.operators.search import search_kpis
from tenderflow.schema import DEPARTMENT, MONTHS_LEFT

# Maximum number of distinct keywords to inline in the query plan, where each is compiled only once.
MAX_INLINE_KEYWORDS = 500

_WILDCARD_AREA = "*"


def _area(department: Column) -> Column:
    """Return a department's join key, prefixed so that it cannot collide with the wildcard key."""
    return concat(lit("="), department)


def validate_searches(searches_df: DataFrame) -> DataFrame:
    """Trim each search's keyword (null becomes '') and add a `valid` flag."""
    keyword = coalesce(trim_whitespace(col("keyword")), lit(""))
    trimmed_df = searches_df.withColumn("keyword", keyword)
    return trimmed_df.withColumn("valid", is_valid_keyword(col("keyword")))


def _explode_subscriptions(searches_df: DataFrame) -> DataFrame:
    """Return one row per search and subscribed area."""
    department_keys = array_distinct(transform("departments", _area))
    areas = when(array_size("departments") > 0, department_keys).otherwise(
        lit([_WILDCARD_AREA])
    )
    return searches_df.select(
        "search_id",
        col("keyword").alias("_keyword"),
        explode(areas).alias("_area"),
        col("max_months").alias("_max_months"),
        nanvl("min_amount", lit(0.0)).alias("_min_amount"),
    )


def _matching_keywords(keywords: list[str]) -> Column:
    """Return the keywords that match a row's description. The empty keyword always matches."""
    text = col("objet")
    matches = (
        when(matches_keyword(text, keyword), keyword)
        for keyword in sorted(keywords)
        if keyword
    )
    return array_compact(array(lit(""), *matches))


def _explode_areas(opportunities_df: DataFrame) -> DataFrame:
    """Emit each row twice: with its department's join key and with the wildcard key."""
    areas = array(_area(col(DEPARTMENT)), lit(_WILDCARD_AREA))
    return opportunities_df.withColumn("_area", explode(areas))


def _filter_by_search_limits(joined_df: DataFrame) -> DataFrame:
    max_months = col("_max_months")
    min_amount = col("_min_amount")
    return joined_df.filter(
        max_months.isNull() | (col(MONTHS_LEFT) <= max_months)
    ).filter(min_amount.isNull() | (min_amount <= 0) | (col("montant") >= min_amount))


def join_subscribers(matches_df: DataFrame, searches_df: DataFrame) -> DataFrame:
    """Join matched opportunities to searches on `_keyword` and area, then apply search limits."""
    join_keys = ["_keyword", "_area"]
    return _filter_by_search_limits(
        lookup_join(
            _explode_areas(matches_df),
            _explode_subscriptions(searches_df),
            join_keys,
            ["uid"],
        )
    )


def _join_by_area(opportunities_df: DataFrame, searches_df: DataFrame) -> DataFrame:
    """Join opportunities to valid searches on area, then filter by each search's keyword."""
    text, keyword = col("objet"), col("_keyword")
    has_repeated_group = col("keyword").rlike(REPEATED_GROUP_PATTERN)

    def join_searches(condition: Column) -> DataFrame:
        subscriptions_df = _explode_subscriptions(
            searches_df.filter(col("valid") & condition)
        )
        joined_df = lookup_join(
            _explode_areas(opportunities_df), subscriptions_df, ["_area"], ["uid"]
        )
        return _filter_by_search_limits(joined_df)

    matches_jvm_regex = (keyword == "") | regexp_like(
        text, concat(lit(KEYWORD_FLAGS), keyword)
    )
    jvm_matches_df = join_searches(~has_repeated_group).filter(matches_jvm_regex)
    return jvm_matches_df.union(
        join_searches(has_repeated_group).filter(
            matches_keyword_nonrecursive(text, keyword)
        )
    )


def match_searches(
    opportunities_df: DataFrame,
    searches_df: DataFrame,
    max_inline_keywords: int = MAX_INLINE_KEYWORDS,
) -> DataFrame:
    """Return `search_id` and the opportunity's columns for each (search, opportunity) match.

    Each distinct keyword is evaluated once per row, unless there are too many to inline in the
    plan. Searches with an invalid keyword match nothing. `opportunities_df` may be streaming.
    """
    validated_df = validate_searches(searches_df)
    valid_keywords_df = validated_df.filter("valid").select("keyword").distinct()
    keywords = [row.keyword for row in valid_keywords_df.take(max_inline_keywords + 1)]
    if len(keywords) <= max_inline_keywords:
        matches_df = opportunities_df.withColumn("_found", _matching_keywords(keywords))
        joined_df = join_subscribers(
            matches_df.withColumn("_keyword", explode("_found")), validated_df
        )
    else:
        joined_df = _join_by_area(opportunities_df, validated_df)
    return joined_df.select("search_id", *opportunities_df.columns)


def saved_search_kpis(opportunities_df: DataFrame, searches_df: DataFrame) -> DataFrame:
    """Compute KPIs for every saved search, including those with no matches."""
    kpis_df = search_kpis(match_searches(opportunities_df, searches_df), ["search_id"])
    return (
        validate_searches(searches_df)
        .select("search_id", "valid")
        .join(kpis_df, "search_id", "left")
        .fillna(0, ["matches", "total_amount"])
    )


def find_new_opportunities(raw_df: DataFrame, prior_df: DataFrame) -> DataFrame:
    """Return contracts that became opportunities since the prior snapshot, each with a `reason`."""
    was_expiring = coalesce(is_expiring(col(MONTHS_LEFT)), lit(False))
    prior_status_df = identified_contracts(prior_df).select(
        "uid", was_expiring.alias("_was_due")
    )
    is_new = col("_was_due").isNull()
    return (
        opportunities_in_snapshot(drop_null_keys(raw_df))
        .join(prior_status_df, "uid", "left")
        .filter(is_new | ~col("_was_due"))
        .withColumn("reason", when(is_new, "new_contract").otherwise("now_expiring"))
        .drop("_was_due")
    )
