"""Rank the most likely competitors for each opportunity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct

from tenderflow.functions.codes import cpv_class
from tenderflow.functions.numbers import is_expiring
from tenderflow.operators.cleaning import contract_holders, identified_contracts
from tenderflow.operators.joins import lookup_join
from tenderflow.operators.ranking import top_per_group
from tenderflow.schema import DEPARTMENT, MONTHS_LEFT
from tenderflow.sources.scratch import materialize

_HOLDER_COLUMN = "titulaire_id"
_WITH_BUYER = ["cpv_class", "acheteur_id"]
_NEARBY = ["cpv_class", DEPARTMENT]


def _count_wins(awards: DataFrame, keys: list[str], output_col: str) -> DataFrame:
    return (
        awards.dropna(subset=keys)
        .groupBy(*keys, _HOLDER_COLUMN)
        .agg(count("*").alias(output_col))
    )


def _top_competitors_per_market(
    markets: DataFrame, awards: DataFrame, n: int
) -> DataFrame:
    """Return the top `n` competitors per `market` (CPV class, buyer and department).

    A firm with no wins from the buyer can qualify only if it is in the department's top `n` for
    the class, so the department's other firms are pruned before the join to markets.
    """
    local_wins = _count_wins(awards, _NEARBY, "local_wins")
    top_local_firms = top_per_group(
        local_wins, _NEARBY, [desc("local_wins"), _HOLDER_COLUMN], n
    )
    buyer_wins = _count_wins(awards, _WITH_BUYER, "buyer_wins")
    buyer_candidates = lookup_join(markets, buyer_wins, _WITH_BUYER, ["market"])
    local_candidates = lookup_join(
        markets, top_local_firms.select(*_NEARBY, _HOLDER_COLUMN), _NEARBY, ["market"]
    )
    candidates = materialize(
        buyer_candidates.unionByName(local_candidates.withColumn("buyer_wins", lit(0)))
        .groupBy("market", *_NEARBY, _HOLDER_COLUMN)
        .agg(F.max("buyer_wins").alias("buyer_wins")),
        "candidates",
    )
    candidate_wins = lookup_join(
        candidates, local_wins, [*_NEARBY, _HOLDER_COLUMN], ["market"], "left"
    )
    sort_order = [desc("buyer_wins"), desc("local_wins"), _HOLDER_COLUMN]
    return top_per_group(
        candidate_wins.fillna(0, ["local_wins"]), ["market"], sort_order, n
    ).drop(*_NEARBY)


def opportunity_competitors(
    raw_snapshot: DataFrame, firms: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top `n` firms in each opportunity's CPV class, by buyer wins and then local wins.

    Win counts include every holder of a shared contract, expired contracts and the opportunity
    itself. Opportunities in the same market share competitors, so ranking is done once per market.
    """
    market = struct(
        cpv_class(col("codeCPV")).alias("cpv_class"), "acheteur_id", DEPARTMENT
    )
    contracts = materialize(
        identified_contracts(raw_snapshot)
        .select(
            "uid", market.alias("market"), is_expiring(col(MONTHS_LEFT)).alias("due")
        )
        .filter("market.cpv_class IS NOT NULL"),
        "contracts",
    )
    holder_contracts = lookup_join(
        contract_holders(raw_snapshot), contracts, ["uid"], [_HOLDER_COLUMN]
    )
    awards = materialize(
        holder_contracts.select("uid", _HOLDER_COLUMN, "due", "market.*"), "holdings"
    )

    opportunities = contracts.filter("due")
    competitors = _top_competitors_per_market(
        opportunities.select("market", "market.*").distinct(), awards, n
    )
    firm_lookup = firms.select(
        col("siret").alias(_HOLDER_COLUMN), "firm_name", "size_class"
    )
    enriched = lookup_join(
        materialize(competitors, "rivals"),
        firm_lookup,
        [_HOLDER_COLUMN],
        ["market"],
        "left",
    )
    incumbents = awards.filter("due").select(
        "uid", _HOLDER_COLUMN, col("due").alias("incumbent")
    )
    return (
        lookup_join(opportunities, enriched, ["market"], ["uid"])
        .join(incumbents, ["uid", _HOLDER_COLUMN], "left")
        .fillna(False, ["incumbent"])
        .select(
            "uid",
            "position",
            *firm_lookup.columns,
            "buyer_wins",
            "local_wins",
            "incumbent"
        )
    )
