"""Normalize the flat snapshot into four tables, check their integrity, and denormalize them."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, exists, isnull, lit, when

from tenderflow.operators.cleaning import (
    clean_values,
    contract_holders,
    filter_current_versions,
    deduplicate_current_rows,
    drop_null_keys,
    select_present,
)
from tenderflow.operators.joins import lookup_join
from tenderflow.operators.ranking import first_per_group

CONTRACT_COLUMNS = (
    "uid",
    "acheteur_id",
    "objet",
    "montant",
    "codeCPV",
    "nature",
    "procedure",
    "dureeMois",
    "dureeRestanteMois",
    "offresRecues",
    "dateNotification",
)

PRIMARY_KEYS = {
    "buyers": ["acheteur_id"],
    "holders": ["titulaire_id"],
    "contracts": ["uid"],
    "contract_holders": ["uid", "titulaire_id"],
}
# Maps each table to the table that has a foreign key to it.
REFERENCED_BY = {
    "buyers": "contracts",
    "holders": "contract_holders",
    "contracts": "contract_holders",
}


class NormalizedTables(NamedTuple):
    buyers: DataFrame
    holders: DataFrame
    contracts: DataFrame
    contract_holders: DataFrame


def _most_frequent_names(df: DataFrame, key_column: str, name_column: str) -> DataFrame:
    """Return the most frequent non-null name per non-null key, breaking ties by ascending name."""
    name_counts = (
        df.filter(col(key_column).isNotNull()).groupBy(key_column, name_column).count()
    )
    order_by = [col(name_column).isNull(), desc("count"), name_column]
    return first_per_group(name_counts, [key_column], order_by).select(
        key_column, name_column
    )


def normalize_snapshot(raw: DataFrame) -> NormalizedTables:
    """Split current rows with a uid into buyers, holders, contracts and contract holders."""
    current = filter_current_versions(drop_null_keys(raw))
    return NormalizedTables(
        buyers=_most_frequent_names(current, "acheteur_id", "acheteur_nom"),
        holders=_most_frequent_names(current, "titulaire_id", "titulaire_nom"),
        contracts=clean_values(
            select_present(deduplicate_current_rows(current), CONTRACT_COLUMNS)
        ),
        contract_holders=contract_holders(current),
    )


def count_integrity_violations(tables: NormalizedTables) -> DataFrame:
    """Count each table's null, duplicate and referenced-but-missing keys. Empty if there are none.

    Primary and foreign keys are unioned and aggregated together, which avoids joining on hot keys.
    """

    def select_keys(source: str, table: str) -> DataFrame:
        return getattr(tables, source).select(
            lit(table).alias("table"),
            array(*PRIMARY_KEYS[table]).alias("key"),
            lit(int(source == table)).alias("owners"),
        )

    primary_key_dfs = [select_keys(table, table) for table in PRIMARY_KEYS]
    foreign_key_dfs = [
        select_keys(source, table) for table, source in REFERENCED_BY.items()
    ]
    primary_key_count = F.sum("owners")
    violation = (
        when(exists("key", isnull), when(primary_key_count > 0, "null"))
        .when(primary_key_count > 1, "repeated")
        .when(primary_key_count == 0, "absent")
    )
    return (
        reduce(DataFrame.unionByName, primary_key_dfs + foreign_key_dfs)
        .groupBy("table", "key")
        .agg(violation.alias("problem"))
        .filter(col("problem").isNotNull())
        .groupBy("table", "problem")
        .agg(count("*").alias("keys"))
    )


def flatten(tables: NormalizedTables) -> DataFrame:
    """Denormalize to one row per contract and holder; a contract with no holder gets one row."""
    contracts = lookup_join(
        tables.contracts, tables.buyers, ["acheteur_id"], ["uid"], "left"
    )
    holders = lookup_join(
        tables.contract_holders, tables.holders, ["titulaire_id"], ["uid"]
    )
    matched = lookup_join(holders, contracts, ["uid"], spread_by=["titulaire_id"])
    unmatched = contracts.join(
        tables.contract_holders.select("uid").distinct(), "uid", "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)
