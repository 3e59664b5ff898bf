"""Contract version history and checks for inconsistencies that cleaning cannot detect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    min_by,
    when,
    xxhash64,
)

from tenderflow.functions.dates import repair_dates
from tenderflow.functions.numbers import nan_to_null, repair_amount
from tenderflow.operators.cleaning import drop_null_keys
from tenderflow.operators.joins import drop_singleton_keys, lookup_join
from tenderflow.operators.sequences import with_next_row
from tenderflow.schema import ROW_NO
from tenderflow.sources.scratch import materialize

# Contracts that match on all of these columns are treated as duplicate declarations of one award.
DECLARATION_KEY = (
    "acheteur_id",
    "titulaire_id",
    "codeCPV",
    "montant",
    "dateNotification",
)


def version_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with each version valid from its publication to the next's."""
    versions = (
        raw.dropna(subset=["uid", "modification_id"])
        .groupBy("uid", "modification_id")
        .agg(
            repair_dates(min_by("datePublicationDonnees", ROW_NO)).alias("valid_from"),
            repair_amount(min_by("montant", ROW_NO)).alias("montant"),
            count_distinct("titulaire_id").alias("holders"),
        )
    )
    return with_next_row(versions, "uid", "modification_id", ["valid_from"]).select(
        "uid",
        "modification_id",
        "valid_from",
        F.col("next.valid_from").alias("valid_to"),
        F.col("next").isNull().alias("is_latest"),
        "montant",
        "holders",
    )


def _first_row_aggregates(
    prefix: str, columns: dict[str, Column], row_no: Column
) -> list[Column]:
    """Build aggregates for the lowest row number and that row's values, aliased with `prefix`."""
    value_aggs = [
        min_by(col, row_no).alias(f"{prefix}_{name}") for name, col in columns.items()
    ]
    return [F.min(row_no).alias(f"{prefix}_row"), *value_aggs]


def amendment_drift(raw: DataFrame) -> DataFrame:
    """Compare each amended contract's amount, duration and holders with its initial award."""
    stages = {
        "current": F.col("donneesActuelles"),
        "initial": F.col("modification_id") == 0,
    }
    value_cols = {
        "version": F.col("modification_id"),
        "amount": repair_amount(F.col("montant")),
        "months": nan_to_null(F.col("dureeMois")),
    }
    holder_aggs, contract_aggs = [], []
    for stage, condition in stages.items():
        holder_aggs += _first_row_aggregates(
            stage, value_cols, when(condition, F.col(ROW_NO))
        )
        stage_cols = {name: F.col(f"{stage}_{name}") for name in value_cols}
        contract_aggs += _first_row_aggregates(stage, stage_cols, F.col(f"{stage}_row"))

    is_current_holder = (
        F.col("titulaire_id").isNotNull() & F.col("current_row").isNotNull()
    )
    return (
        drop_null_keys(raw)
        .filter(stages["current"] | stages["initial"])
        .groupBy("uid", "titulaire_id")
        .agg(*holder_aggs)
        .groupBy("uid")
        .agg(
            count_if(is_current_holder).alias("holders"),
            count_if(is_current_holder & F.col("initial_row").isNull()).alias(
                "new_holders"
            ),
            *contract_aggs,
        )
        .filter((F.col("current_version") > 0) & F.col("initial_row").isNotNull())
        .select(
            "uid",
            F.col("current_version").alias("modification_id"),
            "initial_amount",
            "current_amount",
            (F.col("current_amount") / F.col("initial_amount")).alias("amount_ratio"),
            (F.col("current_months") - F.col("initial_months")).alias("added_months"),
            "holders",
            "new_holders",
        )
    )


def version_flag_conflicts(raw: DataFrame) -> DataFrame:
    """Find contracts whose current flag is missing, set on multiple versions, or stale."""
    is_current = F.col("donneesActuelles")
    flagged_version = when(is_current, F.col("modification_id"))
    conflict_type = (
        when(F.col("_flagged_rows") == 0, "no_current")
        .when(F.col("flagged_versions") > 1, "several_current")
        .when(F.col("flagged_version") < F.col("latest_version"), "stale_current")
    )
    version_cols = ["latest_version", "flagged_version", "flagged_versions"]
    return (
        drop_null_keys(raw)
        .groupBy("uid")
        .agg(
            count_if(is_current).alias("_flagged_rows"),
            F.max("modification_id").alias("latest_version"),
            F.max(flagged_version).alias("flagged_version"),
            count_distinct(flagged_version).alias("flagged_versions"),
        )
        .select("uid", conflict_type.alias("problem"), *version_cols)
        .dropna(subset=["problem"])
    )


def duplicate_declarations(contracts: DataFrame) -> DataFrame:
    """Find contracts declared under multiple uids, with each group's first uid and size."""
    complete = contracts.select("uid", ROW_NO, *DECLARATION_KEY).dropna(
        subset=DECLARATION_KEY
    )
    # Both tables are read several times, so materialize them to avoid repeating their shuffles.
    candidates = drop_singleton_keys(
        materialize(complete, "declarations"), DECLARATION_KEY, ["uid"]
    )
    declarations = materialize(candidates, "repeated")
    duplicate_groups = (
        declarations.groupBy(
            xxhash64(*DECLARATION_KEY).alias("_sort_key"), *DECLARATION_KEY
        )
        .agg(min_by("uid", ROW_NO).alias("first_uid"), count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    duplicates = lookup_join(
        declarations, duplicate_groups, DECLARATION_KEY, spread_by=["uid"]
    )
    return duplicates.select("uid", "first_uid", "group_size", "montant")
