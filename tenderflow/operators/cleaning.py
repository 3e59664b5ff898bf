"""Deduplicate and repair raw rows (one per contract, version and holder) into one per contract."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, lit, try_element_at

from tenderflow.functions import apply_column_rule
from tenderflow.functions.dates import repair_dates
from tenderflow.functions.numbers import repair_amount, repair_months
from tenderflow.functions.text import (
    capitalize,
    clean_description,
    label_key,
    normalize_whitespace,
)
from tenderflow.operators.ranking import dedup_first, first_per_group
from tenderflow.schema import CLEAN_COLUMNS, CONTRACT_TYPE_LABELS, ROW_NO

Rules = Mapping[str, Callable[[Column], Column]]

# Repair rule for each column. Invalid values become null; rows are never dropped.
REPAIRS: Rules = {
    "dateNotification": repair_dates,
    "montant": repair_amount,
    "dureeRestanteMois": repair_months,
    "objet": clean_description,
}
BASIC_REPAIRS: Rules = {**REPAIRS, "objet": normalize_whitespace}


def filter_current_versions(
    df: DataFrame, flag_column: str = "donneesActuelles"
) -> DataFrame:
    """Keep rows flagged as a contract's latest version; drop those with a false or null flag."""
    return df.filter(col(flag_column))


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null uid."""
    return df.filter(col("uid").isNotNull())


def select_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the `columns` that exist in `df`, in the order given."""
    present = set(df.columns)
    return df.selectExpr(*(f"`{name}`" for name in columns if name in present))


def repair_values(df: DataFrame, rules: Rules = REPAIRS) -> DataFrame:
    """Apply each rule whose column is present."""
    present = set(df.columns)
    repaired = {
        name: apply_column_rule(rule, name)
        for name, rule in rules.items()
        if name in present
    }
    return df.withColumns(repaired)


def canonicalize_labels(
    df: DataFrame,
    column: str = "nature",
    labels: Mapping[str, str] = CONTRACT_TYPE_LABELS,
    into: str | None = None,
) -> DataFrame:
    """Map each spelling in `column` to its display label, in place or `into` another column.

    Unmapped values fall back to their normalized key, capitalized. Nulls become empty strings.
    """
    into = into or column
    label_map = create_map(*(lit(text) for entry in labels.items() for text in entry))
    label = coalesce(
        try_element_at(label_map, col(into)), apply_column_rule(capitalize, into)
    )
    # Use two projections so the key is normalized only once; `label` references it several times.
    return df.withColumn(into, apply_column_rule(label_key, column)).withColumn(
        into, label
    )


def clean_values(df: DataFrame) -> DataFrame:
    """Apply all repair rules and canonicalize contract types without dropping any rows."""
    repaired = repair_values(df)
    return canonicalize_labels(repaired) if "nature" in df.columns else repaired


def deduplicate_current_rows(raw: DataFrame) -> DataFrame:
    """Return the first current row per contract, unrepaired. Null uids count as one contract."""
    return dedup_first(filter_current_versions(raw))


def clean_basic(raw: DataFrame) -> DataFrame:
    """Deduplicate and apply basic repairs, preserving description tags and raw contract types."""
    return repair_values(
        select_present(deduplicate_current_rows(raw), CLEAN_COLUMNS), BASIC_REPAIRS
    )


def clean_full(raw: DataFrame) -> DataFrame:
    """Build the fully cleaned table used by reports and searches. Requires one shuffle."""
    return clean_values(select_present(deduplicate_current_rows(raw), CLEAN_COLUMNS))


def identified_contracts(raw: DataFrame) -> DataFrame:
    """Return one repaired row per non-null uid with all raw columns, as input for most analyses.

    Unlike the clean table, this keeps buyer and holder IDs, versions and framework keys. The
    optimizer prunes any columns and repairs that an analysis doesn't use. The result is
    partitioned by uid alone, so a join on uid needs no further shuffle.
    """
    return repair_values(
        first_per_group(filter_current_versions(drop_null_keys(raw)), ["uid"], [ROW_NO])
    )


def contract_holders(raw: DataFrame) -> DataFrame:
    """Return the distinct (uid, titulaire_id) pairs from current rows, including co-holders."""
    return (
        filter_current_versions(raw).select("uid", "titulaire_id").dropna().distinct()
    )


def retained_row_positions(raw: DataFrame) -> DataFrame:
    """Return the row number that deduplication retains for each uid with a current row."""
    return (
        filter_current_versions(raw)
        .groupBy("uid")
        .agg(F.min(ROW_NO).alias("kept_row_no"))
    )
