"""Aggregate and row-level audits of the cleaning rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from tenderflow.functions import apply_column_rule
from tenderflow.functions.accents import fold_accents
from tenderflow.functions.dates import is_placeholder_date, repair_dates
from tenderflow.functions.numbers import (
    coerce_numeric,
    is_out_of_range,
    null_out_of_range,
)
from tenderflow.functions.text import clean_description, normalize_whitespace
from tenderflow.operators.cleaning import canonicalize_labels, retained_row_positions
from tenderflow.operators.joins import lookup_join
from tenderflow.operators.sizing import repartition_if_small
from tenderflow.schema import CLEAN_COLUMNS, ROW_NO


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Compute eight metrics (step, metric, value) on what cleaning drops or repairs, in one pass.

    Repairs are counted on retained rows only; unparseable values are not counted. Only two flags
    and two counts per contract are shuffled.
    """
    is_current = col("donneesActuelles")
    current_row_no = when(is_current, col(ROW_NO))
    per_contract = raw.groupBy("uid").agg(
        count("*").alias("rows"),
        count_if(is_current).alias("current"),
        min_by(is_placeholder_date(col("dateNotification")), current_row_no).alias(
            "placeholder"
        ),
        min_by(is_out_of_range(col("montant")), current_row_no).alias("out_of_range"),
    )
    rows_in, rows_current = (
        coalesce(F.sum(name), lit(0)) for name in ("rows", "current")
    )
    rows_out = count_if(col("current") > 0)
    metrics = {
        "rows_in": rows_in,
        "not_current": rows_in - rows_current,
        "duplicates": rows_current - rows_out,
        "columns_kept": lit(len(set(CLEAN_COLUMNS) & set(raw.columns))),
        "placeholder_dates": count_if("placeholder"),
        "out_of_range_amounts": count_if("out_of_range"),
        "rows_out": rows_out,
        "percent_kept": bround(try_divide(100 * rows_out, rows_in)),
    }
    metric_structs = (
        struct(
            lit(step).alias("step"),
            lit(metric).alias("metric"),
            value.cast("bigint").alias("value"),
        )
        for step, (metric, value) in enumerate(metrics.items(), start=1)
    )
    return per_contract.agg(array(*metric_structs).alias("lines")).select(
        inline("lines")
    )


def row_dispositions(raw: DataFrame) -> DataFrame:
    """Annotate each raw row with its `disposition` and the row number retained for its uid."""
    join_key = struct("uid").alias("_key")
    retained = retained_row_positions(raw).select(join_key, "kept_row_no")
    is_current = col("donneesActuelles")
    disposition = (
        when(is_current.isNull(), "unknown_status")
        .when(~is_current, "old_version")
        .when(col(ROW_NO) == col("kept_row_no"), "kept")
        .otherwise("duplicate")
    )
    joined = lookup_join(
        raw.select("*", join_key), retained, ["_key"], spread_by=[ROW_NO], how="left"
    )
    return joined.drop("_key").withColumn("disposition", disposition)


def date_repairs(raw: DataFrame, column: str = "dateNotification") -> DataFrame:
    """Return each row's repaired date and status: valid, missing, placeholder or invalid."""
    raw_date = col(column)
    status = (
        when(col("_date").isNotNull(), "valid")
        .when(raw_date.isNull(), "missing")
        .when(is_placeholder_date(raw_date), "placeholder")
        .otherwise("invalid")
    )
    return raw.withColumn("_date", repair_dates(raw_date)).select(
        ROW_NO, col("_date").alias(column), status.alias("status")
    )


def amount_repairs(feed: DataFrame) -> DataFrame:
    """Return the parsed amount, repaired amount and validation status of each distinct message."""
    repaired = null_out_of_range(col("parsed"))
    status = (
        when(col("montant").isNull(), "missing")
        .when(col("parsed").isNull(), "unreadable")
        .when(repaired.isNull(), "out_of_range")
        .otherwise("valid")
    )
    return (
        feed.select("message_id", "montant")
        .distinct()
        .withColumn("parsed", coerce_numeric(col("montant")))
        .select(
            "message_id", "parsed", repaired.alias("montant"), status.alias("status")
        )
    )


def description_repairs(raw: DataFrame) -> DataFrame:
    """Return each row's whitespace-normalized description, with and without its tags."""
    return repartition_if_small(raw, ROW_NO).select(
        ROW_NO,
        apply_column_rule(normalize_whitespace, "objet").alias("spaced"),
        apply_column_rule(clean_description, "objet").alias("cleaned"),
    )


def folded_texts(raw: DataFrame) -> DataFrame:
    """Return each row's description and buyer name with accents removed."""
    return repartition_if_small(raw, ROW_NO).select(
        ROW_NO,
        apply_column_rule(fold_accents, "objet").alias("folded_objet"),
        apply_column_rule(fold_accents, "acheteur_nom").alias("folded_buyer"),
    )


def contract_type_spellings(raw: DataFrame) -> DataFrame:
    """Return each distinct contract type spelling with its display label and row count."""
    spellings = raw.groupBy("nature").agg(count("*").alias("row_count"))
    return canonicalize_labels(spellings, into="label").select(
        "nature", "label", "row_count"
    )
