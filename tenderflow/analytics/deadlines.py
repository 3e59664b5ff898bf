"""Contract expiry calendar and validation of the published remaining months."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    datediff,
    explode,
    greatest,
    grouping,
    lit,
    sequence,
    when,
)

from tenderflow.functions.dates import DAYS_PER_MONTH, end_date
from tenderflow.functions.numbers import is_expiring, nan_to_null, sum_or_zero
from tenderflow.operators.cleaning import select_present
from tenderflow.schema import DEPARTMENT, HORIZON_MONTHS

# Maximum difference at which published and computed remaining months still count as a match.
TOLERANCE_MONTHS = 1

_COMPARISON_COLUMNS = (
    "uid",
    "end_date",
    "computed_months",
    "published_months",
    "status",
)


def expiry_calendar(
    opportunities: DataFrame, months: int = HORIZON_MONTHS
) -> DataFrame:
    """Roll up opportunities per month ahead by department, region and country, zero-filling gaps."""
    geo_cols = ["acheteur_region_nom", "acheteur_departement_nom"]
    is_due_in_month = col("_due") == col("month_ahead")
    level = (
        when(grouping(geo_cols[0]) == 1, "country")
        .when(grouping(geo_cols[1]) == 1, "region")
        .otherwise("department")
    )
    cumulative_window = Window.partitionBy("level", *geo_cols).orderBy("month_ahead")
    return (
        opportunities.groupBy(*geo_cols, ceil("dureeRestanteMois").alias("_due"))
        .agg(count("*").alias("_count"), F.sum("montant").alias("_amount"))
        .withColumn("month_ahead", explode(sequence(lit(1), lit(months))))
        .groupingSets(
            [[*geo_cols[:depth], "month_ahead"] for depth in range(3)],
            *geo_cols,
            "month_ahead"
        )
        .agg(
            level.alias("level"),
            F.sum(when(is_due_in_month, col("_count")).otherwise(0)).alias(
                "opportunities"
            ),
            sum_or_zero(when(is_due_in_month, col("_amount"))).alias("total_amount"),
        )
        .select("level", *geo_cols, "month_ahead", "opportunities", "total_amount")
        .withColumn("cumulative", F.sum("opportunities").over(cumulative_window))
    )


def _compare_remaining_months(contracts: DataFrame, as_of_date: date) -> DataFrame:
    """Compute remaining months from award date and duration, and compare with the published value.

    Expired contracts count as 0 months on both sides, since publishers report either 0 or a
    negative value.
    """
    computed = col("computed_months")
    published = col("published_months")
    abs_diff = F.abs(greatest(computed, lit(0.0)) - greatest(published, lit(0.0)))
    status = (
        when(computed.isNull() & published.isNull(), "unknown")
        .when(published.isNull(), "filled")
        .when(computed.isNull(), "unchecked")
        .when(abs_diff <= TOLERANCE_MONTHS, "agrees")
        .otherwise("differs")
    )
    return (
        contracts.withColumn(
            "end_date", end_date(col("dateNotification"), col("dureeMois"))
        )
        .select(
            "*",
            (datediff("end_date", lit(as_of_date)) / DAYS_PER_MONTH).alias(
                "computed_months"
            ),
            nan_to_null(col("dureeRestanteMois")).alias("published_months"),
        )
        .withColumn("status", status)
    )


def remaining_months_check(contracts: DataFrame, as_of_date: date) -> DataFrame:
    """Return the remaining months computed at `as_of_date`, the published value and their status."""
    return _compare_remaining_months(contracts, as_of_date).select(*_COMPARISON_COLUMNS)


def overlooked_opportunities(contracts: DataFrame, as_of_date: date) -> DataFrame:
    """Return contracts expiring by computed but not published months, with no tolerance applied."""
    is_listed = is_expiring(col("published_months")).eqNullSafe(True)
    unlisted = _compare_remaining_months(contracts, as_of_date).filter(
        is_expiring(col("computed_months")) & ~is_listed
    )
    return select_present(
        unlisted, (*_COMPARISON_COLUMNS, "objet", "montant", "acheteur_nom", DEPARTMENT)
    )
