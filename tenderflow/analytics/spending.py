"""Annual buyer spend, with each contract's amount prorated over its duration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    month,
    sequence,
    when,
)

from tenderflow.functions.codes import cpv_class
from tenderflow.functions.dates import MAX_DURATION_MONTHS
from tenderflow.functions.numbers import sum_or_zero
from tenderflow.schema import DEPARTMENT, SMALL_FIRM


def yearly_running_spend(contracts: DataFrame) -> DataFrame:
    """Aggregate active contracts and spend by CPV class, department and year, including future years.

    Each amount is prorated evenly over the contract's duration in whole months, starting from the
    award month, so a multi-year contract does not inflate spend in the year it was awarded.
    """
    award_date = col("dateNotification")
    year = col("spend_year")
    start_month = col("first_month")
    duration = col("months")
    end_year = floor((start_month + duration - 1) / 12).cast("int")
    months_in_year = least(start_month + duration, 12 * year + 12) - greatest(
        start_month, 12 * year
    )
    prorated_amount = col("montant") * months_in_year / duration
    is_sme = col("titulaire_categorie") == SMALL_FIRM
    return (
        contracts.dropna(subset=["montant", "dateNotification"])
        .filter(col("dureeMois").between(1, MAX_DURATION_MONTHS))
        .withColumns(
            {
                "cpv_class": cpv_class(col("codeCPV")),
                "first_month": 12 * F.year(award_date) + month(award_date) - 1,
                "months": floor("dureeMois"),
            }
        )
        .withColumn("spend_year", explode(sequence(F.year(award_date), end_year)))
        .groupBy("cpv_class", DEPARTMENT, "spend_year")
        .agg(
            count("*").alias("contracts"),
            F.sum(prorated_amount).alias("spend"),
            sum_or_zero(when(is_sme, prorated_amount)).alias("sme_spend"),
        )
    )
