"""Find opportunities: contracts that expire soon and will be put out to tender again."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tenderflow.functions import apply_column_rule
from tenderflow.functions.numbers import is_expiring, repair_months
from tenderflow.operators.cleaning import (
    clean_full,
    filter_current_versions,
    select_present,
)
from tenderflow.schema import HORIZON_MONTHS, MONTHS_LEFT, OPPORTUNITY_COLUMNS, ROW_NO


def expiring_within(df: DataFrame, months: float = HORIZON_MONTHS) -> DataFrame:
    """Keep rows whose remaining months are in (0, `months`], converting that column to numeric."""
    expiring = df.filter(apply_column_rule(is_expiring, MONTHS_LEFT, months))
    return expiring.withColumn(
        MONTHS_LEFT, apply_column_rule(repair_months, MONTHS_LEFT)
    )


def opportunities(
    clean: DataFrame, months: float = HORIZON_MONTHS, extra: Sequence[str] = ()
) -> DataFrame:
    """Return a clean table's expiring contracts with the search columns and any `extra` columns."""
    return select_present(
        expiring_within(clean, months), (*OPPORTUNITY_COLUMNS, *extra)
    )


def opportunities_in_snapshot(
    raw: DataFrame, months: float = HORIZON_MONTHS
) -> DataFrame:
    """Return the same rows as `opportunities(clean_full(raw))`, shuffling much less data.

    The expiry filter cannot run before deduplication, because a co-holder's row could then be
    retained instead. Rows outside the horizon are only needed for ranking, so their payload is
    set to null and only their key and row number are shuffled.
    """
    key_columns = ("uid", ROW_NO, "donneesActuelles")
    payload_columns = [
        name for name in OPPORTUNITY_COLUMNS if name in set(raw.columns) - {"uid"}
    ]
    pruned = (
        filter_current_versions(raw)
        .withColumn("_due", apply_column_rule(is_expiring, MONTHS_LEFT, months))
        .selectExpr(
            *key_columns,
            *(f"IF(_due, {name}, NULL) AS {name}" for name in payload_columns),
        )
    )
    return opportunities(clean_full(pruned), months)


def run_summary(
    raw: DataFrame, clean: DataFrame, expiring: DataFrame, now: datetime
) -> DataFrame:
    """Return one row with the refresh time and table row counts. A naive `now` is taken as UTC."""
    run_time = now.astimezone(UTC) if now.tzinfo else now
    row_count = count("*")
    return clean.agg(
        row_count.alias("_contracts"), F.max("dateNotification").alias("_latest")
    ).select(
        lit(f"{run_time:%Y-%m-%d %H:%M} UTC").alias("date_maj"),
        raw.agg(row_count).scalar().alias("lignes_brutes"),
        col("_contracts").alias("marches_propres"),
        expiring.agg(row_count).scalar().alias("opportunites_12_mois"),
        col("_latest").cast("string").alias("date_marche_plus_recent"),
    )
