"""Point-in-time opportunities and a backtest of how well they predict new tenders."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    datediff,
    desc_nulls_last,
    explode,
    expr,
    left,
    lit,
    lpad,
    min_by,
    when,
)

from tenderflow.functions.codes import cpv_code
from tenderflow.functions.dates import DAYS_PER_MONTH, end_date, repair_dates
from tenderflow.functions.numbers import is_expiring
from tenderflow.operators.cleaning import (
    drop_null_keys,
    identified_contracts,
    repair_values,
    select_present,
)
from tenderflow.operators.joins import lookup_join
from tenderflow.operators.quantiles import exact_quantiles
from tenderflow.operators.ranking import first_per_group, top_per_group
from tenderflow.schema import DATE_COLUMNS, DEPARTMENT, ROW_NO
from tenderflow.sources.scratch import materialize

TIMELINE_REQUIRED_COLUMNS = ("uid", "modification_id", "dureeMois", *DATE_COLUMNS)

# An award up to this many months after an as-of date counts as a retender of contracts active then.
SUCCESSOR_MONTHS = 18

# Contracts with the same buyer and category are treated as renewals of one another.
_RENEWAL_KEY = ["acheteur_id", "category"]

# A version is valid over the interval [since, until). A null `until` is open-ended.
_VALID_AS_OF_CONDITION = "since <= as_of AND (until IS NULL OR as_of < until)"


def _explode_as_of_dates(df: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    return df.withColumn("as_of", explode(lit(sorted(set(as_of_dates)))))


def _months_left() -> Column:
    return datediff("end_date", "as_of") / DAYS_PER_MONTH


def contracts_as_of(
    raw: DataFrame, snapshot_date: date, as_of_dates: Sequence[date]
) -> DataFrame:
    """Return each uid's latest version published by each `as_of` date, with its `months_left`.

    The source's current flag and remaining months apply only to the snapshot date, so neither is
    used. A missing or invalid publication date defaults to `snapshot_date`.

    `since` is the first as-of date on which a version is available, and `until` the first on which
    a higher version is. Rows are exploded over that interval only after the shuffle.
    """
    published = coalesce(
        repair_dates(col("datePublicationDonnees")), lit(snapshot_date)
    )
    known_from = col("_known")
    null_date = lit(None).cast("date")
    since = coalesce(
        *(when(known_from <= day, day) for day in sorted(as_of_dates)), null_date
    )
    with_dates = (
        repair_values(drop_null_keys(raw))
        .withColumn("_known", published)
        .filter(known_from <= max(as_of_dates, default=null_date))
        .withColumn("since", since)
        .withColumn("end_date", end_date(col("dateNotification"), col("dureeMois")))
    )
    latest_first = [desc_nulls_last("modification_id"), ROW_NO]
    # Deduplicate to one row per uid and as-of date so the window stays small even for skewed uids.
    versions = first_per_group(with_dates, ["uid", "since"], latest_first)
    newer_versions = (
        Window.partitionBy("uid")
        .orderBy(*latest_first)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    until = F.min("since").over(newer_versions) if len(as_of_dates) > 1 else null_date
    return (
        _explode_as_of_dates(versions.withColumn("until", until), as_of_dates)
        .filter(_VALID_AS_OF_CONDITION)
        .withColumn("months_left", _months_left())
        .drop("_known")
    )


def opportunities_as_of(
    raw: DataFrame, snapshot_date: date, as_of_dates: Sequence[date]
) -> DataFrame:
    """Return contracts published by each past or future date that expire within 12 months of it."""
    expiring = contracts_as_of(raw, snapshot_date, as_of_dates).filter(
        is_expiring(col("months_left"))
    )
    base_cols = ("as_of", "uid", "modification_id", "end_date", "months_left")
    return select_present(
        expiring, (*base_cols, "montant", "codeCPV", "acheteur_nom", DEPARTMENT)
    )


def _drop_null_renewal_keys(contracts: DataFrame) -> DataFrame:
    return contracts.dropna(subset=_RENEWAL_KEY)


def _next_awards(raw: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Return the next two award dates and the first award's uid, per renewal key and as-of date.

    Two awards suffice: a contract's successor is the first, unless that is the contract itself.
    """
    awards = identified_contracts(
        raw.withColumn("day", repair_dates(col("dateNotification")))
    )
    award_date, as_of = col("day"), col("as_of")
    candidates = _explode_as_of_dates(
        _drop_null_renewal_keys(awards), as_of_dates
    ).filter((award_date > as_of) & (award_date <= add_months(as_of, SUCCESSOR_MONTHS)))
    return (
        top_per_group(candidates, [*_RENEWAL_KEY, "as_of"], [award_date, "uid"], 2)
        .groupBy(*_RENEWAL_KEY, "as_of")
        .agg(
            min_by("uid", "position").alias("first_uid"),
            F.min(award_date).alias("first_day"),
            F.max(when(col("position") == 2, award_date)).alias("second_day"),
        )
    )


def _with_backtest_group(contracts: DataFrame) -> DataFrame:
    padded_code = lpad(col("category").cast("string"), 8, "0")
    group_cols = {
        "division": left(padded_code, lit(2)),
        "due": is_expiring(_months_left()),
    }
    return contracts.withColumns(group_cols)


def expiry_signal_backtest(
    raw: DataFrame, snapshot_date: date, as_of_dates: Sequence[date]
) -> DataFrame:
    """Compare retender rates of expiring and other active contracts, per past date and division.

    A contract is `retendered` if its buyer made another award in its category within 18 months of
    the as-of date. `median_gap_days` is measured from the contract's end date to that award.
    """
    # Parse codes and dates first to reduce shuffle size, since their string forms are larger.
    with_category = raw.withColumn("category", cpv_code(col("codeCPV")).cast("int"))
    active = _drop_null_renewal_keys(
        contracts_as_of(with_category, snapshot_date, as_of_dates)
    ).filter("months_left > 0")
    version_cols = [*_RENEWAL_KEY, "uid", "end_date", "since", "until"]
    active = materialize(active.select("as_of", *version_cols), "running")

    # Join one row per version to the next awards, then filter to the dates on which it is active.
    versions = active.filter("as_of = since").select(*version_cols)
    successor_date = expr("if(first_uid <> uid, first_day, second_day)")
    outcomes = (
        lookup_join(
            versions, _next_awards(with_category, as_of_dates), _RENEWAL_KEY, ["uid"]
        )
        .filter(f"{_VALID_AS_OF_CONDITION} AND as_of < end_date")
        .withColumn("gap", datediff(successor_date, "end_date"))
    )
    group_cols = ["as_of", "division", "due"]
    outcomes = materialize(
        _with_backtest_group(outcomes).select(*group_cols, "gap"), "outcomes"
    )
    gaps = exact_quantiles(outcomes, group_cols, "gap", {"median_gap_days": 0.5})
    counts = (
        _with_backtest_group(active)
        .groupBy(*group_cols)
        .agg(count("*").alias("contracts"))
    )
    return counts.join(gaps, group_cols, "left").selectExpr(
        *group_cols,
        "contracts",
        "coalesce(valued_rows, 0) AS retendered",
        "coalesce(valued_rows, 0) / contracts AS rate",
        "median_gap_days",
    )
