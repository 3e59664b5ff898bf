"""Maintain running opportunity counts and total amounts per department."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from tenderflow.functions.numbers import is_expiring
from tenderflow.operators.feed import (
    VERSION_COLUMNS,
    get_latest_messages,
    snapshot_to_messages,
    select_upserts,
)
from tenderflow.schema import DEPARTMENT
from tenderflow.sources import files
from tenderflow.sources.keyed_table import KeyedTable
from tenderflow.sources.snapshots import scan_snapshot
from tenderflow.streaming.counters import add_to_counters
from tenderflow.streaming.runner import (
    TriggerConfig,
    computed_once,
    for_each_batch,
    read_feed,
)

TRACKED_COLUMNS = ("uid", DEPARTMENT, "montant", "dureeRestanteMois")

# Sum as decimals so that retracting a superseded amount introduces no floating-point error.
EXACT_AMOUNT = "decimal(38,16)"
STAKE = f"struct<department: string, amount: {EXACT_AMOUNT}>"
STAKES_SCHEMA = (
    f"uid string, modification_id int, message_id bigint, stake {STAKE}, before {STAKE}"
)
TOTALS_SCHEMA = (
    f"{DEPARTMENT} string, opportunities bigint, total_amount {EXACT_AMOUNT}"
)


def _compute_contributions(versions_df: DataFrame) -> DataFrame:
    """Return each contract version with its department contribution as `stake` (null if none)."""
    is_opportunity = is_expiring(col("dureeRestanteMois")) & col(DEPARTMENT).isNotNull()
    contribution = struct(DEPARTMENT, zeroifnull("montant")).cast(STAKE)
    return versions_df.select(
        "uid", *VERSION_COLUMNS, when(is_opportunity, contribution).alias("stake")
    )


def _compute_total_deltas(
    changes_df: DataFrame, contribution: Column, sign: int
) -> DataFrame:
    return changes_df.filter(contribution.isNotNull()).select(
        contribution["department"].alias(DEPARTMENT),
        lit(sign).alias("opportunities"),
        (contribution["amount"] if sign > 0 else -contribution["amount"]).alias(
            "total_amount"
        ),
    )


def _open_totals_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, files.join(output_dir, "totals"), [DEPARTMENT], TOTALS_SCHEMA
    )


def read_department_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the stored totals for departments with at least one current opportunity."""
    totals_df = (
        _open_totals_table(spark, output_dir).read().filter(col("opportunities") > 0)
    )
    return totals_df.withColumn("total_amount", col("total_amount").cast("double"))


def track_departments(
    spark: SparkSession,
    snapshot: str,
    feed: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Bootstrap from a snapshot, apply the feed and return the totals when the stream ends.

    Each upsert adds the new version's contribution and retracts that of the version it replaces,
    so the totals are updated incrementally and never recomputed.
    """
    contributions_table = KeyedTable(
        spark, files.join(output_dir, "stakes"), ["uid"], STAKES_SCHEMA
    )
    totals_table = _open_totals_table(spark, output_dir)

    def commit_changes(batch_id: int, changes_df: DataFrame) -> None:
        stored_df = contributions_table.commit(batch_id, changes_df)
        additions_df = _compute_total_deltas(stored_df, col("stake"), 1)
        add_to_counters(
            totals_table,
            batch_id,
            additions_df.union(_compute_total_deltas(stored_df, col("before"), -1)),
        )

    def apply_messages(batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(
            _compute_contributions(get_latest_messages(batch_df, TRACKED_COLUMNS))
        ) as incoming_df:
            changes_df = select_upserts(
                incoming_df,
                contributions_table.read(before=batch_id, only=incoming_df),
                ["stake"],
            )
            commit_changes(
                batch_id, changes_df.withColumn("before", col("replaced.stake"))
            )

    stream_df = read_feed(spark, feed, pace)
    if totals_table.last_commit() is None:
        required_columns = (*TRACKED_COLUMNS, "donneesActuelles", "modification_id")
        initial_df = snapshot_to_messages(
            scan_snapshot(spark, snapshot, required_columns), TRACKED_COLUMNS
        )
        commit_changes(
            0,
            _compute_contributions(initial_df).withColumn(
                "before", lit(None).cast(STAKE)
            ),
        )
    projected_df = stream_df.select(
        *TRACKED_COLUMNS, *VERSION_COLUMNS, "donneesActuelles"
    )
    for_each_batch(projected_df, apply_messages, output_dir, pace)
    return read_department_totals(spark, output_dir)
