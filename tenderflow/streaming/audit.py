"""Audit feed volume, late arrivals and data quality per publication day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, zeroifnull

from tenderflow.functions.dates import is_placeholder_date
from tenderflow.functions.numbers import coerce_numeric, is_out_of_range
from tenderflow.sources import files
from tenderflow.sources.keyed_table import KeyedTable
from tenderflow.streaming.counters import add_to_counters
from tenderflow.streaming.runner import TriggerConfig, for_each_batch, read_feed

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"
QUALITY_CHECKS = (
    "late",
    "not_current",
    "placeholder_dates",
    "unreadable_amounts",
    "out_of_range_amounts",
)
COUNTER_COLUMNS = ("deliveries", "messages", *QUALITY_CHECKS)
DAILY_COUNTERS_SCHEMA = "publication_day date, " + ", ".join(
    f"{name} bigint" for name in COUNTER_COLUMNS
)


def _build_quality_checks() -> dict[str, Column]:
    amount = col("montant")
    return {
        "late": col("delivered_at") > col("published_at") + expr(LATENESS_THRESHOLD),
        "not_current": ~col("donneesActuelles").eqNullSafe(True),
        "placeholder_dates": is_placeholder_date(col("dateNotification")),
        "unreadable_amounts": amount.isNotNull() & coerce_numeric(amount).isNull(),
        "out_of_range_amounts": is_out_of_range(amount),
    }


def _compute_counter_deltas(
    batch_df: DataFrame, seen_table: KeyedTable, batch_id: int
) -> DataFrame:
    """Compute counter increments per message. A redelivery increments only `deliveries`."""
    messages_df = batch_df.groupBy(*batch_df.columns).agg(
        count("*").alias("deliveries")
    )
    seen_df = seen_table.read(before=batch_id, only=messages_df).select(
        "message_id", lit(True).alias("seen")
    )
    is_new = col("seen").isNull()
    conditions = {"messages": is_new} | {
        name: is_new & col(name) for name in QUALITY_CHECKS
    }
    return messages_df.join(seen_df, "message_id", "left").withColumns(
        {
            name: zeroifnull(condition.cast("bigint"))
            for name, condition in conditions.items()
        }
    )


def open_daily_counters_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the counters table, which has one row per publication day."""
    return KeyedTable(
        spark,
        files.join(output_dir, "days"),
        ["publication_day"],
        DAILY_COUNTERS_SCHEMA,
    )


def audit_feed(
    spark: SparkSession,
    feed: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Return message counts per publication day, including all late data, when the stream ends."""
    daily_table = open_daily_counters_table(spark, output_dir)
    seen_schema = f"message_id bigint, {DAILY_COUNTERS_SCHEMA}"
    seen_table = KeyedTable(
        spark, files.join(output_dir, "messages"), ["message_id"], seen_schema
    )

    def update_counters(batch_df: DataFrame, batch_id: int) -> None:
        add_to_counters(
            daily_table,
            batch_id,
            seen_table.commit(
                batch_id, _compute_counter_deltas(batch_df, seen_table, batch_id)
            ),
        )

    stream_df = read_feed(spark, feed, pace).select(
        "message_id",
        col("published_at").cast("date").alias("publication_day"),
        *(condition.alias(name) for name, condition in _build_quality_checks().items()),
    )
    for_each_batch(stream_df, update_counters, output_dir, pace)
    return daily_table.read()
