"""Maintain the served table from dated snapshots and incremental feed messages."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenderflow.errors import InputError
from tenderflow.operators.feed import (
    VERSION_COLUMNS,
    get_latest_messages,
    snapshot_to_messages,
)
from tenderflow.schema import REFRESH_REQUIRED_COLUMNS
from tenderflow.sources import files
from tenderflow.sources.landing import resolve_snapshot_path
from tenderflow.sources.served import BaseSnapshot, ServedTable
from tenderflow.sources.snapshots import scan_snapshot, scan_table

logger = logging.getLogger(__name__)


def rebase(
    spark: SparkSession, snapshot: str, day: date, table_dir: str
) -> ServedTable:
    """Initialize or rebase the served table on the snapshot for `day`, preserving its messages.

    An older or already applied snapshot is a no-op. A different snapshot for the same day raises
    `InputError`.
    """
    table = ServedTable(spark, table_dir)
    path = resolve_snapshot_path(spark, snapshot)
    current_base = table.base()
    new_base = BaseSnapshot(day, files.qualify_path(spark, path))
    if current_base is None or current_base.day < day:
        raw_df = scan_snapshot(
            spark, path, (*REFRESH_REQUIRED_COLUMNS, "modification_id")
        )
        table.rest_on(new_base, snapshot_to_messages(raw_df))
    elif current_base.day == day and current_base != new_base:
        raise InputError(
            f"{table_dir} already rests on {current_base.snapshot} for {day}."
        )
    else:
        logger.info("%s stays on the snapshot of %s", table_dir, current_base.day)
    return table


def upsert_messages(table: ServedTable, messages_df: DataFrame) -> None:
    """Upsert new and amended contracts, at a cost that depends only on `messages_df`.

    The upsert is idempotent and independent of message order.
    """
    message_table = table.messages
    message_table.commit(
        (message_table.last_commit() or 0) + 1, get_latest_messages(messages_df)
    )


def merge_feed(spark: SparkSession, feed: str, table_dir: str) -> ServedTable:
    """Merge a message feed into a served table previously initialized by `rebase`."""
    table = ServedTable(spark, table_dir)
    if table.base() is None:
        raise InputError(f"No served table in {table_dir}. Run the rebase job first.")
    upsert_messages(
        table,
        scan_table(spark, feed, "Feed", (*REFRESH_REQUIRED_COLUMNS, *VERSION_COLUMNS)),
    )
    return table
