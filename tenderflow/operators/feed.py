"""Resolve contract versions and select the feed messages to upsert."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from tenderflow.functions.numbers import coerce_numeric
from tenderflow.operators.cleaning import (
    clean_values,
    filter_current_versions,
    deduplicate_current_rows,
    drop_null_keys,
    select_present,
)
from tenderflow.operators.ranking import first_per_group
from tenderflow.schema import CLEAN_COLUMNS

VERSION_COLUMNS = ("modification_id", "message_id")


def version_precedence() -> Column:
    """Return a sort key that orders a contract's rows from highest to lowest precedence.

    Versions sort in descending order, nulls last. Ties are broken by ascending `message_id`, with
    the snapshot row (null `message_id`) ahead of any message.
    """
    version = col("modification_id")
    return struct(
        version.isNull().alias("unversioned"),
        (-version.cast("bigint")).alias("age"),
        "message_id",
    )


def snapshot_to_messages(
    raw: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Clean a snapshot and convert it to the versioned message schema, nulling out NaN months."""
    contracts = deduplicate_current_rows(drop_null_keys(raw)).withColumns(
        {
            "message_id": lit(None).cast("bigint"),
            "dureeRestanteMois": coerce_numeric(col("dureeRestanteMois")),
        }
    )
    return clean_values(select_present(contracts, (*columns, *VERSION_COLUMNS)))


def get_latest_messages(
    feed: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Return the highest-precedence current message per contract, cleaned like a snapshot."""
    latest = first_per_group(
        filter_current_versions(drop_null_keys(feed)), ["uid"], [version_precedence()]
    )
    return clean_values(select_present(latest, (*columns, *VERSION_COLUMNS)))


def select_upserts(
    incoming: DataFrame, stored: DataFrame, preimage_columns: Sequence[str]
) -> DataFrame:
    """Return the incoming rows that are new or supersede their stored row.

    Both inputs must have one row per uid. The `replaced` struct holds the `preimage_columns` of
    the superseded row, and is null for inserts.
    """
    existing = stored.select(
        "uid",
        version_precedence().alias("_to_beat"),
        struct(*preimage_columns).alias("replaced"),
    )
    should_upsert = col("_to_beat").isNull() | (version_precedence() < col("_to_beat"))
    return incoming.join(existing, "uid", "left").filter(should_upsert).drop("_to_beat")
