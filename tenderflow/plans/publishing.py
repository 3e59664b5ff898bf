"""Queries that publish, update or reload the stored tables."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, to_date

from tenderflow.errors import NoOpportunitiesError
from tenderflow.functions.numbers import sum_or_zero
from tenderflow.jobs import merge
from tenderflow.jobs.normalize import normalize
from tenderflow.jobs.refresh import publish_contracts, refresh
from tenderflow.jobs.search import run_search
from tenderflow.operators import expiry
from tenderflow.operators.cleaning import clean_full
from tenderflow.operators.normalizing import flatten
from tenderflow.operators.search import SearchFilters
from tenderflow.plans import tables
from tenderflow.session import run_concurrently
from tenderflow.sources import published
from tenderflow.sources.scratch import new_scratch_path
from tenderflow.sources.served import ServedTable
from tenderflow.sources.snapshots import scan_table

# Messages delivered on or after this date are upserted after the second snapshot is loaded.
SECOND_DELIVERY = date(2026, 9, 29)


def expiring_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns of the cleaned contracts that expire within 12 months."""
    return expiry.expiring_within(tables.clean(spark, data_dir))


def opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts that expire within 12 months, with the columns needed for search."""
    return tables.opportunities(spark, data_dir)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the refresh summary without writing any output."""
    raw_df = tables.load_raw_snapshot(spark, data_dir)
    clean_df = clean_full(raw_df)
    return expiry.run_summary(
        raw_df, clean_df, expiry.opportunities(clean_df), tables.RUN_TIME
    )


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh job and return the stored summary."""
    snapshot = tables.landed(spark, data_dir)
    return refresh(
        spark, snapshot, new_scratch_path(spark, "published"), tables.RUN_TIME
    )


def refresh_older_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from last week's snapshot (fewer columns) and return the stored clean table."""
    folder = published.DataFolder(new_scratch_path(spark, "published"))
    snapshot = tables.landed(spark, data_dir, tables.PRIOR_SNAPSHOT)
    refresh(spark, snapshot, folder.root, tables.RUN_TIME)
    return scan_table(spark, folder.contracts)


def contracts_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table, register it as the SQL view `marches`, and return the view."""
    folder = published.DataFolder(new_scratch_path(spark, "published"))
    publish_contracts(tables.load_raw_snapshot(spark, data_dir), folder)
    return published.register_contracts_view(spark, folder.contracts)


def _summarize_served_opportunities(
    spark: SparkSession, state: str, folder: str
) -> DataFrame:
    refreshed_at = published.last_refresh_time(spark, folder)
    return published.load_opportunities(spark, folder).agg(
        lit(state).alias("folder_state"),
        count("*").alias("opportunities"),
        sum_or_zero("montant").alias("total_amount"),
        lit(refreshed_at).cast("string").alias("date_maj"),
    )


def load_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the opportunities loaded from refreshed, clean-table-only and empty folders."""
    folders = {
        state: new_scratch_path(spark, state)
        for state in ("refreshed", "clean_only", "empty")
    }
    snapshot = tables.landed(spark, data_dir)
    clean_only_folder = published.DataFolder(folders["clean_only"])
    run_concurrently(
        spark,
        partial(refresh, spark, snapshot, folders["refreshed"], tables.RUN_TIME),
        partial(
            publish_contracts,
            tables.load_raw_snapshot(spark, data_dir),
            clean_only_folder,
        ),
    )
    return reduce(
        DataFrame.unionByName,
        (_summarize_served_opportunities(spark, *entry) for entry in folders.items()),
    )


def merge_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshot's contracts, upsert the feed, and return each contract's merge outcome."""
    folder = new_scratch_path(spark, "served")
    merge.rebase(spark, tables.landed(spark, data_dir), tables.SNAPSHOT_DAY, folder)
    table = merge.merge_feed(spark, tables.path(data_dir, tables.FEED), folder)
    return table.read().select(
        "uid",
        "outcome",
        "message_id",
        "modification_id",
        "montant",
        "dureeRestanteMois",
        "dateNotification",
        "titulaire_nom",
    )


def _run_unfiltered_search(table: ServedTable, stage: int) -> DataFrame:
    """Return the table's current unfiltered search results, with stage and source message ID."""
    extra_columns = ["message_id"]
    try:
        matches_df = run_search(
            table.spark, table.root, SearchFilters(), extra=extra_columns
        ).matches
    except NoOpportunitiesError:
        matches_df = expiry.opportunities(table.read(), extra=extra_columns).limit(0)
    detail_columns = matches_df.drop(
        "uid", "message_id", "acheteur_region_nom", "titulaire_categorie"
    ).columns
    return matches_df.select(
        lit(stage).alias("stage"), "uid", "message_id", *detail_columns
    )


def rebase_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a served table's search results after each stage of snapshot rebases and upserts."""
    folder = new_scratch_path(spark, "served")
    feed_df = tables.read(spark, data_dir, tables.FEED)
    prior_snapshot = tables.landed(spark, data_dir, tables.PRIOR_SNAPSHOT)
    is_first_batch = to_date("delivered_at") < SECOND_DELIVERY

    table = merge.rebase(spark, prior_snapshot, tables.PRIOR_SNAPSHOT_DAY, folder)
    merge.upsert_messages(table, feed_df.filter(is_first_batch))
    stage_results = [_run_unfiltered_search(table, 1)]

    merge.rebase(spark, tables.landed(spark, data_dir), tables.SNAPSHOT_DAY, folder)
    stage_results.append(_run_unfiltered_search(table, 2))

    merge.upsert_messages(table, feed_df.filter(~is_first_batch))
    merge.rebase(spark, prior_snapshot, tables.PRIOR_SNAPSHOT_DAY, folder)
    stage_results.append(_run_unfiltered_search(table, 3))
    return reduce(DataFrame.unionByName, stage_results)


def normalized_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the four normalized tables, then return the denormalized result."""
    snapshot_path = tables.path(data_dir, tables.SNAPSHOT)
    stored_tables = normalize(
        spark, snapshot_path, new_scratch_path(spark, "normalized")
    )
    return flatten(stored_tables).select(
        "uid", "titulaire_id", "titulaire_nom", "acheteur_id", "acheteur_nom", "montant"
    )
