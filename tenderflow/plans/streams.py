"""Queries that run a streaming job over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from tenderflow.plans import tables
from tenderflow.sources.landing import land_snapshot
from tenderflow.sources.scratch import new_scratch_path
from tenderflow.streaming.alerts import alert_searches
from tenderflow.streaming.amendments import track_amendments
from tenderflow.streaming.audit import audit_feed
from tenderflow.streaming.departments import track_departments
from tenderflow.streaming.refresh import watch_landing
from tenderflow.streaming.upserts import upsert_contracts


def stream_nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both snapshots, run the streaming refresh, and return the refresh history."""
    landing_dir = new_scratch_path(spark, "landing")
    snapshot_dates = {
        tables.PRIOR_SNAPSHOT: tables.PRIOR_SNAPSHOT_DAY,
        tables.SNAPSHOT: tables.SNAPSHOT_DAY,
    }
    for name, snapshot_date in snapshot_dates.items():
        land_snapshot(spark, tables.path(data_dir, name), landing_dir, snapshot_date)
    return watch_landing(
        spark, landing_dir, new_scratch_path(spark, "published")
    ).select(
        "snapshot_day",
        "lignes_brutes",
        "marches_propres",
        "opportunites_12_mois",
        "is_published",
    )


def stream_contract_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned version of each contract in the feed."""
    feed_path = tables.path(data_dir, tables.FEED)
    return upsert_contracts(
        spark, feed_path, new_scratch_path(spark, "upserts")
    ).select(
        "uid",
        "message_id",
        "modification_id",
        "objet",
        "montant",
        "dureeRestanteMois",
        "dateNotification",
        "acheteur_nom",
        "titulaire_nom",
    )


def stream_department_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to the snapshot and return opportunity counts and amounts per department."""
    snapshot_path = tables.path(data_dir, tables.SNAPSHOT)
    feed_path = tables.path(data_dir, tables.FEED)
    return track_departments(
        spark, snapshot_path, feed_path, new_scratch_path(spark, "departments")
    )


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match feed messages to saved searches and return one alert per search and contract."""
    feed_path = tables.path(data_dir, tables.FEED)
    searches_path = tables.path(data_dir, tables.SAVED_SEARCHES)
    alerts_df = alert_searches(
        spark, feed_path, searches_path, new_scratch_path(spark, "alerts")
    )
    return alerts_df.select("search_id", "uid", "message_id")


def stream_daily_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed volume, late arrivals and data quality issue counts per publication day."""
    return audit_feed(
        spark, tables.path(data_dir, tables.FEED), new_scratch_path(spark, "feed-audit")
    )


def stream_amendment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed amendments that change a contract's amount or duration."""
    feed_path = tables.path(data_dir, tables.FEED)
    return track_amendments(spark, feed_path, new_scratch_path(spark, "amendments"))
