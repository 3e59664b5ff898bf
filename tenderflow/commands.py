"""CLI command registry.

A command is a function whose first parameter is the SparkSession. Most jobs are registered
directly; the wrappers below chain two steps or convert CLI options into the objects a job expects.
"""

import inspect
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tenderflow.errors import InputError
from tenderflow.jobs import classify, clean, deadlines, merge, subscriptions
from tenderflow.jobs.delivery import Report
from tenderflow.jobs.enrich import ThrottleConfig, enrich, load_scripted_model
from tenderflow.jobs.explore import explore
from tenderflow.jobs.ingest import ingest_csv_edition
from tenderflow.jobs.normalize import normalize
from tenderflow.jobs.refresh import refresh
from tenderflow.jobs.report import market_report
from tenderflow.jobs.search import (
    load_published_opportunities,
    rank_saved_searches,
    ranked_search,
    run_search,
)
from tenderflow.jobs.volumes import count_volumes
from tenderflow.models.language_models import ChatModel, HttpTransport
from tenderflow.operators.search import SearchFilters, department_values
from tenderflow.plans import tables
from tenderflow.plans.catalog import named_queries
from tenderflow.sources.landing import land_snapshot, find_latest_marker
from tenderflow.sources.published import register_contracts_view
from tenderflow.sources.sinks import sink_parquet
from tenderflow.streaming.alerts import alert_searches
from tenderflow.streaming.amendments import track_amendments
from tenderflow.streaming.audit import audit_feed
from tenderflow.streaming.departments import track_departments
from tenderflow.streaming.refresh import watch_landing
from tenderflow.streaming.upserts import upsert_contracts


def refresh_latest(
    spark: SparkSession, landing_dir: str, output_dir: str, now: datetime | None = None
) -> DataFrame:
    """Refresh from the newest snapshot that has landed completely, ignoring any on its way."""
    return refresh(spark, find_latest_marker(spark, landing_dir), output_dir, now)


def run_sql(spark: SparkSession, clean_table: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement with the clean table registered as the `marches` view."""
    register_contracts_view(spark, clean_table)
    return spark.sql(statement)


def search(
    spark: SparkSession,
    data_dir: str,
    filters: SearchFilters,
    output_dir: str | None = None,
) -> Report:
    """Search the published opportunities, and export to CSV if an output directory is given."""
    return run_search(spark, data_dir, filters, output_dir).report


def list_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the departments available as search filters."""
    return department_values(load_published_opportunities(spark, data_dir))


def export_searches(
    spark: SparkSession, data_dir: str, searches: str, output_dir: str
) -> None:
    """Run the saved searches on the published opportunities and export one CSV per search."""
    opportunities = load_published_opportunities(spark, data_dir)
    subscriptions.export_saved_searches(opportunities, searches, output_dir)


def enrich_descriptions(
    spark: SparkSession,
    snapshot: str,
    output_dir: str,
    day: date,
    throttle: ThrottleConfig,
    url: str | None = None,
    model: str | None = None,
    key_variable: str | None = None,
    replies: str | None = None,
    run_no: int = 1,
) -> DataFrame:
    """Classify new descriptions with an LLM, or offline from a table of scripted responses."""
    if url and model and not replies:
        client = ChatModel(model, HttpTransport(url, key_variable))
    elif replies and not (url or model):
        client = load_scripted_model(spark, replies, run_no)
    else:
        raise InputError("Give either --url and --model, or --replies.")
    return enrich(spark, snapshot, output_dir, client, day, throttle)


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
    held_out_from: date | None = None,
) -> DataFrame:
    """Run a named query on a directory of input tables, optionally writing NAME.parquet.

    `as_of` is the reference date for deadline queries, and `held_out_from` is the train/test
    cutoff for model queries.
    """
    queries = named_queries()
    if name not in queries:
        raise InputError(
            f"There is no query {name!r}. The command `queries` lists them."
        )
    options = {"as_of": as_of, "held_out_from": held_out_from}
    date_kwargs = {option: value for option, value in options.items() if value}
    if (
        unsupported := date_kwargs.keys()
        - inspect.signature(queries[name]).parameters.keys()
    ):
        raise InputError(
            f"The query {name} takes no {' or '.join(sorted(unsupported))} day."
        )
    result = queries[name](spark, data_dir, **date_kwargs)
    return sink_parquet(result, tables.path(output_dir, name)) if output_dir else result


COMMANDS = {
    "explore": explore,
    "clean": clean.clean,
    "audit": clean.audit,
    "dropped-rows": clean.set_aside_dropped_rows,
    "land": land_snapshot,
    "refresh": refresh,
    "refresh-latest": refresh_latest,
    "report": market_report,
    "sql": run_sql,
    "search": search,
    "rank": ranked_search,
    "rank-searches": rank_saved_searches,
    "as-of": deadlines.opportunities_as_of,
    "check-months": deadlines.check_months,
    "overlooked": deadlines.overlooked,
    "departments": list_departments,
    "export-searches": export_searches,
    "weekly-alerts": subscriptions.weekly_alerts,
    "ingest-csv": ingest_csv_edition,
    "rebase": merge.rebase,
    "merge-feed": merge.merge_feed,
    "normalize": normalize,
    "volumes": count_volumes,
    "train-sectors": classify.train_sectors,
    "classify": classify.classify_snapshot,
    "measure-sectors": classify.measure_sectors,
    "enrich": enrich_descriptions,
    "stream-refresh": watch_landing,
    "stream-upserts": upsert_contracts,
    "stream-departments": track_departments,
    "stream-alerts": alert_searches,
    "stream-audit": audit_feed,
    "stream-amendments": track_amendments,
    "query": run_query,
}
