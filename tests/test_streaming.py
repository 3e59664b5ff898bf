"""Test that streaming results are independent of arrival order, batching and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tenderflow.jobs import refresh as refresh_job
from tenderflow.plans import shared_sql, streams_sql, tables
from tenderflow.sources.keyed_table import KeyedTable
from tenderflow.sources.landing import land_snapshot
from tenderflow.sources.published import DataFolder
from tenderflow.streaming import alerts, amendments, audit, departments, upserts
from tenderflow.streaming.refresh import watch_landing
from tenderflow.streaming.runner import TriggerConfig
from tests.made_up import make_award, numbered, generate_edge_case_tables, write_table
from tests.support import (
    assert_same_rows,
    column,
    rows,
    run_sql,
    inject_failure_after,
    arrow_to_tuples,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.fixture
def feed(tmp_path) -> Path:
    return tmp_path / "feed"


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


def write_feed_file(feed: Path, messages: list[dict]) -> None:
    """Add a file to the feed atomically by writing it under a hidden name, then renaming it."""
    name = f"{len(list(feed.glob('*')))}.parquet"
    Path(write_table(feed / f".{name}", "awards_feed", messages)).rename(feed / name)


def run_with_injected_failure(job, feed: Path, target, write_attr: str):
    """Run the job over the shuffled edge-case feed, split into three files. Inject a failure after
    a write in the second batch, before that batch is checkpointed, then restart the job.
    """
    messages = generate_edge_case_tables()["awards_feed"]
    write_feed_file(feed, messages[0::3])
    job()
    write_feed_file(feed, messages[1::3])
    with inject_failure_after(target, write_attr), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job()
    write_feed_file(feed, messages[2::3])
    return job()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (upserts.upsert_contracts, streams_sql.STREAM_CONTRACT_UPSERTS),
        (audit.audit_feed, streams_sql.STREAM_DAILY_AUDIT),
        (amendments.track_amendments, streams_sql.STREAM_AMENDMENT_CHANGES),
    ],
    ids=["upserts", "audit", "amendments"],
)
def test_stream_matches_batch_query_after_restart(
    spark, odd_dir, feed, output, job, statement
):
    run = partial(job, spark, str(feed), output, ONE_FILE_PER_BATCH)
    result = run_with_injected_failure(run, feed, KeyedTable, "commit")
    expected = run_sql(odd_dir, statement)
    assert_same_rows(result.select(*expected.column_names), arrow_to_tuples(expected))


def test_department_totals_match_batch_query_after_restart(
    spark, odd_dir, feed, output
):
    def job():
        snapshot = tables.path(str(odd_dir), tables.SNAPSHOT)
        return departments.track_departments(
            spark, snapshot, str(feed), output, ONE_FILE_PER_BATCH
        )

    expected = arrow_to_tuples(
        run_sql(odd_dir, streams_sql.STREAM_DEPARTMENT_OPPORTUNITIES)
    )
    assert_same_rows(
        run_with_injected_failure(job, feed, departments, "add_to_counters"), expected
    )


def test_alerts_are_emitted_exactly_once_across_restarts(spark, odd_dir, feed, output):
    def job():
        searches = tables.path(str(odd_dir), tables.SAVED_SEARCHES)
        return alerts.alert_searches(
            spark, str(feed), searches, output, ONE_FILE_PER_BATCH
        )

    alerts_df = run_with_injected_failure(job, feed, alerts, "sink_parquet")
    matches = set(arrow_to_tuples(run_sql(odd_dir, shared_sql.MATCHING_MESSAGES)))
    assert set(rows(alerts_df, "search_id", "uid", "message_id")) <= matches
    assert_same_rows(
        alerts_df.select("search_id", "uid"), list({match[:2] for match in matches})
    )
    assert set(column(alerts_df, "batch")) == {1, 2, 3}


def test_superseded_version_is_retracted_from_totals(spark, feed, output, tmp_path):
    def make_dept_award(uid, department, amount, months, version=0):
        values = {"acheteur_departement_nom": department, "dureeRestanteMois": months}
        return make_award(uid, montant=amount, modification_id=version, **values)

    contracts = [
        make_dept_award("A", "Ain", 999999999.99, 3.0),
        make_dept_award("B", "Ain", 1.1, 3.0),
    ]
    contracts.append(make_dept_award("C", "Var", 5.0, 3.0))
    snapshot = write_table(
        tmp_path / "snapshot.parquet", "awards_raw", numbered(contracts)
    )
    updates = [
        make_dept_award("A", "Lot", None, "2", version=1),
        make_dept_award("C", "Var", "5", "24", version=1),
    ]
    write_feed_file(feed, numbered(updates, "message_id"))
    totals = departments.track_departments(spark, snapshot, str(feed), output)
    assert sorted(rows(totals)) == [("Ain", 1, 1.1), ("Lot", 1, 0.0)]


def test_late_intermediate_version_corrects_amendment_history(spark, feed, output):
    def ingest_versions(*versions):
        write_feed_file(
            feed,
            [
                make_award("A", message_id=n, modification_id=n, montant=amount)
                for n, amount in versions
            ],
        )
        changes = amendments.track_amendments(spark, str(feed), output)
        return rows(changes, "previous_version", "modification_id", "new_amount")

    assert ingest_versions((0, "100"), (2, "150")) == [(0, 2, 150)]
    assert ingest_versions((1, "150")) == [(0, 1, 150)]


def test_late_file_with_old_mtime_is_not_skipped(spark, feed, output):
    write_feed_file(feed, [make_award("prompt", message_id=2)])
    upserts.upsert_contracts(spark, str(feed), output)
    write_feed_file(feed, [make_award("late", message_id=1)])
    a_month_ago = time.time() - 30 * 86_400
    os.utime(feed / "1.parquet", (a_month_ago, a_month_ago))
    assert column(upserts.upsert_contracts(spark, str(feed), output), "uid") == [
        "late",
        "prompt",
    ]


def test_reads_all_files_when_feed_path_contains_glob_characters(
    spark, tmp_path, output
):
    feed = tmp_path / "feed [1] {new}"
    for message_id, uid in enumerate("AB"):
        write_feed_file(feed, [make_award(uid, message_id=message_id)])
    assert column(upserts.upsert_contracts(spark, str(feed), output), "uid") == [
        "A",
        "B",
    ]


def test_processing_time_trigger_keeps_ingesting_new_files(spark, feed, output):
    table = upserts.open_latest_contracts_table(spark, output)
    trigger = TriggerConfig(interval="100 milliseconds")
    feed.mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            upserts.upsert_contracts, spark, str(feed), output, trigger
        )
        deadline = time.monotonic() + 120
        for batch, uid in enumerate("AB", start=1):
            write_feed_file(feed, [make_award(uid, message_id=batch)])
            while table.last_commit() != batch and time.monotonic() < deadline:
                time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert column(future.result(), "uid") == ["A", "B"]


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that lands a single-contract snapshot for a given day in September."""

    def land_day(day: int, schema_name: str = "awards_raw") -> str:
        records = numbered([make_award(f"day {day}", dureeRestanteMois=1.0)] * 2)
        snapshot = write_table(
            tmp_path / f"snapshot-{day}", schema_name, records, parts=2
        )
        land_snapshot(spark, snapshot, str(tmp_path / "landing"), date(2026, 9, day))
        return str(tmp_path / "landing")

    return land_day


def history(df) -> list[tuple]:
    metrics = rows(
        df, "snapshot_day", "lignes_brutes", "marches_propres", "is_published"
    )
    return sorted((day.day, *rest) for day, *rest in metrics)


def test_older_snapshot_does_not_overwrite_newer_snapshot(spark, land, output):
    landing = land(14)
    write_table(Path(landing, "2026-09-21.parquet"), "awards_raw", [])
    watch_landing(spark, landing, output)
    land(7, "awards_prior")
    assert history(watch_landing(spark, landing, output)) == [
        (7, 2, 1, False),
        (14, 2, 1, True),
    ]
    assert column(spark.read.parquet(DataFolder(output).opportunities), "uid") == [
        "day 14"
    ]


def test_watcher_resumes_without_losing_or_repeating_a_refresh(spark, land, output):
    landing = land(7, "awards_prior")
    watch_landing(spark, landing, output)
    land(14)
    with inject_failure_after(refresh_job, "publish_contracts"), pytest.raises(
        StreamingQueryException
    ):
        watch_landing(spark, landing, output)
    assert history(watch_landing(spark, landing, output)) == [
        (7, 2, 1, False),
        (14, 2, 1, True),
    ]
    assert column(spark.read.parquet(DataFolder(output).opportunities), "uid") == [
        "day 14"
    ]
    with inject_failure_after(refresh_job, "publish_contracts"):
        watch_landing(spark, landing, output)


def test_restart_with_smaller_batch_size_recovers_both_snapshots(spark, land, output):
    land(7, "awards_prior")
    landing = land(14)
    with inject_failure_after(refresh_job, "publish_contracts"), pytest.raises(
        StreamingQueryException
    ):
        watch_landing(spark, landing, output)
    history_df = watch_landing(spark, landing, output, ONE_FILE_PER_BATCH)
    assert history(history_df) == [(7, 2, 1, False), (14, 2, 1, True)]


def test_empty_marker_file_triggers_snapshot_publication(spark, tmp_path, output):
    landing = tmp_path / "landing [1]"
    write_table(
        landing / "2026-09-14.parquet",
        "awards_raw",
        numbered([make_award("A")] * 2),
        parts=2,
    )
    (landing / "2026-09-14.landed").touch()
    with inject_failure_after(refresh_job, "publish_contracts"), pytest.raises(
        StreamingQueryException
    ):
        watch_landing(spark, str(landing), output)
    assert history(watch_landing(spark, str(landing), output)) == [(14, 2, 1, True)]


def test_watcher_starts_with_empty_landing_directory(spark, tmp_path, output):
    assert watch_landing(spark, str(tmp_path), output).isEmpty()
