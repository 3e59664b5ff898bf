"""Test batch job outputs, input validation, failure recovery and idempotency."""

import csv
import math
from datetime import UTC, date, datetime
from pathlib import Path
from unittest import mock

import pytest

from tenderflow.errors import InputError, NoOpportunitiesError
from tenderflow.jobs import clean, merge, refresh, subscriptions
from tenderflow.jobs.explore import explore
from tenderflow.jobs.ingest import ACCEPTED_TABLE, ingest_csv_edition
from tenderflow.jobs.normalize import IntegrityError, check_integrity, normalize
from tenderflow.jobs.report import market_report
from tenderflow.jobs.search import ranked_search, run_search
from tenderflow.operators.saved_searches import match_searches
from tenderflow.operators.search import SearchFilters, filter_keyword
from tenderflow.plans import tables
from tenderflow.schema import OPPORTUNITY_COLUMNS
from tenderflow.sources.published import (
    DataFolder,
    last_refresh_time,
    load_opportunities,
)
from tenderflow.sources.served import ServedTable
from tests.made_up import make_award, make_dataframe, numbered, write_table
from tests.support import (
    Stopped,
    assert_same_rows,
    column,
    recording_writes,
    rows,
    inject_failure_after,
)

LAST_WEEK = datetime(2026, 9, 7, 4, 30, tzinfo=UTC)
TODAY = datetime(2026, 9, 14, 4, 30, tzinfo=UTC)


@pytest.fixture
def snapshot(tmp_path):
    common = {
        "acheteur_id": "1",
        "titulaire_id": "7",
        "acheteur_departement_nom": "Ain",
    }
    records = [
        make_award(
            "kept",
            objet='Nettoyage, "vitres"',
            montant=100.0,
            dureeRestanteMois=3.0,
            **common,
        ),
        make_award("kept", objet="co-holder", titulaire_id="8"),
        make_award(
            "new", objet="Voirie", nature=" MARCHE\n", dureeRestanteMois=5.0, **common
        ),
        make_award("long", dureeRestanteMois=40.0, dateNotification="1899-12-31"),
        make_award("long", donneesActuelles=False),
    ]
    return write_table(tmp_path / "today.parquet", "awards_raw", numbered(records))


@pytest.fixture
def prior(tmp_path):
    records = [
        make_award("kept", dureeRestanteMois=3.2),
        make_award("withdrawn", dureeRestanteMois=1.0),
    ]
    return write_table(tmp_path / "prior.parquet", "awards_prior", numbered(records))


@pytest.fixture
def folder(tmp_path):
    return DataFolder(str(tmp_path / "out"))


def saved_searches(tmp_path: Path, *keywords: str) -> str:
    records = numbered([{"keyword": keyword} for keyword in keywords], "search_id")
    return write_table(
        tmp_path / f"searches-{len(keywords)}.parquet", "saved_searches", records
    )


def write_snapshot_without_columns(spark, snapshot: str, *columns: str) -> str:
    path = f"{snapshot}-narrow"
    spark.read.parquet(snapshot).drop(*columns).write.parquet(path)
    return path


def read_csv_records(folder: Path | str) -> list[dict]:
    texts = (part.read_text(encoding="utf-8") for part in Path(folder).glob("*.csv"))
    return [
        record
        for text in texts
        for record in csv.DictReader(text.splitlines(keepends=True))
    ]


def test_explore_reports_five_sections(spark, snapshot, folder):
    report = explore(spark, snapshot, folder.root)
    assert rows(report["first_rows"].in_order(), "row_no") == [(1,), (2,), (3,)]
    assert column(report["expiring_examples"].rows, "uid") == ["kept", "new"]
    assert {path.stem for path in Path(folder.root).glob("*.parquet")} == set(report)
    assert len(report) == 5


def test_explore_skips_sections_with_missing_columns(spark, snapshot, caplog):
    columns_to_drop = set(spark.read.parquet(snapshot).columns) - {"row_no", "nature"}
    report = explore(
        spark, write_snapshot_without_columns(spark, snapshot, *columns_to_drop)
    )
    assert list(report) == ["measures", "columns", "first_rows"]
    assert "no column dureeRestanteMois" in caplog.text
    measures = ["columns", "missing_pct:nature", "missing_pct:row_no", "rows"]
    assert column(report["measures"].rows, "measure") == measures


def test_clean_writes_parquet_csv_and_report(spark, snapshot, prior, folder):
    clean.clean(spark, prior, folder.root)
    cleaned_df = clean.clean(spark, snapshot, folder.root)
    assert column(cleaned_df, "uid") == ["kept", "long", "new"]
    csv_rows = [
        (r["uid"], r["objet"], r["nature"])
        for r in read_csv_records(folder.contracts_csv)
    ]
    assert_same_rows(cleaned_df.select("uid", "objet", "nature").fillna(""), csv_rows)

    title, _, _, *lines = (
        Path(folder.cleaning_report).read_text(encoding="utf-8").splitlines()
    )
    assert title.startswith("CLEANING REPORT")
    assert [line.split()[-1] for line in lines[:8]] == [
        "5",
        "1",
        "1",
        "19",
        "1",
        "0",
        "3",
        "60",
    ]


def test_dropped_rows_are_saved_unchanged(spark, snapshot, folder):
    clean.set_aside_dropped_rows(spark, snapshot, folder.root)
    raw_df = spark.read.parquet(snapshot)
    dropped_df = spark.read.parquet(folder.dropped_rows)
    assert_same_rows(
        dropped_df.select(*raw_df.columns), raw_df.filter("row_no IN (2, 5)")
    )
    assert column(dropped_df, "disposition") == ["duplicate", "old_version"]


@pytest.mark.parametrize(
    ("job", "needed"), [(clean.clean, "montant"), (refresh.refresh, "nature")]
)
def test_missing_required_column_fails_before_writing(
    spark, snapshot, folder, job, needed
):
    with pytest.raises(InputError, match=needed):
        job(spark, write_snapshot_without_columns(spark, snapshot, needed), folder.root)
    assert not Path(folder.root).exists()


@pytest.mark.parametrize("step", ["publish_contracts", "publish_opportunities"])
def test_interrupted_refresh_preserves_summary_and_recovers(
    spark, snapshot, prior, folder, step
):
    refresh.refresh(spark, prior, folder.root, LAST_WEEK)
    with inject_failure_after(refresh, step), pytest.raises(Stopped):
        refresh.refresh(spark, snapshot, folder.root, TODAY)
    assert last_refresh_time(spark, folder.root) == "2026-09-07 04:30 UTC"

    # Simulate partial files left by a killed writer and an incomplete download.
    Path(folder.contracts, "_temporary").mkdir()
    Path(folder.contracts, "part-stale.parquet").write_bytes(b"PAR1")
    Path(f"{snapshot}.partial").write_bytes(b"PAR1")
    summary_df = refresh.refresh(spark, snapshot, folder.root, TODAY)
    assert rows(summary_df) == [("2026-09-14 04:30 UTC", 5, 3, 2, None)]
    assert column(spark.read.parquet(folder.contracts), "uid") == [
        "kept",
        "long",
        "new",
    ]
    assert column(spark.read.parquet(folder.opportunities), "uid") == ["kept", "new"]


def test_refresh_rejects_directory_without_completion_marker(
    spark, snapshot, folder, tmp_path
):
    refresh.refresh(spark, snapshot, folder.root, LAST_WEEK)
    incoming_path = write_table(
        tmp_path / "2026-09-14.parquet", "awards_raw", numbered([make_award("A")]), 2
    )
    with pytest.raises(InputError, match="landed completely"):
        refresh.refresh(spark, incoming_path, folder.root, TODAY)
    assert last_refresh_time(spark, folder.root) == "2026-09-07 04:30 UTC"
    assert column(spark.read.parquet(folder.contracts), "uid") == [
        "kept",
        "long",
        "new",
    ]
    (tmp_path / "2026-09-14.landed").touch()
    assert rows(
        refresh.refresh(spark, incoming_path, folder.root), "marches_propres"
    ) == [(1,)]


def test_load_prefers_committed_opportunities_table(spark, snapshot, prior, folder):
    assert load_opportunities(spark, folder.root).columns == list(OPPORTUNITY_COLUMNS)
    clean.clean(spark, snapshot, folder.root)
    Path(folder.opportunities, "_temporary").mkdir(parents=True)
    assert column(load_opportunities(spark, folder.root), "uid") == ["kept", "new"]
    refresh.publish_opportunities(spark.read.parquet(prior), folder)
    assert column(load_opportunities(spark, folder.root), "uid") == [
        "kept",
        "withdrawn",
    ]


def test_report_requires_clean_table_and_registers_sql_view(
    spark, snapshot, folder, tmp_path
):
    with pytest.raises(InputError, match="No finished clean table"):
        market_report(spark, folder.contracts)
    refresh.refresh(spark, snapshot, folder.root)
    report = market_report(
        spark, folder.contracts, str(tmp_path / "report"), "voirie", None
    )
    assert column(report["sector_opportunities"].rows, "objet_court") == ["Voirie"]
    assert rows(spark.sql("SELECT count(*) FROM marches")) == [(3,)]
    contents = (tmp_path / "report" / "contents.txt").read_text().splitlines()
    assert len(contents) == 7 and contents[1] == "2. Largest buyers: top_buyers.parquet"


def test_search_returns_report_and_exports_csv(spark, snapshot, folder, tmp_path):
    with pytest.raises(InputError, match="No data"):
        run_search(spark, folder.root, SearchFilters())
    refresh.refresh(spark, snapshot, folder.root, TODAY)
    with pytest.raises(InputError, match="not a valid regular expression"):
        run_search(spark, folder.root, SearchFilters("nettoyage ("))

    result = run_search(
        spark, folder.root, SearchFilters("VITRES"), str(tmp_path / "found")
    )
    assert rows(result.report["indicators"].rows) == [
        (1, 100, 100, "2026-09-14 04:30 UTC")
    ]
    assert rows(result.report["breakdown"].rows) == [("Ain", 1, 1)]
    assert column(result.report["listing"].rows, "Objet du marché") == [
        'Nettoyage, "vitres"'
    ]
    (exported_record,) = read_csv_records(tmp_path / "found" / "matches.csv")
    assert tuple(exported_record) == OPPORTUNITY_COLUMNS


@pytest.mark.parametrize("months", [0, 0.5, 13, float("nan")])
def test_search_filters_reject_out_of_range_max_months(months):
    with pytest.raises(InputError, match="1 to 12 months"):
        SearchFilters(max_months=months)


def test_search_raises_when_table_has_no_opportunities(spark, folder, tmp_path):
    snapshot_path = write_table(
        tmp_path / "ended.parquet", "awards_raw", numbered([make_award("A")])
    )
    refresh.refresh(spark, snapshot_path, folder.root)
    with pytest.raises(InputError, match="no opportunities"):
        run_search(spark, folder.root, SearchFilters())


def test_ranked_search_tolerates_one_typo_in_long_words_only(spark, snapshot, folder):
    refresh.refresh(spark, snapshot, folder.root)
    ranked_df = ranked_search(
        spark, folder.root, SearchFilters("nétoyage|voiri", ["Ain"])
    )
    # BM25: one of two contracts matches, with term frequency 1 and length 2 (mean length 1.5).
    expected_score = pytest.approx(math.log(2) * 2.2 / 2.5)
    assert rows(ranked_df, "position", "uid", "score") == [(1, "kept", expected_score)]


@pytest.mark.parametrize("max_inline_keywords", [0, 10])
def test_repeated_regex_group_handles_very_long_description(spark, max_inline_keywords):
    long_text = "Travaux " + "de voirie\n" * 2000
    texts = {"school": f"{long_text}ÉCOLE", "road": long_text, "none": None}
    opportunities_df = make_dataframe(
        spark, [make_award(uid, objet=text) for uid, text in texts.items()]
    )
    keywords = [r"travaux(.|\n)*école", r"^(\w|\s)+(?<=école)$", "voirie"]
    searches_df = make_dataframe(
        spark, [{"keyword": keyword} for keyword in keywords], "saved_searches"
    )
    matches_df = match_searches(
        opportunities_df, searches_df, max_inline_keywords
    ).select("search_id", "uid")
    assert_same_rows(
        matches_df, [(1, "school"), (2, "school"), (3, "school"), (3, "road")]
    )
    assert column(filter_keyword(opportunities_df, keywords[0]), "uid") == ["school"]


def test_glob_characters_in_paths_are_treated_literally(spark, snapshot, tmp_path):
    data_dir = str(tmp_path / "copy [1] {new}")
    refresh.refresh(spark, snapshot, data_dir, TODAY)
    result = run_search(spark, data_dir, SearchFilters(), data_dir)
    assert rows(result.report["indicators"].rows) == [
        (2, 100, 100, "2026-09-14 04:30 UTC")
    ]
    searches_path = saved_searches(tmp_path, "voirie")
    exported_df = subscriptions.export_saved_searches(
        result.matches, searches_path, data_dir
    )
    assert rows(exported_df, "search_id", "uid") == [(1, "new")]


def test_exports_overwrite_previous_run_despite_invalid_keywords(
    spark, snapshot, folder, tmp_path
):
    refresh.refresh(spark, snapshot, folder.root)
    opportunities_df = load_opportunities(spark, folder.root)
    exports_dir = tmp_path / "exports"

    def export(*keywords: str) -> dict[str, list[str]]:
        subscriptions.export_saved_searches(
            opportunities_df, saved_searches(tmp_path, *keywords), str(tmp_path)
        )
        partition_dirs = exports_dir.glob("search_id=*")
        return {
            path.name: sorted(r["uid"] for r in read_csv_records(path))
            for path in partition_dirs
        }

    assert export("voirie", "[", "", "piscine") == {
        "search_id=1": ["new"],
        "search_id=2": [],
        "search_id=3": ["kept", "new"],
        "search_id=4": [],
    }
    (header_only_csv,) = (exports_dir / "search_id=4").glob("*.csv")
    assert header_only_csv.read_text() == ",".join(OPPORTUNITY_COLUMNS) + "\n"
    assert export("vitres") == {"search_id=1": ["kept"]}
    assert (
        tuple(read_csv_records(exports_dir / "search_id=1")[0]) == OPPORTUNITY_COLUMNS
    )


def test_search_matches_are_unchanged_above_inline_keyword_limit(
    spark, odd_dir, no_broadcast
):
    opportunities_df = tables.opportunities(spark, str(odd_dir))
    searches_df = tables.read(spark, str(odd_dir), tables.SAVED_SEARCHES)
    joined_df = match_searches(opportunities_df, searches_df, max_inline_keywords=2)
    assert_same_rows(joined_df, match_searches(opportunities_df, searches_df))


def test_alerts_rerun_overwrites_only_its_own_partition(
    spark, snapshot, prior, folder, tmp_path
):
    def run_alerts(prior_path: str, day: date) -> None:
        searches_path = saved_searches(tmp_path, "")
        subscriptions.weekly_alerts(
            spark, snapshot, prior_path, searches_path, folder.root, day
        )

    run_alerts(prior, LAST_WEEK.date())
    run_alerts(prior, TODAY.date())
    run_alerts(snapshot, TODAY.date())
    alert_rows = rows(spark.read.parquet(folder.root), "snapshot_day", "uid", "reason")
    assert alert_rows == [(LAST_WEEK.date(), "new", "new_contract")]


def test_ingest_quarantines_malformed_records_and_valid_records_refresh(
    spark, folder, tmp_path
):
    # Synthetic records; the second is truncated inside a quoted field.
    csv_lines = ["A,true,Voirie,5,,,6,2024-01-10,,,", 'B,true,"Voirie, lot']
    records = numbered([{"csv_text": line} for line in csv_lines])
    input_path = write_table(tmp_path / "edition.parquet", "awards_csv", records)
    assert rows(ingest_csv_edition(spark, input_path, str(tmp_path)).quarantine) == [
        (2, csv_lines[1])
    ]
    summary_df = refresh.refresh(spark, str(tmp_path / ACCEPTED_TABLE), folder.root)
    assert rows(summary_df.drop("date_maj")) == [(1, 1, 1, "2024-01-10")]


def test_merge_scans_only_the_feed_and_is_idempotent(spark, snapshot, folder, tmp_path):
    def write_feed(name: str, version: int) -> str:
        values = {"modification_id": version, "nature": "MARCHE"}
        messages = [make_award("kept", **values), make_award("extra", **values)]
        return write_table(
            tmp_path / name, "awards_feed", numbered(messages, "message_id")
        )

    merge.rebase(spark, snapshot, TODAY.date(), folder.root)
    with recording_writes(writes := [], spark):
        for path in (
            write_feed("first", 1),
            write_feed("second", 2),
            write_feed("second again", 2),
        ):
            merge.merge_feed(spark, path, folder.root)
        merged_df = merge.rebase(spark, snapshot, TODAY.date(), folder.root).read()
    assert [plan.count("FileScan") for _, plan in writes] == [1, 1, 1]
    assert_same_rows(
        merged_df.select("uid", "outcome", "modification_id", "nature"),
        [
            ("extra", "inserted", 2, "Marché"),
            ("kept", "updated", 2, "Marché"),
            ("long", "kept", 0, ""),
            ("new", "kept", 0, "Marché"),
        ],
    )


def test_rebased_table_retains_feed_messages_and_serves_search_and_report(
    spark, snapshot, prior, folder, tmp_path
):
    messages = numbered(
        [make_award("extra", objet="Voirie", dureeRestanteMois="2")], "message_id"
    )
    feed_path = write_table(tmp_path / "feed.parquet", "awards_feed", messages)
    with pytest.raises(InputError, match="rebase"):
        merge.merge_feed(spark, feed_path, folder.root)
    merge.rebase(spark, prior, LAST_WEEK.date(), folder.root)
    merge.merge_feed(spark, feed_path, folder.root)
    merge.rebase(spark, snapshot, TODAY.date(), folder.root)
    assert (
        merge.rebase(spark, prior, LAST_WEEK.date(), folder.root).base().day
        == TODAY.date()
    )
    with pytest.raises(InputError, match="already rests on"):
        merge.rebase(spark, prior, TODAY.date(), folder.root)

    matches_df = run_search(spark, folder.root, SearchFilters()).matches
    assert column(matches_df, "uid") == ["extra", "kept", "new"]
    report = market_report(spark, folder.root, str(tmp_path / "report"))
    assert column(report["market_totals"].rows, "nb_marches") == [4]


def test_has_opportunities_skips_join_when_an_expiring_contract_has_no_messages(
    spark, snapshot, folder
):
    table = merge.rebase(spark, snapshot, TODAY.date(), folder.root)
    extension = make_award(
        "kept", message_id=1, modification_id=1, dureeRestanteMois="30"
    )
    with mock.patch.object(ServedTable, "read", side_effect=AssertionError):
        assert table.has_opportunities()
        merge.upsert_messages(table, make_dataframe(spark, [extension], "awards_feed"))
        assert table.has_opportunities()


def test_search_uses_latest_versions_when_every_expiring_contract_has_a_message(
    spark, snapshot, folder, tmp_path
):
    def merge_and_search(
        message_id: int, version: int | None, months: str | None, *uids
    ) -> list[tuple]:
        values = {
            "message_id": message_id,
            "modification_id": version,
            "dureeRestanteMois": months,
        }
        duplicated_messages = [make_award(uid, **values) for uid in uids] * 2
        feed_path = write_table(
            tmp_path / f"feed {message_id}", "awards_feed", duplicated_messages
        )
        merge.merge_feed(spark, feed_path, folder.root)
        result = run_search(spark, folder.root, SearchFilters(), extra=["message_id"])
        return sorted(rows(result.matches, "uid", "message_id"))

    merge.rebase(spark, snapshot, TODAY.date(), folder.root)
    assert merge_and_search(1, None, "30", "kept", "new") == [
        ("kept", None),
        ("new", None),
    ]
    with pytest.raises(NoOpportunitiesError):
        merge_and_search(2, 1, None, "kept", "new")
    with pytest.raises(NoOpportunitiesError):
        merge_and_search(3, 0, "2", "long", None)
    assert merge_and_search(4, 1, "2", "long") == [("long", 4)]
    default_result = run_search(spark, folder.root, SearchFilters())
    assert default_result.matches.columns == list(OPPORTUNITY_COLUMNS)


def test_normalized_tables_are_overwritten_and_validated(
    spark, snapshot, odd_dir, folder
):
    normalize(spark, tables.path(str(odd_dir), tables.SNAPSHOT), folder.root)
    normalized = normalize(spark, snapshot, folder.root)
    assert [table.count() for table in normalized] == [1, 2, 3, 3]

    invalid_tables = normalized._replace(
        buyers=normalized.buyers.union(normalized.buyers),
        holders=normalized.holders.replace("8", None),
    )
    expected_error = (
        r"buyers: 1 repeated key\(s\); holders: 1 absent key\(s\); holders: 1 null"
    )
    with pytest.raises(IntegrityError, match=expected_error):
        check_integrity(invalid_tables)
