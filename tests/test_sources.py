"""Tests for readers, writers, KeyedTable and scratch storage. Corrupt files are synthetic."""

import csv
import json
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tenderflow.errors import InputError
from tenderflow.sources import landing, published, scratch
from tenderflow.sources.keyed_table import KeyedTable
from tenderflow.sources.sinks import sink_csv, sink_run_summary
from tenderflow.sources.snapshots import scan_snapshot
from tests.made_up import make_award, numbered, write_table
from tests.support import (
    assert_same_rows,
    rows,
    count_scanned_rows,
    make_sized_dataframe,
)


def test_rejects_missing_incomplete_and_truncated_snapshots(spark, tmp_path):
    snapshot_dir = tmp_path / "snapshot"
    with pytest.raises(InputError, match="not found"):
        scan_snapshot(spark, str(snapshot_dir))

    write_table(
        snapshot_dir,
        "awards_raw",
        numbered([make_award("A"), make_award("B")]),
        parts=2,
    )
    assert scan_snapshot(spark, str(snapshot_dir)).count() == 2
    truncated_file = snapshot_dir / "part-2.parquet.partial"
    truncated_file.write_bytes((snapshot_dir / "part-0.parquet").read_bytes()[:500])
    with pytest.raises(InputError, match="has not landed completely"):
        scan_snapshot(spark, str(snapshot_dir))
    with pytest.raises(InputError, match="cut short"):
        scan_snapshot(spark, str(truncated_file))


@pytest.mark.parametrize("parts", [["abcde"], ["abc", "", "d", "efgh"]])
def test_missing_row_numbers_are_assigned_in_file_order(spark, tmp_path, parts):
    for i, uids in enumerate(parts):
        part = pa.table({"uid": pa.array(list(uids), "string")})
        pq.write_table(part, tmp_path / f"part-{i}.parquet", row_group_size=2)
    assert_same_rows(
        scan_snapshot(spark, str(tmp_path)), list(enumerate("".join(parts), start=1))
    )


def test_nanosecond_timestamps_are_read_as_dates(spark, tmp_path):
    dates = [date(1899, 12, 31), date(2024, 2, 29), None]
    arrow_table = pa.table(
        {"dateNotification": pa.array(dates).cast(pa.timestamp("ns"))}
    )
    pq.write_table(arrow_table, tmp_path / "from-pandas.parquet")
    assert_same_rows(
        scan_snapshot(spark, str(tmp_path)), list(enumerate(dates, start=1))
    )


def test_csv_round_trips_special_characters_in_spark_and_stdlib_reader(spark, tmp_path):
    texts = [
        'say "hi", then',
        " padded ",
        "two\nlines",
        "a\r\nb\rc",
        "back\\slash\\",
        '\\"',
        "#é📌",
    ]
    rng = random.Random(1)
    texts += [
        "".join(rng.choices('",\r\n\\ #a\t', k=rng.randrange(6))) for _ in range(500)
    ]
    records = [(text, 1.2e7, date(2024, 2, 29), True) for text in texts] + [
        (None, 0.5, None, None)
    ]
    df = make_sized_dataframe(
        spark, records, "objet string, montant double, day date, flag boolean"
    )
    assert_same_rows(sink_csv(df.coalesce(1), str(tmp_path / "out")), records)

    (part_file,) = (tmp_path / "out").glob("*.csv")
    with part_file.open(encoding="utf-8", newline="") as csv_file:
        assert [record["objet"] for record in csv.DictReader(csv_file)] == [*texts, ""]


def test_summary_is_single_json_file_and_preserves_nulls(spark, tmp_path):
    folder = published.DataFolder(str(tmp_path))
    assert published.last_refresh_time(spark, folder.root) is None
    schema = "date_maj string, date_marche_plus_recent string"
    for refresh_time in ("earlier", "later"):
        sink_run_summary(
            make_sized_dataframe(spark, [(refresh_time, None)], schema),
            folder.run_summary,
        )
    summary = json.loads(Path(folder.run_summary).read_text())
    assert summary == {"date_maj": "later", "date_marche_plus_recent": None}
    assert published.last_refresh_time(spark, folder.root) == "later"


def test_last_refresh_time_is_none_when_summary_key_is_missing(spark, tmp_path):
    Path(published.DataFolder(str(tmp_path)).run_summary).write_text(
        '{\n"lignes_brutes": 1\n}'
    )
    assert published.last_refresh_time(spark, str(tmp_path)) is None


def test_snapshots_without_marker_file_are_ignored(spark, tmp_path):
    landing_dir = tmp_path / "landing"

    def get_latest_snapshot_path() -> str:
        return landing.resolve_snapshot_path(
            spark, landing.find_latest_marker(spark, str(landing_dir))
        )

    with pytest.raises(InputError, match="No snapshot"):
        get_latest_snapshot_path()

    external_path = write_table(tmp_path / "download.parquet", "awards_raw", [])
    landing.land_snapshot(spark, external_path, str(landing_dir), date(2026, 9, 7))
    colocated_path = write_table(landing_dir / "2026-09-14.parquet", "awards_raw", [])
    assert get_latest_snapshot_path().endswith(external_path)
    (landing_dir / "2026-09-14.landed").touch()
    assert get_latest_snapshot_path().endswith(colocated_path)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), ["key"], "key string, value int", merge_factor=2
    )


def commit_values(table: KeyedTable, number: int, **values: int) -> None:
    table.commit(
        number,
        make_sized_dataframe(
            table.spark, list(values.items()), "key string, value int"
        ),
    )


def test_keyed_table_keeps_latest_row_per_key_after_compaction(keyed):
    assert keyed.read().isEmpty() and keyed.last_commit() is None
    commit_values(keyed, 0, a=0, b=0, c=0)
    for commit_id in range(1, 6):
        commit_values(
            keyed, commit_id, b=commit_id, **{f"new{commit_id % 3}": commit_id}
        )
    expected = [("a", 0), ("b", 5), ("c", 0), ("new0", 3), ("new1", 4), ("new2", 5)]
    assert_same_rows(keyed.read(), expected)
    assert len({Path(file).parent for file in keyed.read().inputFiles()}) == 3
    assert len(keyed.superseded_folders()) == 6

    lookup_keys_df = make_sized_dataframe(
        keyed.spark, [("b",), ("new2",), ("other",)], "key string"
    )
    assert_same_rows(keyed.read(before=4, only=lookup_keys_df), [("b", 3), ("new2", 2)])


def test_keyed_table_ignores_incomplete_and_duplicate_commits(keyed):
    commit_values(keyed, 0, a=0)
    incomplete_commit_dir = Path(keyed.path) / "commits-000000001-000000001"
    incomplete_commit_dir.mkdir()
    (incomplete_commit_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert rows(keyed.read()) == [("a", 0)]
    commit_values(keyed, 1, a=1)
    commit_values(keyed, 1, a=99)
    assert rows(keyed.read()) == [("a", 1)]


@pytest.mark.parametrize("batch_size", [0, 20, 300])
def test_key_lookup_scan_is_bounded_by_batch_size(spark, keyed, settings, batch_size):
    source_df = spark.range(1_000_000).selectExpr(
        "md5(string(id)) AS key", "int(id) AS value"
    )
    keyed.commit(0, source_df)
    settings({"spark.sql.adaptive.enabled": "false"})
    matched_df = keyed.read(only=source_df.where(f"value < {batch_size}"))
    assert sorted(value for _, value in rows(matched_df)) == list(range(batch_size))
    assert count_scanned_rows(matched_df) <= 600 * batch_size


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(
        scratch.CHECKPOINT_SETTING, spark.sparkContext.getCheckpointDir()
    )
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_scratch_path(
            SimpleNamespace(sparkContext=context, conf={}), "anything"
        )
