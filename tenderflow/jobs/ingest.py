"""Ingest the CSV edition into a typed table and quarantine malformed records."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tenderflow.schema import ROW_NO
from tenderflow.session import run_concurrently
from tenderflow.sources import files
from tenderflow.sources.csv_edition import split_records
from tenderflow.sources.sinks import sink_parquet
from tenderflow.sources.snapshots import scan_snapshot

ACCEPTED_TABLE = "accepted.parquet"
QUARANTINE_TABLE = "quarantine.parquet"


class IngestResult(NamedTuple):
    """The ingest job's output tables. `accepted` is a valid input snapshot for the refresh job."""

    accepted: DataFrame
    quarantine: DataFrame


def ingest_csv_edition(
    spark: SparkSession, records: str, output_dir: str
) -> IngestResult:
    """Write valid records as typed rows and quarantine the rest unchanged, with row numbers."""
    records_df = scan_snapshot(spark, records, ["csv_text"]).select(ROW_NO, "csv_text")
    accepted_df, rejected_df = split_records(records_df)
    stored_dfs = run_concurrently(
        spark,
        lambda: sink_parquet(accepted_df, files.join(output_dir, ACCEPTED_TABLE)),
        lambda: sink_parquet(rejected_df, files.join(output_dir, QUARANTINE_TABLE)),
    )
    return IngestResult(*stored_dfs)
