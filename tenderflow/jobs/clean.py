"""Cleaning jobs that write the clean table, a CSV copy, an audit report and the dropped rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tenderflow.operators.auditing import cleaning_audit, row_dispositions
from tenderflow.operators.cleaning import clean_basic, retained_row_positions
from tenderflow.schema import CLEANING_REQUIRED_COLUMNS, ROW_NO
from tenderflow.session import run_concurrently
from tenderflow.sources.published import DataFolder
from tenderflow.sources.scratch import materialize
from tenderflow.sources.sinks import sink_audit_report, sink_csv, sink_parquet
from tenderflow.sources.snapshots import scan_snapshot


def clean(spark: SparkSession, snapshot: str, output_dir: str) -> DataFrame:
    """Apply basic cleaning, write Parquet, CSV and the audit report, and return the table."""
    raw = scan_snapshot(spark, snapshot, CLEANING_REQUIRED_COLUMNS)
    folder = DataFolder(output_dir)
    contracts, audit_counts = run_concurrently(
        spark,
        lambda: sink_parquet(clean_basic(raw), folder.contracts),
        lambda: materialize(cleaning_audit(raw), "audit"),
    )
    sink_csv(contracts, folder.contracts_csv)
    notes = [f"Clean table: {folder.contracts}", f"CSV copy: {folder.contracts_csv}"]
    sink_audit_report(audit_counts, folder.cleaning_report, notes)
    return contracts


def audit(spark: SparkSession, snapshot: str, output_dir: str) -> DataFrame:
    """Write only the audit report of what cleaning would drop or repair, and return its counts."""
    raw = scan_snapshot(spark, snapshot, CLEANING_REQUIRED_COLUMNS)
    audit_counts = materialize(cleaning_audit(raw), "audit")
    sink_audit_report(audit_counts, DataFolder(output_dir).cleaning_report)
    return audit_counts


def set_aside_dropped_rows(
    spark: SparkSession, snapshot: str, output_dir: str
) -> DataFrame:
    """Quarantine dropped rows in full with the drop reason, and return every row's disposition."""
    raw = scan_snapshot(spark, snapshot, ["uid", "donneesActuelles"])
    rejected = row_dispositions(raw).filter("disposition <> 'kept'")
    quarantined = sink_parquet(rejected, DataFolder(output_dir).dropped_rows)
    retained = retained_row_positions(raw).select(
        col("kept_row_no").alias(ROW_NO),
        "uid",
        lit("kept").alias("disposition"),
        "kept_row_no",
    )
    return retained.unionByName(quarantined.select(*retained.columns))
