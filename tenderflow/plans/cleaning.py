"""Queries that clean a snapshot or apply a single cleaning rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tenderflow.jobs import clean, ingest
from tenderflow.operators import auditing, cleaning
from tenderflow.plans import tables
from tenderflow.schema import CLEAN_COLUMNS, ROW_NO
from tenderflow.sources import sinks
from tenderflow.sources.published import DataFolder
from tenderflow.sources.scratch import new_scratch_path


def current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows flagged as a contract's latest version."""
    return cleaning.filter_current_versions(tables.load_raw_snapshot(spark, data_dir))


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw snapshot, keeping the first current row per contract."""
    return cleaning.deduplicate_current_rows(tables.load_raw_snapshot(spark, data_dir))


def select_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the standard columns that exist in the prior snapshot's narrower schema."""
    prior_df = tables.load_raw_snapshot(spark, data_dir, tables.PRIOR_SNAPSHOT)
    return cleaning.select_present(prior_df, CLEAN_COLUMNS)


def row_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine dropped rows and label each raw row as kept or with its drop reason."""
    snapshot_path = tables.path(data_dir, tables.SNAPSHOT)
    return clean.set_aside_dropped_rows(
        spark, snapshot_path, new_scratch_path(spark, "dropped-rows")
    )


def repair_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's cleaned award date and validation status."""
    return auditing.date_repairs(tables.load_raw_snapshot(spark, data_dir))


def repair_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed message's parsed amount, cleaned amount and validation status."""
    return auditing.amount_repairs(tables.read(spark, data_dir, tables.FEED))


def clean_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's whitespace-normalized description, with and without tags."""
    return auditing.description_repairs(tables.load_raw_snapshot(spark, data_dir))


def fold_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip accents from each row's description and buyer name."""
    return auditing.folded_texts(tables.load_raw_snapshot(spark, data_dir))


def canonical_contract_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw contract type spelling with its canonical label and count."""
    return auditing.contract_type_spellings(tables.load_raw_snapshot(spark, data_dir))


def clean_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one current row per contract with its date, amount and whitespace cleaned."""
    return cleaning.clean_basic(tables.load_raw_snapshot(spark, data_dir))


def clean_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one current row per contract with its date, amount, description and type cleaned."""
    return tables.clean(spark, data_dir)


def clean_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job (Parquet, CSV and report) and return the output table."""
    return clean.clean(
        spark, tables.path(data_dir, tables.SNAPSHOT), new_scratch_path(spark, "clean")
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaning report and return its per-rule metrics."""
    return clean.audit(
        spark, tables.path(data_dir, tables.SNAPSHOT), new_scratch_path(spark, "audit")
    )


def sink_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaning report and parse its metrics back from the text file."""
    report_path = DataFolder(new_scratch_path(spark, "audit")).cleaning_report
    sinks.sink_audit_report(
        auditing.cleaning_audit(tables.load_raw_snapshot(spark, data_dir)), report_path
    )
    return sinks.scan_audit_report(spark, report_path)


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fully cleaned table to Parquet and read it back."""
    return sinks.sink_parquet(
        tables.clean(spark, data_dir), new_scratch_path(spark, "contracts")
    )


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fully cleaned table to CSV and read it back."""
    return sinks.sink_csv(
        tables.clean(spark, data_dir), new_scratch_path(spark, "contracts")
    )


def ingest_csv_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV edition and union the typed, accepted records with quarantined row numbers."""
    input_path = tables.path(data_dir, tables.CSV_EDITION)
    result = ingest.ingest_csv_edition(
        spark, input_path, new_scratch_path(spark, "csv-edition")
    )
    rejected_df = result.quarantine.select(ROW_NO, lit(False).alias("accepted"))
    accepted_df = result.accepted.withColumn("accepted", lit(True))
    return rejected_df.unionByName(accepted_df, allowMissingColumns=True)
