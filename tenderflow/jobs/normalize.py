"""Normalize a snapshot into keyed tables for loading into a relational database."""

from functools import partial

from pyspark.sql import SparkSession

from tenderflow.operators.normalizing import (
    NormalizedTables,
    count_integrity_violations,
    normalize_snapshot,
)
from tenderflow.session import run_concurrently
from tenderflow.sources import files
from tenderflow.sources.sinks import sink_parquet
from tenderflow.sources.snapshots import scan_snapshot

NORMALIZE_REQUIRED_COLUMNS = (
    "uid",
    "donneesActuelles",
    "acheteur_id",
    "acheteur_nom",
    "titulaire_id",
    "titulaire_nom",
)


class IntegrityError(Exception):
    """Raised when the stored tables violate primary or foreign key constraints."""


def check_integrity(tables: NormalizedTables) -> None:
    """Raise unless all primary keys are unique and all non-null foreign keys resolve."""
    violations = count_integrity_violations(tables).collect()
    if violations:
        messages = sorted(
            f"{table}: {count} {kind} key(s)" for table, kind, count in violations
        )
        raise IntegrityError("; ".join(messages))


def normalize(spark: SparkSession, snapshot: str, output_dir: str) -> NormalizedTables:
    """Overwrite all four tables under `output_dir`, then validate and return the stored tables."""
    tables = normalize_snapshot(
        scan_snapshot(spark, snapshot, NORMALIZE_REQUIRED_COLUMNS)
    )
    writes = (
        partial(sink_parquet, df, files.join(output_dir, f"{name}.parquet"))
        for name, df in tables._asdict().items()
    )
    stored_tables = NormalizedTables(*run_concurrently(spark, *writes))
    check_integrity(stored_tables)
    return stored_tables
