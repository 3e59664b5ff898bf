"""The data directory published by the refresh job and read by reports and searches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tenderflow.errors import InputError
from tenderflow.operators.expiry import opportunities
from tenderflow.schema import OPPORTUNITY_FIELDS, RUN_SUMMARY_SCHEMA
from tenderflow.sources import files
from tenderflow.sources.served import ServedTable
from tenderflow.sources.snapshots import empty_dataframe, scan_table

CONTRACTS_VIEW = "marches"


@dataclass(frozen=True)
class DataFolder:
    """Paths of the published outputs under `root`."""

    root: str

    @property
    def contracts(self) -> str:
        return files.join(self.root, "contracts.parquet")

    @property
    def contracts_csv(self) -> str:
        return files.join(self.root, "contracts.csv")

    @property
    def cleaning_report(self) -> str:
        return files.join(self.root, "cleaning_report.txt")

    @property
    def dropped_rows(self) -> str:
        return files.join(self.root, "dropped_rows.parquet")

    @property
    def opportunities(self) -> str:
        return files.join(self.root, "opportunities.parquet")

    @property
    def run_summary(self) -> str:
        return files.join(self.root, "last_refresh.json")


def register_contracts_view(
    spark: SparkSession, path: str, name: str = CONTRACTS_VIEW
) -> DataFrame:
    """Register a stored clean table or served table as the temp view `name`, and return it."""
    if files.is_committed(spark, path):
        contracts = scan_table(spark, path, "Clean table")
    elif (served := ServedTable(spark, path)).base():
        contracts = served.read()
    else:
        raise InputError(
            f"No finished clean table at {path}. Run the clean or refresh job first."
        )
    contracts.createOrReplaceTempView(name)
    return spark.table(name)


def load_opportunities(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Load opportunities from the served, opportunities or clean table, in that fallback order.

    Return an empty DataFrame if none exists. A table partially written by an interrupted refresh
    is treated as missing. `extra_columns` are also kept if the table has them.
    """
    folder = DataFolder(data_dir)
    served = ServedTable(spark, data_dir)
    if served.base():
        return opportunities(served.read(), extra=extra_columns)
    if files.is_committed(spark, folder.opportunities):
        return scan_table(spark, folder.opportunities, "Opportunities table")
    if files.is_committed(spark, folder.contracts):
        clean_df = scan_table(
            spark, folder.contracts, "Clean table", ["dureeRestanteMois"]
        )
        return opportunities(clean_df, extra=extra_columns)
    return empty_dataframe(
        spark,
        ", ".join(f"{name} {dtype}" for name, dtype in OPPORTUNITY_FIELDS.items()),
    )


def scan_run_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read the run summary. A missing file yields no rows, and missing keys become null."""
    if not files.exists(spark, path):
        return empty_dataframe(spark, RUN_SUMMARY_SCHEMA)
    return spark.read.schema(RUN_SUMMARY_SCHEMA).json(
        files.escape_glob(path), multiLine=True
    )


def last_refresh_time(spark: SparkSession, data_dir: str) -> str | None:
    """Return the timestamp of the last completed refresh, or None if unknown."""
    summary = scan_run_summary(spark, DataFolder(data_dir).run_summary).first()
    return summary["date_maj"] if summary else None
