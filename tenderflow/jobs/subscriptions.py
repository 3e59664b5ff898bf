"""Generate full exports and weekly alerts for saved searches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenderflow.operators.saved_searches import match_searches, find_new_opportunities
from tenderflow.operators.sizing import rebalance_for_write
from tenderflow.sources import files
from tenderflow.sources.sinks import sink_partitioned_csv, sink_parquet
from tenderflow.sources.snapshots import scan_snapshot, scan_table

EXPORTS_FOLDER = "exports"
SAVED_SEARCH_COLUMNS = (
    "search_id",
    "keyword",
    "departments",
    "max_months",
    "min_amount",
)
ALERT_COLUMNS = ("search_id", "uid", "reason", "objet", "dureeRestanteMois", "montant")
PRIOR_REQUIRED_COLUMNS = ("uid", "donneesActuelles", "dureeRestanteMois")
ALERT_REQUIRED_COLUMNS = (
    *PRIOR_REQUIRED_COLUMNS,
    "objet",
    "montant",
    "acheteur_departement_nom",
)


def scan_saved_searches(spark: SparkSession, path: str) -> DataFrame:
    """Read the table of saved searches."""
    return scan_table(spark, path, "Table of saved searches", SAVED_SEARCH_COLUMNS)


def export_saved_searches(
    opportunities_df: DataFrame, searches: str, output_dir: str
) -> DataFrame:
    """Overwrite `output_dir/exports` with CSV matches, one `search_id=N` partition per search.

    A search with no matches or an invalid keyword produces a header-only file. Returns
    the exported data read back from CSV.
    """
    searches_df = scan_saved_searches(opportunities_df.sparkSession, searches)
    exports_dir = files.join(output_dir, EXPORTS_FOLDER)
    matches_df = rebalance_for_write(
        match_searches(opportunities_df, searches_df), "search_id", opportunities_df
    )
    return sink_partitioned_csv(
        matches_df, exports_dir, searches_df.select("search_id")
    )


def weekly_alerts(
    spark: SparkSession,
    snapshot: str,
    prior: str,
    searches: str,
    alerts_dir: str,
    day: date,
) -> DataFrame:
    """Match the week's new opportunities to saved searches and write them to `snapshot_day=DAY`.

    A rerun overwrites that day's partition, even if the result is empty. Other partitions are
    left unchanged.
    """
    new_opportunities_df = find_new_opportunities(
        scan_snapshot(spark, snapshot, ALERT_REQUIRED_COLUMNS),
        scan_snapshot(spark, prior, PRIOR_REQUIRED_COLUMNS),
    )
    alerts_df = match_searches(
        new_opportunities_df, scan_saved_searches(spark, searches)
    ).select(*ALERT_COLUMNS)
    return sink_parquet(
        alerts_df, files.join(alerts_dir, f"snapshot_day={day.isoformat()}")
    )
