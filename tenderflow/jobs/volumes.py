"""Store monthly sketches to estimate distinct counts over any period without rescanning."""

from pyspark.sql import DataFrame, SparkSession

from tenderflow.analytics.volumes import COUNTED_KEYS, distinct_counts, monthly_sketches
from tenderflow.sources import files
from tenderflow.sources.sinks import sink_parquet
from tenderflow.sources.snapshots import scan_snapshot

SKETCHES_TABLE = "monthly_sketches.parquet"


def count_volumes(spark: SparkSession, snapshot: str, output_dir: str) -> DataFrame:
    """Overwrite the monthly sketches and use them to estimate distinct counts for each period."""
    raw_df = scan_snapshot(
        spark, snapshot, ["datePublicationDonnees", *COUNTED_KEYS.values()]
    )
    sketches_df = sink_parquet(
        monthly_sketches(raw_df), files.join(output_dir, SKETCHES_TABLE)
    )
    return distinct_counts(sketches_df)
