"""Machine learning queries over contract descriptions and historical awards."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenderflow.analytics import themes
from tenderflow.jobs import classify
from tenderflow.jobs.enrich import enrich, load_scripted_model
from tenderflow.models import amounts, chances, sectors
from tenderflow.plans import tables
from tenderflow.sources.scratch import new_scratch_path

# Train/test split dates: models are trained on earlier data and evaluated on the rest.
LABELS_HELD_OUT_FROM = date(2026, 7, 1)
AWARDS_HELD_OUT_FROM = date(2026, 1, 1)


def classify_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the sector classifier, then write and return each contract's prediction."""
    model_dir = new_scratch_path(spark, "sector-model")
    classify.train_sectors(
        spark, tables.path(data_dir, tables.SECTOR_LABELS), model_dir
    )
    snapshot_path = tables.path(data_dir, tables.SNAPSHOT)
    return classify.classify_snapshot(
        spark, snapshot_path, model_dir, new_scratch_path(spark, "sectors")
    )


def measure_sector_classifier(
    spark: SparkSession, data_dir: str, held_out_from: date = LABELS_HELD_OUT_FROM
) -> DataFrame:
    """Evaluate the sector classifier on the holdout set and return its predictions and scores."""
    labels_path = tables.path(data_dir, tables.SECTOR_LABELS)
    output_dir = new_scratch_path(spark, "scores")
    return classify.measure_sectors(spark, labels_path, output_dir, held_out_from)


def impute_cpv_division(
    spark: SparkSession, data_dir: str, held_out_from: date = AWARDS_HELD_OUT_FROM
) -> DataFrame:
    """Predict the CPV division from the description for uncoded and holdout contracts."""
    return sectors.impute_cpv_division(tables.contracts(spark, data_dir), held_out_from)


def estimate_amounts(
    spark: SparkSession, data_dir: str, held_out_from: date = AWARDS_HELD_OUT_FROM
) -> DataFrame:
    """Impute missing contract amounts and predict holdout amounts for validation."""
    return amounts.estimate_amounts(tables.contracts(spark, data_dir), held_out_from)


def sme_win_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each opportunity, the probability that an SME wins a similar contract."""
    return chances.sme_win_chance(tables.contracts(spark, data_dir))


def description_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring topics from descriptions as candidate sectors and keywords."""
    return themes.description_themes(tables.contracts(spark, data_dir))


def language_model_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify descriptions in the prior and current snapshots and return the current results.

    The second run is incremental: it only sends new and previously failed descriptions. Requests
    go through the real client, with responses replayed from the recorded replies table.
    """
    store_dir = new_scratch_path(spark, "enrichment")
    replies_path = tables.path(data_dir, tables.MODEL_REPLIES)
    snapshot_dates = {
        tables.PRIOR_SNAPSHOT: tables.PRIOR_SNAPSHOT_DAY,
        tables.SNAPSHOT: tables.SNAPSHOT_DAY,
    }
    for run_no, (table_name, snapshot_date) in enumerate(
        snapshot_dates.items(), start=1
    ):
        model = load_scripted_model(spark, replies_path, run_no)
        classified_df = enrich(
            spark, tables.path(data_dir, table_name), store_dir, model, snapshot_date
        )
    return classified_df
