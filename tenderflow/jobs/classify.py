"""Jobs to train, apply and evaluate the sector classifier."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenderflow.models import sectors
from tenderflow.models.text_classifier import TextClassifier
from tenderflow.operators.cleaning import identified_contracts
from tenderflow.sources import files
from tenderflow.sources.sinks import sink_parquet
from tenderflow.sources.snapshots import scan_snapshot, scan_table


def _write_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    return sink_parquet(df, files.join(output_dir, f"{name}.parquet"))


def train_sectors(spark: SparkSession, labels: str, model_dir: str) -> None:
    """Train the sector classifier on hand-labelled descriptions and save the model."""
    examples = scan_table(spark, labels, "Table of labels", ["objet", "sector"])
    sectors.train_sector_classifier(examples).save(spark, model_dir)


def classify_snapshot(
    spark: SparkSession, snapshot: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Predict each contract's sector with the saved model, then write and return the results."""
    classifier = TextClassifier.load(spark, model_dir)
    raw = scan_snapshot(spark, snapshot, ["uid", "donneesActuelles", "objet"])
    predictions = sectors.classify_sectors(identified_contracts(raw), classifier)
    return _write_table(predictions, output_dir, "sectors")


def measure_sectors(
    spark: SparkSession, labels: str, output_dir: str, cutoff: date
) -> DataFrame:
    """Evaluate the classifier on held-out examples labelled since `cutoff`.

    Writes the predictions, the confusion matrix, and precision and recall per sector. Returns the
    predictions joined with their sector metrics.
    """
    required_cols = ["label_id", "objet", "sector", "labeled_on"]
    examples = scan_table(spark, labels, "Table of labels", required_cols)
    predictions = _write_table(
        sectors.held_out_predictions(examples, cutoff), output_dir, "predictions"
    )
    confusion_matrix = _write_table(
        sectors.confusion_counts(predictions), output_dir, "confusion"
    )
    metrics = _write_table(
        sectors.sector_scores(confusion_matrix), output_dir, "scores"
    )
    return sectors.with_precision_recall(predictions, metrics)
