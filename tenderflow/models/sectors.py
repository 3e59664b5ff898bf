"""Predict business sectors and CPV divisions from contract descriptions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, try_divide, when

from tenderflow.functions.codes import cpv_division
from tenderflow.functions.text import strip_html
from tenderflow.models.text_classifier import TextClassifier
from tenderflow.operators.joins import lookup_join
from tenderflow.sources.scratch import materialize


def _strip_description_html(labels: DataFrame) -> DataFrame:
    return labels.withColumn("objet", strip_html(col("objet")))


def train_sector_classifier(labels: DataFrame) -> TextClassifier:
    """Train a classifier on hand-labelled descriptions to predict `sector` from `objet`."""
    return TextClassifier.train(_strip_description_html(labels), "objet", "sector")


def classify_sectors(contracts: DataFrame, classifier: TextClassifier) -> DataFrame:
    """Return each contract's predicted sector and the model's confidence."""
    scored = classifier.predict(contracts.select("uid", "objet"), "objet")
    return scored.select("uid", col("predicted").alias("sector"), "confidence")


def held_out_predictions(labels: DataFrame, cutoff: date) -> DataFrame:
    """Train on rows labelled before `cutoff` and predict those labelled on or after it."""
    valid_labels = labels.dropna(subset=["objet", "sector", "labeled_on"])
    classifier = train_sector_classifier(
        valid_labels.filter(col("labeled_on") < cutoff)
    )
    held_out = _strip_description_html(valid_labels.filter(col("labeled_on") >= cutoff))
    return classifier.predict(held_out, "objet").select(
        "label_id", "sector", "predicted"
    )


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Return the confusion matrix as a count per pair of true and predicted sector."""
    return predictions.groupBy("sector", "predicted").agg(F.count("*").alias("labels"))


def sector_scores(confusion: DataFrame) -> DataFrame:
    """Compute support, prediction count, true positives, precision and recall per sector."""
    count = col("labels")
    is_label = col("_role") == 0
    is_correct = col("sector") == col("predicted")
    return (
        confusion.select(
            "*", posexplode(array("sector", "predicted")).alias("_role", "_name")
        )
        .dropna(subset=["_name"])
        .groupBy(col("_name").alias("sector"))
        .agg(
            F.sum(when(is_label, count).otherwise(0)).alias("labelled"),
            F.sum(when(~is_label, count).otherwise(0)).alias("predictions"),
            F.sum(when(is_label & is_correct, count).otherwise(0)).alias("correct"),
        )
        .withColumn("precision", try_divide("correct", "predictions"))
        .withColumn("recall", try_divide("correct", "labelled"))
    )


def with_precision_recall(predictions: DataFrame, scores: DataFrame) -> DataFrame:
    """Add the predicted sector's precision and the true sector's recall to each prediction."""
    precision = scores.selectExpr(
        "sector AS predicted", "precision AS predicted_precision"
    )
    recall = scores.selectExpr("sector", "recall AS sector_recall")
    scored = lookup_join(predictions, precision, ["predicted"], ["label_id"], "left")
    scored = lookup_join(scored, recall, ["sector"], ["label_id"])
    return scored.select(*predictions.columns, "predicted_precision", "sector_recall")


def impute_cpv_division(contracts: DataFrame, cutoff: date) -> DataFrame:
    """Train on CPV-coded contracts awarded before `cutoff` and predict the division of the rest."""
    division = cpv_division(col("codeCPV"))
    is_train = (division.isNotNull() & (col("dateNotification") < cutoff)).eqNullSafe(
        True
    )
    descriptions = materialize(
        contracts.dropna(subset=["objet"]).select(
            "uid", "objet", division.alias("division"), is_train.alias("is_example")
        ),
        "descriptions",
    )
    classifier = TextClassifier.train(
        descriptions.filter("is_example"), "objet", "division"
    )
    to_predict = descriptions.filter("NOT is_example")
    return classifier.predict(to_predict, "objet").select(
        "uid", "division", "predicted"
    )
