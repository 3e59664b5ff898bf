"""Classify descriptions using word unigrams and bigrams.

The model is complement naive Bayes (Rennie et al., "Tackling the Poor Assumptions of Naive Bayes
Text Classifiers", 2003), which is robust to class imbalance. Training is a single aggregation of
integer counts, so the model is deterministic regardless of partitioning.
"""

import json
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, col, concat, get, lit, when

from tenderflow.errors import InputError
from tenderflow.functions import apply_column_rule
from tenderflow.functions.text import word_bigrams, words
from tenderflow.models.features import FEATURES_COLUMN, with_features
from tenderflow.sources import files

# These limit the size of the model, which every task holds: 8 bytes per class per feature.
NUM_HASH_FEATURES = 2**15
MAX_CLASSES = 1000

# Labels are written last, inside the weights folder, so an interrupted save can't mismatch the two.
_WEIGHTS_FOLDER = "classifier"
_LABELS_FILE = f"{_WEIGHTS_FOLDER}/labels.json"


def _featurize(df: DataFrame, text_col: str) -> DataFrame:
    tokenized = df.withColumn("_words", apply_column_rule(words, text_col))
    tokens = concat("_words", word_bigrams(col("_words")))
    return with_features(tokenized, tokens, NUM_HASH_FEATURES).drop("_words")


@dataclass(frozen=True)
class TextClassifier:
    """A trained classifier. If the training set was empty, it has no labels and predicts null."""

    labels: list[str]
    model: NaiveBayesModel | None

    @classmethod
    def train(cls, examples: DataFrame, text_col: str, label_col: str) -> Self:
        """Train on all rows with a text and label, including duplicates and conflicting labels."""
        valid = examples.select(text_col, label_col).dropna()
        labels = sorted(
            row[0] for row in valid.select(label_col).distinct().take(MAX_CLASSES + 1)
        )
        if len(labels) > MAX_CLASSES:
            raise InputError(f"Column {label_col} has more than {MAX_CLASSES} classes.")
        if not labels:
            return cls(labels, None)
        # Duplicates are common, so tokenize each distinct example once and weight it by its count.
        class_index = array_position(lit(labels), col(label_col)) - 1
        weighted_examples = valid.groupBy(text_col, class_index.alias("_class")).count()
        estimator = NaiveBayes(
            featuresCol=FEATURES_COLUMN,
            labelCol="_class",
            weightCol="count",
            modelType="complement",
        )
        return cls(labels, estimator.fit(_featurize(weighted_examples, text_col)))

    def predict(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add `predicted` and its `confidence` in [0, 1]; both are null for a null text."""
        if self.model is None:
            return df.selectExpr(
                "*", "string(NULL) AS predicted", "double(NULL) AS confidence"
            )
        has_text = col(text_col).isNotNull()
        label = get(lit(self.labels), col("prediction").cast("int"))
        confidence = array_max(vector_to_array(col("probability")))
        return self.model.transform(_featurize(df, text_col)).select(
            *df.columns,
            when(has_text, label).alias("predicted"),
            when(has_text, confidence).alias("confidence"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to `path`, overwriting any existing one."""
        if self.model is not None:
            self.model.write().overwrite().save(files.join(path, _WEIGHTS_FOLDER))
        files.write_text(spark, files.join(path, _LABELS_FILE), json.dumps(self.labels))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a classifier written by `save`."""
        labels_file = files.join(path, _LABELS_FILE)
        if not files.exists(spark, labels_file):
            raise InputError(f"No trained model in {path}")
        labels = json.loads(files.read_text(spark, labels_file))
        model = (
            NaiveBayesModel.load(files.join(path, _WEIGHTS_FOLDER)) if labels else None
        )
        return cls(labels, model)
