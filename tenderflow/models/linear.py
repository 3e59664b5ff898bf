"""Fit an L2-regularized (ridge) linear model and score rows with it."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, lit, unwrap_udt

from tenderflow.models.features import FEATURES_COLUMN
from tenderflow.sources.scratch import materialize


def score_unlabelled(
    df: DataFrame, estimator: LinearRegression | LogisticRegression, penalty: float
) -> DataFrame:
    """Fit `estimator` on the rows with a `label` and return the rest with a linear `score`.

    `penalty` is relative to the summed training loss rather than the mean, so regularization
    weakens as the data grows. The score is null if there are no labelled rows.
    """
    dataset = materialize(df, "features")
    labelled = dataset.filter("label IS NOT NULL")
    unlabelled = dataset.filter("label IS NULL")
    num_labelled = labelled.count()
    if not num_labelled:
        return unlabelled.withColumn("score", lit(None).cast("double"))
    estimator = estimator.copy().setParams(
        featuresCol=FEATURES_COLUMN,
        regParam=penalty / num_labelled,
        standardization=False,
    )
    model = estimator.fit(labelled)

    # Send only the coefficients to the executors. The fitted model's training summary references
    # the SparkSession, which isn't always serializable.
    scaler = ElementwiseProduct(
        scalingVec=model.coefficients, inputCol=FEATURES_COLUMN, outputCol="_terms"
    )
    terms = unwrap_udt("_terms")["values"]
    score = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
    return scaler.transform(unlabelled).withColumn("score", score).drop("_terms")
