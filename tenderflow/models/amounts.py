"""Estimate a contract's amount from its category, duration, description and buyer."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, exp, log, when

from tenderflow.functions import apply_column_rule
from tenderflow.functions.text import words
from tenderflow.models.features import (
    FEATURES_COLUMN,
    category_and_buyer_features,
    log_duration,
    categorical_tokens,
    with_features,
)
from tenderflow.models.linear import score_unlabelled
from tenderflow.schema import MAX_AMOUNT, MIN_AMOUNT

NUM_HASH_FEATURES = 2**14

# Ridge penalty: a token's coefficient shrinks by half if it appears in only this many contracts.
PRIOR_CONTRACTS = 10
MAX_ITERATIONS = 20


def _featurize(contracts: DataFrame) -> DataFrame:
    tokens = concat(
        categorical_tokens(category_and_buyer_features()),
        apply_column_rule(words, "objet"),
    )
    return with_features(contracts, tokens, NUM_HASH_FEATURES, [log_duration()])


def estimate_amounts(contracts: DataFrame, cutoff: date) -> DataFrame:
    """Train on priced contracts awarded before `cutoff` and predict an `estimate` for the rest.

    The model is a ridge regression on the log amount. Estimates are rounded to whole euros.
    """
    label = when(col("dateNotification") < cutoff, log("montant"))
    dataset = _featurize(contracts).select(
        "uid", "montant", FEATURES_COLUMN, label.alias("label")
    )
    estimator = LinearRegression(solver="l-bfgs", maxIter=MAX_ITERATIONS)
    amount = F.round(exp("score"))
    estimate = (
        when(amount < MIN_AMOUNT, MIN_AMOUNT)
        .when(amount > MAX_AMOUNT, MAX_AMOUNT)
        .otherwise(amount)
    )
    scored = score_unlabelled(dataset, estimator, PRIOR_CONTRACTS)
    return scored.select("uid", "montant", estimate.alias("estimate"))
