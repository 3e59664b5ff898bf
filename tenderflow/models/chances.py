"""Predict the probability that a contract is awarded to a small or medium enterprise (SME)."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, floor, log10, when

from tenderflow.functions import apply_column_rule
from tenderflow.functions.numbers import is_expiring
from tenderflow.functions.text import label_key
from tenderflow.models.features import (
    FEATURES_COLUMN,
    category_and_buyer_features,
    log_amount,
    log_duration,
    categorical_tokens,
    with_features,
)
from tenderflow.models.linear import score_unlabelled
from tenderflow.schema import SMALL_FIRM

NUM_HASH_FEATURES = 2**14

# Ridge penalty, as the precision of a normal prior on each token's log-odds.
PRIOR_PRECISION = 10
MAX_ITERATIONS = 20
DECIMALS = 4


def _featurize(contracts: DataFrame) -> DataFrame:
    features = category_and_buyer_features() | {
        "procedure": apply_column_rule(label_key, "procedure"),
        "magnitude": floor(log10("montant")),
    }
    return with_features(
        contracts,
        categorical_tokens(features),
        NUM_HASH_FEATURES,
        [log_amount(), log_duration()],
    )


def sme_win_chance(contracts: DataFrame) -> DataFrame:
    """Score each opportunity (expiring contract) with a logistic regression trained on the rest.

    `held_by_sme` is included for comparison only; an opportunity's incumbent affects no score.
    """
    held_by_sme = col("titulaire_categorie") == SMALL_FIRM
    is_opportunity = is_expiring(col("dureeRestanteMois")).eqNullSafe(True)
    label = when(~is_opportunity, held_by_sme.cast("double"))
    dataset = _featurize(
        contracts.filter(is_opportunity | held_by_sme.isNotNull())
    ).select(
        "uid", held_by_sme.alias("held_by_sme"), FEATURES_COLUMN, label.alias("label")
    )
    estimator = LogisticRegression(family="binomial", maxIter=MAX_ITERATIONS)
    probability = F.round(1 / (1 + exp(-col("score"))), DECIMALS)
    scored = score_unlabelled(dataset, estimator, PRIOR_PRECISION)
    return scored.select("uid", "held_by_sme", probability.alias("chance"))
