"""Build a sparse feature vector from a contract's text, categorical and numeric columns."""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, lit, log, when, zeroifnull

from tenderflow.functions.codes import cpv_class, cpv_code, cpv_division
from tenderflow.functions.dates import MAX_DURATION_MONTHS

FEATURES_COLUMN = "_features"

# Log features are relative to these typical values, which are also imputed for missing values.
TYPICAL_MONTHS = 12
TYPICAL_AMOUNT = 100_000


def categorical_tokens(features: Mapping[str, Column]) -> Column:
    """Build a `name=value` token per feature. Nulls yield `name`, so missingness is encoded too."""
    return array(
        *(concat_ws("=", lit(name), value) for name, value in features.items())
    )


def category_and_buyer_features() -> dict[str, Column]:
    """Return hierarchical category and buyer features, so rare values back off to their parent."""
    code = col("codeCPV")
    return {
        "division": cpv_division(code),
        "class": cpv_class(code),
        "code": cpv_code(code),
        "buyer_kind": col("acheteur_categorie"),
        "buyer": col("acheteur_id"),
    }


def log_duration() -> Column:
    """Return the log of the duration in years, or 0 if it is missing or out of range."""
    months = col("dureeMois")
    valid_months = when(months.between(1, MAX_DURATION_MONTHS), months)
    return zeroifnull(log(valid_months / TYPICAL_MONTHS))


def log_amount() -> Column:
    """Return the log of the cleaned amount relative to TYPICAL_AMOUNT, or 0 if it is missing."""
    return zeroifnull(log(col("montant") / TYPICAL_AMOUNT))


def with_features(
    df: DataFrame,
    tokens: Column,
    num_buckets: int,
    numeric_features: Sequence[Column] = (),
) -> DataFrame:
    """Add FEATURES_COLUMN: `num_buckets` binary hashed token features, then `numeric_features`."""
    hash_col = "_hashed" if numeric_features else FEATURES_COLUMN
    hasher = HashingTF(
        inputCol="_tokens", outputCol=hash_col, numFeatures=num_buckets, binary=True
    )
    hashed = hasher.transform(df.withColumn("_tokens", tokens)).drop("_tokens")
    if not numeric_features:
        return hashed
    numeric_cols = {
        f"_number_{index}": feature for index, feature in enumerate(numeric_features)
    }
    assembler = VectorAssembler(
        inputCols=[hash_col, *numeric_cols], outputCol=FEATURES_COLUMN
    )
    assembled = assembler.transform(hashed.withColumns(numeric_cols)).drop(
        hash_col, *numeric_cols
    )
    # Clear the assembler's per-feature column metadata, which would bloat every query plan.
    return assembled.withMetadata(FEATURES_COLUMN, {})
