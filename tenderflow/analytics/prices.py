"""Price benchmarks, outlier detection and approximate quantiles of contract amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    create_map,
    explode,
    grouping,
    lit,
    percentile_approx,
    when,
)

from tenderflow.functions.codes import cpv_class, cpv_division
from tenderflow.functions.dates import MAX_DURATION_MONTHS
from tenderflow.operators.quantiles import exact_quantiles

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
UPPER_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Multiplier for Tukey's fences, applied to the interquartile range of the log amount.
IQR_MULTIPLIER = 1.5


def _filter_priced_contracts(contracts: DataFrame) -> DataFrame:
    with_cpv_class = contracts.withColumn("cpv_class", cpv_class(col("codeCPV")))
    return with_cpv_class.dropna(subset=["cpv_class", "montant"])


def price_benchmarks(contracts: DataFrame) -> DataFrame:
    """Compute exact amount quartiles and the median monthly price by CPV class and region."""
    market_keys = ["cpv_class", "acheteur_region_nom"]
    duration = col("dureeMois")
    monthly_price = when(
        duration.between(1, MAX_DURATION_MONTHS), col("montant") / duration
    )
    price_by_basis = create_map(lit("whole"), "montant", lit("monthly"), monthly_price)
    prices = _filter_priced_contracts(contracts).select(
        *market_keys, explode(price_by_basis).alias("basis", "price")
    )

    def pivot_metric(basis: str, name: str) -> Column:
        return F.max(when(col("basis") == basis, col(name)))

    return (
        exact_quantiles(prices, [*market_keys, "basis"], "price", QUARTILES)
        .groupBy(*market_keys)
        .agg(
            pivot_metric("whole", "rows").alias("contracts"),
            *(pivot_metric("whole", name).alias(name) for name in QUARTILES),
            pivot_metric("monthly", "p50").alias("monthly_p50"),
        )
    )


def amount_outliers(contracts: DataFrame) -> DataFrame:
    """Return contracts whose amount is an outlier for their CPV class, likely a data entry error.

    A class has four digits, so at most 10,000 rows of quartiles are broadcast.
    """
    amounts = _filter_priced_contracts(contracts).select("uid", "cpv_class", "montant")
    quartiles = exact_quantiles(
        amounts, ["cpv_class"], "montant", {"q1": 0.25, "q3": 0.75}
    )
    amount = col("montant")
    q1 = col("q1")
    q3 = col("q3")
    fence_factor = F.pow(q3 / q1, IQR_MULTIPLIER)
    outlier_side = when(amount < q1 / fence_factor, "low").when(
        amount > q3 * fence_factor, "high"
    )
    return (
        amounts.join(broadcast(quartiles), "cpv_class")
        .select(*amounts.columns, "q1", "q3", outlier_side.alias("side"))
        .dropna(subset=["side"])
    )


def approx_amount_quantiles(
    contracts: DataFrame, rank_error: float = 1e-4
) -> DataFrame:
    """Estimate upper amount quantiles per CPV division and overall ('all') in a single pass.

    Each estimate is an observed amount whose rank is off by at most `rank_error` times the group
    size.
    """
    probabilities = lit(list(UPPER_PERCENTILES.values()))
    estimates = percentile_approx("montant", probabilities, round(1 / rank_error))
    return (
        contracts.dropna(subset=["montant"])
        .withColumn("division", cpv_division(col("codeCPV")))
        .rollup("division")
        .agg(
            grouping("division").alias("_overall"),
            count("*").alias("contracts"),
            F.min("montant").alias("min_amount"),
            *(
                estimates[index].alias(name)
                for index, name in enumerate(UPPER_PERCENTILES)
            ),
            F.max("montant").alias("max_amount"),
        )
        .withColumn(
            "division", when(col("_overall") == 1, "all").otherwise(col("division"))
        )
        .drop("_overall")
    )
