"""Approximate distinct contracts, buyers and holders per period, from mergeable HLL sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring,
    trunc,
    when,
    xxhash64,
)

COUNTED_KEYS = {"contracts": "uid", "buyers": "acheteur_id", "holders": "titulaire_id"}

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def monthly_sketches(raw: DataFrame) -> DataFrame:
    """Compute the exact row count and a sketch per key for each publication `month`, even null."""

    def build_sketch(key: str) -> Column:
        # Hash the keys because HLL sketches skip empty strings, which are valid values here.
        return hll_sketch_agg(
            when(col(key).isNotNull(), xxhash64(key)), SKETCH_PRECISION
        )

    return raw.groupBy(trunc("datePublicationDonnees", "month").alias("month")).agg(
        count("*").alias("row_count"),
        *(build_sketch(key).alias(name) for name, key in COUNTED_KEYS.items()),
    )


def distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct counts per month, year, 'unknown' date and 'all'."""
    date_str = col("month").cast("string")
    periods = array(
        coalesce(substring(date_str, 1, 7), lit("unknown")),
        substring(date_str, 1, 4),
        lit("all"),
    )
    return (
        sketches.withColumn("period", explode(periods))
        .dropna(subset=["period"])
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in COUNTED_KEYS
            ),
        )
    )
