"""Profiling metrics for a raw snapshot, computed before any cleaning or deduplication.

Metrics for all columns share one aggregation, so a wider table doesn't require more passes.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc_nulls_last,
    avg,
    bround,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    expr,
    inline,
    lit,
    map_from_entries,
    posexplode,
    stddev_samp,
    struct,
    substring,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tenderflow.functions.dates import parse_date
from tenderflow.functions.numbers import coerce_numeric, is_expiring
from tenderflow.operators.cleaning import select_present
from tenderflow.operators.quantiles import exact_quantiles
from tenderflow.schema import HORIZON_MONTHS, ROW_NO

# Columns with a higher percentage of missing values are flagged as too sparse to keep.
MAX_MISSING_PERCENT = 70

# Maps each date column to the name prefix of its freshness measures.
DATE_MEASURES = {"datePublicationDonnees": "published", "dateNotification": "notified"}

CATEGORY_COLUMNS = (
    "donneesActuelles",
    "nature",
    "procedure",
    "acheteur_categorie",
    "titulaire_categorie",
)
EXAMPLE_COLUMNS = (
    "uid",
    "objet",
    "acheteur_nom",
    "montant",
    "dureeMois",
    "dureeRestanteMois",
)
DISTRIBUTION_LEVELS = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _normalize_values(df: DataFrame) -> dict[str, Column]:
    """Return a safely quoted expression per column that maps NaN to null and -0.0 to 0.0."""

    def normalize(name: str, dtype: str) -> Column:
        quoted = "`" + name.replace("`", "``") + "`"
        return expr(
            f"nanvl({quoted}, NULL) + 0D" if dtype in ("float", "double") else quoted
        )

    return {name: normalize(name, dtype) for name, dtype in df.dtypes}


def _alias_measures(measures: Mapping[str, Column]) -> Iterable[Column]:
    return (value.alias(name) for name, value in measures.items())


def _expand_per_column(df: DataFrame, agg_df: DataFrame) -> DataFrame:
    """Repeat a one-row aggregate for each column of `df`, with its name, position and type."""
    names, dtypes = (lit(list(values)) for values in zip(*df.dtypes))
    position = col("_index") + 1
    return agg_df.select(posexplode(names).alias("_index", "column_name"), "*").select(
        "column_name",
        position.alias("position"),
        element_at(dtypes, position).alias("data_type"),
        *agg_df.columns,
    )


def profile_shape(df: DataFrame) -> DataFrame:
    """Return each column's name, position and type, with the table's row and column counts."""
    shape_df = df.agg(
        count("*").alias("total_rows"), lit(len(df.columns)).alias("total_columns")
    )
    return _expand_per_column(df, shape_df)


def profile_missing_counts(df: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column. Empty strings don't count as missing."""
    non_null_counts = array(*map(count, _normalize_values(df).values()))
    counts_df = _expand_per_column(
        df, df.agg(count("*").alias("total_rows"), non_null_counts.alias("_filled"))
    )
    missing_count = col("total_rows") - element_at("_filled", col("position"))
    return counts_df.withColumn("missing_rows", missing_count).drop("_filled")


def _percent(part: Column, total: Column) -> Column:
    return try_divide(100 * part, total)


def profile_null_rates(df: DataFrame) -> DataFrame:
    """Return each column's missing percentage, rounded to one decimal, in descending order."""
    rate = bround(_percent(col("missing_rows"), col("total_rows")), 1)
    rates_df = profile_missing_counts(df).select(
        "column_name", rate.alias("missing_pct")
    )
    return rates_df.orderBy(desc("missing_pct"), "column_name")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, missing count, exact distinct count and `too_empty` flag.

    Counts are pre-aggregated by (column, value) before the shuffle, so a frequent value costs one
    row per task, and a column's distinct values are distributed across all tasks.
    """
    string_values = array(
        *(value.cast("string") for value in _normalize_values(df).values())
    )
    is_missing = col("_value").isNull()
    column_counts_df = (
        df.select(posexplode(string_values).alias("_index", "_value"))
        .groupBy("_index", "_value")
        .count()
        .groupBy("_index")
        .agg(
            struct(
                F.sum("count").alias("total_rows"),
                F.sum(when(is_missing, col("count"))).alias("missing_rows"),
                count("_value").alias("distinct_values"),
            ).alias("_counts")
        )
    )
    # Collect the counts into one row so that the columns of an empty table are still listed.
    entries = collect_list(struct(col("_index") + 1, "_counts"))
    profile_df = _expand_per_column(
        df, column_counts_df.agg(map_from_entries(entries).alias("_by_position"))
    )
    counts = try_element_at("_by_position", col("position"))
    count_names = ("total_rows", "missing_rows", "distinct_values")
    is_too_sparse = 100 * col("missing_rows") > MAX_MISSING_PERCENT * col("total_rows")
    return (
        profile_df.withColumns(
            {name: coalesce(counts[name], lit(0)) for name in count_names}
        )
        .withColumn("too_empty", is_too_sparse)
        .drop("_by_position")
    )


def profile_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare the schemas and missing percentages of two snapshots, with one row per column."""

    def profile_snapshot(df: DataFrame, prefix: str) -> DataFrame:
        return profile_missing_counts(df).select(
            "column_name",
            col("data_type").alias(f"{prefix}_type"),
            _percent(col("missing_rows"), col("total_rows")).alias(
                f"{prefix}_missing_pct"
            ),
        )

    status = (
        when(col("old_type").isNull(), "added")
        .when(col("new_type").isNull(), "removed")
        .when(col("old_type") != col("new_type"), "retyped")
        .otherwise("same")
    )
    joined_df = profile_snapshot(old_df, "old").join(
        profile_snapshot(new_df, "new"), "column_name", "full"
    )
    return joined_df.select(
        "column_name",
        status.alias("status"),
        "old_type",
        "new_type",
        "old_missing_pct",
        "new_missing_pct",
    )


def preview_rows(df: DataFrame, n: int = 3) -> DataFrame:
    """Return the first `n` rows in published order.

    The cutoff is computed from the row number column alone, so the full-width scan can skip
    every row group that starts after it.
    """
    max_row_no = df.select(ROW_NO).orderBy(ROW_NO).limit(n).agg(F.max(ROW_NO)).scalar()
    return df.filter(col(ROW_NO) <= max_row_no).orderBy(ROW_NO).limit(n)


def _freshness_aggregates(
    df: DataFrame, columns: Mapping[str, str]
) -> dict[str, Column]:
    return {
        f"{columns[name]}_{suffix}": agg_func(parse_date(col(name)))
        for name in columns
        if name in df.columns
        for suffix, agg_func in (("min", F.min), ("max", F.max))
    }


def profile_freshness(
    df: DataFrame, columns: Mapping[str, str] = DATE_MEASURES
) -> DataFrame:
    """Return the min and max parseable date of each date column present, including placeholders."""
    return df.agg(*_alias_measures(_freshness_aggregates(df, columns)))


def profile_key_cardinality(df: DataFrame, key: str = "uid") -> DataFrame:
    """Count rows and distinct non-null keys, since the row count alone overcounts contracts."""
    return df.agg(
        count("*").alias("total_rows"), count_distinct(key).alias("distinct_keys")
    )


def profile_value_counts(
    df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Count the occurrences of each raw value, including null, in each of the `columns` present."""
    string_columns = [
        col(name).cast("string") for name in columns if name in df.columns
    ]
    return (
        df.select(*string_columns)
        .unpivot([], None, "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("row_count"))
        .orderBy("column_name", desc("row_count"), asc_nulls_last("raw_value"))
    )


def _is_expiring_row(df: DataFrame, months: float) -> Column:
    in_window = is_expiring(col("dureeRestanteMois"), months)
    return (
        in_window & col("donneesActuelles")
        if "donneesActuelles" in df.columns
        else in_window
    )


def profile_expiring(
    df: DataFrame, months: float = HORIZON_MONTHS, n: int = 10
) -> DataFrame:
    """Return the first `n` current rows in the expiry window, with the total count of such rows.

    Co-holders and duplicates are counted. Without a version flag, every row is treated as current.
    """
    expiring_df = df.filter(_is_expiring_row(df, months))
    examples_df = preview_rows(
        select_present(expiring_df, (ROW_NO, *EXAMPLE_COLUMNS)), n
    )
    return examples_df.withColumn("expiring_rows", expiring_df.agg(count("*")).scalar())


def sample_texts(
    df: DataFrame,
    column: str = "objet",
    n: int = 15,
    seed: int = 1,
    max_length: int = 110,
) -> DataFrame:
    """Return excerpts of `n` randomly sampled non-null texts, independent of partitioning."""
    return (
        df.filter(col(column).isNotNull())
        .select(ROW_NO, substring(column, 1, max_length).alias("excerpt"))
        .orderBy(xxhash64(lit(seed), ROW_NO), ROW_NO)
        .limit(n)
    )


def _moments(value: Column) -> dict[str, Column]:
    return {
        "count": count(value),
        "mean": avg(value),
        "std": stddev_samp(value),
        "min": F.min(value),
        "max": F.max(value),
    }


def _select_numeric(df: DataFrame, column: str) -> DataFrame:
    return df.select(coerce_numeric(col(column)).alias("number"))


def _compute_quantiles(df: DataFrame, column: str) -> DataFrame:
    levels = DISTRIBUTION_LEVELS
    return exact_quantiles(_select_numeric(df, column), [], "number", levels).select(
        *levels
    )


def profile_distribution(df: DataFrame, column: str = "montant") -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quantiles of parseable numbers."""
    moments_df = _select_numeric(df, column).agg(
        struct(*_alias_measures(_moments(col("number"))))
    )
    stats_df = _compute_quantiles(df, column).withColumn(
        "_moments", moments_df.scalar()
    )
    return stats_df.select("_moments.*", *DISTRIBUTION_LEVELS)


def profile_nonpositive(df: DataFrame, column: str = "montant") -> DataFrame:
    """Count the values that are zero or negative."""
    return _select_numeric(df, column).agg(
        count_if(col("number") <= 0).alias("nonpositive")
    )


def _single_pass_aggregates(df: DataFrame) -> dict[str, Column]:
    row_count = count("*")
    aggs = {"rows": row_count, "columns": lit(len(df.columns))}
    if "donneesActuelles" in df.columns:
        flag = col("donneesActuelles")
        states = {"true": flag, "false": ~flag, "null": flag.isNull()}
        aggs |= {
            f"flag_{state}": count_if(condition) for state, condition in states.items()
        }
    if "dureeRestanteMois" in df.columns:
        aggs["expiring_rows"] = count_if(_is_expiring_row(df, HORIZON_MONTHS))
    for name, value in _normalize_values(df).items():
        aggs[f"missing_pct:{name}"] = bround(
            _percent(row_count - count(value), row_count), 1
        )
    if "montant" in df.columns:
        amount = coerce_numeric(col("montant"))
        aggs |= {f"amount_{name}": value for name, value in _moments(amount).items()}
        aggs["amount_nonpositive"] = count_if(amount <= 0)
    return aggs


def _aggregate_measures(
    df: DataFrame,
    numeric_aggs: Mapping[str, Column],
    date_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Evaluate aggregates together and unpivot them to (measure, number_value, date_value)."""
    date_aggs, null = date_aggs or {}, lit(None)
    arrays_df = df.agg(
        lit([*numeric_aggs, *date_aggs]).alias("measure"),
        array(*numeric_aggs.values()).cast("array<double>").alias("number_value"),
        array(*[null] * len(numeric_aggs), *date_aggs.values())
        .cast("array<date>")
        .alias("date_value"),
    )
    return arrays_df.select(inline(arrays_zip(*arrays_df.columns)))


def compute_snapshot_measures(df: DataFrame) -> DataFrame:
    """Compute size, null rate, freshness, cardinality, expiry and amount measures, one per row.

    Measures for absent columns are skipped. All columns are scanned once; the distinct count and
    the quantiles each rescan their own column, so that only that column is shuffled.
    """
    measure_dfs = [
        _aggregate_measures(
            df, _single_pass_aggregates(df), _freshness_aggregates(df, DATE_MEASURES)
        )
    ]
    if "uid" in df.columns:
        measure_dfs.append(
            _aggregate_measures(df, {"distinct_uid": count_distinct("uid")})
        )
    if "montant" in df.columns:
        quantiles = {f"amount_{name}": F.max(name) for name in DISTRIBUTION_LEVELS}
        measure_dfs.append(
            _aggregate_measures(_compute_quantiles(df, "montant"), quantiles)
        )
    return reduce(DataFrame.unionByName, measure_dfs)
