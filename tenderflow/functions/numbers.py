"""Column functions for amounts and durations. Invalid values never raise, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, typeof, when

from tenderflow.schema import HORIZON_MONTHS, MAX_AMOUNT, MIN_AMOUNT

# A cast alone would also accept Java literals such as 12d, 0x1p3 and NaN.
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return nanvl(value, lit(None).cast("double"))


def _as_double(value: Column) -> Column:
    """Parse strings strictly and cast other types. The optimizer prunes the unused branch."""
    number = value.try_cast("double")
    is_finite_decimal = value.cast("string").rlike(DECIMAL_PATTERN) & (
        F.abs(number) < float("inf")
    )
    return when(typeof(value) == "string", when(is_finite_decimal, number)).otherwise(
        number
    )


def coerce_numeric(value: Column) -> Column:
    """Convert to double, returning null for NaN and for strings that are not finite decimals."""
    return nan_to_null(_as_double(value))


def null_out_of_range(
    value: Column, lo: float = MIN_AMOUNT, hi: float = MAX_AMOUNT
) -> Column:
    """Replace values outside [lo, hi] with null."""
    return when(value.between(lo, hi), value)


def is_out_of_range(
    value: Column, lo: float = MIN_AMOUNT, hi: float = MAX_AMOUNT
) -> Column:
    """Check whether a raw amount is outside [lo, hi]. Return null if it is not numeric."""
    return ~coerce_numeric(value).between(lo, hi)


def repair_amount(value: Column) -> Column:
    """Parse a raw amount in euros, returning null if it is invalid or out of range."""
    return null_out_of_range(_as_double(value))


def repair_months(value: Column) -> Column:
    """Convert months to double, parsing strings and preserving numeric values, including NaN."""
    return _as_double(value)


def is_expiring(months_left: Column, months: float = HORIZON_MONTHS) -> Column:
    """Check whether a contract is active and expires within `months`. Null and NaN never match.

    On a numeric column this is a simple range predicate that is pushed down to the Parquet scan.
    """
    remaining = _as_double(months_left)
    return (remaining > 0) & (remaining <= months)


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0.0))
