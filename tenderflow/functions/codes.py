"""Column functions for category (CPV) and activity (NAF) codes."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, substring, upper, when


def _leading_digits(code: Column, num_digits: int) -> Column:
    return when(code.rlike(rf"\A[0-9]{{{num_digits}}}"), substring(code, 1, num_digits))


def cpv_division(code: Column) -> Column:
    """Extract the CPV division, or null if the code doesn't start with two digits."""
    return _leading_digits(code, 2)


def cpv_class(code: Column) -> Column:
    """Extract the CPV class, or null if the code doesn't start with four digits."""
    return _leading_digits(code, 4)


def cpv_code(code: Column) -> Column:
    """Extract the eight-digit code without its check digit, or null if truncated or malformed."""
    return _leading_digits(code, 8)


def activity_code(code: Column) -> Column:
    """Normalize an activity code to uppercase without dots, so 12.34q becomes 1234Q."""
    return upper(replace(code, lit("."), lit("")))
