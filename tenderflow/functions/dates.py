"""Column functions for dates, which are strings, dates or timestamps depending on the schema."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import add_months, substring, when

from tenderflow.schema import PLACEHOLDER_DATES

# A cast alone would also accept 2024-05, 2024-5-1 and the year 0000.
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Longer durations are treated as data entry errors.
MAX_DURATION_MONTHS = 1200
DAYS_PER_MONTH = 365.25 / 12


def _date_prefix(value: Column) -> Column:
    return substring(value.cast("string"), 1, 10)


def parse_date(value: Column) -> Column:
    """Parse the first ten characters as strict yyyy-MM-dd, else null. Placeholders are kept."""
    date_str = _date_prefix(value)
    return when(date_str.rlike(ISO_DATE_PATTERN), date_str.try_cast("date"))


def is_placeholder_date(
    value: Column, placeholders: Sequence[str] = PLACEHOLDER_DATES
) -> Column:
    """Check whether the value starts with a placeholder date that represents a missing value."""
    return _date_prefix(value).isin(*placeholders)


def repair_dates(
    value: Column, placeholders: Sequence[str] = PLACEHOLDER_DATES
) -> Column:
    """Parse the value as a date, returning null if it is invalid or a placeholder."""
    return when(~is_placeholder_date(value, placeholders), parse_date(value))


def end_date(start: Column, months: Column, min_months: float = 0) -> Column:
    """Add whole calendar months to `start`, returning null if the duration is out of range."""
    is_valid_duration = months.between(min_months, MAX_DURATION_MONTHS)
    return add_months(start, when(is_valid_duration, months).cast("int"))
