"""Match date expressions. The `date` column is an unvalidated string, so it may hold any value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, year

# Default date range for the best-team and strike-rate reports.
REPORT_START = "2019-01-01"
REPORT_END = "2019-12-31"

# The calendar has no year 0, and a cast alone would also accept formats like 2019-7-4.
_STRICT_DATE_SQL = (
    r"if(`date` RLIKE r'^(?!0000)\d{4}-\d{2}-\d{2}\z', try_cast(`date` AS date), NULL)"
)


def match_day() -> Column:
    """Parse `date`, returning null unless it is a valid date in strict yyyy-MM-dd format."""
    return expr(_STRICT_DATE_SQL)


def match_year() -> Column:
    """Return the calendar year of `match_day`, which may differ from the season year."""
    return year(match_day())


def is_dated() -> Column:
    """Return whether the match has a valid date."""
    return match_day().isNotNull()


def played_between(start: str, end: str) -> Column:
    """Return whether `date` is in the inclusive range. Compares strings to allow Parquet predicate pushdown."""
    return col("date").between(start, end)
