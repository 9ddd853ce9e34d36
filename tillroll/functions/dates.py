"""Date parsing and month bucketing.

Source dates are text. The accepted layouts are tried in order, and a value that matches
none of them becomes NULL; cleaners fail the job where a required date did not parse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts of the source files: US month/day/year without leading zeros, then ISO.
DATE_FORMATS: tuple[str, ...] = ("M/d/yyyy", "yyyy-MM-dd")


def date_sql(column_sql: str, formats: Sequence[str] = DATE_FORMATS) -> str:
    """SQL text: the first layout that parses ``column_sql``; NULL when none does (impossible days included)."""
    tries = ", ".join(f"try_to_date({column_sql}, '{fmt}')" for fmt in formats)
    return f"coalesce({tries})"


def month_start(col: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(col, "month")
