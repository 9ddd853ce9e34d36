"""Missing-value markers of the source files.

Raw text columns carry missing values as marker strings rather than NULL. Cleaning maps the
exact marker values to NULL: the comparison is case-sensitive and nothing is trimmed, so
``' NA'`` or ``'na'`` stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

# Text values that mean "missing" in the source files (the default NA tokens of the CSV
# reader the files were made for), in the order that reader documents them.
MISSING_MARKERS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def sql_literal(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_name(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def marker_sql(column_sql: str, markers: Iterable[str] = MISSING_MARKERS) -> str:
    """SQL text: NULL where the value equals a marker exactly, else the value."""
    listed = ", ".join(sql_literal(m) for m in markers)
    return f"CASE WHEN {column_sql} IN ({listed}) THEN NULL ELSE {column_sql} END"


def null_missing_markers(
    df: DataFrame,
    markers: Iterable[str] = MISSING_MARKERS,
    keep: Mapping[str, Iterable[str]] | None = None,
) -> DataFrame:
    """Replace missing markers by NULL in every string column of ``df``.

    ``keep`` maps a column name to markers that are real values in that column (for example
    ``{"state_code": ["NA"]}``); those values survive. Non-string columns are untouched, and
    the whole rewrite is one projection; each marker test is a hash-set lookup.
    """
    markers = list(markers)
    keep = {k: set(v) for k, v in (keep or {}).items()}
    exprs = []
    for field in df.schema.fields:
        name = quote_name(field.name)
        if isinstance(field.dataType, StringType):
            own = [m for m in markers if m not in keep.get(field.name, set())]
            exprs.append(f"{marker_sql(name, own)} AS {name}")
        else:
            exprs.append(name)
    return df.selectExpr(*exprs)
