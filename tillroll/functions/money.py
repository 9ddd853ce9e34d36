"""Money text such as ``$1,234.50 `` to decimals."""

from __future__ import annotations

MONEY_TYPE = "decimal(12,2)"

# Characters removed from money text, and surrounding white space, as regular expressions.
MONEY_SIGNS = r"[$,]"
OUTER_SPACE = r"^\s+|\s+$"


def money_sql(column_sql: str, money_type: str = MONEY_TYPE) -> str:
    """SQL text: money without ``$``, ``,`` and surrounding white space, as a decimal; NULL if not a number."""
    signs = MONEY_SIGNS.replace("\\", "\\\\")
    space = OUTER_SPACE.replace("\\", "\\\\")
    return f"try_cast(regexp_replace(regexp_replace({column_sql}, '{signs}', ''), '{space}', '') AS {money_type})"
