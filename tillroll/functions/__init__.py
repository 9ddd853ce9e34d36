"""Column expressions shared by the operators: missing markers, dates, money and exact rounding."""

from tillroll.functions.dates import DATE_FORMATS, date_sql, month_start
from tillroll.functions.exact import money_units, round_money, round_ratio
from tillroll.functions.missing import MISSING_MARKERS, null_missing_markers
from tillroll.functions.money import money_sql

__all__ = [
    "DATE_FORMATS",
    "MISSING_MARKERS",
    "date_sql",
    "money_sql",
    "month_start",
    "money_units",
    "null_missing_markers",
    "round_money",
    "round_ratio",
]
