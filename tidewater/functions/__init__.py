"""Column-level functions: parsers for untyped drop fields, text rules, calendars."""

from tidewater.functions.calendar import calendar_columns, year_month
from tidewater.functions.parsing import (
    clean_id,
    money_text,
    parse_money,
    parse_quantity,
    parse_timestamp,
)
from tidewater.functions.text import (
    clean_text,
    fold_lookalikes,
    parse_flag,
    row_json,
    standardize_columns,
    strip,
)

__all__ = [
    "calendar_columns",
    "clean_id",
    "clean_text",
    "fold_lookalikes",
    "money_text",
    "parse_flag",
    "parse_money",
    "parse_quantity",
    "parse_timestamp",
    "row_json",
    "standardize_columns",
    "strip",
    "year_month",
]
