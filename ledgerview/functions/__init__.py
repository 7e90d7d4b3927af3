"""Column expressions: exact money, line amounts, names and calendar dates."""

from ledgerview.functions.expressions import (
    calendar_date,
    calendar_quarter,
    calendar_year,
    date_from_text,
    fraction,
    full_name,
    in_year,
    line_amount,
    money,
    sum_amount,
)

__all__ = [
    "calendar_date",
    "calendar_quarter",
    "calendar_year",
    "date_from_text",
    "fraction",
    "full_name",
    "in_year",
    "line_amount",
    "money",
    "sum_amount",
]
