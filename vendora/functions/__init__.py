"""Column expressions built only from Spark's built-in functions."""

from vendora.functions.dates import (
    date_from_parts,
    date_from_parts_lenient,
    month_start,
    time_of_day,
    valid_time_text,
)
from vendora.functions.money import exact_sum, line_revenue, money_sum, ratio_half_up

__all__ = [
    "date_from_parts",
    "date_from_parts_lenient",
    "month_start",
    "time_of_day",
    "valid_time_text",
    "line_revenue",
    "money_sum",
    "exact_sum",
    "ratio_half_up",
]
