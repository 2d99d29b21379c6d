"""Money expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_revenue(quantity: str = "quantidade", price: str = "preco_unitario") -> Column:
    """Value of one sale line: units times unit price, NULL when either is NULL.

    Summing it skips the NULL lines and gives NULL when there is no line with
    both values, which is the revenue rule of every report.
    """
    return F.col(quantity) * F.col(price)


def exact_sum(value: Column) -> Column:
    """Order-independent sum of money values, each kept to six decimal places."""
    return F.sum(value.cast("decimal(38,6)"))


def money_sum(value: Column) -> Column:
    """``exact_sum`` as a double: the same total, to the last digit, in whatever order rows are added."""
    return exact_sum(value).cast("double")


def ratio_half_up(total: Column, count: Column, places: int = 2) -> Column:
    """``total / count`` rounded half away from zero to ``places`` decimals, computed exactly.

    ``total`` is an exact decimal sum (see ``exact_sum``). Working in integer
    micro-units makes the rounding independent of floating-point summation
    order, so a ticket of exactly x.xx5 always rounds up. NULL when ``count``
    is 0 or ``total`` is NULL.
    """
    units = (F.abs(total) * 10**6).cast("decimal(38,0)")
    step = F.lit(10 ** (6 - places)).cast("decimal(38,0)") * count.cast("decimal(38,0)")
    numerator = units * 2 + step
    denominator = step * 2
    rounded = (numerator - F.pmod(numerator, denominator)) / denominator
    value = (F.signum(total) * rounded.cast("double")) / 10**places
    return F.when(count > 0, value)
