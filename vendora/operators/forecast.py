"""Sales forecasts over Silver."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendora.functions.dates import date_param

#: Days that a forecast covers.
HORIZON = 28
#: Days from which a product's share of all sales is learned.
SHARE_DAYS = 6 * HORIZON
#: Days of purchases by which customers are compared.
HABIT_DAYS = 4 * HORIZON
#: More days with a purchase than this count the same.
MOST_DAYS = 12
#: Weight of the overall share beside a group's own customers.
PRIOR = 5


def demand_forecast(silver: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Units that each product will sell in the 28 days from ``as_of``, learned from the days before it.

    What all products sold in the last 28 days is dealt out by each product's
    share of the last 24 weeks. The total follows the season, while the longer
    share evens out the chance swings of a single product's month. Returns
    unidades_28d, the product's last 28 days, beside unidades_previstas. Lines
    without a product, a date or a quantity count for nothing.
    """
    day = date_param(as_of)
    age = F.datediff(day, F.col("data"))

    def units(days: int):
        return F.coalesce(F.sum(F.when(age <= days, F.col("quantidade"))), F.lit(0)).cast("long")

    past = silver.where(F.col("id_produto").isNotNull() & (F.col("data") < day))
    sold = past.groupBy("id_produto").agg(units(HORIZON).alias("unidades_28d"), units(SHARE_DAYS).alias("_units"))
    total = sold.agg(F.sum("unidades_28d").alias("_month"), F.sum("_units").alias("_all"))  # a single row
    share = F.greatest("_units", F.lit(0)) / F.col("_all")
    forecast = F.when(F.col("_all") > 0, F.greatest("_month", F.lit(0)) * share).otherwise(0.0)
    return sold.crossJoin(total).select("id_produto", "unidades_28d", forecast.alias("unidades_previstas"))


def purchase_propensity(silver: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """How likely each customer is to buy in the 28 days from ``as_of``, learned from the days before it.

    Customers are grouped by the days on which they bought in the last 16 weeks
    and by whether the last four had one. A group's probability is the share of
    buyers, in the last 28 days, among the customers who were in that group
    before them; small groups lean towards the share among all. Without earlier
    customers to learn from it is a half. One row per customer with a dated sale
    before ``as_of``.
    """
    day = date_param(as_of)
    past = silver.where(F.col("id_cliente").isNotNull() & (F.col("data") < day))
    bought = past.select("id_cliente", F.datediff(day, "data").alias("_age")).distinct()

    def group(since: int) -> Column:
        days = lambda n: F.count_if((F.col("_age") > since) & (F.col("_age") <= since + n))
        return 2 * F.least(days(HABIT_DAYS), F.lit(MOST_DAYS)) + F.when(days(HORIZON) > 0, 1).otherwise(0)

    customers = bought.groupBy("id_cliente").agg(
        group(0).alias("_group"),
        group(HORIZON).alias("_before"),
        (F.max("_age") > HORIZON).alias("_known"),
        F.when(F.min("_age") <= HORIZON, 1).otherwise(0).alias("_bought"),
    )
    learned = customers.where("_known").groupBy(F.col("_before").alias("_group")).agg(
        F.count("*").alias("_n"), F.sum("_bought").alias("_buyers")
    )
    overall = learned.agg(F.coalesce(F.sum("_buyers") / F.sum("_n"), F.lit(0.5)).alias("_share"))  # a single row
    buyers, n = (F.coalesce(c, F.lit(0)) for c in ("_buyers", "_n"))
    # At most 2 * MOST_DAYS + 2 groups.
    return customers.join(F.broadcast(learned), "_group", "left").crossJoin(overall).select(
        "id_cliente", ((buyers + PRIOR * F.col("_share")) / (n + PRIOR)).alias("probabilidade")
    )
