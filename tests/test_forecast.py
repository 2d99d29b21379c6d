"""Forecasts are closer to what happened than simple rules are, and never look ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from vendora.operators.forecast import demand_forecast, purchase_propensity
from vendora.plans.customers import PURCHASE_PROPENSITY_SQL
from vendora.plans.medallion import silver_from_inputs
from vendora.sources.tables import Inputs


def test_forecast_beats_repeating_last_month(spark):
    silver = silver_from_inputs(Inputs(spark, data_dir("sf0.01"))).persist()
    as_of = dt.date(2024, 6, 3)
    sold = silver.where((F.col("data") >= as_of) & (F.col("data") < as_of + dt.timedelta(days=28)))
    sold = sold.groupBy("id_produto").agg(F.coalesce(F.sum("quantidade"), F.lit(0)).alias("real"))
    joined = demand_forecast(silver, as_of).join(sold, "id_produto", "left").fillna(0, ["real"])
    ours, naive = joined.agg(
        F.sum(F.abs(F.col("unidades_previstas") - F.col("real"))), F.sum(F.abs(F.col("unidades_28d") - F.col("real")))
    ).first()
    assert ours < 0.9 * naive
    assert joined.where("unidades_previstas is null or unidades_previstas < 0").isEmpty()
    later = silver.where(F.col("data") >= as_of)
    assert sorted(demand_forecast(silver, as_of).collect()) == sorted(demand_forecast(silver.union(later), as_of).collect())
    silver.unpersist()


def test_propensity_beats_the_share_of_recent_and_other_customers(spark, duck):
    """The rule it is compared with even knows how many of each group did buy."""
    silver = silver_from_inputs(Inputs(spark, data_dir("sf0.01"))).persist()
    as_of = dt.date(2024, 6, 3)
    rows = purchase_propensity(silver, as_of).collect()
    between = lambda start, days: {
        r.id_cliente
        for r in silver.where((F.col("data") >= start) & (F.col("data") < start + dt.timedelta(days))).select("id_cliente").distinct().collect()
    }
    recent, buyers = between(as_of - dt.timedelta(28), 28), between(as_of, 28)
    groups = {True: [], False: []}
    for r in rows:
        groups[r.id_cliente in recent].append(r.id_cliente in buyers)
    rule = sum(sum(g) * (1 - sum(g) / len(g)) for g in groups.values()) / len(rows)
    assert sum((r.probabilidade - (r.id_cliente in buyers)) ** 2 for r in rows) / len(rows) < 0.97 * rule
    assert sorted(purchase_propensity(silver.where(F.col("data") < as_of), as_of).collect()) == sorted(rows)
    sql = PURCHASE_PROPENSITY_SQL.replace("current_date", f"DATE '{as_of}'")
    assert_same_rows(rows, duck("sf0.01").execute(sql).fetchall())
    silver.unpersist()


def test_propensity_without_earlier_customers_is_a_half(spark):
    silver = spark.createDataFrame([(1, dt.date(2024, 6, 2)), (None, dt.date(2024, 6, 1)), (2, None)], "id_cliente long, data date")
    assert [tuple(r) for r in purchase_propensity(silver, dt.date(2024, 6, 3)).collect()] == [(1, 0.5)]
