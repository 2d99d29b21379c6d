"""Lookups, bitmaps, content checks, state history and mistyped names on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vendora.operators.audience import customers_by_period
from vendora.operators.lookup import lookup
from vendora.operators.quality import compare_rows, unusual_volume
from vendora.operators.reports import top_products_month, top_products_per_category
from vendora.operators.spelling import nearest_names
from vendora.operators.state_history import with_state_at_sale
from vendora.plans import upkeep
from vendora.plans.layers import read_layer
from vendora.plans.medallion import silver_from_inputs
from vendora.schemas import SILVER_SCHEMA
from vendora.sources.tables import Inputs

DAY = dt.date(2024, 3, 4)  # a Monday


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_frequent_dictionary_keys_are_split(spark):
    """One key holds most rows and the dictionary is too large to send around."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        key = F.when(F.col("id") % 10 < 7, "frequent").otherwise(F.concat(F.lit("k"), F.col("id") % 900))
        rows = spark.range(200_000, numPartitions=16).select("id", key.alias("name"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
        words = spark.range(1000).select(F.concat(F.lit("k"), "id").alias("name"), F.col("id").alias("value"))
        words = words.union(spark.createDataFrame([("frequent", -1), ("frequent", 5)], "name string, value long"))
        joined = lookup(rows, words, "name", "name", ["value"], prefix="found_")
        result = joined.groupBy("found_value").agg(F.count("text").alias("n"), F.max("text"))
        counts = {r.found_value: r.n for r in result.collect()}
        assert counts[-1] == 140_000 and sum(counts.values()) == 200_000 and None not in counts
        assert "isSkew=true" in _plan(result) or "skew=true" in _plan(result)
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_renewed_dates_add_up_with_the_others(spark, tmp_path):
    rng = random.Random(3)
    rows = [(rng.choice([DAY + dt.timedelta(k) for k in range(12)] + [None]), rng.choice(["Sul", "Norte", None]), rng.choice([None, *range(40)])) for _ in range(600)]
    kind = "data date, regiao_cliente string, id_cliente long"
    before = spark.createDataFrame([r for r in rows if r[0] != DAY] + [(DAY, "Sul", 999), (None, "Sul", 7)], kind)
    after = [r if r[0] != DAY + dt.timedelta(3) else (DAY, "Leste", 5000) for r in rows]
    upkeep.write_customer_bitmaps(spark, before, f"{tmp_path}/a")
    renewed = upkeep.write_customer_bitmaps(spark, spark.createDataFrame(after, kind), f"{tmp_path}/a", [DAY, DAY + dt.timedelta(3), None])
    anew = upkeep.write_customer_bitmaps(spark, spark.createDataFrame(after, kind), f"{tmp_path}/b")
    figures = lambda maps: {tuple(r) for r in customers_by_period(maps).collect()}
    expected = {}
    for day, region, customer in after:
        for name, start in (("dia", day), ("semana", day and day - dt.timedelta(day.weekday())), ("mes", day and day.replace(day=1))):
            expected.setdefault((name, start, region), set()).add(customer)
    assert figures(renewed) == figures(anew) == {(*k, len(v - {None})) for k, v in expected.items()}


def test_one_row_swapped_for_another_is_noticed(spark):
    rows = [(DAY, "a", 1.5), (DAY, "a", 1.5), (DAY, "b", None), (None, None, 2.0), (dt.date(2024, 3, 5), None, 1.0)]
    swapped = [(DAY, "a", 1.5), (DAY, "b", None), (DAY, "b", None), (None, None, 2.0), (dt.date(2024, 3, 6), None, 1.0)]
    frame = lambda r: spark.createDataFrame(r, "data date, x string, y double")
    assert all(r.iguais and not r.faltam and not r.sobram for r in compare_rows(frame(rows), frame(rows[::-1])).collect())
    got = {r.data: tuple(r)[1:] for r in compare_rows(frame(rows), frame(swapped)).collect()}
    assert got == {DAY: (3, 3, 1, 1, False), None: (1, 1, 0, 0, True), dt.date(2024, 3, 5): (1, 0, 1, 0, False), dt.date(2024, 3, 6): (0, 1, 0, 1, False)}
    moved = compare_rows(frame([(DAY, None, 1.0)]).select("data", F.lit("q").alias("x"), F.lit(None).cast("string").alias("y")),
                         frame([(DAY, None, 1.0)]).select("data", F.lit(None).cast("string").alias("x"), F.lit("q").alias("y")))
    assert not moved.first().iguais


def test_state_at_sale_equals_looking_back(spark):
    rng = random.Random(5)
    hour = lambda h: dt.datetime(1970, 1, 1, h)
    rows = [
        (k, rng.choice([None, *[DAY + dt.timedelta(d) for d in range(4)]]), rng.choice([None, hour(8), hour(9)]), rng.choice([None, 1, 1, 1, 2, 3]), rng.choice([None, None, "SP", "RJ", "AC"]))
        for k in range(400)
    ]
    got = with_state_at_sale(spark.createDataFrame(rows, "id_venda long, data date, horario timestamp, id_cliente long, uf_cliente string"))
    order = lambda r: (r[1], r[2] is not None, r[2] or hour(0))
    for row in got.collect():
        known = [r for r in rows if None not in (r[1], r[3], r[4]) and row.id_cliente == r[3] and row.data and order(r) <= order(row)]
        latest = [r[4] for r in known if order(r) == max(map(order, known))]
        assert row.uf_na_venda == (row.uf_cliente or min(latest, default=None))
    assert got.count() == len(rows)


def test_mistyped_names_find_their_value(spark):
    names = spark.createDataFrame([("São Paulo", "SP"), ("Pará", "PA"), ("Paraná", "PR"), ("Paraíba", "PB"), ("Acre", "AC")], "n string, v string")
    texts = ["Sao Paolo", "SÃO  PAULO", "sp", "Parab", "Pára", "Parana ", "Acer", "", None, "x" * 700, "Parána!", "São Paul", "São Pol"]
    got = nearest_names(spark.createDataFrame([(t,) for t in texts * 2], "t string"), names, names.select("v", F.col("v").alias("w")))
    assert {r.texto: (r.valor, r.edicoes) for r in got.collect()} == {
        "Sao Paolo": ("SP", 1), "SÃO  PAULO": ("SP", 0), "sp": ("SP", 0), "Parab": ("PA", 1), "Pára": ("PA", 0),
        "Parana ": ("PR", 0), "Acer": ("AC", 2), "Parána!": ("PR", 1), "São Paul": ("SP", 1),
    }


def test_doubled_and_lost_loads_are_flagged(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(k) for k in range(100)]
    rows = [(d, 1000 + 100 * d.weekday() + k % 7) for k, d in enumerate(days)]
    rows[80], rows[90] = (days[80], 2 * rows[80][1]), (days[90], 30)
    counts = spark.createDataFrame([r for r in rows if r[0] != days[95]], "data date, linhas long")
    got = {r.data: r.situacao for r in unusual_volume(counts, days[60], days[99]).collect()}
    assert {d: s for d, s in got.items() if s != "normal"} == {days[80]: "muito", days[90]: "pouco", days[95]: "pouco"}
    assert len(got) == 40


def test_searches_read_few_rows(spark, tmp_path):
    silver = silver_from_inputs(Inputs(spark, data_dir("sf0.01"))).checkpoint()
    upkeep.write_search_layer(silver, str(tmp_path))
    stored = read_layer(spark, str(tmp_path), SILVER_SCHEMA)
    sale = silver.agg(F.min("id_venda")).first()[0]
    customer = silver.groupBy("id_cliente").count().dropna().orderBy("count", "id_cliente").first()[0]
    found = upkeep.find_sales(stored, [sale, None, sale, -5], [customer])
    rows = found.collect()
    expected = silver.where((F.col("id_venda") == sale) | (F.col("id_cliente") == customer)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, expected)) and upkeep.find_sales(stored, [], [None]).count() == 0
    plan = found._jdf.queryExecution().executedPlan()
    scans = [plan.collectLeaves().apply(k) for k in range(plan.collectLeaves().size())]
    assert sum(s.metrics().apply("numOutputRows").value() for s in scans) < 0.05 * silver.count()


@pytest.mark.parametrize("seed", range(3))
def test_equal_totals_rank_by_name(spark, seed):
    """The same amounts in another order add up to other doubles: 0.1 + 0.2 + 0.3 differs from 0.3 + 0.2 + 0.1."""
    rows = [(DAY, "c", name, 1, price, 1) for name, prices in (("b", [0.1, 0.2, 0.3]), ("a", [0.3, 0.2, 0.1]), ("z", [0.7])) for price in prices]
    random.Random(seed).shuffle(rows)
    silver = spark.createDataFrame(rows, "data date, categoria_produto string, produto string, quantidade int, preco_unitario double, id_venda long")
    assert [r.produto for r in top_products_per_category(silver.repartition(3)).orderBy("posicao").collect()] == ["z", "a", "b"]
    gold = silver.selectExpr("data", "categoria_produto", "produto", "preco_unitario as faturamento_total", "1 as total_itens_vendidos", "1 as qtd_pedidos")
    assert [r.produto for r in top_products_month(gold.repartition(3), DAY).collect()] == ["z", "a", "b"]
