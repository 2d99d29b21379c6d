"""Cleansing rules on hand-made edge rows (all values invented for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vendora.functions.dates import date_from_parts, date_from_parts_lenient, time_of_day
from vendora.operators.cleanse import (
    ContractError,
    EmptyDatasetError,
    impute_categories,
    recode_states,
    require_rows,
    to_silver,
)
from vendora.operators.kpis import gold_daily_kpis
from tests.conftest import assert_same_rows
from vendora.plans.cleansing import parse_sale_time
from vendora.schemas import BRONZE_SCHEMA, SILVER_COLUMNS

STATES = [("São Paulo", "SP", "Sudeste"), ("Pará", "PA", "Norte"), ("Mato Grosso", "MT", "Centro-Oeste"),
          ("Mato Grosso do Sul", "MS", "Centro-Oeste")]
PRODUCTS = [("Notebook", "Eletrônicos", 1), ("Tablet", "Eletrônicos", 2), ('Smart TV 55"', "Eletrônicos", 3),
            ("Geladeira", "Eletrodomésticos", 4), ("Frigobar", "Eletrodomésticos", 5)]

# (ID_venda, Ano, Mes, Dia, Horario, Produto, Categoria, Quantidade, Preco, UF)
EDGE = [
    (1, 2024, 1, 5, "13:45:10", "Notebook", "Eletrônicos", 2, 100.0, "São Paulo"),
    (1, 2024, 1, 5, "13:45:10", "Notebook", None, 1, 100.0, "São Paulo"),
    (2, 2024, 1, 5, "00:00:00", "Notebook", "Outros", 1, 50.0, "Pará"),
    (3, 2024, 2, 29, "23:59:59", "Drone", None, 3, 10.1, "SP"),
    (4, 2023, 2, 29, "25:61:00", "Geladeira", "", 1, 900.0, "Sao Paulo"),
    (5, 2024, 3, None, "9:05:00", "Tablet", None, None, 20.0, "Mato Grosso do Sul"),
    (6, 2024, None, 7, None, 'Smart TV 55"', None, 1, None, None),
    (None, 2024, 1, 6, "08:00:00", "Frigobar", None, -1, 30.0, "Mato Grosso"),
    (7, 2024, 1, 8, "10:00:00", "Tablet", None, 3000000000, 1.0, " São Paulo"),
]


def _bronze(spark, rows=EDGE):
    full = []
    for (vid, y, m, d, h, prod, cat, q, p, uf) in rows:
        full.append((vid, y, m, d, h, "Site", "Direto", 1, prod, cat, p, q, "Pix", 10, "Ana", "F", 30,
                     "Cidade", uf, "Sudeste", 5))
    return spark.createDataFrame(full, BRONZE_SCHEMA)


@pytest.fixture()
def dicts(spark):
    return (spark.createDataFrame(STATES, "estado string, uf string, regiao string"),
            spark.createDataFrame(PRODUCTS, "produto string, categoria string, id_produto bigint"))


def test_silver_edge_rows(spark, dicts):
    states, products = dicts
    silver = to_silver(_bronze(spark), states, products)
    assert silver.columns == SILVER_COLUMNS
    got = silver.select("id_venda", "data", F.date_format("horario", "yyyy-MM-dd HH:mm:ss").alias("h"),
                        "categoria_produto", "uf_cliente", "quantidade").collect()
    assert_same_rows(got, [
        (1, dt.date(2024, 1, 5), "1970-01-01 13:45:10", "Eletrônicos", "SP", 2),
        (1, dt.date(2024, 1, 5), "1970-01-01 13:45:10", "Eletrônicos", "SP", 1),
        (2, dt.date(2024, 1, 5), "1970-01-01 00:00:00", "Outros", "PA", 1),
        (3, dt.date(2024, 2, 29), "1970-01-01 23:59:59", None, None, 3),
        (4, None, None, "", None, 1),
        (5, None, None, "Eletrônicos", "MS", None),
        (6, None, None, "Eletrônicos", None, 1),
        (None, dt.date(2024, 1, 6), "1970-01-01 08:00:00", "Eletrodomésticos", "MT", -1),
        (7, dt.date(2024, 1, 8), "1970-01-01 10:00:00", "Eletrônicos", None, None),
    ])


def test_lenient_dates(spark):
    df = _bronze(spark).select(date_from_parts_lenient("Ano", "Mes", "Dia").alias("d"))
    assert [r.d for r in df.collect()] == [
        dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2024, 2, 29), None,
        dt.date(2024, 3, 1), dt.date(2024, 7, 1), dt.date(2024, 1, 6), dt.date(2024, 1, 8),
    ]


def test_date_rules(spark):
    rows = [(2024, 2, 29), (2023, 2, 29), (1900, 2, 29), (2000, 2, 29), (2024, 13, 1), (2024, 4, 31),
            (24, 1, 5), (2204, 6, 1), (2024, 1, 0), (2024, 1, 32), (None, 1, 1), (2024, None, 1),
            (99999, 1, 1), (-5, 1, 1)]
    df = spark.createDataFrame(rows, "y bigint, m bigint, d bigint")
    got = [r[0] for r in df.select(date_from_parts("y", "m", "d")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, dt.date(2000, 2, 29), None, None, dt.date(24, 1, 5),
                   dt.date(2204, 6, 1), None, None, None, None, None, None]
    lenient = [r[0] for r in df.select(date_from_parts_lenient("y", "m", "d")).collect()]
    assert lenient[6] is None  # a two-digit year is not read leniently
    assert lenient[10] is None  # month 1 then day 1 as the first part: not four digits
    assert lenient[11] == dt.date(2024, 1, 1)


def test_time_rules(spark):
    texts = ["00:00:00", "23:59:59", "24:00:00", "7:05:09", "13:45", " 13:45:10", "13:45:10 ", "", None,
             "12:60:00", "12:00:60", "13:45:10\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.date_format(time_of_day("t"), "HH:mm:ss")).collect()]
    assert got == ["00:00:00", "23:59:59"] + [None] * 10


def test_recode_is_exact_and_erases_on_second_pass(spark, dicts):
    states, _ = dicts
    df = spark.createDataFrame([("São Paulo",), ("Sao Paulo",), ("são paulo",), ("SP",), (None,), ("São Paulo ",)],
                               "uf string")
    once = recode_states(df, states, column="uf")
    assert sorted(r.uf or "" for r in once.collect()) == ["", "", "", "", "", "SP"]
    assert [r.uf for r in recode_states(once, states, column="uf").collect()] == [None] * 6


def test_recode_keeps_rows_with_repeated_dictionary_keys(spark):
    states = spark.createDataFrame([("Bahia", "BA", "Nordeste"), ("Bahia", "BX", "Nordeste")],
                                   "estado string, uf string, regiao string")
    df = spark.createDataFrame([("Bahia",), ("Bahia",)], "uf string")
    assert [r.uf for r in recode_states(df, states, column="uf").collect()] == ["BA", "BA"]


def test_impute_keeps_existing_and_is_idempotent(spark, dicts):
    _, products = dicts
    df = spark.createDataFrame([("Notebook", None), ("Notebook", ""), ("Notebook", "Outros"), ("notebook", None),
                                ("Drone", None), (None, None)], "p string, c string")
    once = impute_categories(df, products, product="p", category="c")
    assert_same_rows(once.collect(), [("Notebook", "Eletrônicos"), ("Notebook", ""), ("Notebook", "Outros"),
                                      ("notebook", None), ("Drone", None), (None, None)])
    assert_same_rows(impute_categories(once, products, product="p", category="c").collect(), once.collect())


def test_gold_edge_rows(spark, dicts):
    states, products = dicts
    gold = gold_daily_kpis(to_silver(_bronze(spark, EDGE[:8]), states, products))
    got = {(r.data, r.categoria_produto, r.produto): (r.total_itens_vendidos, r.faturamento_total, r.qtd_pedidos)
           for r in gold.collect()}
    assert got == {
        (dt.date(2024, 1, 5), "Eletrônicos", "Notebook"): (3, 300.0, 2),
        (dt.date(2024, 1, 5), "Outros", "Notebook"): (1, 50.0, 1),
        (dt.date(2024, 2, 29), None, "Drone"): (3, pytest.approx(30.3), 1),
        (None, "", "Geladeira"): (1, 900.0, 1),
        (None, "Eletrônicos", "Tablet"): (None, None, 1),
        (None, "Eletrônicos", 'Smart TV 55"'): (1, None, 1),
        (dt.date(2024, 1, 6), "Eletrodomésticos", "Frigobar"): (-1, -30.0, 0),
    }


def test_empty_input_raises_naming_dataset(spark):
    empty = spark.createDataFrame([], BRONZE_SCHEMA)
    with pytest.raises(EmptyDatasetError, match="vendas_teste"):
        require_rows(empty, "vendas_teste")


def test_contract_drops_extra_and_rejects_missing(spark, dicts):
    out = to_silver(_bronze(spark).withColumn("Cupom", F.lit("X")), *dicts)
    assert out.columns == SILVER_COLUMNS
    with pytest.raises(ContractError, match="Avaliacao"):
        to_silver(_bronze(spark).drop("Avaliacao"), *dicts)


def test_parsed_times_can_be_written_next_to_their_text(spark, tmp_path):
    rows = [("07:05:09",), ("7:05:09",), (None,)]
    spark.createDataFrame(rows, "Horario string").write.parquet(f"{tmp_path}/vendas_bronze.parquet")
    parse_sale_time(spark, str(tmp_path)).write.parquet(f"{tmp_path}/out")
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
    schema = "Horario string, horario timestamp"
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    found = session.read.schema(schema).parquet(f"{tmp_path}/out").selectExpr("Horario", "date_format(horario, 'HH:mm:ss')")
    assert {tuple(r) for r in found.collect()} == {("07:05:09", "07:05:09"), ("7:05:09", None), (None, None)}
