"""A Silver table fit for totals: no double loads, and one spelling for texts that mean the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.operators.cleanse import equal_rows_together, to_silver
from vendora.operators.spelling import apply_spelling, matched_values, spelling_rules
from vendora.plans.customers import spelling_cte
from vendora.plans.expected_sql import BRONZE_NAMES, SILVER_SQL
from vendora.plans.layers import read_layer, register_table, write_layer
from vendora.plans.warehouse import job_warehouse
from vendora.schemas import BRONZE_COLUMNS, SILVER_SCHEMA
from vendora.sources.tables import Inputs

CONFORMED_TABLE = "vendas_silver_conformada"
#: Columns that end with one spelling for each group of variants.
ONE_SPELLING = ["canal_venda", "metodo_pagamento", "produto", "categoria_produto"]


def conformed_silver(
    spark: SparkSession, directory: str, *, warehouse: str | None = None, database: str | None = None
) -> DataFrame:
    """Clean each distinct Bronze row once, finding states and categories whatever their case, accents and spaces.

    The dictionaries are first widened to every spelling that Bronze holds, so
    that sale lines meet them in plain joins and only distinct texts are
    compared letter by letter. The result is a table of its own, written by sale
    date; the daily Silver is neither read nor changed.
    """
    inputs = Inputs(spark, directory)
    root = warehouse or job_warehouse(spark, directory, "conformed_silver")
    names = inputs.states.select("estado", "uf").union(inputs.states.select("uf", "uf"))
    states = matched_values(inputs.bronze.select("UF_cliente"), names).toDF("estado", "uf")
    unfilled = inputs.bronze.where("Categoria_produto is null").select("Produto")
    products = matched_values(unfilled, inputs.products.select("produto", "categoria")).toDF("produto", "categoria")

    rows = to_silver(equal_rows_together(inputs.bronze.select(*BRONZE_COLUMNS)).distinct(), states, products)
    write_layer(rows, f"{root}/linhas", [])  # read twice below: for the spellings, and for the rows themselves
    rows = read_layer(spark, f"{root}/linhas", SILVER_SCHEMA)
    write_layer(spelling_rules(rows, ONE_SPELLING), f"{root}/regras", [])
    rules = spark.read.parquet(f"{root}/regras")
    write_layer(apply_spelling(rows, rules, ONE_SPELLING), f"{root}/silver", ["data"])
    register_table(spark, CONFORMED_TABLE, f"{root}/silver", SILVER_SCHEMA, ["data"], database)
    return read_layer(spark, f"{root}/silver", SILVER_SCHEMA)


# ------------------------------------------- expected-result SQL (DuckDB dialect)


def _same_text(a: str, b: str) -> str:
    plain = "regexp_replace(strip_accents(lower({})), '\\s', '', 'g')"
    return f"{plain.format(a)} = {plain.format(b)}"


_WIDER_SILVER_SQL = (
    SILVER_SQL.replace("FROM vendas_bronze b", "FROM unicas b")
    .replace("FROM estado_uf", "FROM estados")
    .replace("FROM produto_categoria", "FROM produtos")
)

CONFORMED_SILVER_SQL = f"""WITH unicas AS (SELECT DISTINCT {BRONZE_NAMES} FROM vendas_bronze),
estados AS (SELECT t AS estado, first(uf ORDER BY n <> t, uf) AS uf
  FROM (SELECT DISTINCT UF_cliente AS t FROM vendas_bronze)
  JOIN (SELECT estado AS n, uf FROM estado_uf UNION ALL SELECT uf, uf FROM estado_uf) ON {_same_text('t', 'n')} GROUP BY t),
produtos AS (SELECT t AS produto, first(categoria ORDER BY produto <> t, categoria) AS categoria
  FROM (SELECT DISTINCT Produto AS t FROM vendas_bronze) JOIN produto_categoria ON {_same_text('t', 'produto')} GROUP BY t),
silver AS ({_WIDER_SILVER_SQL}),
{', '.join(spelling_cte(c) for c in ONE_SPELLING)}
SELECT s.* REPLACE ({', '.join(f'r_{c}.novo AS {c}' for c in ONE_SPELLING)})
FROM silver s {' '.join(f'LEFT JOIN r_{c} ON s.{c} = r_{c}.antigo' for c in ONE_SPELLING)}"""
