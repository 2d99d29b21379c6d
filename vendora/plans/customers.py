"""Jobs for customer analysis, shelf planning and consistent spelling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vendora.operators import customers, forecast
from vendora.operators.spelling import apply_spelling, spelling_rules
from vendora.plans.expected_sql import with_silver
from vendora.plans.layers import read_layer, register_table, write_layer
from vendora.plans.medallion import silver_from_inputs, stored_layers
from vendora.plans.warehouse import job_warehouse
from vendora.schemas import SILVER_SCHEMA
from vendora.sources.tables import Inputs

CUSTOMER_MASTER_TABLE = "clientes_mestre"
SPELLING_TABLE = "regras_grafia"
NORMALISED_TABLE = "vendas_silver_normalizada"


def customer_master(
    spark: SparkSession, directory: str, *, as_of: dt.date | None = None, warehouse: str | None = None, database: str | None = None
) -> DataFrame:
    """Write and register the newest known name, gender, age and address of each customer."""
    path = f"{warehouse or job_warehouse(spark, directory, 'customer_master')}/{CUSTOMER_MASTER_TABLE}"
    master = customers.customer_master(silver_from_inputs(Inputs(spark, directory)), as_of)
    write_layer(master, path, [])
    register_table(spark, CUSTOMER_MASTER_TABLE, path, master.schema, [], database)
    return read_layer(spark, path, master.schema)


def customer_rfm_scores(spark: SparkSession, directory: str, *, as_of: dt.date | None = None) -> DataFrame:
    """Recency, frequency and value scores of every customer, for campaigns."""
    return customers.customer_rfm_scores(silver_from_inputs(Inputs(spark, directory)), as_of)


def products_bought_together(spark: SparkSession, directory: str) -> DataFrame:
    """Which products share a sale, and how much more often than by chance."""
    return customers.products_bought_together(silver_from_inputs(Inputs(spark, directory)))


def demand_forecast_by_product(spark: SparkSession, directory: str, *, as_of: dt.date | None = None) -> DataFrame:
    """Units that each product will sell in the next 28 days, for restocking."""
    return forecast.demand_forecast(read_layer(spark, stored_layers(spark, directory).silver, SILVER_SCHEMA), as_of)


def purchase_propensity(spark: SparkSession, directory: str, *, as_of: dt.date | None = None) -> DataFrame:
    """How likely each customer is to buy in the next 28 days, to choose whom a campaign addresses."""
    silver = read_layer(spark, stored_layers(spark, directory).silver, SILVER_SCHEMA)
    return forecast.purchase_propensity(silver, as_of)


def channel_normalisation(
    spark: SparkSession, directory: str, *, warehouse: str | None = None, database: str | None = None
) -> DataFrame:
    """Silver with one spelling per channel and category, written beside the rules that say what was changed."""
    root = warehouse or job_warehouse(spark, directory, "channel_normalisation")
    columns = ["canal_venda", "categoria_produto"]
    silver = read_layer(spark, stored_layers(spark, directory).silver, SILVER_SCHEMA)
    rules = spelling_rules(silver, columns)
    write_layer(rules, f"{root}/regras", [])
    register_table(spark, SPELLING_TABLE, f"{root}/regras", rules.schema, [], database)
    write_layer(apply_spelling(silver, read_layer(spark, f"{root}/regras", rules.schema), columns), f"{root}/silver", ["data"])
    register_table(spark, NORMALISED_TABLE, f"{root}/silver", SILVER_SCHEMA, ["data"], database)
    return read_layer(spark, f"{root}/silver", SILVER_SCHEMA)


# ------------------------------------------- expected-result SQL (DuckDB dialect)


def _newest(value: str, *columns: str) -> str:
    complete = " AND ".join(f"{c} IS NOT NULL" for c in columns)
    return f"first({value} ORDER BY d DESC NULLS LAST, h DESC NULLS LAST, {', '.join(columns)}) FILTER (WHERE {complete})"


CUSTOMER_MASTER_SQL = with_silver(
    f"""SELECT id_cliente, nome_cliente, genero_cliente, idade_cliente,
       l.c AS cidade_cliente, l.u AS uf_cliente, l.r AS regiao_cliente
FROM (SELECT id_cliente, {_newest('nome_cliente', 'nome_cliente')} AS nome_cliente,
             {_newest('genero_cliente', 'genero_cliente')} AS genero_cliente,
             {_newest('idade_cliente', 'idade_cliente')} AS idade_cliente,
             {_newest("{'c': cidade_cliente, 'u': uf_cliente, 'r': regiao_cliente}",
                      'uf_cliente', 'cidade_cliente', 'regiao_cliente')} AS l
      FROM (SELECT *, CASE WHEN data <= current_date THEN data END AS d,
                   CASE WHEN data <= current_date THEN horario END AS h FROM silver)
      WHERE id_cliente IS NOT NULL GROUP BY id_cliente)"""
)

CUSTOMER_RFM_SCORES_SQL = with_silver(
    """SELECT id_cliente, dias_sem_comprar, vendas, CAST(f AS DOUBLE) AS faturamento,
       CAST(1 + 5 * (rank() OVER (ORDER BY dias_sem_comprar DESC) - 1) // count(*) OVER () AS INTEGER) AS nota_recencia,
       CAST(1 + 5 * (rank() OVER (ORDER BY vendas) - 1) // count(*) OVER () AS INTEGER) AS nota_frequencia,
       CAST(1 + 5 * (rank() OVER (ORDER BY round(f, 2) NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS nota_valor
FROM (SELECT id_cliente, CAST(current_date - max(data) AS INTEGER) AS dias_sem_comprar, count(DISTINCT id_venda) AS vendas,
             sum(CAST(quantidade * preco_unitario AS DECIMAL(38,6))) AS f
      FROM silver WHERE id_cliente IS NOT NULL AND data <= current_date GROUP BY id_cliente)"""
)

PRODUCTS_BOUGHT_TOGETHER_SQL = with_silver(
    """WITH items AS (SELECT id_venda, id_produto, count(*) OVER (PARTITION BY id_produto) AS n
  FROM (SELECT DISTINCT id_venda, id_produto FROM silver WHERE id_venda IS NOT NULL AND id_produto IS NOT NULL))
SELECT x.id_produto AS id_produto_a, y.id_produto AS id_produto_b, any_value(x.n) AS cestas_a, any_value(y.n) AS cestas_b,
       count(*) AS cestas_juntas, count(*) / any_value(x.n) AS confianca_a_b, count(*) / any_value(y.n) AS confianca_b_a,
       count(*) * (SELECT count(DISTINCT id_venda) FROM items) / (any_value(x.n) * any_value(y.n)) AS lift
FROM items x JOIN items y ON x.id_venda = y.id_venda AND x.id_produto < y.id_produto GROUP BY x.id_produto, y.id_produto"""
)


DEMAND_FORECAST_BY_PRODUCT_SQL = with_silver(
    """WITH sold AS (SELECT id_produto,
         CAST(coalesce(sum(quantidade) FILTER (WHERE data >= current_date - 28), 0) AS BIGINT) AS unidades_28d,
         coalesce(sum(quantidade) FILTER (WHERE data >= current_date - 168), 0) AS u
  FROM silver WHERE id_produto IS NOT NULL AND data < current_date GROUP BY id_produto)
SELECT id_produto, unidades_28d, CASE WHEN sum(u) OVER () > 0
    THEN greatest(sum(unidades_28d) OVER (), 0) * greatest(u, 0) / sum(u) OVER () ELSE 0.0 END AS unidades_previstas FROM sold"""
)


PURCHASE_PROPENSITY_SQL = with_silver(
    """WITH dias AS (SELECT DISTINCT id_cliente, current_date - data AS d FROM silver WHERE id_cliente IS NOT NULL AND data < current_date),
clientes AS (SELECT id_cliente, max(d) > 28 AS antigo, CAST(min(d) <= 28 AS INTEGER) AS comprou,
         [least(count(*) FILTER (WHERE d <= 112), 12), CAST(min(d) <= 28 AS INTEGER)] AS grupo,
         [least(count(*) FILTER (WHERE d BETWEEN 29 AND 140), 12), CAST(count(*) FILTER (WHERE d BETWEEN 29 AND 56) > 0 AS INTEGER)] AS antes
  FROM dias GROUP BY id_cliente),
geral AS (SELECT coalesce(avg(comprou), 0.5) AS parte FROM clientes WHERE antigo),
grupos AS (SELECT antes AS grupo, count(*) AS n, sum(comprou) AS compradores FROM clientes WHERE antigo GROUP BY antes)
SELECT id_cliente, (coalesce(compradores, 0) + 5 * parte) / (coalesce(n, 0) + 5) AS probabilidade
FROM clientes LEFT JOIN grupos USING (grupo) CROSS JOIN geral"""
)


def spelling_cte(column: str) -> str:
    """Each text of a Silver column with the spelling that replaces it."""
    key = f"regexp_replace(strip_accents(lower({column})), '\\s', '', 'g')"
    return f"""r_{column} AS (SELECT {column} AS antigo, first({column}) OVER (PARTITION BY {key} ORDER BY count(*) DESC, {column}) AS novo
  FROM silver WHERE {column} IS NOT NULL GROUP BY {column})"""


CHANNEL_NORMALISATION_SQL = with_silver(
    f"""WITH {spelling_cte('canal_venda')}, {spelling_cte('categoria_produto')}
SELECT s.* REPLACE (c.novo AS canal_venda, k.novo AS categoria_produto)
FROM silver s LEFT JOIN r_canal_venda c ON s.canal_venda = c.antigo LEFT JOIN r_categoria_produto k ON s.categoria_produto = k.antigo"""
)
