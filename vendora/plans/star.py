"""The job that writes sales as a star schema for BI."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vendora.operators import customers, star
from vendora.plans.customers import CUSTOMER_MASTER_SQL
from vendora.plans.expected_sql import with_silver
from vendora.plans.layers import read_layer, register_table, write_layer
from vendora.plans.medallion import stored_layers
from vendora.plans.warehouse import job_warehouse
from vendora.schemas import SILVER_SCHEMA

FACTS_TABLE = "fato_vendas"
PRODUCTS_TABLE = "dim_produtos"
CUSTOMERS_TABLE = "dim_clientes"


def sales_star_schema(
    spark: SparkSession, directory: str, *, as_of: dt.date | None = None, warehouse: str | None = None, database: str | None = None
) -> DataFrame:
    """Write and register facts, products and customers; returns the facts with what their ids lead to.

    Equal ids show equal names everywhere, whatever the single sale lines say.
    Facts are partitioned by date. An id that leads to no record or to several
    stops the job. Lines without an id keep NULL attributes.
    """
    root = warehouse or job_warehouse(spark, directory, "sales_star_schema")
    silver = read_layer(spark, stored_layers(spark, directory).silver, SILVER_SCHEMA)

    def store(name: str, rows: DataFrame, partition_by: list[str]) -> DataFrame:
        write_layer(rows, f"{root}/{name}", partition_by)
        register_table(spark, name, f"{root}/{name}", rows.schema, partition_by, database)
        return read_layer(spark, f"{root}/{name}", rows.schema)

    facts = store(FACTS_TABLE, star.sales_facts(silver), ["data"])
    products = store(PRODUCTS_TABLE, star.product_master(silver), [])
    buyers = store(CUSTOMERS_TABLE, customers.customer_master(silver, as_of), [])
    star.check_links(facts, products, "id_produto")
    star.check_links(facts, buyers, "id_cliente")
    places = buyers.select("id_cliente", "uf_cliente", "regiao_cliente")
    return facts.join(products, "id_produto", "left").join(places, "id_cliente", "left").select(
        "id_venda", "data", "canal_venda", "id_produto", "produto", "categoria_produto",
        "id_cliente", "uf_cliente", "regiao_cliente", "quantidade", "valor",
    )


# ------------------------------------------- expected-result SQL (DuckDB dialect)


def _usual(column: str) -> str:
    """The text that most lines of a product carry."""
    return f"""(SELECT id_produto, first({column} ORDER BY n DESC, {column}) AS {column}
  FROM (SELECT id_produto, {column}, count(*) AS n FROM silver WHERE {column} IS NOT NULL GROUP BY ALL) GROUP BY id_produto)"""


SALES_STAR_SCHEMA_SQL = with_silver(
    f"""WITH clientes AS ({CUSTOMER_MASTER_SQL})
SELECT s.id_venda, s.data, s.canal_venda, s.id_produto, p.produto, k.categoria_produto,
       s.id_cliente, c.uf_cliente, c.regiao_cliente, s.quantidade, s.quantidade * s.preco_unitario AS valor
FROM silver s LEFT JOIN {_usual('produto')} p ON s.id_produto = p.id_produto
LEFT JOIN {_usual('categoria_produto')} k ON s.id_produto = k.id_produto
LEFT JOIN clientes c ON s.id_cliente = c.id_cliente"""
)
