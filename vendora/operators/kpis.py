"""Rollups of Silver: the Gold daily KPIs and the customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendora.functions.dates import month_start
from vendora.functions.money import line_revenue, money_sum


def gold_daily_kpis(silver: DataFrame) -> DataFrame:
    """One row per (data, categoria_produto, produto), NULL a group value like any other.

    ``total_itens_vendidos`` sums the non-NULL units, ``faturamento_total`` the
    lines where units and price are both known, and ``qtd_pedidos`` counts the
    lines with a sale id, repeats included (not distinct). A hot product only
    costs a partial aggregate per task before the shuffle.
    """
    return silver.groupBy("data", "categoria_produto", "produto").agg(
        F.sum("quantidade").cast("bigint").alias("total_itens_vendidos"),
        money_sum(line_revenue()).alias("faturamento_total"),
        F.count("id_venda").alias("qtd_pedidos"),
    )


def customer_states(silver: DataFrame) -> DataFrame:
    """Each customer id with each state code it appears with; NULL is a value."""
    return silver.select("id_cliente", F.col("uf_cliente").alias("estado")).distinct()


def gold_rollup_month_category(gold: DataFrame) -> DataFrame:
    """Re-aggregate Gold to (month, category); each measure skips NULLs."""
    return gold.groupBy(month_start("data").alias("mes"), "categoria_produto").agg(
        F.sum("total_itens_vendidos").cast("bigint").alias("unidades"),
        money_sum(F.col("faturamento_total")).alias("faturamento"),
        F.sum("qtd_pedidos").cast("bigint").alias("pedidos"),
    )
