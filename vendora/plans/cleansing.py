"""Jobs that show one cleansing step at a time over the folder's Bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.functions.dates import date_from_parts, date_from_parts_lenient, time_of_day
from vendora.operators.cleanse import impute_categories, recode_states, require_rows
from vendora.operators.suggest import suggest_categories
from vendora.plans.expected_sql import TIME_OK, strict_date
from vendora.schemas import BRONZE_COLUMNS
from vendora.sources.tables import BRONZE, Inputs


def require_non_empty(spark: SparkSession, directory: str) -> DataFrame:
    """``vendas_bronze`` unchanged if it has rows; an error naming it otherwise."""
    return require_rows(Inputs(spark, directory).bronze.select(*BRONZE_COLUMNS), BRONZE)


def sale_date_from_parts(spark: SparkSession, directory: str) -> DataFrame:
    """The strict sale date of each Bronze row, next to its parts."""
    b = Inputs(spark, directory).bronze
    return b.select("ID_venda", "Ano", "Mes", "Dia", date_from_parts("Ano", "Mes", "Dia").alias("data"))


def sale_date_from_parts_lenient(spark: SparkSession, directory: str) -> DataFrame:
    """The permissive sale date (NULL parts skipped) of each Bronze row."""
    b = Inputs(spark, directory).bronze
    return b.select("ID_venda", "Ano", "Mes", "Dia", date_from_parts_lenient("Ano", "Mes", "Dia").alias("data"))


def _case_sensitive(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` in which names that differ only by case are different columns."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def parse_sale_time(spark: SparkSession, directory: str) -> DataFrame:
    """The parsed time of day of each Bronze row (``horario``), next to its text (``Horario``).

    The frame belongs to a case-sensitive session of its own; otherwise Spark
    refuses to write it. Reading such files by Spark needs
    ``spark.sql.caseSensitive`` too.
    """
    b = Inputs(_case_sensitive(spark), directory).bronze
    return b.select("Horario", time_of_day("Horario").alias("horario"))


def recode_state_names(spark: SparkSession, directory: str) -> DataFrame:
    """State names recoded to two-letter codes, next to the raw value."""
    inputs = Inputs(spark, directory)
    b = inputs.bronze.select("ID_cliente", F.col("UF_cliente").alias("uf_origem"))
    return recode_states(b, inputs.states, column="uf_origem", output="uf_cliente")


def impute_categories_job(spark: SparkSession, directory: str) -> DataFrame:
    """Categories filled from the product dictionary, next to the raw value."""
    inputs = Inputs(spark, directory)
    b = inputs.bronze.select("ID_produto", "Produto", F.col("Categoria_produto").alias("categoria_origem"))
    return impute_categories(
        b, inputs.products, product="Produto", category="categoria_origem", output="categoria_produto"
    )


def category_for_unknown_products(spark: SparkSession, directory: str) -> DataFrame:
    """A suggested category for each sold product name missing from the dictionary."""
    inputs = Inputs(spark, directory)
    return suggest_categories(inputs.bronze, inputs.products)


# ------------------------------------------- expected-result SQL (DuckDB dialect)

REQUIRE_NON_EMPTY_SQL = "SELECT * FROM vendas_bronze"

SALE_DATE_FROM_PARTS_SQL = f"SELECT ID_venda, Ano, Mes, Dia, {strict_date()} AS data FROM vendas_bronze"

SALE_DATE_FROM_PARTS_LENIENT_SQL = f"""SELECT ID_venda, Ano, Mes, Dia,
       CASE WHEN p1 BETWEEN 1000 AND 9999 THEN {strict_date('p1', 'coalesce(p2, 1)', 'coalesce(p3, 1)')} END AS data
FROM (SELECT *, coalesce(Ano, Mes, Dia) AS p1,
             CASE WHEN Ano IS NOT NULL THEN coalesce(Mes, Dia) WHEN Mes IS NOT NULL THEN Dia END AS p2,
             CASE WHEN Ano IS NOT NULL AND Mes IS NOT NULL THEN Dia END AS p3
      FROM vendas_bronze)"""

PARSE_SALE_TIME_SQL = f"""SELECT Horario, CASE WHEN {TIME_OK} THEN CAST('1970-01-01 ' || Horario AS TIMESTAMP) END AS horario
FROM vendas_bronze"""

RECODE_STATE_NAMES_SQL = """SELECT b.ID_cliente, b.UF_cliente AS uf_origem, e.uf AS uf_cliente FROM vendas_bronze b
LEFT JOIN (SELECT estado, min(uf) AS uf FROM estado_uf GROUP BY estado) e ON b.UF_cliente = e.estado"""

IMPUTE_CATEGORIES_SQL = """SELECT b.ID_produto, b.Produto, b.Categoria_produto AS categoria_origem,
       coalesce(b.Categoria_produto, p.categoria) AS categoria_produto FROM vendas_bronze b
LEFT JOIN (SELECT produto, min(categoria) AS categoria FROM produto_categoria GROUP BY produto) p ON b.Produto = p.produto"""
