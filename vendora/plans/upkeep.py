"""Jobs that check, complete and search the stored sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendora.operators.audience import customer_bitmaps, customers_by_period, number_customers
from vendora.operators.cleanse import to_silver
from vendora.operators.quality import unusual_volume
from vendora.operators.spelling import nearest_names
from vendora.operators.state_history import with_state_at_sale
from vendora.plans.expected_sql import with_silver
from vendora.plans.layers import clear_partitions, date_literals, layer_exists, read_layer, register_table, write_layer
from vendora.plans.medallion import silver_from_inputs, stored_layers
from vendora.plans.warehouse import job_warehouse
from vendora.schemas import SILVER_SCHEMA
from vendora.sources.tables import Inputs

BITMAP_TABLE = "clientes_por_data"
BITMAP_SCHEMA = (
    T.StructType().add("data", T.DateType()).add("regiao_cliente", T.StringType()).add("bloco", T.LongType()).add("clientes", T.BinaryType())
)
NUMBER_SCHEMA = T.StructType().add("id_cliente", T.LongType()).add("numero", T.LongType())
RECOVERED_TABLE = "vendas_silver_estados"


def write_customer_bitmaps(
    spark: SparkSession, silver: DataFrame, root: str, dates: list[dt.date | None] | None = None, database: str | None = None
) -> DataFrame:
    """Write the customers of each date and region as bitmaps below ``root``, or renew only those of ``dates``.

    Customers keep the numbers they once got, so renewed dates still add up
    with the others. Returns the bitmaps as stored.
    """
    numbers, maps = f"{root}/clientes_numeros", f"{root}/{BITMAP_TABLE}"
    rows = silver if dates is None else silver.where(date_literals(dates))
    known = read_layer(spark, numbers, NUMBER_SCHEMA) if dates is not None and layer_exists(spark, numbers) else None
    write_layer(number_customers(rows, known), numbers, [], mode="replace" if known is None else "append")
    write_layer(
        customer_bitmaps(rows, read_layer(spark, numbers, NUMBER_SCHEMA)),
        maps,
        ["data"],
        mode="replace" if dates is None else "partitions",
        balance="per_key",
    )
    table = register_table(spark, BITMAP_TABLE, maps, BITMAP_SCHEMA, ["data"], database)
    if dates is not None:
        loaded = {r["data"] for r in rows.select("data").distinct().collect()}
        clear_partitions(spark, table, "data", [d for d in dates if d not in loaded], BITMAP_SCHEMA)
    return read_layer(spark, maps, BITMAP_SCHEMA)


def unique_customers_by_period(
    spark: SparkSession, directory: str, *, warehouse: str | None = None, database: str | None = None
) -> DataFrame:
    """Exact distinct customers per region for each day, week and month, added up from bitmaps beside Gold."""
    root = warehouse or job_warehouse(spark, directory, "unique_customers_by_period")
    return customers_by_period(write_customer_bitmaps(spark, silver_from_inputs(Inputs(spark, directory)), root, database=database))


def state_at_sale(spark: SparkSession, directory: str) -> DataFrame:
    """Each Silver row with the state known for its customer at the time of the sale."""
    filled = with_state_at_sale(silver_from_inputs(Inputs(spark, directory)))
    return filled.select("id_venda", "data", "horario", "id_cliente", "uf_cliente", "uf_na_venda")


def unusual_load_volume(
    spark: SparkSession, directory: str, *, start: dt.date = dt.date(2023, 9, 1), end: dt.date = dt.date(2024, 6, 30)
) -> DataFrame:
    """Dates with far fewer or more Silver rows than usual, in the history with each newly loaded date in its place."""
    inputs = Inputs(spark, directory)
    count = lambda rows, name: rows.groupBy("data").agg(F.count("*").alias(name))
    new = count(silver_from_inputs(inputs), "novas")
    merged = count(inputs.history, "antigas").join(new, "data", "full")
    return unusual_volume(merged.select("data", F.coalesce("novas", "antigas").alias("linhas")), start, end)


# -------------------------------------------------------------------- lookups


def write_search_layer(silver: DataFrame, path: str) -> None:
    """Store Silver so that ids are found fast: sorted by sale within each date, with Bloom filters for both ids.

    A search opens only the row groups whose filter knows the id. The filters
    grow with the number of ids in a row group, up to 1 MB each.
    """
    writer = silver.hint("rebalance", "data").sortWithinPartitions("data", "id_venda").write.mode("overwrite")
    for column in ("id_venda", "id_cliente"):
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.option("parquet.bloom.filter.adaptive.enabled", "true").partitionBy("data").parquet(path)


def find_sales(stored: DataFrame, sales: list[int | None], customers: list[int | None]) -> DataFrame:
    """Every row of the given sales or customers, once; NULL and unknown ids match nothing."""
    found = F.lit(False)
    for column, ids in (("id_venda", sales), ("id_cliente", customers)):
        for one in sorted({i for i in ids if i is not None}):
            found = found | (F.col(column) == one)  # single comparisons are checked against the filters, long lists are not
    return stored.where(found)


def sales_lookup(
    spark: SparkSession,
    directory: str,
    *,
    vendas: list[int | None] | None = None,
    clientes: list[int | None] | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """All stored lines of a few sales or customers, by default the lowest sale id and the highest customer id."""
    path = f"{warehouse or job_warehouse(spark, directory, 'sales_lookup')}/busca"
    silver = read_layer(spark, stored_layers(spark, directory).silver, SILVER_SCHEMA)
    write_search_layer(silver, path)
    if vendas is None or clientes is None:
        first = silver.agg(F.min("id_venda"), F.max("id_cliente")).first()
        vendas, clientes = ([first[0]] if vendas is None else vendas), ([first[1]] if clientes is None else clientes)
    return find_sales(read_layer(spark, path, SILVER_SCHEMA), vendas, clientes)


# ------------------------------------------------------------- mistyped states


def misspelt_state_names(
    spark: SparkSession, bronze: DataFrame, states: DataFrame, products: DataFrame, root: str, database: str | None = None
) -> DataFrame:
    """Write a Silver whose states are recovered from mistyped names; returns what each text was read as.

    The daily Silver is neither read nor changed. One row per state text of
    Bronze: texto, linhas, uf and edicoes, NULL where no state is near enough.
    """
    counts = bronze.groupBy(F.col("UF_cliente").alias("texto")).agg(F.count("*").alias("linhas"))
    read = nearest_names(counts.select("texto"), states.select("estado", "uf"), states.select("uf", F.col("uf").alias("valor")))
    write_layer(read.toDF("estado", "uf", "edicoes"), f"{root}/estados", [])
    read = spark.read.parquet(f"{root}/estados")
    write_layer(to_silver(bronze, read.select("estado", "uf"), products), f"{root}/silver", ["data"])
    register_table(spark, RECOVERED_TABLE, f"{root}/silver", SILVER_SCHEMA, ["data"], database)
    return counts.join(read, counts.texto == read.estado, "left").select("texto", "linhas", "uf", "edicoes")


# ------------------------------------------- expected-result SQL (DuckDB dialect)

UNIQUE_CUSTOMERS_BY_PERIOD_SQL = with_silver(
    "\nUNION ALL\n".join(
        f"SELECT '{name}' AS periodo, {start} AS inicio, regiao_cliente, count(DISTINCT id_cliente) AS clientes FROM silver GROUP BY ALL"
        for name, start in (
            ("dia", "data"),
            ("semana", "CAST(date_trunc('week', data) AS DATE)"),
            ("mes", "CAST(date_trunc('month', data) AS DATE)"),
        )
    )
)

STATE_AT_SALE_SQL = with_silver(
    """WITH momentos AS (SELECT id_cliente, epoch(data) + coalesce(epoch(horario), -1) / 100000 AS momento, min(uf_cliente) AS uf
  FROM silver WHERE uf_cliente IS NOT NULL AND data IS NOT NULL AND id_cliente IS NOT NULL GROUP BY ALL)
SELECT s.id_venda, s.data, s.horario, s.id_cliente, s.uf_cliente, coalesce(s.uf_cliente, m.uf) AS uf_na_venda
FROM (SELECT *, epoch(data) + coalesce(epoch(horario), -1) / 100000 AS momento FROM silver) s
ASOF LEFT JOIN momentos m ON s.id_cliente = m.id_cliente AND s.momento >= m.momento"""
)

UNUSUAL_LOAD_VOLUME_SQL = with_silver(
    """WITH contagens AS (SELECT data, count(*) AS linhas FROM silver GROUP BY data UNION ALL
  SELECT data, count(*) FROM silver_historico WHERE data NOT IN (SELECT data FROM silver WHERE data IS NOT NULL) GROUP BY data),
dias AS (SELECT CAST(dia AS DATE) AS data, coalesce(linhas, 0) AS linhas
  FROM generate_series(DATE '2023-07-07', DATE '2024-06-30', INTERVAL 1 DAY) g(dia) LEFT JOIN contagens ON data = CAST(dia AS DATE)),
usuais AS (SELECT c.data, any_value(c.linhas) AS linhas, median(b.linhas) AS esperado, mad(b.linhas) AS desvio
  FROM dias c JOIN dias b ON b.data < c.data AND b.data >= c.data - 56 AND (c.data - b.data) % 7 = 0
  WHERE c.data >= DATE '2023-09-01' GROUP BY c.data)
SELECT *, CASE WHEN linhas < esperado - 5 * desvio THEN 'pouco' WHEN linhas > esperado + 5 * desvio THEN 'muito' ELSE 'normal' END
  AS situacao FROM usuais"""
)

SALES_LOOKUP_SQL = with_silver(
    """SELECT * FROM silver
WHERE id_venda = (SELECT min(id_venda) FROM silver) OR id_cliente = (SELECT max(id_cliente) FROM silver)"""
)
