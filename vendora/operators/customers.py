"""Customer and basket analyses over Silver."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendora.functions.dates import date_param
from vendora.functions.money import exact_sum, line_revenue

#: Sorts after every real age or time of day.
_OLDEST = 2**62
#: Values that are ranked together in one window partition.
_BAND = 10_000


def customer_master(silver: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """One row per customer with the newest known name, gender, age and address.

    Each attribute is the newest non-NULL value on its own; city, state and
    region come together from the newest row that has all three. Rows without a
    date, or dated after ``as_of``, count as the oldest. Of equally new values
    the lowest wins.
    """
    dated = F.coalesce(F.col("data") <= date_param(as_of), F.lit(False))
    age = F.when(dated, -F.unix_date("data").cast("long")).otherwise(_OLDEST)
    time = F.when(dated & F.col("horario").isNotNull(), -F.unix_micros("horario")).otherwise(_OLDEST)

    def newest(*columns: str) -> Column:
        complete = F.lit(True)
        for c in columns:
            complete = complete & F.col(c).isNotNull()
        return F.min(F.when(complete, F.struct(age.alias("_age"), time.alias("_time"), *columns)))

    alone = ["nome_cliente", "genero_cliente", "idade_cliente"]
    found = silver.where("id_cliente is not null").groupBy("id_cliente").agg(
        *[newest(c).alias(f"_{c}") for c in alone], newest("uf_cliente", "cidade_cliente", "regiao_cliente").alias("_place")
    )
    return found.select(
        "id_cliente", *[f"_{c}.{c}" for c in alone], "_place.cidade_cliente", "_place.uf_cliente", "_place.regiao_cliente"
    )


def customer_rfm_scores(silver: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Score customers from 1 to 5 on recency, number of sales and revenue up to ``as_of``.

    A score tells how many fifths of all customers have a strictly worse value,
    so equal values score the same. Revenue is compared in whole cents.
    """
    day = date_param(as_of)
    customers = silver.where(F.col("id_cliente").isNotNull() & (F.col("data") <= day)).groupBy("id_cliente").agg(
        F.datediff(day, F.max("data")).alias("dias_sem_comprar"),
        F.count_distinct("id_venda").alias("vendas"),
        exact_sum(line_revenue()).alias("_revenue"),
    )
    cents = (F.round("_revenue", 2) * 100).cast("long")
    customers = customers.select(
        "*",
        (-F.col("dias_sem_comprar")).cast("long").alias("_recencia"),
        F.col("vendas").alias("_frequencia"),
        F.coalesce(cents, F.lit(-_OLDEST)).alias("_valor"),
    )
    scored = customers
    for measure in ("recencia", "frequencia", "valor"):
        scored = scored.join(_fifths(customers, f"_{measure}", f"nota_{measure}"), f"_{measure}")
    return scored.select(
        "id_cliente", "dias_sem_comprar", "vendas", F.col("_revenue").cast("double").alias("faturamento"),
        "nota_recencia", "nota_frequencia", "nota_valor",
    )


def _fifths(customers: DataFrame, value: str, score: str) -> DataFrame:
    """The score of each distinct value: 1 plus the fifths of customers with a lower one.

    Values are counted first, then added up within bands of neighbouring values
    and over the bands, so that no task ever sorts all customers.
    """
    counts = customers.groupBy(value).agg(F.count("*").alias("_n")).withColumn("_band", F.floor(F.col(value) / _BAND))
    bands = counts.groupBy("_band").agg(F.sum("_n").alias("_n"))
    lower_bands = Window.orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select(
        "_band", F.coalesce(F.sum("_n").over(lower_bands), F.lit(0)).alias("_lower"), F.sum("_n").over(Window.partitionBy()).alias("_all")
    )
    lower_here = Window.partitionBy("_band").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("_here", F.coalesce(F.sum("_n").over(lower_here), F.lit(0))).join(bands, "_band")
    return ranked.select(value, F.expr("cast(1 + (5 * (_lower + _here)) div _all as int)").alias(score))


def products_bought_together(silver: DataFrame) -> DataFrame:
    """Pairs of products found in the same sale, with their confidence and lift.

    Sales are reduced to their sets of products, and equal sets to one row with
    a count, before any pair is formed; a set is bounded by the catalogue.
    """
    baskets = silver.where("id_venda is not null and id_produto is not null").groupBy("id_venda").agg(
        F.array_sort(F.collect_set("id_produto")).alias("items")
    )
    sets = baskets.groupBy("items").agg(F.count("*").alias("n"))
    single = sets.select(F.explode("items").alias("id"), "n").groupBy("id").agg(F.sum("n").alias("n"))
    first = sets.select("items", "n", F.posexplode("items").alias("at", "id_produto_a"))
    pairs = first.select("id_produto_a", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("id_produto_b"), "n")
    pairs = pairs.groupBy("id_produto_a", "id_produto_b").agg(F.sum("n").alias("cestas_juntas"))
    a = single.select(F.col("id").alias("id_produto_a"), F.col("n").alias("cestas_a"))
    b = single.select(F.col("id").alias("id_produto_b"), F.col("n").alias("cestas_b"))
    total = sets.agg(F.sum("n").alias("cestas"))  # a single row
    both, in_a, in_b = (F.col(c).cast("double") for c in ("cestas_juntas", "cestas_a", "cestas_b"))
    return pairs.join(a, "id_produto_a").join(b, "id_produto_b").crossJoin(total).select(
        "id_produto_a", "id_produto_b", "cestas_a", "cestas_b", "cestas_juntas",
        (both / in_a).alias("confianca_a_b"), (both / in_b).alias("confianca_b_a"),
        (both * F.col("cestas") / (in_a * in_b)).alias("lift"),
    )
