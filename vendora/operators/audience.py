"""Exact distinct customers that add up: bitmaps per date and region.

Customers get small consecutive numbers, so a set of them is a few dense
bitmaps. Bitmaps of several dates or regions are combined with OR, which counts a
customer once however often they buy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: New customers are numbered in so many independent parts.
PARTS = 64


def number_customers(customers: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(id_cliente, numero) for the customers that ``known`` does not number yet.

    Numbers start at 1 and have next to no gaps; a known customer keeps theirs.
    """
    new = customers.where("id_cliente is not null").select("id_cliente").distinct()
    if known is not None:
        new = new.join(known.select("id_cliente"), "id_cliente", "left_anti")
    new = new.withColumn("parte", F.pmod(F.xxhash64("id_cliente"), F.lit(PARTS)))
    place = F.row_number().over(Window.partitionBy("parte").orderBy("id_cliente")) - 1
    if known is not None:
        used = known.groupBy(F.pmod(F.xxhash64("id_cliente"), F.lit(PARTS)).alias("parte")).agg(F.count("*").alias("usados"))
        new = new.join(F.broadcast(used), "parte", "left")  # at most PARTS rows
        place = place + F.coalesce("usados", F.lit(0))
    return new.select("id_cliente", (place * PARTS + F.col("parte") + 1).cast("long").alias("numero"))


def customer_bitmaps(silver: DataFrame, numbers: DataFrame) -> DataFrame:
    """Per data and regiao_cliente: bitmaps of the customers' numbers, each for one stretch of numbers (``bloco``).

    A date and region without a known customer has an empty bitmap.
    """
    buyers = silver.select("data", "regiao_cliente", "id_cliente").distinct().join(numbers, "id_cliente", "left")
    return buyers.groupBy("data", "regiao_cliente", F.coalesce(F.bitmap_bucket_number("numero"), F.lit(1)).alias("bloco")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("numero")).alias("clientes")
    )


def customers_by_period(bitmaps: DataFrame) -> DataFrame:
    """Distinct customers per region for every day, week (from Monday) and month, from the bitmaps alone."""
    starts = [("dia", F.col("data")), ("semana", F.trunc("data", "week")), ("mes", F.trunc("data", "month"))]
    periods = F.explode(F.array(*[F.struct(F.lit(name).alias("periodo"), start.alias("inicio")) for name, start in starts]))
    merged = (
        bitmaps.select(periods.alias("p"), "regiao_cliente", "bloco", "clientes")
        .groupBy("p.periodo", "p.inicio", "regiao_cliente", "bloco")
        .agg(F.bitmap_count(F.bitmap_or_agg("clientes")).alias("clientes"))
    )
    return merged.groupBy("periodo", "inicio", "regiao_cliente").agg(F.sum("clientes").alias("clientes"))
