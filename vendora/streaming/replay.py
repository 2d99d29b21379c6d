"""Recover quarantined CSV files that were only written with semicolons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.functions.dates import date_from_parts
from vendora.plans.landing import LINE_KEYS, STORED_QUARANTINE_SCHEMA
from vendora.plans.layers import read_layer, write_layer
from vendora.schemas import CSV_HEADER
from vendora.sources import landing
from vendora.streaming.arrivals import ArrivalStore, add_to_layers


def replay_semicolon_files(
    spark: SparkSession, lines: DataFrame, store: ArrivalStore, states: DataFrame, products: DataFrame
) -> None:
    """Read quarantined CSV lines again with a semicolon as separator, and load those that are then right.

    Only files whose header among ``lines`` is the 21 Bronze names joined by
    semicolons are read. Recovered lines go to Bronze, Silver, Gold and the
    arrival figures as a load of their own, numbered below zero, and no longer
    count as quarantined; the others stay there. The load is registered last: a
    replay that was interrupted takes the same number again and replaces what
    it had written, and one that finds nothing new writes nothing.
    """
    store.ensure(spark)
    lote = min(store.read_registry(spark).agg(F.min("lote")).first()[0] or 0, 0) - 1
    this_load = F.lit(lote).cast("bigint").alias("lote")
    delivery = ["arquivo", "recebido_em"]
    header = (F.col("formato") == "csv") & (F.col("num_linha") == 0) & (F.col("conteudo") == CSV_HEADER.replace(",", ";"))
    files = lines.where(header).select(*delivery).distinct()
    replayed = store.read_replayed(spark).where(F.col("lote") != lote).select(*LINE_KEYS)
    held = (
        read_layer(spark, store.quarantine, STORED_QUARANTINE_SCHEMA)
        .where(F.col("motivo") == landing.BAD_HEADER)
        .join(files, delivery, "left_semi")
        .join(replayed, LINE_KEYS, "left_anti")
        .withColumn("cabecalho_ok", F.lit(True))
    )
    parsed = landing.parse_lines(held, separator=";")
    rows = landing.accepted_rows(parsed, keep=["recebido_em"]).select(
        "*", date_from_parts("Ano", "Mes", "Dia").alias("data"), this_load
    ).persist()
    try:
        touched = [r["data"] for r in rows.select("data").distinct().collect()]  # bounded by the calendar
        if not touched:
            return
        write_layer(rows, store.bronze, ["data", "lote"], mode="partitions")
        add_to_layers(spark, store, lote, touched, states, products)
        # No new lines of these deliveries: the registry's figures of them stay as they are.
        none = [F.lit(False).alias("cabecalho_ok"), F.lit(0).cast("long").alias("linhas_dados"), F.lit(0).cast("long").alias("marca")]
        stored = store.read_bronze(spark).where(F.col("lote") == lote).select(*delivery).distinct()
        write_layer(stored.select(*delivery, *none, this_load), store.registry, ["lote"], mode="partitions")
    finally:
        rows.unpersist()
