"""Load landing files as they arrive, with Structured Streaming.

The stream carries landing lines (``arquivo``, ``formato``, ``recebido_em``,
``num_linha``, ``conteudo``). Each micro-batch is handled by ``foreachBatch``
with the batch id as the load number (``lote``):

1. files not loaded by another batch are parsed; accepted rows go to the
   landing Bronze (partitioned by sale date and lote), rejected lines to the
   quarantine, and the paths to the registry (see ``vendora.plans.landing``);
2. the batch's rows are cleaned into Silver, partitioned by sale date and
   lote, and their arrival figures are written under the lote, so a batch
   writes its own rows only;
3. the Gold partitions of the sale dates it touched are rebuilt from Silver.

Every write replaces partitions keyed by the batch id or by the touched
dates, so a batch that is replayed after a failure (Spark replays the same
data under the same id) gives the same tables, and the result does not
depend on how deliveries, or the lines of one, are grouped into batches.
Progress lives in the stream's checkpoint, so a restarted query skips what it
already committed. A store belongs to one checkpoint: a new one would number
its batches from zero again and replace the loads of the old one.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vendora.operators.cleanse import to_silver
from vendora.operators.kpis import gold_daily_kpis
from vendora.plans.landing import LandingStore, freshness_by_date, load_deliveries
from vendora.plans.layers import date_literals, ensure_layer, read_layer, write_layer
from vendora.schemas import BRONZE_COLUMNS, GOLD_SCHEMA, LANDING_SCHEMA, SILVER_SCHEMA

log = logging.getLogger(__name__)

FRESHNESS_SCHEMA = T.StructType(
    [
        T.StructField("data", T.DateType(), True),
        T.StructField("linhas", T.LongType(), True),
        T.StructField("primeira_chegada", T.TimestampType(), True),
        T.StructField("ultima_chegada", T.TimestampType(), True),
        T.StructField("lote", T.LongType(), True),
    ]
)
ARRIVED_SILVER_SCHEMA = T.StructType(list(SILVER_SCHEMA.fields) + [T.StructField("lote", T.LongType(), True)])
ARRIVALS_SCHEMA = T.StructType(
    [
        T.StructField("janela_inicio", T.TimestampType(), True),
        T.StructField("arquivo", T.StringType(), True),
        T.StructField("recebido_em", T.TimestampType(), True),
        T.StructField("linhas", T.LongType(), True),
        T.StructField("lote", T.LongType(), True),
    ]
)


def landing_stream(
    spark: SparkSession, directory: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of landing lines from the Parquet files that appear in ``directory``.

    Files are taken oldest first; ``max_files_per_trigger`` bounds the size
    of a micro-batch.
    """
    reader = spark.readStream.schema(LANDING_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)


@dataclass(frozen=True)
class ArrivalStore(LandingStore):
    """The landing store plus the layers the on-arrival load keeps current."""

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def freshness(self) -> str:
        return f"{self.root}/frescor"

    def ensure(self, spark: SparkSession) -> None:
        super().ensure(spark)
        ensure_layer(spark, self.silver, ARRIVED_SILVER_SCHEMA, ["data", "lote"])
        ensure_layer(spark, self.gold, GOLD_SCHEMA, ["data"])
        ensure_layer(spark, self.freshness, FRESHNESS_SCHEMA, ["lote"])

    def read_silver(self, spark: SparkSession) -> DataFrame:
        return read_layer(spark, self.silver, SILVER_SCHEMA)

    def read_gold(self, spark: SparkSession) -> DataFrame:
        return read_layer(spark, self.gold, GOLD_SCHEMA)

    def read_freshness(self, spark: SparkSession) -> DataFrame:
        """Per sale date: lines so far and their first and last arrival, over all batches."""
        return read_layer(spark, self.freshness, FRESHNESS_SCHEMA).groupBy("data").agg(
            F.sum("linhas").alias("linhas"),
            F.min("primeira_chegada").alias("primeira_chegada"),
            F.max("ultima_chegada").alias("ultima_chegada"),
        )


def add_to_layers(
    spark: SparkSession,
    store: ArrivalStore,
    lote: int,
    dates: list[dt.date | None],
    states: DataFrame,
    products: DataFrame,
) -> None:
    """Add the rows of load ``lote`` to Silver and the arrival figures, and renew Gold for their sale dates.

    Rows that earlier loads wrote are only read, for Gold.
    """
    if not dates:
        return
    this_load = F.lit(lote).cast("bigint").alias("lote")
    bronze = store.read_bronze(spark).where(F.col("lote") == lote)
    silver = to_silver(bronze.select(*BRONZE_COLUMNS), states, products).select("*", this_load)
    write_layer(silver, store.silver, ["data", "lote"], "partitions")
    silver = store.read_silver(spark).where(date_literals(dates))
    write_layer(gold_daily_kpis(silver), store.gold, ["data"], "partitions", balance="per_key")
    write_layer(freshness_by_date(bronze).select("*", this_load), store.freshness, ["lote"], "partitions")


def batch_loader(
    spark: SparkSession,
    store: ArrivalStore,
    states: DataFrame,
    products: DataFrame,
    after_step: Callable[[str, int], None] | None = None,
    to_lines: Callable[[DataFrame], DataFrame] | None = None,
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of the on-arrival load.

    ``to_lines`` turns a batch into landing lines, for streams that carry others.
    ``after_step(step, batch_id)`` is called after each stage ('bronze',
    'layers'), for progress reporting.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = load_deliveries(spark, to_lines(batch) if to_lines else batch, store, batch_id)
        if after_step:
            after_step("bronze", batch_id)
        add_to_layers(spark, store, batch_id, touched, states, products)
        if after_step:
            after_step("layers", batch_id)
        log.info("batch %s touched %d dates", batch_id, len(touched))

    return process


def start_arrival_load(
    spark: SparkSession,
    stream: DataFrame,
    store: ArrivalStore,
    checkpoint: str,
    states: DataFrame,
    products: DataFrame,
    available_now: bool = True,
    processing_time: str | None = None,
    after_step: Callable[[str, int], None] | None = None,
    to_lines: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start the on-arrival load; with ``available_now`` it stops once caught up."""
    store.ensure(spark)
    writer = stream.writeStream.foreachBatch(batch_loader(spark, store, states, products, after_step, to_lines)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def hourly_partials(lines: DataFrame, lote: int) -> DataFrame:
    """Lines per (hour window, delivery) of one batch, tagged with the batch id."""
    return lines.groupBy(
        F.window("recebido_em", "1 hour").start.alias("janela_inicio"), "arquivo", "recebido_em"
    ).agg(F.count(F.lit(1)).alias("linhas")).select("*", F.lit(lote).cast("bigint").alias("lote"))


def start_arrival_monitor(spark: SparkSession, stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Count arriving lines per hour and delivery, one partition per batch (replay-safe)."""
    ensure_layer(spark, path, ARRIVALS_SCHEMA, ["lote"])

    def process(batch: DataFrame, batch_id: int) -> None:
        write_layer(hourly_partials(batch, batch_id), path, ["lote"], mode="partitions")

    return (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def arrival_volume(partials: DataFrame) -> DataFrame:
    """Per hour window: distinct deliveries, distinct files and lines."""
    return partials.groupBy("janela_inicio").agg(
        F.count_distinct("arquivo", "recebido_em").alias("entregas"),
        F.count_distinct("arquivo").alias("arquivos"),
        F.sum("linhas").cast("bigint").alias("linhas"),
    )
