"""Streaming jobs over an input folder's landing table.

The folder's ``vendas_entrada.parquet`` is read as a file stream, so the same
job picks up further landing files put beside it. One on-arrival load keeps
Silver, Gold and the per-date arrival figures current together; each job
below runs that load until it has caught up (``availableNow``) and returns
one of its tables. The checkpoint and layers live in one warehouse folder per
input folder, so running any of the jobs again resumes from the checkpoint
and only processes files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vendora.plans.expected_sql import BRONZE_NAMES, parsed_lines_sql
from vendora.plans.warehouse import job_warehouse
from vendora.schemas import LANDED_BRONZE_SCHEMA
from vendora.sources.files import line_file_stream, numbered_lines
from vendora.sources.tables import LANDING, Inputs
from vendora.streaming.arrivals import (
    ARRIVALS_SCHEMA,
    ArrivalStore,
    arrival_volume,
    landing_stream,
    start_arrival_load,
    start_arrival_monitor,
)
from vendora.plans.layers import read_layer
from vendora.streaming.replay import replay_semicolon_files


LOAD_JOB = "on_arrival_load"


def _landing_glob(directory: str) -> str:
    """A pattern for the landing table, which a file stream then reads whether it is one file or a folder of them."""
    return f"{directory.rstrip('/')}/{LANDING}.parque[t]"


def run_arrival_load(spark: SparkSession, directory: str, job: str = LOAD_JOB,
                     warehouse: str | None = None) -> ArrivalStore:
    """Run the on-arrival load over the folder's landing table until caught up."""
    root = warehouse or job_warehouse(spark, directory, job)
    store = ArrivalStore(root)
    inputs = Inputs(spark, directory)
    stream = landing_stream(spark, _landing_glob(directory))
    query = start_arrival_load(spark, stream, store, f"{root}/_checkpoint", inputs.states, inputs.products)
    query.awaitTermination()
    return store


def load_new_files(spark: SparkSession, directory: str, *, warehouse: str | None = None) -> DataFrame:
    """Silver after loading every landing file once, as it arrived."""
    return run_arrival_load(spark, directory, warehouse=warehouse).read_silver(spark)


def streaming_daily_kpis(spark: SparkSession, directory: str, *, warehouse: str | None = None) -> DataFrame:
    """Gold kept current from the landing stream, rebuilt for every touched date."""
    return run_arrival_load(spark, directory, warehouse=warehouse).read_gold(spark)


def streaming_freshness_by_date(spark: SparkSession, directory: str, *, warehouse: str | None = None) -> DataFrame:
    """Per sale date: rows arrived so far and their first and last arrival."""
    return run_arrival_load(spark, directory, warehouse=warehouse).read_freshness(spark)


def arrival_volume_by_hour(spark: SparkSession, directory: str, *, warehouse: str | None = None) -> DataFrame:
    """Lines, files and deliveries arriving per UTC hour, from the landing stream."""
    root = warehouse or job_warehouse(spark, directory, "arrival_volume_by_hour")
    stream = landing_stream(spark, _landing_glob(directory))
    start_arrival_monitor(spark, stream, f"{root}/chegadas", f"{root}/_checkpoint").awaitTermination()
    return arrival_volume(read_layer(spark, f"{root}/chegadas", ARRIVALS_SCHEMA))


def replay_quarantined_files(spark: SparkSession, directory: str, *, warehouse: str | None = None) -> DataFrame:
    """Load the landing files, then recover those quarantined only for their semicolons; returns the recovered rows."""
    inputs = Inputs(spark, directory)
    store = run_arrival_load(spark, directory, "replay_quarantined_files", warehouse)
    replay_semicolon_files(spark, inputs.landing, store, inputs.states, inputs.products)
    return store.read_replayed(spark).select(*LANDED_BRONZE_SCHEMA.fieldNames())


def load_files_from_folder(
    spark: SparkSession, files: str, states: DataFrame, products: DataFrame, warehouse: str
) -> ArrivalStore:
    """Load the CSV and JSON files under the folder ``files``, each once, into the store at ``warehouse``.

    Files that arrive later are taken in by the next call, which goes on where
    this one ended.
    """
    store = ArrivalStore(warehouse)
    stream = line_file_stream(spark, files)
    start_arrival_load(
        spark, stream, store, f"{warehouse}/_checkpoint", states, products, to_lines=numbered_lines
    ).awaitTermination()
    return store


# ------------------------------------------- expected-result SQL (DuckDB dialect)

# With a semicolon as separator, only files with a semicolon header have accepted lines.
REPLAY_QUARANTINED_FILES_SQL = f"""SELECT {BRONZE_NAMES}, arquivo, num_linha
FROM ({parsed_lines_sql(sep=";")}) WHERE aceita AND formato = 'csv'"""
