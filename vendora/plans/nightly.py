"""The nightly job over layers that already exist."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from vendora.functions.dates import parts_match
from vendora.operators.cleanse import require_rows, to_silver
from vendora.plans.expected_sql import BRONZE_NAMES, GOLD_SQL, SILVER_SQL, accepted_sql
from vendora.plans.landing import LandingStore, load_deliveries
from vendora.plans.layers import date_literals, layer_exists, read_layer, write_layer
from vendora.plans.medallion import Layers, reload_silver_dates, report_checks, run_medallion
from vendora.plans.warehouse import job_warehouse
from vendora.schemas import BRONZE_COLUMNS, GOLD_SCHEMA
from vendora.sources.tables import BRONZE, Inputs

log = logging.getLogger(__name__)


def nightly_incremental_run(
    spark: SparkSession, directory: str, *, as_of: dt.date | None = None, warehouse: str | None = None, database: str | None = None
) -> DataFrame:
    """Take in new landing files, then renew yesterday and every date they touch in Silver and Gold.

    Bronze is the folder's table followed by the landing files loaded so far,
    each once. The first run builds the layers from the folder's table. The
    loads that the layers hold are recorded last, so an interrupted run renews
    the same dates when started again. Returns Gold as stored.
    """
    try:
        inputs = Inputs(spark, directory)
        require_rows(inputs.bronze, BRONZE)
        layers = Layers(warehouse or job_warehouse(spark, directory, "nightly_incremental_run")).staged("noturno")
        store, record = LandingStore(f"{layers.root}/entrada"), f"{layers.root}/lotes"
        store.ensure(spark)
        load_deliveries(spark, inputs.landing, store, store.next_lote(spark))
        if not layer_exists(spark, record):
            run_medallion(spark, inputs.bronze, inputs.states, inputs.products, layers, database, with_customers=False)
            write_layer(spark.createDataFrame([], "lote long"), record, [])
        loaded = store.read_registry(spark).select("lote").distinct()
        new = [r["lote"] for r in loaded.join(read_layer(spark, record, loaded.schema), "lote", "left_anti").collect()]

        arrived = store.read_bronze(spark)
        touched = {r["data"] for r in arrived.where(arrived["lote"].isin(new)).select("data").distinct().collect()}
        dates = list(touched | {(as_of or dt.date.today()) - dt.timedelta(days=1)})
        stored = inputs.bronze if None in dates else inputs.bronze.where(parts_match(dates))
        bronze = stored.select(*BRONZE_COLUMNS).unionByName(arrived.where(date_literals(dates)).select(*BRONZE_COLUMNS))
        silver = reload_silver_dates(spark, to_silver(bronze, inputs.states, inputs.products), dates, layers, database)
        write_layer(spark.createDataFrame([(n,) for n in new], "lote long"), record, [], mode="append")
        report_checks(inputs.bronze.select("ID_venda").union(arrived.select("ID_venda")), silver, as_of)
        return read_layer(spark, layers.gold, GOLD_SCHEMA)
    except Exception:
        log.exception("nightly run over %s failed", directory)
        raise


# ------------------------------------------- expected-result SQL (DuckDB dialect)

NIGHTLY_INCREMENTAL_RUN_SQL = f"""WITH landed AS ({accepted_sql()}),
grown AS (SELECT {BRONZE_NAMES} FROM vendas_bronze UNION ALL SELECT {BRONZE_NAMES} FROM landed),
silver AS ({SILVER_SQL.replace('FROM vendas_bronze b', 'FROM grown b')}),
gold AS ({GOLD_SQL})
SELECT * FROM gold"""
