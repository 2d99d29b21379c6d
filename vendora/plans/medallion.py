"""The batch jobs of the medallion layers: Bronze -> Silver -> Gold.

Layer names in the catalog: ``vendas_silver`` (Silver), ``vendas_kpi_diario``
(Gold) and ``gold_clientes`` (customer table). Every write replaces what it
owns (the whole layer, or the date partitions being reloaded), so a rerun or
a retry after a lost executor gives the same tables.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendora.functions.dates import date_lit, parts_match
from vendora.operators.cleanse import require_rows, to_silver
from vendora.operators.kpis import customer_states, gold_daily_kpis
from vendora.operators.quality import validation_suite
from vendora.plans.layers import (
    clear_partitions,
    date_literals,
    evolve_table,
    layer_exists,
    read_layer,
    register_table,
    registered_schema,
    write_layer,
)
from vendora.plans.expected_sql import with_silver
from vendora.plans.warehouse import job_warehouse
from vendora.schemas import CUSTOMER_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA
from vendora.sources.tables import BRONZE, PRODUCTS, STATES, Inputs, table_path

log = logging.getLogger(__name__)

SILVER_TABLE = "vendas_silver"
GOLD_TABLE = "vendas_kpi_diario"
CUSTOMER_TABLE = "gold_clientes"


@dataclass(frozen=True)
class Layers:
    """Locations of the written layers under one warehouse folder, and their names in the catalog."""

    root: str
    suffix: str = ""

    @property
    def silver_table(self) -> str:
        return SILVER_TABLE + self.suffix

    @property
    def gold_table(self) -> str:
        return GOLD_TABLE + self.suffix

    def staged(self, job: str) -> Layers:
        """Layers of their own for a job that starts from stored history, so that it never replaces these."""
        return Layers(f"{self.root}/{job}", f"_{job}")

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def customers(self) -> str:
        return f"{self.root}/clientes"


def silver_from_inputs(inputs: Inputs, lenient_dates: bool = False) -> DataFrame:
    """Silver computed from the input folder's Bronze and dictionaries (not written)."""
    return to_silver(inputs.bronze, inputs.states, inputs.products, lenient_dates=lenient_dates)


def write_silver(
    spark: SparkSession, silver: DataFrame, layers: Layers, database: str | None = None, balance: str = "rebalance"
) -> DataFrame:
    """Replace the Silver layer, register it and return its 19 columns as read from storage.

    Columns that the table has gained since stay in it, NULL for the new rows.
    """
    schema = registered_schema(spark, layers.silver_table, layers.silver, SILVER_SCHEMA, database)
    added = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields[len(SILVER_SCHEMA) :]]
    write_layer(silver.select(*SILVER_SCHEMA.fieldNames(), *added), layers.silver, ["data"], balance=balance)
    register_table(spark, layers.silver_table, layers.silver, schema, ["data"], database)
    return read_layer(spark, layers.silver, SILVER_SCHEMA)


def _register_silver(spark: SparkSession, layers: Layers, database: str | None) -> tuple[str, T.StructType]:
    """Register the stored Silver with all its columns; returns the table's name and schema."""
    schema = registered_schema(spark, layers.silver_table, layers.silver, SILVER_SCHEMA, database)
    return register_table(spark, layers.silver_table, layers.silver, schema, ["data"], database), schema


def write_gold(spark: SparkSession, gold: DataFrame, layers: Layers, database: str | None = None) -> DataFrame:
    """Replace the Gold layer, register it and return it as read from storage.

    Gold's rows per date are bounded by categories times products, so each
    date is written by one task.
    """
    write_layer(gold, layers.gold, ["data"], mode="replace", balance="per_key")
    register_table(spark, layers.gold_table, layers.gold, GOLD_SCHEMA, ["data"], database)
    return read_layer(spark, layers.gold, GOLD_SCHEMA)


def write_customers(
    spark: SparkSession, customers: DataFrame, layers: Layers, database: str | None = None
) -> DataFrame:
    """Replace the customer table, register it and return it as read from storage."""
    write_layer(customers, layers.customers, [], mode="replace")
    register_table(spark, CUSTOMER_TABLE, layers.customers, CUSTOMER_SCHEMA, [], database)
    return read_layer(spark, layers.customers, CUSTOMER_SCHEMA)


def run_medallion(
    spark: SparkSession,
    bronze: DataFrame,
    states: DataFrame,
    products: DataFrame,
    layers: Layers,
    database: str | None = None,
    name: str = BRONZE,
    with_customers: bool = True,
    balance: str = "rebalance",
) -> DataFrame:
    """The daily job: guard, cleanse, write Silver, roll up from the written Silver, write Gold.

    Gold is built from Silver as read back from storage, so the lineage is cut
    after the Silver write and Bronze is scanned once. An empty Bronze raises
    before any write. Any failure is logged and re-raised. Returns Gold as
    written. ``balance='sorted'`` writes Silver without a shuffle, for Bronze
    that is already clustered by day (see ``write_layer``). The quality checks
    run last, over the stored Silver; a failed check is logged and stops nothing.
    """
    try:
        require_rows(bronze, name)
        silver = write_silver(spark, to_silver(bronze, states, products), layers, database, balance)
        gold = write_gold(spark, gold_daily_kpis(silver), layers, database)
        if with_customers:
            write_customers(spark, customer_states(silver), layers, database)
        report_checks(bronze, silver)
        return gold
    except Exception:
        log.exception("medallion run over %s failed", name)
        raise


def report_checks(bronze: DataFrame, silver: DataFrame, as_of: dt.date | None = None) -> list[str]:
    """Log the quality checks over the stored layers; returns the names of those that fail."""
    failed = []
    for check, value, passed in validation_suite(bronze, silver, as_of).collect():
        log.log(logging.INFO if passed else logging.WARNING, "check %s %s: %s", check, "passed" if passed else "failed", value)
        if not passed:
            failed.append(check)
    return failed


def reload_silver_dates(
    spark: SparkSession,
    new_silver: DataFrame,
    dates: list[dt.date | None],
    layers: Layers,
    database: str | None = None,
) -> DataFrame:
    """Replace the Silver partitions of ``dates`` with ``new_silver``'s rows of those dates.

    None stands for the rows without a date. Other dates are untouched. A date with no new rows ends empty. Gold is then
    rebuilt for those dates only. Returns Silver as read from storage.
    """
    silver_table, schema = _register_silver(spark, layers, database)
    gold_table = register_table(spark, layers.gold_table, layers.gold, GOLD_SCHEMA, ["data"], database)
    wanted = sorted(set(dates) - {None}) + [None] * (None in dates)
    rows = new_silver.where(date_literals(wanted))
    write_layer(rows, layers.silver, ["data"], mode="partitions")
    present = {r["data"] for r in read_layer(spark, layers.silver, SILVER_SCHEMA)
               .where(date_literals(wanted)).select("data").distinct().collect()}
    loaded = {r["data"] for r in rows.select("data").distinct().collect()}
    stale = [d for d in wanted if d not in loaded and d in present]
    clear_partitions(spark, silver_table, "data", stale, schema)
    spark.sql(f"ALTER TABLE {silver_table} RECOVER PARTITIONS")

    silver = read_layer(spark, layers.silver, SILVER_SCHEMA)
    gold = gold_daily_kpis(silver.where(date_literals(wanted)))
    write_layer(gold, layers.gold, ["data"], mode="partitions", balance="per_key")
    gold_dates = {r["data"] for r in read_layer(spark, layers.gold, GOLD_SCHEMA)
                  .where(date_literals(wanted)).select("data").distinct().collect()}
    clear_partitions(spark, gold_table, "data", [d for d in wanted if d not in loaded and d in gold_dates], GOLD_SCHEMA)
    spark.sql(f"ALTER TABLE {gold_table} RECOVER PARTITIONS")
    return silver


def merge_silver(
    spark: SparkSession,
    new_silver: DataFrame,
    layers: Layers,
    database: str | None = None,
) -> DataFrame:
    """Merge a full new Silver load into the existing Silver layer by date.

    Every date present in the new load (NULL included) is replaced by the new
    rows; dates absent from it keep their history. This is exactly a dynamic
    partition overwrite, so it needs no list of dates and no driver-side work.
    """
    write_layer(new_silver, layers.silver, ["data"], mode="partitions")
    _register_silver(spark, layers, database)
    return read_layer(spark, layers.silver, SILVER_SCHEMA)


def add_columns(
    spark: SparkSession,
    wider: DataFrame,
    layers: Layers,
    database: str | None = None,
) -> DataFrame:
    """Append rows that carry new columns to Silver after registering those columns.

    The table is widened first (type changes and dropped columns are refused),
    then the rows are appended to their date partitions. Older files read NULL
    for the new columns. Returns Silver with the widened schema.
    """
    table, current = _register_silver(spark, layers, database)
    evolve_table(spark, table, wider.schema)
    extra = [T.StructField(f.name, f.dataType, True) for f in wider.schema.fields if f.name not in current.fieldNames()]
    schema = T.StructType(list(current.fields) + extra)
    write_layer(wider.select(*schema.fieldNames()), layers.silver, ["data"], mode="append")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return read_layer(spark, layers.silver, schema)


# ------------------------------------------------------- jobs over a folder


def _layers(spark: SparkSession, directory: str, job: str, warehouse: str | None) -> Layers:
    return Layers(warehouse or job_warehouse(spark, directory, job))


def _input_state(spark: SparkSession, directory: str) -> str:
    """A mark of the files that Silver is made from: their paths, sizes and times of change, not their content."""
    paths = [table_path(directory, name) for name in (BRONZE, STATES, PRODUCTS)]
    files = spark.read.format("binaryFile").load(paths)
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    return "-".join(str(v) for v in files.agg(F.count("*"), F.sum(mark)).first())


def stored_layers(spark: SparkSession, directory: str, warehouse: str | None = None) -> Layers:
    """Silver and Gold of the folder's tables for reports to read.

    They are written on first use and again once an input file has changed.
    The inputs' mark is written last, so an interrupted write is done again.
    """
    layers = Layers(warehouse or job_warehouse(spark, directory, "reports"))
    state, record = _input_state(spark, directory), f"{layers.root}/entradas"
    if not layer_exists(spark, record) or spark.read.schema("estado string").parquet(record).first()[0] != state:
        write_layer(silver_from_inputs(Inputs(spark, directory)), layers.silver, ["data"])
        write_layer(gold_daily_kpis(read_layer(spark, layers.silver, SILVER_SCHEMA)), layers.gold, ["data"], balance="per_key")
        write_layer(spark.createDataFrame([(state,)], "estado string"), record, [])
    return layers


def bronze_to_silver(
    spark: SparkSession, directory: str, *, warehouse: str | None = None, database: str | None = None
) -> DataFrame:
    """Clean ``vendas_bronze`` into the Silver layer (replaced, partitioned by date, registered)."""
    inputs = Inputs(spark, directory)
    bronze = require_rows(inputs.bronze, BRONZE)
    layers = _layers(spark, directory, "bronze_to_silver", warehouse)
    return write_silver(spark, to_silver(bronze, inputs.states, inputs.products), layers, database)


def build_gold_daily_kpis(
    spark: SparkSession, directory: str, *, warehouse: str | None = None, database: str | None = None
) -> DataFrame:
    """Roll the Silver of ``vendas_bronze`` up into the Gold layer (replaced and registered)."""
    layers = _layers(spark, directory, "gold_daily_kpis", warehouse)
    return write_gold(spark, gold_daily_kpis(silver_from_inputs(Inputs(spark, directory))), layers, database)


def full_medallion_run(
    spark: SparkSession, directory: str, *, warehouse: str | None = None, database: str | None = None
) -> DataFrame:
    """The whole daily job over the folder's Bronze; returns Gold as written."""
    inputs = Inputs(spark, directory)
    layers = _layers(spark, directory, "full_medallion_run", warehouse)
    return run_medallion(spark, inputs.bronze, inputs.states, inputs.products, layers, database)


def build_customer_state_table(
    spark: SparkSession, directory: str, *, warehouse: str | None = None, database: str | None = None
) -> DataFrame:
    """Write ``gold_clientes``: each customer id with each state code seen in Silver."""
    layers = _layers(spark, directory, "build_customer_state_table", warehouse)
    return write_customers(spark, customer_states(silver_from_inputs(Inputs(spark, directory))), layers, database)


def reload_dates(
    spark: SparkSession,
    directory: str,
    *,
    dates: list[dt.date | None] | None = None,
    as_of: dt.date | None = None,
    warehouse: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Reload chosen sale dates (default: the day before ``as_of``, itself today by default).

    The existing Silver is the folder's ``silver_historico``, written as the
    Silver layer first together with its Gold; then the dates are reloaded
    from Bronze. Returns Silver after the reload.
    """
    as_of = as_of or dt.date.today()
    dates = list(dates) if dates is not None else [as_of - dt.timedelta(days=1)]
    inputs = Inputs(spark, directory)
    layers = _layers(spark, directory, "reload_dates", warehouse).staged("reload_dates")
    history = write_silver(spark, inputs.history.select(*SILVER_SCHEMA.fieldNames()), layers, database)
    write_gold(spark, gold_daily_kpis(history), layers, database)
    # Only Bronze rows whose raw parts spell a reloaded date are read and cleaned.
    # Rows without a date can have any parts, so they need all of Bronze.
    bronze = inputs.bronze if None in dates else inputs.bronze.where(parts_match(dates))
    new_silver = to_silver(bronze, inputs.states, inputs.products)
    return reload_silver_dates(spark, new_silver, dates, layers, database)


def silver_merge_history(
    spark: SparkSession, directory: str, *, warehouse: str | None = None, database: str | None = None
) -> DataFrame:
    """Merge the Silver of ``vendas_bronze`` into ``silver_historico`` date by date."""
    inputs = Inputs(spark, directory)
    layers = _layers(spark, directory, "silver_merge_history", warehouse).staged("silver_merge_history")
    write_silver(spark, inputs.history.select(*SILVER_SCHEMA.fieldNames()), layers, database)
    return merge_silver(spark, silver_from_inputs(inputs), layers, database)


def pruned_date_scan(
    spark: SparkSession,
    directory: str,
    *,
    start: dt.date = dt.date(2024, 1, 1),
    end: dt.date = dt.date(2024, 1, 31),
    warehouse: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Rows of the Silver history dated within [start, end], reading only those partitions.

    The history is stored as the partitioned Silver layer; the range predicate
    on the bare partition column becomes a partition filter, so files of other
    dates are never opened.
    """
    inputs = Inputs(spark, directory)
    layers = _layers(spark, directory, "pruned_date_scan", warehouse).staged("pruned_date_scan")
    write_silver(spark, inputs.history.select(*SILVER_SCHEMA.fieldNames()), layers, database)
    return read_layer(spark, layers.silver, SILVER_SCHEMA).where(F.col("data").between(date_lit(start), date_lit(end)))


def register_layers(
    spark: SparkSession, directory: str, *, warehouse: str | None = None, database: str | None = None
) -> DataFrame:
    """Run the daily job, then list the registered layers' columns, types and partition keys."""
    inputs = Inputs(spark, directory)
    layers = _layers(spark, directory, "register_layers", warehouse)
    run_medallion(spark, inputs.bronze, inputs.states, inputs.products, layers, database)
    rows = []
    for table in (SILVER_TABLE, GOLD_TABLE, CUSTOMER_TABLE):
        name = f"{database}.{table}" if database else table
        for c in spark.catalog.listColumns(name):
            rows.append((table, c.name, c.dataType, bool(c.isPartition)))
    return spark.createDataFrame(rows, "tabela string, coluna string, tipo string, particao boolean")


__all__ = [
    "Layers",
    "SILVER_TABLE",
    "GOLD_TABLE",
    "CUSTOMER_TABLE",
    "run_medallion",
    "reload_silver_dates",
    "merge_silver",
    "add_columns",
    "bronze_to_silver",
    "build_gold_daily_kpis",
    "full_medallion_run",
    "build_customer_state_table",
    "reload_dates",
    "silver_merge_history",
    "pruned_date_scan",
    "register_layers",
    "date_literals",
]


# ------------------------------------------- expected-result SQL (DuckDB dialect)

BRONZE_TO_SILVER_SQL = with_silver("SELECT * FROM silver")

GOLD_DAILY_KPIS_SQL = with_silver("SELECT * FROM gold")

FULL_MEDALLION_RUN_SQL = GOLD_DAILY_KPIS_SQL

BUILD_CUSTOMER_STATE_TABLE_SQL = with_silver("SELECT DISTINCT id_cliente, uf_cliente AS estado FROM silver")

RELOAD_DATES_SQL = with_silver(
    """SELECT * FROM silver_historico
WHERE data IS NULL OR data <> CAST(current_date - INTERVAL 1 DAY AS DATE)
UNION ALL
SELECT * FROM silver WHERE data = CAST(current_date - INTERVAL 1 DAY AS DATE)"""
)

SILVER_MERGE_HISTORY_SQL = with_silver(
    """SELECT * FROM silver
UNION ALL
SELECT * FROM silver_historico h WHERE NOT EXISTS (SELECT 1 FROM silver s WHERE s.data IS NOT DISTINCT FROM h.data)"""
)

PRUNED_DATE_SCAN_SQL = """SELECT * FROM silver_historico WHERE data BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'"""


def _columns_sql(table: str, schema: T.StructType, partitioned: bool) -> list[str]:
    return [
        f"('{table}', '{f.name}', '{f.dataType.simpleString()}', {str(partitioned and f.name == 'data').lower()})"
        for f in schema.fields
    ]


REGISTER_LAYERS_SQL = "SELECT * FROM (VALUES " + ", ".join(
    _columns_sql(SILVER_TABLE, SILVER_SCHEMA, True)
    + _columns_sql(GOLD_TABLE, GOLD_SCHEMA, True)
    + _columns_sql(CUSTOMER_TABLE, CUSTOMER_SCHEMA, False)
) + ") AS t(tabela, coluna, tipo, particao)"
