"""Tables that are renewed while people read them.

A published table is a view over one version: an external table over files that
never change. Renewing it writes new files first, registers them as the next
version and then points the view there, a single change in the catalog. Readers
find the old rows or the new ones, never a mixture or nothing, and a run that
fails before that point leaves the old version in place.

Files of earlier versions are left alone, for readers that still use them; what
the storage keeps of them is up to its own retention rules.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendora.functions.dates import date_lit
from vendora.operators.cleanse import require_rows, to_silver
from vendora.operators.kpis import gold_daily_kpis
from vendora.plans.layers import date_literals, read_layer, register_table, write_layer
from vendora.schemas import GOLD_SCHEMA, SILVER_SCHEMA, ddl

log = logging.getLogger(__name__)

#: Dates whose files take less than this together are merged into one file.
FILE_BYTES = 100 * 2**20
#: Names the table that a published view shows.
VERSION = "versao"
#: Versions that stay in the catalog, for readers who began before a renewal.
KEPT_VERSIONS = 7


class CompactionError(RuntimeError):
    """Raised when merged files do not hold the rows of the files they replace."""


def _next_version(name: str) -> tuple[str, str | None]:
    """A table name for the next version of ``name``, later ones sorting last, and its database if that is given."""
    database, _, table = name.rpartition(".")
    return f"{table}_v{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}", database or None


def _switch(spark: SparkSession, name: str, version: str, columns: list[str]) -> None:
    """Let readers of ``name`` find ``version`` from now on; the oldest versions leave the catalog."""
    listed = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{VERSION}' = '{version}') AS SELECT {listed} FROM {version}")
    database, _, table = name.rpartition(".")
    found = spark.sql(f"SHOW TABLES {'IN ' + database if database else ''} LIKE '{table}_v*'").collect()
    for old in sorted(r.tableName for r in found if re.fullmatch(r"\d{20}", r.tableName.removeprefix(f"{table}_v")))[:-KEPT_VERSIONS]:
        spark.sql(f"DROP TABLE IF EXISTS {database + '.' if database else ''}{old}")


def current_version(spark: SparkSession, name: str) -> str | None:
    """The table behind a published name, or None if nothing is published under it."""
    if not spark.catalog.tableExists(name):
        return None
    found = spark.sql(f"SHOW TBLPROPERTIES {name}").where(F.col("key") == VERSION).first()
    return found and found.value


def publish(spark: SparkSession, name: str, path: str, schema: T.StructType, partition_by: list[str]) -> None:
    """Show the files at ``path`` to readers of the table ``name``, in one step."""
    table, database = _next_version(name)
    _switch(spark, name, register_table(spark, table, path, schema, partition_by, database), schema.fieldNames())


def renew_layers(
    spark: SparkSession,
    bronze: str,
    silver: str,
    gold: str,
    states: DataFrame,
    products: DataFrame,
    folder: str,
    accept: Callable[[DataFrame, DataFrame], None] | None = None,
) -> None:
    """Replace the published Silver and Gold by what the Bronze table yields.

    ``bronze``, ``silver`` and ``gold`` are table names. An empty Bronze is
    refused before any write. New files go to a folder of their own below
    ``folder``. ``accept`` sees the new Silver and Gold before any reader does;
    if it raises, nothing is published. Failures are logged and raised again.
    """
    try:
        rows = require_rows(spark.table(bronze), bronze)
        run = f"{folder}/{uuid.uuid4().hex}"
        write_layer(to_silver(rows, states, products), f"{run}/silver", ["data"])
        new_silver = read_layer(spark, f"{run}/silver", SILVER_SCHEMA)
        write_layer(gold_daily_kpis(new_silver), f"{run}/gold", ["data"], balance="per_key")
        if accept:
            accept(new_silver, read_layer(spark, f"{run}/gold", GOLD_SCHEMA))
        publish(spark, silver, f"{run}/silver", SILVER_SCHEMA, ["data"])
        publish(spark, gold, f"{run}/gold", GOLD_SCHEMA, ["data"])
    except Exception:
        log.exception("renewing %s and %s from %s failed", silver, gold, bronze)
        raise


# ------------------------------------------------------------------ compaction


def files_by_date(table: DataFrame) -> DataFrame:
    """Per ``data``: linhas, arquivos, bytes and pasta, the folder of its files. Reads no column of them."""
    files = table.groupBy("data", "_metadata.file_path", "_metadata.file_size").agg(F.count("*").alias("linhas"))
    return files.groupBy("data").agg(
        F.sum("linhas").alias("linhas"),
        F.count("*").alias("arquivos"),
        F.sum("file_size").alias("bytes"),
        F.min(F.regexp_replace("file_path", "/[^/]*$", "")).alias("pasta"),
    )


def compact(spark: SparkSession, name: str, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the small files of a published table's dates without changing a row.

    A date gets one file for each full ``file_bytes`` that its files take, one
    at least, and only if that is fewer than it has. Merged files go to a folder
    of their own below ``folder``; the next version takes those dates from
    there and the others from where they are. Merged dates are left alone by
    later runs. A run that stops before the end changes nothing for readers.

    Returns data, linhas, arquivos_antes and arquivos_depois for every date.
    """
    version = current_version(spark, name)
    before = files_by_date(spark.table(version)).collect()  # one row per date
    wanted = {d.data: max(1, d.bytes // file_bytes) for d in before if "/compactado-" not in d.pasta}
    merge = {d.data: wanted[d.data] for d in before if d.data in wanted and d.arquivos > wanted[d.data]}
    if merge:
        run = f"{folder}/compactado-{uuid.uuid4().hex}"
        _write_merged(spark.table(version).where(date_literals(list(merge))), merge, run)
        merged = {d.data: d for d in files_by_date(read_layer(spark, run, spark.table(version).schema)).collect()}
        wrong = [d.data for d in before if d.data in merge and (d.data not in merged or merged[d.data].linhas != d.linhas)]
        if wrong:
            raise CompactionError(f"merged files of {name} miss or repeat rows of {wrong}")
        _switch(spark, name, _register_dates(spark, name, run, [merged.get(d.data, d) for d in before]), spark.table(name).columns)
    after = {d.data: d.arquivos for d in files_by_date(spark.table(current_version(spark, name))).collect()} if merge else {}
    rows = [(d.data, d.linhas, d.arquivos, after.get(d.data, d.arquivos)) for d in before]
    return spark.createDataFrame(rows, "data date, linhas bigint, arquivos_antes bigint, arquivos_depois bigint")


def _write_merged(rows: DataFrame, files: dict, path: str) -> None:
    """Write each date into as many files as ``files`` says; which rows share one depends on their values only."""
    several = [(d, n) for d, n in files.items() if n > 1]
    count = F.lit(1)
    for date, n in several:
        count = F.when(F.col("data").eqNullSafe(date_lit(date) if date else F.lit(None)), F.lit(n)).otherwise(count)
    part = F.pmod(F.xxhash64(*[c for c in rows.columns if c != "data"]), count)
    dealt = rows.repartition("data", part) if several else rows.repartition("data")
    dealt.write.option("compression", "snappy").partitionBy("data").parquet(path)


def _register_dates(spark: SparkSession, name: str, path: str, dates: list[Row]) -> str:
    """Register a version whose dates lie in folders of their own; returns its name."""
    schema = spark.table(name).schema
    table, database = _next_version(name)
    version = f"{database}.{table}" if database else table
    spark.sql(f"CREATE TABLE {version} ({ddl(schema)}) USING parquet PARTITIONED BY (data) LOCATION '{path}'")
    for at in range(0, len(dates), 500):
        places = [
            f"PARTITION (data = {f'DATE{d.data.isoformat()!r}' if d.data else 'NULL'}) LOCATION '{d.pasta}'"
            for d in dates[at : at + 500]
        ]
        spark.sql(f"ALTER TABLE {version} ADD {' '.join(places)}")
    return version
