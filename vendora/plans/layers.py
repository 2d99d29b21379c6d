"""Writing, registering and reading partitioned Parquet layers.

Writes never depend on session state: whole-table replacement uses Spark's
overwrite mode, and partition replacement passes ``partitionOverwriteMode``
as a writer option, which replaces only the partitions present in the new data
and keeps the rest. Before writing, rows are rebalanced on the partition key:
with adaptive execution, Spark then splits a large date into tasks of the
advisory size and merges small dates, so each date gets a few well-sized
files rather than one file per task and date.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from vendora.functions.dates import date_lit
from vendora.schemas import ddl

log = logging.getLogger(__name__)

#: Spark streams rows straight to so many shuffle partitions at most; for more, tasks first sort them in memory and on disk.
STREAMED_PARTITIONS = 200
#: Partitions that a task writes at the same time if its rows are not sorted first; rows of further ones are sorted.
OPEN_FILES = 100


class SchemaChangeError(ValueError):
    """Raised when a write would drop a column or change a column's type."""


def balanced_rows(df: DataFrame, partition_by: list[str], balance: str) -> DataFrame:
    """Deal rows out for a write by ``partition_by``; see ``write_layer`` for ``balance``."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not partition_by or balance == "as_read":
        return df
    if balance == "rebalance":
        return df.hint("rebalance", min(tasks, STREAMED_PARTITIONS), *partition_by)
    if balance == "per_key":
        return df.repartition(tasks, *partition_by)
    return df.sortWithinPartitions(*partition_by)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a setting of the session another value for a while."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_layer(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    mode: str = "replace",
    balance: str = "rebalance",
) -> None:
    """Write a frame as Snappy Parquet partitioned by ``partition_by``.

    ``mode``: 'replace' replaces the whole layer, 'partitions' replaces only
    the partitions present in ``df`` (other partitions are kept, rerunning is
    idempotent), 'append' adds files.

    ``balance``: 'rebalance' shuffles rows on the partition key so that each
    partition gets well-sized files whatever the input order (Spark splits and
    merges the shuffle's partitions, so a few are enough); 'sorted' skips
    the shuffle and only sorts within each task, for input that is already
    clustered by the key (such as daily drops), where moving the data would
    cost more than it saves; 'per_key' sends each key to one task (one file per
    partition, written in parallel), for layers whose size per key is bounded,
    such as rollups whose rows per date are bounded by the catalogue;
    'as_read' neither moves nor sorts rows, for those that come from files of
    the same partitions: each task writes a file for each partition it has read.
    """
    writer_modes = {"replace": "overwrite", "partitions": "overwrite", "append": "append"}
    if mode not in writer_modes:
        raise ValueError(f"unknown write mode {mode!r}")
    if balance not in ("rebalance", "sorted", "per_key", "as_read"):
        raise ValueError(f"unknown balance {balance!r}")
    writer = balanced_rows(df, partition_by, balance).write.mode(writer_modes[mode]).option("compression", "snappy")
    if mode == "partitions":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with _setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES)) if balance == "as_read" else nullcontext():
        writer.parquet(path)


def read_layer(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a layer with its declared schema (never inferred), columns in schema order.

    A layer holding only NULL dates would otherwise infer its key as void.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def layer_exists(spark: SparkSession, path: str) -> bool:
    """True when something has been written at ``path``."""
    try:
        spark.read.format("binaryFile").option("pathGlobFilter", "_SUCCESS").load(path).schema
        return True
    except AnalysisException:
        return False


def ensure_layer(spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str]) -> None:
    """Create an empty layer if none exists yet, so that it can be read before any data."""
    if not layer_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("append").partitionBy(*partition_by).parquet(path)


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    partition_by: list[str],
    database: str | None = None,
) -> str:
    """Register a written layer in the catalog under ``name`` and load its partitions.

    The table is external: dropping or re-registering it never touches the
    files. Registering again (in a new session, or after a write) points the
    name at ``path`` and refreshes its partitions.
    """
    qualified = f"`{database}`.`{name}`" if database else f"`{name}`"
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    part = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {qualified} ({ddl(schema)}) USING parquet {part} LOCATION '{path}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
    return qualified


def registered_schema(
    spark: SparkSession, name: str, path: str, base: T.StructType, database: str | None = None
) -> T.StructType:
    """``base`` followed by the columns that the layer's registered table has gained since.

    A table of that name that points at another folder does not count.
    """
    qualified = f"`{database}`.`{name}`" if database else f"`{name}`"
    if not spark.catalog.tableExists(qualified):
        return base
    place = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where("col_name = 'Location'").select("data_type").first()
    if place is None or urlparse(place[0]).path.rstrip("/") != urlparse(path).path.rstrip("/"):
        return base
    added = [f for f in spark.table(qualified).schema.fields if f.name not in base.fieldNames()]
    return T.StructType(list(base.fields) + added)


def clear_partitions(spark: SparkSession, table: str, column: str, dates: list[dt.date | None], schema: T.StructType) -> None:
    """Empty the given date partitions of a registered table (static partition overwrite)."""
    others = [f for f in schema.fields if f.name != column]
    empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in others)
    for d in dates:
        value = "NULL" if d is None else f"DATE'{d.isoformat()}'"
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{column}` = {value}) SELECT {empty} WHERE false")


def evolve_table(spark: SparkSession, table: str, new_schema: T.StructType) -> list[str]:
    """Add the new columns of ``new_schema`` to a registered table before a wider write.

    Only additions are allowed: a missing column or a changed type raises
    ``SchemaChangeError``. Returns the names of the added columns; older files
    read NULL for them.
    """
    current = {c.name: c.dataType for c in spark.catalog.listColumns(table.replace("`", ""))}
    wanted = {f.name: f.dataType.simpleString() for f in new_schema.fields}
    dropped = [c for c in current if c not in wanted]
    changed = [c for c, t in wanted.items() if c in current and current[c] != t]
    if dropped or changed:
        raise SchemaChangeError(f"dropped columns {dropped}, changed types {changed}")
    added = [f for f in new_schema.fields if f.name not in current]
    if added:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
        log.info("added columns %s to %s", [f.name for f in added], table)
    return [f.name for f in added]


def date_literals(dates: list[dt.date | None], column: str = "data") -> F.Column:
    """Predicate on a date column matching the given dates, a None matching NULL dates."""
    real = [date_lit(d) for d in dates if d is not None]
    cond = F.col(column).isin(*real) if real else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | F.col(column).isNull()
    return cond
