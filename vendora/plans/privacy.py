"""Erasing the personal data of customers who ask for it, in every stored layer.

The sale itself stays: its product, amount and date are the company's figures,
so totals by date and product do not change. What names or describes the
customer becomes NULL, the customer id included.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendora.operators.customers import customer_master
from vendora.operators.kpis import customer_states
from vendora.operators.lookup import bounded_broadcast, fits, lookup
from vendora.plans.layers import read_layer, write_layer
from vendora.plans.medallion import Layers
from vendora.schemas import BRONZE_SCHEMA, CUSTOMER_SCHEMA, SILVER_SCHEMA

log = logging.getLogger(__name__)

#: So many requested ids are sent to every executor; for more, the layers' rows are dealt out by customer instead.
SENT_REQUESTS = 1_000_000


def erase_customers(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Set every column that ends in ``_cliente`` to NULL for the customers in ``requests`` (id_cliente)."""
    wanted = requests.select("id_cliente", F.lit(True).alias("asked"))
    asked = lookup(rows, wanted, "id_cliente", "id_cliente", ["asked"], "_erase_", max_rows=SENT_REQUESTS)
    kept = F.col("_erase_asked").isNull()
    return asked.select(*[F.when(kept, F.col(c)).alias(c) if c.lower().endswith("_cliente") else F.col(c) for c in rows.columns])


def _partition(columns: list[str]) -> Column:
    """One text per partition, from its key columns alone, so that Spark opens no other partition."""
    return F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in columns])


def erase_in_layer(spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str], requests: DataFrame) -> int:
    """Rewrite the partitions of a stored layer that hold requested customers; returns how many those are.

    Other partitions keep their files. Spark writes all new files before it
    swaps the partitions' folders, and the old files are gone afterwards. Rows
    stay in the tasks that read them unless there are very many requests.
    """
    rows = read_layer(spark, path, schema)
    few = fits(requests, SENT_REQUESTS)
    held = rows.select("id_cliente", *partition_by).join(F.broadcast(requests) if few else requests, "id_cliente", "left_semi")
    partitions = [r[0] for r in held.select(_partition(partition_by)).distinct().collect()]  # one value per partition
    if partitions:
        erased = erase_customers(rows.where(_partition(partition_by).isin(partitions)), requests)
        write_layer(erased, path, partition_by, mode="partitions", balance="as_read" if few else "rebalance")
        spark.catalog.refreshByPath(path)
    return len(partitions)


def forget_customers(
    spark: SparkSession,
    requests: DataFrame,
    bronze: str,
    bronze_partitions: list[str],
    layers: Layers,
    master: str,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Erase the customers in ``requests`` (id_cliente) from Bronze, Silver and both customer tables.

    ``bronze`` and ``master`` are the folders of the stored Bronze and of the
    customer master. Bronze comes first, so that a Silver built from it in the
    meantime brings nothing back. The customer tables are built anew from the
    erased Silver if they list a requested customer. Every step looks for what
    is left to erase: a run after a stopped one completes it, and one more
    changes nothing. NULL and unknown ids ask for nothing. Returns Silver.
    """
    requests = requests.select("id_cliente").where("id_cliente is not null").distinct().persist()
    months = erase_in_layer(spark, bronze, BRONZE_SCHEMA, bronze_partitions, requests)
    dates = erase_in_layer(spark, layers.silver, SILVER_SCHEMA, ["data"], requests)
    log.info("erased customers in %s partitions of Bronze and %s dates of Silver", months, dates)
    silver = read_layer(spark, layers.silver, SILVER_SCHEMA)
    for path, schema, table in (
        (layers.customers, CUSTOMER_SCHEMA, customer_states(silver)),
        (master, spark.read.parquet(master).schema, customer_master(silver, as_of)),
    ):
        if not read_layer(spark, path, schema).join(bounded_broadcast(requests, SENT_REQUESTS), "id_cliente", "left_semi").isEmpty():
            write_layer(table, path, [])
            spark.catalog.refreshByPath(path)
    requests.unpersist()
    return silver
