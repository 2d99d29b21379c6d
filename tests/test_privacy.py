"""Customers are erased from every layer, and nothing else changes."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from tests.conftest import data_dir
from vendora.operators.cleanse import to_silver
from vendora.operators.quality import compare_rows
from vendora.plans.customers import customer_master
from vendora.plans.layers import OPEN_FILES, balanced_rows, read_layer, write_layer
from vendora.plans.medallion import Layers, full_medallion_run
from vendora.plans.privacy import erase_customers, forget_customers
from vendora.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from vendora.sources.tables import Inputs


def _files(root) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet")}


def test_customers_are_erased_everywhere_and_once(spark, tmp_path):
    directory, root = data_dir("sf0.001"), str(tmp_path)
    inputs = Inputs(spark, directory)
    write_layer(inputs.bronze, f"{root}/bronze", ["Ano", "Mes"])
    full_medallion_run(spark, directory, warehouse=root)
    customer_master(spark, directory, warehouse=root)
    before = _files(root)
    ids = [r[0] for r in inputs.bronze.where("ID_cliente is not null").select("ID_cliente").distinct().orderBy("ID_cliente").limit(3).collect()]
    requests = spark.createDataFrame([(i,) for i in [*ids, ids[0], None, -5]], "id_cliente long")
    forget = lambda: forget_customers(spark, requests, f"{root}/bronze", ["Ano", "Mes"], Layers(root), f"{root}/clientes_mestre")

    silver = forget()
    asked = F.coalesce(F.col("id_cliente").isin(ids), F.lit(False))
    original = to_silver(inputs.bronze, inputs.states, inputs.products)
    expected = original.select(
        *[F.when(~asked, F.col(c)).alias(c) if c.endswith("_cliente") else F.col(c) for c in SILVER_SCHEMA.fieldNames()]
    )
    assert compare_rows(expected, silver).where("not iguais").isEmpty()
    rebuilt = to_silver(read_layer(spark, f"{root}/bronze", BRONZE_SCHEMA), inputs.states, inputs.products)
    assert compare_rows(expected, rebuilt).where("not iguais").isEmpty()

    after = _files(root)
    for path in after:
        assert spark.read.parquet(path).where(F.col("id_cliente").isin(ids)).isEmpty() if "/gold/" not in path else path in before
    dates = {str(r[0] or "__HIVE_DEFAULT_PARTITION__") for r in original.where(asked).select("data").distinct().collect()}
    touched = {p.split("/data=")[1].split("/")[0] for p in before.keys() - after.keys() if "/silver/" in p}
    assert touched == dates
    forget()
    assert _files(root) == after


def test_rows_stay_in_their_tasks_while_customers_are_erased(spark):
    """Even where the planner would deal out both sides of the join."""
    rows = spark.range(100).selectExpr("id as id_cliente", "date'2024-01-01' as data")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        erased = balanced_rows(erase_customers(rows, spark.range(3).withColumnRenamed("id", "id_cliente")), ["data"], "as_read")
        plan = erased._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert erased.where("id_cliente is null").count() == 3


def test_rows_written_as_read_keep_every_partition(spark, tmp_path):
    rows = spark.range(0, 4000, 1, 2).selectExpr("id", f"cast(nullif(id % {2 * OPEN_FILES}, 0) as int) as k")
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    write_layer(rows, f"{tmp_path}/layer", ["k"], balance="as_read")
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    assert read_layer(spark, f"{tmp_path}/layer", rows.schema).exceptAll(rows).isEmpty() and spark.read.parquet(f"{tmp_path}/layer").count() == 4000
    assert len(_files(f"{tmp_path}/layer")) == 4 * OPEN_FILES
