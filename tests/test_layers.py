"""Writes, reruns, reloads, merges and schema evolution of the layers."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import assert_same_rows, data_dir
from vendora.operators.cleanse import EmptyDatasetError
from vendora.plans import medallion
from vendora.plans.layers import SchemaChangeError, evolve_table, read_layer, register_table, write_layer
from vendora.plans.warehouse import shared_root
from vendora.schemas import BRONZE_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA
from vendora.sources.tables import Inputs


def _root(spark) -> str:
    return f"{shared_root(spark)}/tests/{uuid.uuid4().hex[:10]}"


def _local(path: str) -> str:
    return path.replace("file:", "")


def test_rerun_replaces_and_matches_laws(spark):
    d = data_dir("sf0.001")
    root = _root(spark)
    first = medallion.full_medallion_run(spark, d, warehouse=root).collect()
    second = medallion.full_medallion_run(spark, d, warehouse=root).collect()
    assert_same_rows(first, second)
    silver = read_layer(spark, f"{root}/silver", SILVER_SCHEMA)
    bronze = Inputs(spark, d).bronze
    assert silver.count() == bronze.count()
    gold = read_layer(spark, f"{root}/gold", GOLD_SCHEMA)
    g = gold.agg(F.sum("total_itens_vendidos"), F.sum("qtd_pedidos"), F.sum("faturamento_total")).first()
    s = silver.agg(F.sum("quantidade"), F.count("id_venda"), F.sum(F.col("quantidade") * F.col("preco_unitario"))).first()
    assert g[0] == s[0] and g[1] == s[1] and g[2] == pytest.approx(s[2])
    assert spark.table(medallion.GOLD_TABLE).count() == gold.count()
    parts = [p for p in os.listdir(_local(f"{root}/silver")) if p.startswith("data=")]
    assert "data=__HIVE_DEFAULT_PARTITION__" in parts


def test_empty_bronze_writes_nothing(spark):
    root = _root(spark)
    states = Inputs(spark, data_dir("sf0.001")).states
    products = Inputs(spark, data_dir("sf0.001")).products
    with pytest.raises(EmptyDatasetError, match="vendas_bronze"):
        medallion.run_medallion(spark, spark.createDataFrame([], BRONZE_SCHEMA), states, products,
                                medallion.Layers(root))
    assert not os.path.exists(_local(root))


def test_reload_replaces_only_chosen_dates(spark):
    d = data_dir("sf0.01")
    root = _root(spark)
    day, empty_day = dt.date(2024, 1, 10), dt.date(2023, 8, 1)
    history = Inputs(spark, d).history
    layers = medallion.Layers(root).staged("reload_dates")
    out = medallion.reload_dates(spark, d, dates=[day, empty_day], warehouse=root)
    out_rows = out.collect()
    expected_other = history.where(~F.col("data").isin(day, empty_day) | F.col("data").isNull())
    assert_same_rows(out.where(~F.col("data").isin(day, empty_day) | F.col("data").isNull()).collect(),
                     expected_other.collect())
    assert out.where(F.col("data") == empty_day).count() == 0
    new_rows = medallion.silver_from_inputs(Inputs(spark, d)).where(F.col("data") == day)
    assert_same_rows(out.where(F.col("data") == day).collect(), new_rows.collect())
    gold = read_layer(spark, layers.gold, GOLD_SCHEMA)
    assert gold.where(F.col("data") == empty_day).count() == 0
    assert gold.where(F.col("data") == day).agg(F.sum("qtd_pedidos")).first()[0] == new_rows.where(
        F.col("id_venda").isNotNull()).count()
    again = medallion.reload_silver_dates(spark, medallion.silver_from_inputs(Inputs(spark, d)), [day, empty_day],
                                          layers)
    assert_same_rows(again.collect(), out_rows)


def test_jobs_over_history_leave_stored_silver_alone(spark):
    d = data_dir("sf0.001")
    root = _root(spark)
    medallion.full_medallion_run(spark, d, warehouse=root)
    stored = spark.table(medallion.SILVER_TABLE).count()
    history = Inputs(spark, d).history
    medallion.pruned_date_scan(spark, d, warehouse=root)
    undated = medallion.reload_dates(spark, d, dates=[None], warehouse=root).where("data is null").count()
    assert undated == medallion.silver_from_inputs(Inputs(spark, d)).where("data is null").count()
    assert history.count() > 0 and spark.table(medallion.SILVER_TABLE).count() == stored
    assert read_layer(spark, f"{root}/silver", SILVER_SCHEMA).count() == stored
    text = history.limit(1).withColumn("quantidade", F.col("quantidade").cast("string"))
    with pytest.raises(SchemaChangeError):
        medallion.add_columns(spark, text, medallion.Layers(root))


def test_merge_row_count_law(spark):
    d = data_dir("sf0.01")
    inputs = Inputs(spark, d)
    merged = medallion.silver_merge_history(spark, d, warehouse=_root(spark))
    new = medallion.silver_from_inputs(inputs)
    new_dates = new.select("data").distinct()
    history = inputs.history
    surviving = history.join(new_dates, history["data"].eqNullSafe(new_dates["data"]), "left_anti")
    assert merged.count() == new.count() + surviving.count()


def test_evolution_rejects_type_change_and_drop(spark):
    root = _root(spark)
    df = spark.createDataFrame([(1, dt.date(2024, 1, 1))], "v int, data date")
    write_layer(df, root, ["data"])
    table = register_table(spark, "evolve_probe", root, df.schema, ["data"])
    with pytest.raises(SchemaChangeError):
        evolve_table(spark, table, T.StructType([T.StructField("v", T.StringType()), T.StructField("data", T.DateType())]))
    with pytest.raises(SchemaChangeError):
        evolve_table(spark, table, T.StructType([T.StructField("data", T.DateType())]))
    added = evolve_table(spark, table, T.StructType(list(df.schema.fields) + [T.StructField("cupom", T.StringType())]))
    assert added == ["cupom"]
    assert spark.table("evolve_probe").where("cupom IS NULL").count() == 1


def test_register_again_sees_same_rows(spark):
    d = data_dir("sf0.001")
    root = _root(spark)
    medallion.full_medallion_run(spark, d, warehouse=root)
    n = spark.table(medallion.SILVER_TABLE).count()
    other = spark.newSession()
    register_table(other, medallion.SILVER_TABLE, f"{root}/silver", SILVER_SCHEMA, ["data"])
    assert other.table(medallion.SILVER_TABLE).count() == n


def test_sorted_write_equals_rebalanced_write(spark):
    d = data_dir("sf0.001")
    inputs = Inputs(spark, d)
    a, b = _root(spark), _root(spark)
    for root, balance in ((a, "rebalance"), (b, "sorted")):
        medallion.run_medallion(spark, inputs.bronze, inputs.states, inputs.products, medallion.Layers(root),
                                balance=balance)
    assert_same_rows(read_layer(spark, f"{b}/silver", SILVER_SCHEMA).collect(),
                     read_layer(spark, f"{a}/silver", SILVER_SCHEMA).collect())


def test_landing_load_runs_once_and_registers(spark):
    from vendora.plans import landing

    d = data_dir("sf0.01")
    root = _root(spark)
    first = landing.landing_to_bronze(spark, d, warehouse=root).collect()
    again = landing.landing_to_bronze(spark, d, warehouse=root).collect()
    assert_same_rows(again, first)
    assert spark.table(landing.BRONZE_TABLE).count() == len(first)
    assert spark.table(landing.QUARANTINE_TABLE).count() == landing.LandingStore(root).read_quarantine(spark).count()


def test_added_column_survives_the_next_daily_run(spark):
    d = data_dir("sf0.001")
    root = _root(spark)
    medallion.full_medallion_run(spark, d, warehouse=root)
    row = read_layer(spark, f"{root}/silver", SILVER_SCHEMA).where("data is not null").limit(1)
    wider = medallion.add_columns(spark, row.withColumn("cupom", F.lit("X1")), medallion.Layers(root))
    assert wider.where("cupom = 'X1'").count() == 1
    with pytest.raises(SchemaChangeError):
        medallion.add_columns(spark, row, medallion.Layers(root))  # lacks cupom
    medallion.full_medallion_run(spark, d, warehouse=root)
    assert spark.table(medallion.SILVER_TABLE).columns == [c for c in SILVER_SCHEMA.fieldNames() if c != "data"] + ["cupom", "data"]
    medallion.full_medallion_run(spark, d, warehouse=_root(spark))
    assert "cupom" not in spark.table(medallion.SILVER_TABLE).columns


def test_checks_are_reported_after_a_load(spark, caplog):
    d = data_dir("sf0.001")
    inputs = Inputs(spark, d)
    silver = medallion.silver_from_inputs(inputs)
    day = silver.where("data is not null").agg(F.max("data")).first()[0]
    assert "freshness" not in medallion.report_checks(inputs.bronze, silver, day + dt.timedelta(days=1))
    assert "freshness" in medallion.report_checks(inputs.bronze, silver, day + dt.timedelta(days=2))
    with caplog.at_level("WARNING", "vendora"):
        medallion.full_medallion_run(spark, d, warehouse=_root(spark))
    assert "check invalid_states failed" in caplog.text


def test_reports_follow_changed_inputs(spark):
    from vendora.plans import reporting

    root = f"{_root(spark)}/tabelas"
    inputs = Inputs(spark, data_dir("sf0.001"))
    for name, table in (("estado_uf", inputs.states), ("produto_categoria", inputs.products), ("vendas_bronze", inputs.bronze)):
        table.write.parquet(f"{root}/{name}.parquet")
    day = dt.date(2024, 3, 1)
    rows = lambda: reporting.future_dated_rows(spark, root, as_of=day).agg(F.sum("linhas")).first()[0]
    before = rows()
    assert before == medallion.silver_from_inputs(inputs).where(F.col("data") > F.lit(day)).count()
    inputs.bronze.write.mode("append").parquet(f"{root}/vendas_bronze.parquet")
    assert rows() == 2 * before
