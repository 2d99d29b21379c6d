"""Published tables: readers always find whole versions; compaction changes files, not rows."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vendora.operators.cleanse import EmptyDatasetError
from vendora.plans import published
from vendora.schemas import GOLD_SCHEMA, SILVER_SCHEMA
from vendora.sources.tables import Inputs, table_path

SCHEMA = "valor bigint, texto string, data date"


@pytest.fixture
def database(spark):
    name = f"db_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name}")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def _rows(spark, n):
    day = F.when(F.col("id") % 5 > 0, F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 5).cast("int")))
    return spark.range(n).select((F.col("id") % 7).alias("valor"), F.when(F.col("id") % 3 > 0, "x").alias("texto"), day.alias("data"))


def _published(spark, tmp_path, database, loads=4):
    for k in range(loads):
        _rows(spark, 100 + k).repartition(2).write.mode("append").partitionBy("data").parquet(f"{tmp_path}/t")
    published.publish(spark, f"{database}.t", f"{tmp_path}/t", _rows(spark, 1).schema, ["data"])
    return f"{database}.t"


def test_compaction_keeps_every_row_and_runs_once(spark, tmp_path, database):
    name = _published(spark, tmp_path, database)
    reader = spark.table(name)
    before = sorted(map(str, reader.collect()))
    report = published.compact(spark, name, str(tmp_path)).collect()
    assert {r.data for r in report} == {None, *(dt.date(2024, 1, k) for k in range(2, 6))}
    assert all(r.arquivos_antes > 1 and r.arquivos_depois == 1 for r in report)
    assert sorted(map(str, spark.table(name).collect())) == before == sorted(map(str, reader.collect()))
    files = sorted(spark.table(name).inputFiles())
    again = published.compact(spark, name, str(tmp_path)).collect()
    assert all(r.arquivos_antes == r.arquivos_depois == 1 for r in again) and sorted(spark.table(name).inputFiles()) == files


def test_only_dates_with_spare_files_are_merged(spark, tmp_path, database):
    name = _published(spark, tmp_path, database)
    one = spark.range(10).select(F.col("id").alias("valor"), F.lit("y").alias("texto"), F.lit(dt.date(2024, 2, 1)).alias("data"))
    one.coalesce(1).write.mode("append").partitionBy("data").parquet(f"{tmp_path}/t")
    published.publish(spark, name, f"{tmp_path}/t", _rows(spark, 1).schema, ["data"])
    kept = spark.table(name).where("data = DATE'2024-02-01'").inputFiles()
    size = {r.data: r.bytes for r in published.files_by_date(spark.table(published.current_version(spark, name))).collect()}
    report = published.compact(spark, name, str(tmp_path), file_bytes=max(size.values()) // 3).collect()
    assert all(1 <= r.arquivos_depois <= 4 and r.arquivos_depois <= r.arquivos_antes for r in report)
    assert spark.table(name).where("data = DATE'2024-02-01'").inputFiles() == kept
    assert sum(r.linhas for r in report) == spark.table(name).count()


@pytest.mark.parametrize("step", ["_write_merged", "_register_dates", "_switch"])
def test_a_stopped_compaction_changes_nothing(spark, tmp_path, database, monkeypatch, step):
    name = _published(spark, tmp_path, database)
    before, files = sorted(map(str, spark.table(name).collect())), sorted(spark.table(name).inputFiles())

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(published, step, stop)
        published.compact(spark, name, str(tmp_path))
    assert sorted(spark.table(name).inputFiles()) == files
    report = published.compact(spark, name, str(tmp_path)).collect()
    assert all(r.arquivos_depois == 1 for r in report) and sorted(map(str, spark.table(name).collect())) == before


def test_lost_rows_are_noticed(spark, tmp_path, database, monkeypatch):
    name = _published(spark, tmp_path, database)
    write = published._write_merged
    monkeypatch.setattr(published, "_write_merged", lambda rows, *rest: write(rows.where("valor > 0"), *rest))
    with pytest.raises(published.CompactionError):
        published.compact(spark, name, str(tmp_path))


def test_renewal_is_all_or_nothing(spark, tmp_path, database):
    inputs = Inputs(spark, data_dir("sf0.001"))
    spark.sql(f"CREATE TABLE {database}.bronze USING parquet LOCATION '{table_path(data_dir('sf0.001'), 'vendas_bronze')}'")
    names = f"{database}.silver", f"{database}.gold"
    renew = lambda bronze, accept=None: published.renew_layers(
        spark, f"{database}.{bronze}", *names, inputs.states, inputs.products, str(tmp_path), accept
    )

    def refuse(silver, gold):
        assert silver.count() and gold.count()
        raise ValueError("not good enough")

    with pytest.raises(ValueError):
        renew("bronze", refuse)
    assert not spark.catalog.tableExists(names[0]) and not spark.catalog.tableExists(names[1])
    renew("bronze")
    reader, rows = spark.table(names[0]), inputs.bronze.count()
    assert reader.schema.fieldNames() == SILVER_SCHEMA.fieldNames() and spark.table(names[1]).columns == GOLD_SCHEMA.fieldNames()
    spark.sql(f"CREATE TABLE {database}.vazia USING parquet AS SELECT * FROM {database}.bronze WHERE false")
    with pytest.raises(EmptyDatasetError):
        renew("vazia")
    renew("bronze")
    assert reader.count() == spark.table(names[0]).count() == rows


def test_only_the_oldest_versions_leave_the_catalog(spark, tmp_path, database, monkeypatch):
    monkeypatch.setattr(published, "KEPT_VERSIONS", 2)
    spark.sql(f"CREATE TABLE {database}.t_v1 (x int) USING parquet")
    for _ in range(4):
        name = _published(spark, tmp_path, database, loads=1)
    versions = {t.name for t in spark.catalog.listTables(database)} - {"t", "t_v1"}
    assert len(versions) == 2 and published.current_version(spark, name) == f"`{database}`.`{max(versions)}`"
