"""Physical plans: pruning, pushdown, broadcast lookups, top-k, and no Python evaluation."""

from __future__ import annotations

import datetime as dt
import re
import uuid

import pytest

from tests.conftest import data_dir
from vendora.operators.cleanse import equal_rows_together
from vendora.operators.quality import duplicate_rows_report
from vendora.plans import medallion, reporting
from vendora.plans.layers import STREAMED_PARTITIONS, balanced_rows
from vendora.plans.warehouse import shared_root
from vendora.schemas import BRONZE_SCHEMA
from vendora.sources.tables import Inputs


def _formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_pruned_scan_uses_partition_filters(spark):
    df = medallion.pruned_date_scan(spark, data_dir("sf0.001"),
                                    warehouse=f"{shared_root(spark)}/tests/{uuid.uuid4().hex[:8]}")
    text = _formatted(df)
    assert "PartitionFilters: [isnotnull(data" in text and "2024-01-01" in text


def test_top_products_is_a_single_top_k(spark):
    text = _formatted(reporting.top_products_month(spark, data_dir("sf0.001"), as_of=dt.date(2024, 6, 1)))
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize("name,option", [("top_products_month", "as_of"), ("daily_regional_revenue", "start"),
                                         ("average_ticket_by_channel", "as_of"), ("future_dated_rows", "as_of"),
                                         ("approx_distinct_sales_by_channel", "as_of")])
def test_date_bounded_reports_open_only_their_partitions(spark, name, option):
    report = getattr(reporting, name)(spark, data_dir("sf0.001"), **{option: dt.date(2024, 1, 15)})
    assert "PartitionFilters: [isnotnull(data" in _formatted(report)


def test_silver_lookups_are_broadcast(spark):
    text = _formatted(medallion.silver_from_inputs(Inputs(spark, data_dir("sf0.001"))))
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", text, re.M)) == 2
    assert "SortMergeJoin" not in text


def test_unused_lookups_are_pruned(spark):
    text = _formatted(reporting.hourly_sales_profile(spark, data_dir("sf0.001")))
    assert "Join" not in text
    assert "ReadSchema: struct<Horario:string,Preco_unitario:double,Quantidade:bigint>" in text


@pytest.mark.parametrize("name", ["monthly_revenue_by_category", "top_cities_by_state", "validation_suite",
                                  "approx_ticket_quantiles_by_channel", "customer_attribute_conflicts"])
def test_no_python_in_plans(spark, name):
    text = _formatted(getattr(reporting, name)(spark, data_dir("sf0.001")))
    assert "Python" not in text and "ArrowEval" not in text and "BatchEval" not in text


def test_reload_reads_bronze_through_pushed_part_filters(spark):
    from vendora.functions.dates import parts_match

    bronze = Inputs(spark, data_dir("sf0.001")).bronze.where(parts_match([dt.date(2024, 1, 10)]))
    text = _formatted(bronze)
    assert "PushedFilters" in text and "EqualTo(Mes,1)" in text and "EqualTo(Dia,10)" in text


def test_forced_broadcast_only_after_a_bounded_count(spark):
    from vendora.operators.lookup import lookup

    inputs = Inputs(spark, data_dir("sf0.001"))
    small = lookup(inputs.bronze, inputs.states, "UF_cliente", "estado", ["uf"], max_rows=100)
    assert "broadcast" in _formatted(small).lower()
    too_small_bound = lookup(inputs.bronze, inputs.states, "UF_cliente", "estado", ["uf"], max_rows=5)
    assert too_small_bound.count() == inputs.bronze.count()


def test_rows_stream_to_the_tasks_that_write_a_layer(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "900")
    try:
        text = _formatted(balanced_rows(spark.range(10).withColumnRenamed("id", "data"), ["data"], "rebalance"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert re.search(rf"hashpartitioning\(data#\d+L?, {STREAMED_PARTITIONS}\), REBALANCE", text)


def _below_exchange(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
    return plan.split("Exchange ")[1]


def test_copies_are_counted_after_rows_are_dealt_out(spark):
    assert "Aggregate" not in _below_exchange(duplicate_rows_report(spark.createDataFrame([], BRONZE_SCHEMA)))


def test_distinct_rows_are_dealt_out_first(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "a"), (1, None)], "n int, t string")
    distinct = equal_rows_together(rows).distinct()
    assert "Aggregate" not in _below_exchange(distinct)
    assert sorted(distinct.collect(), key=str) == sorted({tuple(r) for r in rows.collect()}, key=str)
