"""Approximate reports against exact brute-force figures and their stated error bounds."""

from __future__ import annotations

import bisect
import datetime as dt

import pytest

from tests.conftest import data_dir
from vendora.operators import reports
from vendora.plans import reporting
from vendora.plans.medallion import silver_from_inputs
from vendora.plans.expected_sql import with_silver
from vendora.sources.tables import Inputs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unique_customers_within_bounds(spark, duck, scale):
    got = {(r.data, r.regiao_cliente): r for r in
           reporting.approx_unique_customers_by_region_day(spark, data_dir(scale)).collect()}
    exact = duck(scale).execute(with_silver(
        "SELECT data, regiao_cliente, sum(quantidade * preco_unitario), count(DISTINCT id_cliente) "
        "FROM silver GROUP BY ALL")).fetchall()
    assert len(got) == len(exact)
    errors = []
    for data, region, revenue, n in exact:
        row = got[(data, region)]
        assert (row.faturamento is None) == (revenue is None)
        if revenue is not None:
            assert row.faturamento == pytest.approx(revenue, rel=1e-9, abs=1e-6)
        err = abs(row.clientes_aprox - n) / n if n else abs(row.clientes_aprox)
        assert err <= 0.10
        errors.append(err)
    assert sum(errors) / len(errors) <= 0.03


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ticket_quantiles_rank_within_one_percent(spark, duck, scale):
    got = {r.canal_venda: r for r in reporting.approx_ticket_quantiles_by_channel(spark, data_dir(scale)).collect()}
    sales = duck(scale).execute(with_silver(
        "SELECT min(canal_venda) AS canal, sum(quantidade * preco_unitario) AS valor FROM silver "
        "WHERE id_venda IS NOT NULL GROUP BY id_venda HAVING valor IS NOT NULL")).fetchall()
    by_channel: dict = {}
    for canal, valor in sales:
        by_channel.setdefault(canal, []).append(valor)
    assert set(got) == set(by_channel)
    for canal, values in by_channel.items():
        values.sort()
        n = len(values)
        row = got[canal]
        assert row.vendas == n
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            lo = bisect.bisect_left(values, value - 1e-9) + 1
            hi = bisect.bisect_right(values, value + 1e-9)
            assert lo <= hi, f"{value} is not a sale value of {canal}"
            target, slack = q * n, 0.01 * n
            assert lo - slack - 1 <= target <= hi + slack + 1


def test_distinct_sales_within_three_percent(spark, duck):
    silver = silver_from_inputs(Inputs(spark, data_dir("sf0.1")))
    as_of = dt.date(2024, 6, 30)
    got = {r.canal_venda: r for r in reports.approx_distinct_sales_by_channel(silver, as_of).collect()}
    exact = {r.canal_venda: r for r in reports.average_ticket_by_channel(silver, as_of).collect()}
    assert set(got) == set(exact)
    for canal, row in exact.items():
        if row.total_pedidos:
            assert abs(got[canal].total_pedidos_aprox - row.total_pedidos) <= 0.03 * row.total_pedidos
