"""Landing-line parsing on made-up CSV and JSON lines (invented for the test)."""

from __future__ import annotations

import datetime as dt

from vendora.schemas import CSV_HEADER, LANDING_SCHEMA
from vendora.sources import landing

T0 = dt.datetime(2024, 3, 1, 2, 0, 0)
T1 = dt.datetime(2024, 3, 2, 2, 0, 0)
GOOD = ('1,2024,3,1,"10:00:00","Site","Direto",7,"Tablet ""X"", 10",,49.9,2,"Pix",11,"Ana",'
        '"F",30,"Rio","São Paulo","Sudeste",5')


def _lines(spark, rows):
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def _parse(spark, rows):
    return {(r.arquivo, r.num_linha): r for r in landing.parse_lines(landing.with_delivery(_lines(spark, rows))).collect()}


def test_csv_rules(spark):
    rows = [
        ("a.csv", "csv", T0, 0, CSV_HEADER),
        ("a.csv", "csv", T0, 1, GOOD),
        ("a.csv", "csv", T0, 2, GOOD.replace("49.9", '"49,9"').replace(",2,", ",2 un,")),
        ("a.csv", "csv", T0, 3, GOOD[:45]),
        ("a.csv", "csv", T0, 4, GOOD + ',"extra"'),
        ("a.csv", "csv", T0, 5, GOOD.replace('"Rio"', '""')),
        ("a.csv", "csv", T0, 6, GOOD + ',"'),
        ("a.csv", "csv", T0, 7, GOOD[:40]),
        ("b.csv", "csv", T0, 0, CSV_HEADER.replace(",", ";")),
        ("b.csv", "csv", T0, 1, GOOD),
    ]
    got = _parse(spark, rows)
    ok = got[("a.csv", 1)]
    assert ok.aceita and ok.motivo is None
    assert ok.Produto == 'Tablet "X", 10' and ok.Categoria_produto is None and ok.Preco_unitario == 49.9
    assert ok.Quantidade == 2 and ok.UF_cliente == "São Paulo" and ok.Avaliacao == 5
    typed = got[("a.csv", 2)]
    assert typed.aceita and typed.Preco_unitario is None and typed.Quantidade is None
    assert not got[("a.csv", 3)].aceita and got[("a.csv", 3)].motivo == landing.UNCLOSED_QUOTE
    assert got[("a.csv", 4)].motivo == landing.FIELD_COUNT
    assert got[("a.csv", 7)].motivo == landing.FIELD_COUNT
    assert got[("a.csv", 5)].Cidade_cliente == ""
    assert got[("a.csv", 6)].motivo == landing.UNCLOSED_QUOTE
    assert got[("b.csv", 1)].motivo == landing.BAD_HEADER
    assert ("a.csv", 0) not in got and ("b.csv", 0) not in got


def test_json_rules(spark):
    good = ('{"ID_venda": 1, "Ano": 2024, "Mes": 3, "Dia": 1, "Produto": "Caf\\u00e9 \\"forte\\"", '
            '"Quantidade": "2", "Preco_unitario": 10, "Avaliacao": 4.5, "Horario": 1345, "Cupom": "X", "mes": 9}')
    rows = [
        ("c.json", "json", T0, 1, good),
        ("c.json", "json", T0, 2, '{"ID_venda": 2, "Ano": 2024, "Mes"'),
        ("c.json", "json", T0, 3, "[1, 2]"),
        ("c.json", "json", T0, 4, '{"ID_venda": 3} trailing'),
        ("c.json", "json", T0, 5, "{}"),
    ]
    got = _parse(spark, rows)
    r = got[("c.json", 1)]
    assert r.aceita and r.Produto == 'Café "forte"' and r.Mes == 3
    assert r.Quantidade is None and r.Preco_unitario == 10.0 and r.Avaliacao is None and r.Horario is None
    assert [got[("c.json", i)].aceita for i in (2, 3, 4, 5)] == [False, False, False, True]
    assert got[("c.json", 2)].motivo == landing.BAD_JSON


def test_only_one_whole_json_object_is_a_line(spark):
    bad = ['{"ID_venda":1}{"ID_venda":2}', '{"ID_venda":1} lixo }', '{"ID_venda":1}}', "{'ID_venda':1}",
           '{"ID_venda":1}],[{"ID_venda":2}', '{"ID_venda":1},"b":{"c":1}', "", "7"]
    got = _parse(spark, [("d.json", "json", T0, i + 1, text) for i, text in enumerate(bad + [' {"ID_venda":1} '])])
    assert [got[("d.json", i + 1)].motivo for i in range(len(bad))] == [landing.BAD_JSON] * len(bad)
    assert got[("d.json", len(bad) + 1)].ID_venda == 1


def test_prices_must_be_numbers(spark):
    rows = [("a.csv", "csv", T0, 0, CSV_HEADER)]
    rows += [("a.csv", "csv", T0, i + 1, GOOD.replace("49.9", v)) for i, v in enumerate(["49.9d", "NaN", "-1.5e2"])]
    rows += [("c.json", "json", T0, i + 1, f'{{"Preco_unitario": {v}}}') for i, v in enumerate(['"NaN"', '"7"', "7"])]
    got = _parse(spark, rows)
    assert [got[("a.csv", i)].Preco_unitario for i in (1, 2, 3)] == [None, None, -150.0]
    assert [got[("c.json", i)].Preco_unitario for i in (1, 2, 3)] == [None, None, 7.0]


def test_first_delivery_only(spark):
    rows = [
        ("a.csv", "csv", T1, 0, CSV_HEADER), ("a.csv", "csv", T1, 1, GOOD),
        ("a.csv", "csv", T0, 0, CSV_HEADER), ("a.csv", "csv", T0, 1, GOOD.replace("1,2024", "9,2024", 1)),
    ]
    parsed = landing.parse_lines(landing.with_delivery(_lines(spark, rows))).collect()
    assert [(r.recebido_em, r.ID_venda) for r in parsed] == [(T0, 9)]
    d = {r.recebido_em: r for r in landing.deliveries(_lines(spark, rows)).collect()}
    assert d[T0].primeira and not d[T1].primeira and d[T0].cabecalho_ok
