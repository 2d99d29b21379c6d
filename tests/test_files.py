"""Direct file readers: an exact round trip through CSV and JSON files written by Spark."""

from __future__ import annotations

import uuid

from tests.conftest import assert_same_rows, data_dir
from vendora.plans.warehouse import shared_root
from vendora.schemas import BRONZE_COLUMNS, CSV_HEADER
from vendora.sources.files import read_csv_files, read_json_files
from vendora.sources.tables import Inputs
from vendora.streaming import jobs


def test_csv_round_trip(spark):
    bronze = Inputs(spark, data_dir("odd")).bronze.select(*BRONZE_COLUMNS)
    path = f"{shared_root(spark)}/tests/{uuid.uuid4().hex[:8]}/csv"
    (bronze.write.option("header", True).option("quote", '"').option("escape", '"').option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    rows = read_csv_files(spark, path).collect()
    assert all(r.linha_rejeitada is None for r in rows)
    assert_same_rows([r[:len(BRONZE_COLUMNS)] for r in rows], bronze.collect())
    back = read_csv_files(spark, path)
    assert back.select("arquivo").distinct().count() >= 1


def test_json_round_trip_and_bad_line(spark):
    bronze = Inputs(spark, data_dir("odd")).bronze.select(*BRONZE_COLUMNS)
    root = f"{shared_root(spark)}/tests/{uuid.uuid4().hex[:8]}"
    bronze.write.json(f"{root}/json")
    back = read_json_files(spark, f"{root}/json")
    assert_same_rows(back.select(*BRONZE_COLUMNS).collect(), bronze.collect())
    # A cut-short line, made up for the test.
    spark.createDataFrame([('{"ID_venda": 1, "Ano"',)], "value string").write.text(f"{root}/bad")
    bad = read_json_files(spark, f"{root}/bad").collect()
    assert len(bad) == 1 and bad[0].linha_rejeitada == '{"ID_venda": 1, "Ano"'


def test_files_from_folder_load_once_with_their_line_numbers(spark, tmp_path):
    """Files are made up for the test; one is read in many blocks."""
    sale = '{},2024,5,{},"10:00:00","Site",,1,"Mesa",,10.5,2,"Pix",7,"Ana",,30,"Recife","Pernambuco",,5'
    folder = tmp_path / "entrada"
    (folder / "a").mkdir(parents=True)
    (folder / "a" / "um.csv").write_text("\n".join([CSV_HEADER] + [sale.format(n, 1 + n % 28) for n in range(1, 201)]) + "\n")
    (folder / "a" / "so_cabecalho.csv").write_text(CSV_HEADER + "\n")
    (folder / "dois.json").write_text('{"ID_venda": 900}\n{"ID_venda": 901\n')
    states = spark.createDataFrame([("Pernambuco", "PE")], "estado string, uf string")
    products = spark.createDataFrame([("Mesa", "Móveis")], "produto string, categoria string")
    small = {"spark.sql.files.maxPartitionBytes": "900", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        store = jobs.load_files_from_folder(spark, str(folder), states, products, str(tmp_path / "camadas"))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    loaded = store.read_bronze(spark).where("arquivo like '%um.csv'").select("ID_venda", "num_linha").collect()
    assert sorted(loaded) == [(n, n) for n in range(1, 201)]
    rejected = store.read_quarantine(spark).select("num_linha", "conteudo").collect()
    assert rejected == [(2, '{"ID_venda": 901')]
    assert store.read_silver(spark).where("uf_cliente = 'PE' and categoria_produto = 'Móveis'").count() == 200

    (folder / "tres.json").write_text('{"ID_venda": 902}\n')
    jobs.load_files_from_folder(spark, str(folder), states, products, str(tmp_path / "camadas"))
    assert store.read_silver(spark).count() == 202
