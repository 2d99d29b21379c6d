"""The on-arrival load: batching, replay after a failure, and redelivered files."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from tests.conftest import assert_same_rows, data_dir
from vendora.plans.landing import load_deliveries
from vendora.plans.warehouse import shared_root
from vendora.schemas import CSV_HEADER, LANDING_SCHEMA
from vendora.sources.tables import Inputs
from vendora.streaming.arrivals import ArrivalStore, landing_stream, start_arrival_load
from vendora.streaming import jobs
from vendora.streaming.replay import replay_semicolon_files


def _root(spark) -> str:
    return f"{shared_root(spark)}/tests/{uuid.uuid4().hex[:10]}"


def _run(spark, inputs, landing_dir, store, checkpoint, after_step=None, max_files=1):
    stream = landing_stream(spark, landing_dir, max_files_per_trigger=max_files)
    start_arrival_load(spark, stream, store, checkpoint, inputs.states, inputs.products,
                       after_step=after_step).awaitTermination()


@pytest.fixture(scope="module")
def one_batch(spark):
    d = data_dir("sf0.01")
    root = _root(spark)
    store = jobs.run_arrival_load(spark, d, "test", warehouse=root)
    return store.read_silver(spark).collect(), store.read_gold(spark).collect()


def test_many_batches_equal_one_batch(spark, one_batch):
    inputs = Inputs(spark, data_dir("sf0.01"))
    root = _root(spark)
    lines = inputs.landing
    arrivals = sorted({r.recebido_em for r in lines.select("recebido_em").distinct().collect()})
    cut1, cut2 = arrivals[len(arrivals) // 3], arrivals[2 * len(arrivals) // 3]
    parts = [lines.where(F.col("recebido_em") < cut1),
             lines.where((F.col("recebido_em") >= cut1) & (F.col("recebido_em") < cut2)),
             lines.where(F.col("recebido_em") >= cut2)]
    for i, p in enumerate(parts):
        p.coalesce(1).write.parquet(f"{root}/entrada/parte={i}")
    store = ArrivalStore(f"{root}/camadas")
    _run(spark, inputs, f"{root}/entrada/*", store, f"{root}/ck")
    assert store.read_registry(spark).select("lote").distinct().count() == 3
    assert_same_rows(store.read_silver(spark).collect(), one_batch[0])
    assert_same_rows(store.read_gold(spark).collect(), one_batch[1])


def test_replay_after_failure_gives_same_tables(spark, one_batch):
    inputs = Inputs(spark, data_dir("sf0.01"))
    root = _root(spark)
    inputs.landing.coalesce(1).write.parquet(f"{root}/entrada")
    store = ArrivalStore(f"{root}/camadas")

    def fail(step, batch_id):
        if step == "bronze":
            raise RuntimeError("stop for the test")

    with pytest.raises(StreamingQueryException):
        _run(spark, inputs, f"{root}/entrada", store, f"{root}/ck", after_step=fail)
    assert store.read_bronze(spark).count() > 0
    _run(spark, inputs, f"{root}/entrada", store, f"{root}/ck")
    assert_same_rows(store.read_silver(spark).collect(), one_batch[0])
    assert_same_rows(store.read_gold(spark).collect(), one_batch[1])


def test_redelivery_in_later_batch_is_skipped(spark):
    inputs = Inputs(spark, data_dir("sf0.001"))
    root = _root(spark)
    lines = inputs.landing
    first = lines.groupBy("arquivo").agg(F.min("recebido_em").alias("recebido_em"))
    firsts = lines.join(first, ["arquivo", "recebido_em"])
    firsts.coalesce(1).write.parquet(f"{root}/entrada/parte=0")
    store = ArrivalStore(f"{root}/camadas")
    _run(spark, inputs, f"{root}/entrada/*", store, f"{root}/ck")
    n = store.read_silver(spark).count()
    again = firsts.withColumn("recebido_em", F.col("recebido_em") + F.expr("INTERVAL 3 DAYS"))
    again.coalesce(1).write.parquet(f"{root}/entrada/parte=1")
    _run(spark, inputs, f"{root}/entrada/*", store, f"{root}/ck")
    assert store.read_silver(spark).count() == n
    assert store.read_registry(spark).count() == first.count()



def test_deliveries_split_across_batches_load_in_full(spark):
    """Shuffled part files, one per batch, give the tables of one batch; a rerun adds nothing."""
    inputs = Inputs(spark, data_dir("sf0.001"))
    root = _root(spark)
    inputs.landing.repartition(4, F.rand(7)).write.parquet(f"{root}/partes")
    inputs.landing.coalesce(1).write.parquet(f"{root}/inteira")
    stores = []
    for name in ("partes", "inteira"):
        store = ArrivalStore(f"{root}/camadas_{name}")
        _run(spark, inputs, f"{root}/{name}", store, f"{root}/ck_{name}")
        stores.append(store)
    split, whole = stores
    rejected = ["arquivo", "num_linha", "formato", "conteudo", "motivo"]
    for _ in range(2):
        assert_same_rows(split.read_silver(spark).collect(), whole.read_silver(spark).collect())
        assert_same_rows(split.read_gold(spark).collect(), whole.read_gold(spark).collect())
        assert_same_rows(split.read_quarantine(spark).select(*rejected).collect(),
                         whole.read_quarantine(spark).select(*rejected).collect())
        assert load_deliveries(spark, inputs.landing, split, split.next_lote(spark)) == []


def test_a_batch_leaves_older_undated_files_alone(spark):
    inputs = Inputs(spark, data_dir("sf0.01"))
    root = _root(spark)
    store = ArrivalStore(f"{root}/camadas")
    cut = inputs.landing.agg(F.percentile_approx("recebido_em", 0.5)).first()[0]
    files = []
    for part in (F.col("recebido_em") <= F.lit(cut), F.col("recebido_em") > F.lit(cut)):
        inputs.landing.where(part).coalesce(1).write.mode("append").parquet(f"{root}/entrada")
        _run(spark, inputs, f"{root}/entrada", store, f"{root}/ck")
        undated = store.read_silver(spark).where("data is null").select("_metadata.file_path", "_metadata.file_modification_time")
        files.append({tuple(r) for r in undated.distinct().collect()})
    assert files[0] and files[0] < files[1]


def test_landing_table_may_be_a_folder(spark):
    source = Inputs(spark, data_dir("sf0.001"))
    root = _root(spark)
    source.landing.repartition(3).write.parquet(f"{root}/vendas_entrada.parquet")
    volume = jobs.arrival_volume_by_hour(spark, root, warehouse=f"{root}/volume")
    assert volume.agg(F.sum("linhas")).first()[0] == source.landing.count()


def test_replay_takes_lines_out_of_the_quarantine_once(spark):
    """The file, written with semicolons, is made up for the test; its second line is cut short."""
    sale = '1;2024;5;3;"10:00:00";"Site";;1;"Mesa; 2 m";;49,9;2;"Pix";7;"Ana";;30;"Recife";"Pernambuco";;5'
    when = dt.datetime(2024, 5, 4)
    texts = [CSV_HEADER.replace(",", ";"), sale, "2;2024"]
    lines = spark.createDataFrame([("a.csv", "csv", when, n, t) for n, t in enumerate(texts)], LANDING_SCHEMA)
    inputs, store = Inputs(spark, data_dir("sf0.001")), ArrivalStore(_root(spark))
    store.ensure(spark)
    load_deliveries(spark, lines, store, 0)
    assert store.read_quarantine(spark).count() == 2
    for _ in range(2):
        replay_semicolon_files(spark, lines, store, inputs.states, inputs.products)
        assert [r.num_linha for r in store.read_quarantine(spark).collect()] == [2]
        row = store.read_silver(spark).collect()
        assert [(r.produto, r.preco_unitario, r.uf_cliente) for r in row] == [("Mesa; 2 m", None, "PE")]
        assert store.read_gold(spark).count() == 1
