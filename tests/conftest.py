"""Shared fixtures: one local Spark session, DuckDB views over the test tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

TABLES = ["vendas_bronze", "vendas_entrada", "silver_historico", "produto_categoria", "estado_uf"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables; skips the test when that folder is absent."""
    path = Path(os.environ["TEST_DATA_DIR"]) / scale
    if not path.is_dir():
        pytest.skip(f"no test tables at {path}")
    return str(path)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("vendora-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.sparkContext.getCheckpointDir() or session.conf.get("spark.checkpoint.dir", None)):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def duck():
    import duckdb

    def connect(scale: str):
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(scale)}/{t}.parquet')")
        return con

    return connect


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.4e}"))
        elif isinstance(v, bool):
            key.append((2, str(v)))
        elif isinstance(v, (int,)):
            key.append((3, f"{v:030d}" if v >= 0 else f"-{-v:029d}"))
        else:
            key.append((4, str(v)))
    return key


def assert_same_rows(actual: list, expected: list, rel: float = 1e-9, abs_tol: float = 1e-6, ordered: bool = False):
    """Compare two row lists as multisets (or in order), floats within tolerance."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i}: widths differ"
        for j, (u, w) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(w, (float, int)) and not isinstance(w, bool):
                assert math.isclose(u, float(w), rel_tol=rel, abs_tol=abs_tol), f"row {i} col {j}: {u} != {w}\n{x}\n{y}"
            elif isinstance(w, float) and isinstance(u, int) and not isinstance(u, bool):
                assert math.isclose(float(u), w, rel_tol=rel, abs_tol=abs_tol), f"row {i} col {j}: {u} != {w}"
            else:
                assert u == w, f"row {i} col {j}: {u!r} != {w!r}\n{x}\n{y}"
