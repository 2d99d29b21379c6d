"""Balanced sampling of sources, on small rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from vendora.llm import mixing

SCHEMA = "doc_id long, source string, text string, size long, copies int, target double, block int, chance double"


def _docs(spark, rows):
    """(id, source, text) rows, with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(*r, 1, 2, 3.0, 4, 5.0) for r in rows], SCHEMA)


def test_targets_never_exceed_what_a_source_can_give():
    assert mixing.weighted_targets([100, 100, 100], [5, 2, 1], 1.5, 2.0) == pytest.approx([200, 500 / 3, 250 / 3])
    assert mixing.weighted_targets([1000, 10, 10], [1, 1, 1], 1.5, 2.0) == pytest.approx([1490, 20, 20])
    assert mixing.weighted_targets([10, 10], [1, 1], 3.0, 2.0) == pytest.approx([20, 20])
    assert mixing.weighted_targets([0, 0], [5, 2], 1.5, 2.0) == [0, 0]
    assert mixing.weighted_targets([], [], 1.5, 2.0) == []


def test_flight_keeps_words_and_documents():
    sizes = np.random.default_rng(1).integers(0, 5000, 3000)
    chances = np.full(3000, 0.37)
    decided = mixing.flight(chances, sizes, np.random.default_rng(2))
    assert ((decided > 0) & (decided < 1)).sum() <= 2
    assert decided.sum() == pytest.approx(0.37 * 3000) and decided @ sizes == pytest.approx(0.37 * sizes.sum())


def test_flight_is_fair():
    """Over many draws each document is taken as often as its chance says."""
    sizes, runs = np.array([3, 3, 3, 700, 1, 0, 40, 41]), 4000
    taken = sum(mixing.flight(np.full(8, 0.3), sizes, np.random.default_rng(k)) for k in range(runs))
    assert taken / runs == pytest.approx(np.full(8, 0.3), abs=0.04)


@pytest.mark.parametrize("block", [mixing.BLOCK, 50])
def test_sources_come_near_their_targets(spark, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK", block)
    rng = random.Random(5)
    rows = [(k, rng.choice(["a", "a", "a", "b", "c", None]), "w " * int(rng.expovariate(0.01))) for k in range(2500)]
    rows += [(9000, "a", None), (9001, "b", ""), (9002, "c", "word " * 20_000), (9002, "c", "word " * 20_000)]
    got = mixing.mix_sources(_docs(spark, rows), (5, 2, 1)).toPandas()
    again = mixing.mix_sources(_docs(spark, rows[::-1]), (5, 2, 1)).toPandas()
    order = ["doc_id", "size", "copies"]
    assert got.sort_values(order)[order].values.tolist() == again.sort_values(order)[order].values.tolist()
    assert sorted(got["doc_id"]) == sorted(r[0] for r in rows)
    assert set(got["copies"]) <= {0, 1, 2}
    expected = {r[0]: len((r[2] or "").split()) for r in rows}
    assert all(expected[r.doc_id] == r.size for r in got.itertuples())
    got["taken"] = got["copies"] * got["size"]
    for _, part in got.groupby("source", dropna=False):
        assert abs(part["taken"].sum() - part["target"].iloc[0]) <= 0.01 * part["target"].iloc[0]
        assert part["source_size"].iloc[0] == part["size"].sum()


def test_odd_tables(spark):
    assert mixing.mix_sources(_docs(spark, []), (5, 2, 1)).count() == 0
    only_empty = mixing.mix_sources(_docs(spark, [(1, None, None), (None, None, " \n")]), (5, 2, 1)).collect()
    assert [(r.size, r.target, r.copies) for r in only_empty] == [(0, 0.0, 0)] * 2
