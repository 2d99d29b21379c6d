"""Products, facts and their links on small rows made up for the tests."""

from __future__ import annotations

import pytest

from vendora.operators.star import BrokenLinkError, check_links, product_master


def test_product_takes_its_most_frequent_texts(spark):
    rows = [(1, "Mesa", "B"), (1, "Mesa", "A"), (1, "mesa", None), (2, None, None), (3, "b", "x"), (3, "a", "x"), (None, "c", "c")]
    silver = spark.createDataFrame(rows, "id_produto long, produto string, categoria_produto string")
    assert {tuple(r) for r in product_master(silver).collect()} == {(1, "Mesa", "A"), (2, None, None), (3, "a", "x")}


@pytest.mark.parametrize("records,problem", [([1], "id 2 has 0"), ([1, 2, 2], "id 2 has 2")])
def test_ids_without_exactly_one_record_stop_the_job(spark, records, problem):
    facts = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id long")
    check_links(facts, spark.createDataFrame([(1,), (2,), (7,)], "id long"), "id")
    with pytest.raises(BrokenLinkError, match=problem):
        check_links(facts, spark.createDataFrame([(r,) for r in records], "id long"), "id")
