"""A star schema of sales: facts that lead to one product and one customer record per id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendora.functions.money import line_revenue


class BrokenLinkError(RuntimeError):
    """Raised when an id of the facts leads to no record, or to several."""


def product_master(silver: DataFrame) -> DataFrame:
    """One row per product with the name and the category that most of its lines carry.

    Name and category are chosen on their own; ties go to the lowest text, and a
    product that never has one gets NULL. Repeated lines count.
    """
    texts = ["produto", "categoria_produto"]
    counts = silver.where("id_produto is not null").groupBy("id_produto", *texts).agg(F.count("*").alias("_n"))
    usual = [
        counts.groupBy("id_produto", text)
        .agg(F.sum("_n").alias("_n"))
        .groupBy("id_produto")
        .agg(F.min(F.when(F.col(text).isNotNull(), F.struct(-F.col("_n"), text)))[text].alias(text))
        for text in texts
    ]
    return usual[0].join(usual[1], "id_produto")


def sales_facts(silver: DataFrame) -> DataFrame:
    """Every sale line with its ids and measures, without the texts that the ids lead to."""
    return silver.select(
        "id_venda", "data", "canal_venda", "id_produto", "id_cliente", "quantidade", line_revenue().alias("valor")
    )


def check_links(facts: DataFrame, records: DataFrame, key: str) -> None:
    """Fail unless every non-NULL ``key`` of the facts finds exactly one of the records."""
    ids = facts.where(F.col(key).isNotNull()).select(key).distinct()
    found = records.groupBy(key).agg(F.count("*").alias("_records"))
    wrong = ids.join(found, key, "left").where("_records is null or _records > 1").first()
    if wrong:
        raise BrokenLinkError(f"{key} {wrong[0]} has {wrong[1] or 0} records")
