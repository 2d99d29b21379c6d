"""Quality checks and data-profiling reports on Bronze and Silver."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendora.functions.dates import date_from_parts, date_param, valid_time_text
from vendora.functions.money import line_revenue, money_sum
from vendora.operators.lookup import unique_dictionary
from vendora.operators.reports import revenue
from vendora.operators.cleanse import equal_rows_together
from vendora.schemas import BRONZE_COLUMNS

INT_MAX = 2_147_483_647


def _rows() -> F.Column:
    return F.count(F.lit(1))


# ------------------------------------------------------------ the four checks


def freshness_yesterday(silver: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """One row: Silver rows dated the day before ``as_of`` (0 when none)."""
    day = F.date_sub(date_param(as_of), 1)
    return silver.where(F.col("data") == day).agg(_rows().alias("registros_hoje"))


def null_categories_by_product(silver: DataFrame) -> DataFrame:
    """Rows whose category is still NULL after imputation, per product; most first."""
    agg = silver.where(F.col("categoria_produto").isNull()).groupBy("produto").agg(_rows().alias("qtd_nulos"))
    return agg.orderBy(F.desc("qtd_nulos"), F.asc_nulls_last("produto"))


def _invalid_state(c: str = "uf_cliente") -> F.Column:
    return F.col(c).isNull() | (F.length(c) != 2)


def invalid_state_codes(silver: DataFrame) -> DataFrame:
    """State codes that are NULL or not two characters long, with their row counts."""
    return silver.where(_invalid_state()).groupBy("uf_cliente").agg(_rows().alias("qtd"))


def layer_row_counts(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Two rows, 'bronze' and 'silver', with their row counts; they must be equal."""
    b = bronze.agg(_rows().alias("total")).select(F.lit("bronze").alias("camada"), "total")
    s = silver.agg(_rows().alias("total")).select(F.lit("silver").alias("camada"), "total")
    return b.unionByName(s)


def validation_suite(bronze: DataFrame, silver: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """The four checks in one report: checagem, valor and aprovado per check.

    Silver is scanned once for its three figures; a failing check is reported
    with ``aprovado`` false and never stops the others.
    """
    day = F.date_sub(date_param(as_of), 1)
    s = silver.agg(
        F.count(F.when(F.col("data") == day, True)).alias("freshness"),
        F.count(F.when(F.col("categoria_produto").isNull(), True)).alias("null_categories"),
        F.count(F.when(_invalid_state(), True)).alias("invalid_states"),
        _rows().alias("__silver"),
    )
    b = bronze.agg(_rows().alias("__bronze"))
    both = s.crossJoin(b).select(
        "freshness", "null_categories", "invalid_states", (F.col("__bronze") - F.col("__silver")).alias("layer_counts")
    )
    long = both.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("checagem"), F.col(n).cast("bigint").alias("valor"))
                    for n in ("freshness", "null_categories", "invalid_states", "layer_counts")
                ]
            )
        ).alias("c")
    ).select("c.checagem", "c.valor")
    passed = F.when(F.col("checagem") == "freshness", F.col("valor") > 0).otherwise(F.col("valor") == 0)
    return long.select("checagem", "valor", passed.alias("aprovado"))


# ----------------------------------------------------------- Bronze profiling


def invalid_dates_report(bronze: DataFrame) -> DataFrame:
    """Rows whose date parts give no sale date, by reason, with distinct sale ids."""
    any_null = F.col("Ano").isNull() | F.col("Mes").isNull() | F.col("Dia").isNull()
    reason = F.when(any_null, F.lit("parte_nula")).when(
        date_from_parts("Ano", "Mes", "Dia").isNull(), F.lit("data_inexistente")
    )
    return (
        bronze.select(reason.alias("motivo"), "ID_venda")
        .where(F.col("motivo").isNotNull())
        .groupBy("motivo")
        .agg(_rows().alias("linhas"), F.count_distinct("ID_venda").alias("vendas"))
    )


def invalid_times_report(bronze: DataFrame) -> DataFrame:
    """Raw time values that do not parse as HH:mm:ss, NULL included, with counts."""
    return bronze.where(~valid_time_text("Horario")).groupBy("Horario").agg(_rows().alias("linhas"))


def unknown_products_report(bronze: DataFrame, products: DataFrame) -> DataFrame:
    """Product names absent from the dictionary (exact match), which imputation cannot fill."""
    known = unique_dictionary(products, "produto", [], "__k_")
    unknown = bronze.where(F.col("Produto").isNotNull()).join(
        known, F.col("Produto") == known["__k_produto"], "left_anti"
    )
    return unknown.groupBy(F.col("Produto").alias("produto")).agg(
        _rows().alias("linhas"),
        F.count(F.when(F.col("Categoria_produto").isNull(), True)).alias("sem_categoria"),
        F.count_distinct("ID_produto").alias("id_produtos"),
    )


def unmapped_state_values(bronze: DataFrame, states: DataFrame) -> DataFrame:
    """Raw state values the recode cannot map (NULL included), with rows and customers."""
    known = unique_dictionary(states, "estado", [], "__k_")
    unknown = bronze.join(known, F.col("UF_cliente") == known["__k_estado"], "left_anti")
    return unknown.groupBy(F.col("UF_cliente").alias("uf_origem")).agg(
        _rows().alias("linhas"), F.count_distinct("ID_cliente").alias("clientes")
    )


def quantity_range_report(bronze: DataFrame) -> DataFrame:
    """Rows and units per class of quantity, including overflow beyond a 32-bit int."""
    q = F.col("Quantidade")
    classe = (
        F.when(q.isNull(), "nula")
        .when(q < 0, "negativa")
        .when(q == 0, "zero")
        .when(q > INT_MAX, "acima_de_int")
        .otherwise("normal")
    )
    return bronze.groupBy(classe.alias("classe")).agg(
        _rows().alias("linhas"), F.sum(q).cast("bigint").alias("unidades")
    )


def price_anomalies_report(bronze: DataFrame) -> DataFrame:
    """Rows and distinct products per class of unit price."""
    p = F.col("Preco_unitario")
    cents = p * 100
    classe = (
        F.when(p.isNull(), "nulo")
        .when(p < 0, "negativo")
        .when(p == 0, "zero")
        .when(F.abs(cents - F.round(cents)) > 0.000001, "fracao_de_centavo")
        .otherwise("normal")
    )
    return bronze.groupBy(classe.alias("classe")).agg(
        _rows().alias("linhas"), F.count_distinct("ID_produto").alias("produtos")
    )


def duplicate_rows_report(bronze: DataFrame) -> DataFrame:
    """Rows identical in all 21 columns (NULL equal to NULL) that occur twice or more."""
    return (
        equal_rows_together(bronze.select(*BRONZE_COLUMNS))
        .groupBy(*BRONZE_COLUMNS)
        .agg(_rows().alias("copias"))
        .where(F.col("copias") > 1)
    )


def conflicting_sale_ids(bronze: DataFrame) -> DataFrame:
    """Sale ids whose lines disagree on date, time, channel or customer."""
    header = ["Ano", "Mes", "Dia", "Horario", "Canal_venda", "ID_cliente"]
    variants = (
        bronze.where(F.col("ID_venda").isNotNull())
        .groupBy("ID_venda", *header)
        .agg(_rows().alias("__n"))
    )
    return (
        variants.groupBy("ID_venda")
        .agg(F.sum("__n").cast("bigint").alias("linhas"), _rows().alias("variantes"))
        .where(F.col("variantes") > 1)
    )


def customer_attribute_conflicts(silver: DataFrame) -> DataFrame:
    """Customers seen with more than one state, with their usual state.

    The usual state is the one on most rows, ties going to the first code in
    alphabetical order: the minimum of (-rows, code) per customer.
    """
    customers = silver.where(F.col("id_cliente").isNotNull())
    lines = customers.groupBy("id_cliente").agg(_rows().alias("linhas"))
    per_state = (
        customers.where(F.col("uf_cliente").isNotNull())
        .groupBy("id_cliente", "uf_cliente")
        .agg(_rows().alias("__n"))
    )
    states = (
        per_state.groupBy("id_cliente")
        .agg(
            _rows().alias("estados"),
            F.min(F.struct((-F.col("__n")).alias("n"), F.col("uf_cliente").alias("uf"))).alias("__top"),
        )
        .where(F.col("estados") > 1)
    )
    return states.join(lines, "id_cliente").select(
        "id_cliente", "estados", "linhas", F.col("__top.uf").alias("estado_principal")
    )


def column_completeness_by_date(silver: DataFrame) -> DataFrame:
    """Rows per date partition and NULL counts of the columns the reports depend on."""
    nulls = {
        "sem_id_venda": "id_venda",
        "sem_horario": "horario",
        "sem_categoria": "categoria_produto",
        "sem_preco": "preco_unitario",
        "sem_quantidade": "quantidade",
        "sem_uf": "uf_cliente",
    }
    return silver.groupBy("data").agg(
        _rows().alias("linhas"), *[F.count(F.when(F.col(c).isNull(), True)).alias(n) for n, c in nulls.items()]
    )


def gold_silver_reconciliation(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Per date, Silver's units, revenue and id count next to the sums of Gold's measures."""
    s = silver.groupBy("data").agg(
        F.sum("quantidade").cast("bigint").alias("unidades_silver"),
        money_sum(line_revenue()).alias("faturamento_silver"),
        F.count("id_venda").alias("linhas_com_id"),
    )
    g = gold.groupBy("data").agg(
        F.sum("total_itens_vendidos").cast("bigint").alias("unidades_gold"),
        F.sum("faturamento_total").alias("faturamento_gold"),
        F.sum("qtd_pedidos").cast("bigint").alias("pedidos_gold"),
    )
    return s.join(g, s["data"].eqNullSafe(g["data"]), "left").select(
        s["data"],
        "unidades_silver",
        "unidades_gold",
        "faturamento_silver",
        "faturamento_gold",
        "linhas_com_id",
        "pedidos_gold",
    )


__all__ = [
    "freshness_yesterday",
    "null_categories_by_product",
    "invalid_state_codes",
    "layer_row_counts",
    "validation_suite",
    "invalid_dates_report",
    "invalid_times_report",
    "unknown_products_report",
    "unmapped_state_values",
    "quantity_range_report",
    "price_anomalies_report",
    "duplicate_rows_report",
    "conflicting_sale_ids",
    "customer_attribute_conflicts",
    "column_completeness_by_date",
    "gold_silver_reconciliation",
    "revenue",
]


def compare_rows(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Per ``data``: how many rows are missing from the stored table, and how many it has too many.

    Rows are equal if all columns of ``expected`` are, NULL equal to NULL;
    repeats count. Dates are compared by a sum of row hashes first, which does
    not depend on order and moves no rows; only dates that differ are then
    compared row by row, by two 64-bit hashes.
    """
    columns = [c for c in expected.columns if c != "data"]
    gaps = [F.col(c).isNull() for c in columns]  # a hash passes over NULL, so its place counts as well
    marks = {"m1": F.xxhash64(*columns, *gaps), "m2": F.xxhash64(*gaps, *columns[::-1])}
    sides = [df.select("data", *[m.alias(n) for n, m in marks.items()]) for df in (expected, stored)]
    totals = [F.count("*").alias("linhas"), *[F.sum(F.col(m).cast("decimal(20,0)")).alias(m) for m in marks]]
    left, right = (side.groupBy("data").agg(*totals).alias(name) for side, name in zip(sides, "eg"))
    dates = left.join(right, F.expr("e.data <=> g.data"), "full").select(
        F.coalesce("e.data", "g.data").alias("data"),
        F.coalesce("e.linhas", F.lit(0)).alias("linhas_esperadas"),
        F.coalesce("g.linhas", F.lit(0)).alias("linhas_gravadas"),
        F.expr("e.m1 <=> g.m1 and e.m2 <=> g.m2 and e.linhas <=> g.linhas").alias("iguais"),
    ).checkpoint()
    differ = dates.where("not iguais").select(F.col("data").alias("_data"))
    signed = sides[0].withColumn("n", F.lit(1)).union(sides[1].withColumn("n", F.lit(-1)))
    signed = signed.join(differ, F.col("data").eqNullSafe(F.col("_data")), "left_semi")
    rows = signed.groupBy("data", *marks).agg(F.sum("n").alias("n")).groupBy("data").agg(
        F.sum(F.greatest("n", F.lit(0))).alias("faltam"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("sobram")
    )
    return dates.alias("d").join(rows.alias("r"), F.expr("d.data <=> r.data"), "left").select(
        "d.data",
        "linhas_esperadas",
        "linhas_gravadas",
        F.coalesce("faltam", F.lit(0)).alias("faltam"),
        F.coalesce("sobram", F.lit(0)).alias("sobram"),
        "iguais",
    )


def unusual_volume(counts: DataFrame, start: dt.date | str, end: dt.date | str, times: float = 5) -> DataFrame:
    """Flag dates from ``start`` to ``end`` with far fewer or more rows than their weekday usually has.

    ``counts`` has data and linhas; dates without rows count as 0. A date is
    held against the same weekday of the eight weeks before it: ``esperado`` is
    their median and ``desvio`` the median distance from it, and only a date
    further than ``times`` the latter away is flagged. Medians keep one bad
    load from hiding the next.
    """
    first, last = date_param(start), date_param(end)
    calendar = counts.sparkSession.range(1).select(F.explode(F.sequence(F.date_sub(first, 56), last)).alias("data"))
    filled = calendar.join(counts, "data", "left").select("data", F.coalesce("linhas", F.lit(0)).alias("linhas"))
    before = Window.partitionBy(F.weekday("data")).orderBy("data").rowsBetween(-8, -1)
    median = lambda values: (F.get(F.array_sort(values), F.lit(3)) + F.get(F.array_sort(values), F.lit(4))) / 2
    judged = filled.withColumn("antes", F.collect_list("linhas").over(before)).withColumn("esperado", median(F.col("antes")))
    judged = judged.withColumn("desvio", median(F.transform("antes", lambda n: F.abs(n - F.col("esperado")))))
    distance = F.col("linhas") - F.col("esperado")
    kind = F.when(distance < -times * F.col("desvio"), "pouco").when(distance > times * F.col("desvio"), "muito").otherwise("normal")
    return judged.where(F.col("data") >= first).select("data", "linhas", "esperado", "desvio", kind.alias("situacao"))
