"""Business reports over Silver and Gold.

Every report is a declarative aggregation: partial aggregates run before the
shuffle, distinct counts shuffle on (keys, value) so a hot key is spread out,
and top-k per group lets Spark apply the group limit before the exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendora.functions.dates import date_param, month_start
from vendora.functions.money import exact_sum, line_revenue, money_sum, ratio_half_up


def revenue() -> Column:
    """Sum of line values, skipping lines without units or price; NULL if none."""
    return money_sum(line_revenue())


# ---------------------------------------------------------------- Gold reports


def top_products_month(gold: DataFrame, as_of: dt.date | str | None = None, k: int = 10) -> DataFrame:
    """Top ``k`` products by revenue from the first day of ``as_of``'s month onward.

    There is no upper bound, so later-dated rows count; NULL dates are out. The
    bare comparison on ``data`` prunes Gold's date partitions, and sort + limit
    plans as a single top-k.
    """
    rows = gold.where(F.col("data") >= F.trunc(date_param(as_of), "month"))
    agg = rows.groupBy("produto", "categoria_produto").agg(
        money_sum(F.col("faturamento_total")).alias("receita_total"),
        F.sum("total_itens_vendidos").cast("bigint").alias("unidades_vendidas"),
        F.sum("qtd_pedidos").cast("bigint").alias("num_pedidos"),
    )
    return agg.orderBy(
        F.desc_nulls_last("receita_total"),
        F.asc_nulls_last("produto"),
        F.asc_nulls_last("categoria_produto"),
    ).limit(k)


# -------------------------------------------------------------- Silver reports


def daily_regional_revenue(
    silver: DataFrame,
    start: dt.date | str = dt.date(2024, 1, 1),
    end: dt.date | str = dt.date(2024, 1, 31),
) -> DataFrame:
    """Revenue and distinct customers per day and customer region over [start, end]."""
    rows = silver.where(F.col("data").between(date_param(start), date_param(end)))
    agg = rows.groupBy("data", "regiao_cliente").agg(
        revenue().alias("faturamento"),
        F.count_distinct("id_cliente").alias("clientes_unicos"),
    )
    return agg.orderBy(
        F.asc_nulls_last("data"), F.desc_nulls_last("faturamento"), F.asc_nulls_last("regiao_cliente")
    )


def _trailing(silver: DataFrame, as_of: dt.date | str | None, days: int) -> DataFrame:
    return silver.where(F.col("data") >= F.date_sub(date_param(as_of), days))


def average_ticket_by_channel(
    silver: DataFrame, as_of: dt.date | str | None = None, days: int = 30
) -> DataFrame:
    """Revenue per distinct sale and sale count per channel, from ``as_of - days`` onward.

    Revenue counts every line with units and price, sale id or not; the
    ticket is NULL when no sale id is present or there is no revenue.
    """
    agg = _trailing(silver, as_of, days).groupBy("canal_venda").agg(
        exact_sum(line_revenue()).alias("__rev"), F.count_distinct("id_venda").alias("total_pedidos")
    )
    out = agg.select(
        "canal_venda",
        ratio_half_up(F.col("__rev"), F.col("total_pedidos")).alias("ticket_medio"),
        "total_pedidos",
    )
    return out.orderBy(F.desc_nulls_last("ticket_medio"), F.asc_nulls_last("canal_venda"))


def approx_distinct_sales_by_channel(
    silver: DataFrame, as_of: dt.date | str | None = None, days: int = 30, rsd: float = 0.005
) -> DataFrame:
    """As ``average_ticket_by_channel`` but with a HyperLogLog++ sale count.

    The sketch has a fixed size per group, so wide date ranges cost no
    distinct shuffle. The ticket is not rounded.
    """
    agg = _trailing(silver, as_of, days).groupBy("canal_venda").agg(
        revenue().alias("__rev"),
        F.approx_count_distinct("id_venda", rsd).cast("double").alias("total_pedidos_aprox"),
    )
    return agg.select(
        "canal_venda",
        F.try_divide(F.col("__rev"), F.col("total_pedidos_aprox")).alias("ticket_medio"),
        "total_pedidos_aprox",
    )


def customers_by_state(customers: DataFrame) -> DataFrame:
    """Number of (customer, state) pairs per state, NULL a group; largest first."""
    agg = customers.groupBy("estado").agg(F.count(F.lit(1)).alias("total_clientes"))
    return agg.orderBy(F.desc("total_clientes"), F.asc_nulls_last("estado"))


def monthly_revenue_by_category(silver: DataFrame) -> DataFrame:
    """Lines, units, revenue and distinct sales per (month, category)."""
    return silver.groupBy(month_start("data").alias("mes"), "categoria_produto").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.sum("quantidade").cast("bigint").alias("unidades"),
        revenue().alias("faturamento"),
        F.count_distinct("id_venda").alias("vendas"),
    )


def revenue_by_state_category(silver: DataFrame) -> DataFrame:
    """Revenue, units and distinct customers per (state code, category)."""
    return silver.groupBy("uf_cliente", "categoria_produto").agg(
        revenue().alias("faturamento"),
        F.sum("quantidade").cast("bigint").alias("unidades"),
        F.count_distinct("id_cliente").alias("clientes"),
    )


def revenue_by_channel_payment(silver: DataFrame) -> DataFrame:
    """Distinct sales, revenue and rounded average ticket per (channel, payment method)."""
    agg = silver.groupBy("canal_venda", "metodo_pagamento").agg(
        F.count_distinct("id_venda").alias("vendas"),
        revenue().alias("faturamento"),
        exact_sum(line_revenue()).alias("__exact"),
    )
    return agg.select(
        "canal_venda",
        "metodo_pagamento",
        "vendas",
        "faturamento",
        ratio_half_up(F.col("__exact"), F.col("vendas")).alias("ticket_medio"),
    )


def sale_tickets(silver: DataFrame) -> DataFrame:
    """Each sale rebuilt from its lines: lines, units, value, earliest date, smallest customer id."""
    return (
        silver.where(F.col("id_venda").isNotNull())
        .groupBy("id_venda")
        .agg(
            F.count(F.lit(1)).alias("linhas"),
            F.sum("quantidade").cast("bigint").alias("unidades"),
            revenue().alias("valor"),
            F.min("data").alias("data"),
            F.min("id_cliente").alias("id_cliente"),
        )
    )


def customer_revenue_summary(silver: DataFrame) -> DataFrame:
    """Per customer (NULL a group): distinct sales, lines, revenue, first and last purchase."""
    return silver.groupBy("id_cliente").agg(
        F.count_distinct("id_venda").alias("vendas"),
        F.count(F.lit(1)).alias("linhas"),
        revenue().alias("faturamento"),
        F.min("data").alias("primeira_compra"),
        F.max("data").alias("ultima_compra"),
    )


def repeat_customers_by_month(silver: DataFrame) -> DataFrame:
    """Active customers per month and those with two or more distinct sales in it."""
    per_customer = (
        silver.where(F.col("data").isNotNull() & F.col("id_cliente").isNotNull())
        .groupBy(month_start("data").alias("mes"), "id_cliente")
        .agg(F.count_distinct("id_venda").alias("__vendas"))
    )
    agg = per_customer.groupBy("mes").agg(
        F.count(F.lit(1)).alias("clientes"),
        F.count(F.when(F.col("__vendas") >= 2, True)).alias("recorrentes"),
    )
    return agg.select(
        "mes", "clientes", "recorrentes", (F.col("recorrentes") / F.col("clientes")).alias("taxa_recorrencia")
    )


def product_rating_summary(silver: DataFrame) -> DataFrame:
    """Per product id: lines, ratings, and mean, lowest and highest rating."""
    return silver.groupBy("id_produto").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count("avaliacao").alias("avaliacoes"),
        F.avg("avaliacao").alias("nota_media"),
        F.min("avaliacao").alias("nota_min"),
        F.max("avaliacao").alias("nota_max"),
    )


def revenue_by_age_band_gender(silver: DataFrame) -> DataFrame:
    """Distinct customers and revenue per ten-year age band and recorded gender."""
    band = (F.floor(F.col("idade_cliente") / 10) * 10).cast("int").alias("faixa_etaria")
    return silver.groupBy(band, "genero_cliente").agg(
        F.count_distinct("id_cliente").alias("clientes"), revenue().alias("faturamento")
    )


def trailing_7d_revenue_by_category(silver: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue per category with its trailing ``days``-day total (calendar days).

    The window runs over the daily aggregate, so a partition holds one row per
    date of a category however many lines the category has.
    """
    daily = (
        silver.where(F.col("data").isNotNull())
        .groupBy("data", "categoria_produto")
        .agg(revenue().alias("faturamento_dia"))
    )
    w = (
        Window.partitionBy("categoria_produto")
        .orderBy(F.unix_date("data"))
        .rangeBetween(-(days - 1), Window.currentRow)
    )
    return daily.select(
        "data", "categoria_produto", "faturamento_dia", F.sum("faturamento_dia").over(w).alias("faturamento_7d")
    )


def _top_per_group(agg: DataFrame, group: str, item: str, k: int) -> DataFrame:
    w = Window.partitionBy(group).orderBy(F.desc_nulls_last("faturamento"), F.asc_nulls_last(item))
    ranked = agg.select(group, item, "faturamento", F.row_number().over(w).alias("posicao"))
    return ranked.where(F.col("posicao") <= k).select(group, "posicao", item, "faturamento")


def top_products_per_category(silver: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products by revenue in each category."""
    agg = (
        silver.where(F.col("categoria_produto").isNotNull() & F.col("produto").isNotNull())
        .groupBy("categoria_produto", "produto")
        .agg(revenue().alias("faturamento"))
    )
    return _top_per_group(agg, "categoria_produto", "produto", k)


def top_cities_by_state(silver: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` cities with the highest revenue in each state."""
    agg = (
        silver.where(F.col("uf_cliente").isNotNull() & F.col("cidade_cliente").isNotNull())
        .groupBy("uf_cliente", "cidade_cliente")
        .agg(revenue().alias("faturamento"))
    )
    return _top_per_group(agg, "uf_cliente", "cidade_cliente", k)


def hourly_sales_profile(silver: DataFrame) -> DataFrame:
    """Lines, units and revenue per hour of day (the hour as written in the source)."""
    return silver.groupBy(F.hour("horario").alias("hora")).agg(
        F.count(F.lit(1)).alias("linhas"),
        F.sum("quantidade").cast("bigint").alias("unidades"),
        revenue().alias("faturamento"),
    )


def weekday_sales_profile(silver: DataFrame) -> DataFrame:
    """Lines, distinct sales and revenue per ISO weekday (1 Monday .. 7 Sunday)."""
    iso_day = ((F.dayofweek("data") + 5) % 7 + 1).alias("dia_semana")
    return silver.groupBy(iso_day).agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct("id_venda").alias("vendas"),
        revenue().alias("faturamento"),
    )


def approx_unique_customers_by_region_day(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily revenue and a HyperLogLog++ estimate of distinct customers per region."""
    return silver.groupBy("data", "regiao_cliente").agg(
        revenue().alias("faturamento"),
        F.approx_count_distinct("id_cliente", rsd).cast("double").alias("clientes_aprox"),
    )


def approx_ticket_quantiles_by_channel(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of sale value per channel.

    A sale is a distinct sale id; its channel is the smallest non-NULL channel
    among its lines. Sales without a value are left out.
    """
    sales = (
        silver.where(F.col("id_venda").isNotNull())
        .groupBy("id_venda")
        .agg(F.min("canal_venda").alias("canal_venda"), revenue().alias("valor"))
        .where(F.col("valor").isNotNull())
    )
    agg = sales.groupBy("canal_venda").agg(
        F.count(F.lit(1)).alias("vendas"),
        F.percentile_approx("valor", [0.5, 0.9], accuracy).alias("__q"),
    )
    return agg.select("canal_venda", "vendas", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))


def future_dated_rows(silver: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Sale dates later than ``as_of``, with their rows and revenue."""
    return (
        silver.where(F.col("data") > date_param(as_of))
        .groupBy("data")
        .agg(F.count(F.lit(1)).alias("linhas"), revenue().alias("faturamento"))
    )


def history_vs_new_overlap(history: DataFrame, new: DataFrame) -> DataFrame:
    """Dates held both by the Silver history and by a new load, with both row counts."""
    h = history.where(F.col("data").isNotNull()).groupBy("data").agg(F.count(F.lit(1)).alias("linhas_historico"))
    n = new.where(F.col("data").isNotNull()).groupBy("data").agg(F.count(F.lit(1)).alias("linhas_novas"))
    return h.join(n, "data", "inner").select("data", "linhas_historico", "linhas_novas")


def daily_revenue_change_by_category(silver: DataFrame) -> DataFrame:
    """Daily revenue per category next to the same category's revenue on the previous calendar day.

    ``faturamento_anterior`` is NULL when the previous day has no row for the
    category; ``variacao`` is the difference. The window runs over the daily
    aggregate, one row per date and category.
    """
    daily = (
        silver.where(F.col("data").isNotNull())
        .groupBy("data", "categoria_produto")
        .agg(revenue().alias("faturamento"), F.count(F.lit(1)).alias("__n"))
    )
    w = Window.partitionBy("categoria_produto").orderBy(F.unix_date("data")).rangeBetween(-1, -1)
    prev = F.sum("faturamento").over(w)
    has_prev = F.sum("__n").over(w).isNotNull()
    return daily.select(
        "data",
        "categoria_produto",
        "faturamento",
        F.when(has_prev, prev).alias("faturamento_anterior"),
        F.when(has_prev, F.col("faturamento") - prev).alias("variacao"),
    )


# Accented letters and their plain forms, for comparing spellings.
_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
_PLAIN = "aaaaaeeeeiiiiooooouuuucnaaaaaeeeeiiiiooooouuuucn"


def spelling_key(text: Column) -> Column:
    """Lower case, no accents, single inner spaces, no outer spaces."""
    return F.trim(F.regexp_replace(F.lower(F.translate(text, _ACCENTED, _PLAIN)), r"\s+", " "))


def text_variants(bronze: DataFrame, columns: list[str]) -> DataFrame:
    """Raw spellings of text attributes that differ only by case, accents or spaces.

    One row per (coluna, chave, variante) where the normalised key ``chave``
    has two or more spellings: ``linhas`` counts the rows of that spelling and
    ``variantes`` the spellings of the key.
    """
    long = bronze.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).alias("variante")) for c in columns])
        ).alias("v")
    ).select("v.coluna", "v.variante")
    counts = (
        long.where(F.col("variante").isNotNull())
        .groupBy("coluna", spelling_key(F.col("variante")).alias("chave"), "variante")
        .agg(F.count(F.lit(1)).alias("linhas"))
    )
    keys = counts.groupBy("coluna", "chave").agg(F.count(F.lit(1)).alias("variantes")).where(F.col("variantes") > 1)
    return counts.join(keys, ["coluna", "chave"]).select("coluna", "chave", "variante", "linhas", "variantes")


def customer_monthly_cohorts(silver: DataFrame) -> DataFrame:
    """Customers by month of first purchase, and how many of them buy in each later month.

    Only rows with a date and a customer count. ``meses`` is the number of
    months since the cohort month (0 is the cohort month itself).
    """
    active = (
        silver.where(F.col("data").isNotNull() & F.col("id_cliente").isNotNull())
        .select("id_cliente", month_start("data").alias("mes"))
        .distinct()
    )
    first = active.groupBy("id_cliente").agg(F.min("mes").alias("coorte"))
    sizes = first.groupBy("coorte").agg(F.count(F.lit(1)).alias("tamanho_coorte"))
    per_month = active.join(first, "id_cliente").groupBy("coorte", "mes").agg(F.count(F.lit(1)).alias("clientes_ativos"))
    return per_month.join(sizes, "coorte").select(
        "coorte",
        "mes",
        F.months_between("mes", "coorte").cast("int").alias("meses"),
        "clientes_ativos",
        "tamanho_coorte",
        (F.col("clientes_ativos") / F.col("tamanho_coorte")).alias("taxa_ativos"),
    )
