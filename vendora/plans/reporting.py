"""Report and quality jobs over an input folder.

Reports bounded by date, Gold reports and checks of the layers read the stored
Silver and Gold, which are written when missing or out of date, and open only
the date partitions they need. The others read whole tables and derive Silver
in the same plan, pruned to the columns they use: a report that never touches
the state code never joins the state dictionary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vendora.operators import kpis, quality, reports
from vendora.plans.layers import read_layer
from vendora.plans.medallion import silver_from_inputs, stored_layers
from vendora.plans.expected_sql import REVENUE, TIME_OK, strict_date, ticket_sql, with_silver
from vendora.schemas import GOLD_SCHEMA, SILVER_SCHEMA
from vendora.sources.tables import Inputs


def _silver(spark: SparkSession, directory: str) -> DataFrame:
    return silver_from_inputs(Inputs(spark, directory))


def _stored_silver(spark: SparkSession, directory: str) -> DataFrame:
    return read_layer(spark, stored_layers(spark, directory).silver, SILVER_SCHEMA)


def _stored_gold(spark: SparkSession, directory: str) -> DataFrame:
    return read_layer(spark, stored_layers(spark, directory).gold, GOLD_SCHEMA)


# ------------------------------------------------------------------- reports


def top_products_month(spark: SparkSession, directory: str, *, as_of: dt.date | None = None) -> DataFrame:
    """Top 10 products by revenue from the first day of ``as_of``'s month (default today), from Gold."""
    return reports.top_products_month(_stored_gold(spark, directory), as_of)


def daily_regional_revenue(
    spark: SparkSession,
    directory: str,
    *,
    start: dt.date = dt.date(2024, 1, 1),
    end: dt.date = dt.date(2024, 1, 31),
) -> DataFrame:
    """Daily revenue and distinct customers per region over [start, end]."""
    return reports.daily_regional_revenue(_stored_silver(spark, directory), start, end)


def average_ticket_by_channel(
    spark: SparkSession, directory: str, *, as_of: dt.date | None = None, days: int = 30
) -> DataFrame:
    """Average ticket and distinct sales per channel over the trailing ``days`` days."""
    return reports.average_ticket_by_channel(_stored_silver(spark, directory), as_of, days)


def approx_distinct_sales_by_channel(
    spark: SparkSession, directory: str, *, as_of: dt.date | None = None, days: int = 30
) -> DataFrame:
    """Trailing average ticket per channel with an approximate distinct sale count."""
    return reports.approx_distinct_sales_by_channel(_stored_silver(spark, directory), as_of, days)


def customers_by_state(spark: SparkSession, directory: str) -> DataFrame:
    """Customers per state, from the customer table derived from Silver."""
    return reports.customers_by_state(kpis.customer_states(_silver(spark, directory)))


def gold_rollup_month_category(spark: SparkSession, directory: str) -> DataFrame:
    """Gold re-aggregated to month and category."""
    return kpis.gold_rollup_month_category(_stored_gold(spark, directory))


def monthly_revenue_by_category(spark: SparkSession, directory: str) -> DataFrame:
    """Monthly lines, units, revenue and distinct sales per category."""
    return reports.monthly_revenue_by_category(_silver(spark, directory))


def revenue_by_state_category(spark: SparkSession, directory: str) -> DataFrame:
    """Revenue, units and distinct customers per state code and category."""
    return reports.revenue_by_state_category(_silver(spark, directory))


def revenue_by_channel_payment(spark: SparkSession, directory: str) -> DataFrame:
    """Distinct sales, revenue and average ticket per channel and payment method."""
    return reports.revenue_by_channel_payment(_silver(spark, directory))


def sale_tickets(spark: SparkSession, directory: str) -> DataFrame:
    """Each sale rebuilt from its lines."""
    return reports.sale_tickets(_silver(spark, directory))


def customer_revenue_summary(spark: SparkSession, directory: str) -> DataFrame:
    """Per customer: sales, lines, revenue, first and last purchase."""
    return reports.customer_revenue_summary(_silver(spark, directory))


def repeat_customers_by_month(spark: SparkSession, directory: str) -> DataFrame:
    """Active and repeat customers per month."""
    return reports.repeat_customers_by_month(_silver(spark, directory))


def product_rating_summary(spark: SparkSession, directory: str) -> DataFrame:
    """Rating figures per product id."""
    return reports.product_rating_summary(_silver(spark, directory))


def revenue_by_age_band_gender(spark: SparkSession, directory: str) -> DataFrame:
    """Distinct customers and revenue per age band and gender."""
    return reports.revenue_by_age_band_gender(_silver(spark, directory))


def trailing_7d_revenue_by_category(spark: SparkSession, directory: str) -> DataFrame:
    """Daily revenue per category with its trailing seven-day total."""
    return reports.trailing_7d_revenue_by_category(_silver(spark, directory))


def top_products_per_category(spark: SparkSession, directory: str) -> DataFrame:
    """The three best-selling products of each category."""
    return reports.top_products_per_category(_silver(spark, directory))


def top_cities_by_state(spark: SparkSession, directory: str) -> DataFrame:
    """The five cities with the highest revenue in each state."""
    return reports.top_cities_by_state(_silver(spark, directory))


def hourly_sales_profile(spark: SparkSession, directory: str) -> DataFrame:
    """Lines, units and revenue per hour of day."""
    return reports.hourly_sales_profile(_silver(spark, directory))


def weekday_sales_profile(spark: SparkSession, directory: str) -> DataFrame:
    """Lines, distinct sales and revenue per weekday."""
    return reports.weekday_sales_profile(_silver(spark, directory))


def approx_unique_customers_by_region_day(spark: SparkSession, directory: str) -> DataFrame:
    """Daily revenue and approximate distinct customers per region."""
    return reports.approx_unique_customers_by_region_day(_silver(spark, directory))


def approx_ticket_quantiles_by_channel(spark: SparkSession, directory: str) -> DataFrame:
    """Approximate median and 90th percentile of sale value per channel."""
    return reports.approx_ticket_quantiles_by_channel(_silver(spark, directory))


def future_dated_rows(spark: SparkSession, directory: str, *, as_of: dt.date | None = None) -> DataFrame:
    """Silver dates later than ``as_of`` (default today)."""
    return reports.future_dated_rows(_stored_silver(spark, directory), as_of)


def history_vs_new_overlap(spark: SparkSession, directory: str) -> DataFrame:
    """Dates present both in the Silver history and in the new load."""
    inputs = Inputs(spark, directory)
    return reports.history_vs_new_overlap(inputs.history, silver_from_inputs(inputs))


def daily_revenue_change_by_category(spark: SparkSession, directory: str) -> DataFrame:
    """Daily revenue per category and its change from the previous calendar day."""
    return reports.daily_revenue_change_by_category(_silver(spark, directory))


def channel_text_variants(spark: SparkSession, directory: str) -> DataFrame:
    """Raw channel, category and payment spellings that differ only by case, accents or spaces."""
    return reports.text_variants(Inputs(spark, directory).bronze,
                                 ["Canal_venda", "Categoria_produto", "Metodo_pagamento"])


def customer_monthly_cohorts(spark: SparkSession, directory: str) -> DataFrame:
    """Monthly customer cohorts by first purchase and their activity in later months."""
    return reports.customer_monthly_cohorts(_silver(spark, directory))


# -------------------------------------------------------------------- checks


def freshness_yesterday(spark: SparkSession, directory: str, *, as_of: dt.date | None = None) -> DataFrame:
    """Rows of the Silver history dated the day before ``as_of``."""
    return quality.freshness_yesterday(Inputs(spark, directory).history, as_of)


def null_categories_by_product(spark: SparkSession, directory: str) -> DataFrame:
    """Rows of the Silver history whose category is NULL, per product."""
    return quality.null_categories_by_product(Inputs(spark, directory).history)


def invalid_state_codes(spark: SparkSession, directory: str) -> DataFrame:
    """State codes of the Silver history that are NULL or not two characters long."""
    return quality.invalid_state_codes(Inputs(spark, directory).history)


def layer_row_counts(spark: SparkSession, directory: str) -> DataFrame:
    """Row counts of Bronze and of the stored Silver."""
    return quality.layer_row_counts(Inputs(spark, directory).bronze, _stored_silver(spark, directory))


def validation_suite(spark: SparkSession, directory: str, *, as_of: dt.date | None = None) -> DataFrame:
    """The four quality checks with their figures and pass flags."""
    return quality.validation_suite(Inputs(spark, directory).bronze, _stored_silver(spark, directory), as_of)


def invalid_dates_report(spark: SparkSession, directory: str) -> DataFrame:
    """Bronze rows without a sale date, by reason."""
    return quality.invalid_dates_report(Inputs(spark, directory).bronze)


def invalid_times_report(spark: SparkSession, directory: str) -> DataFrame:
    """Raw time values that do not parse, with counts."""
    return quality.invalid_times_report(Inputs(spark, directory).bronze)


def unknown_products_report(spark: SparkSession, directory: str) -> DataFrame:
    """Bronze product names missing from the category dictionary."""
    inputs = Inputs(spark, directory)
    return quality.unknown_products_report(inputs.bronze, inputs.products)


def unmapped_state_values(spark: SparkSession, directory: str) -> DataFrame:
    """Raw state values the recode cannot map."""
    inputs = Inputs(spark, directory)
    return quality.unmapped_state_values(inputs.bronze, inputs.states)


def quantity_range_report(spark: SparkSession, directory: str) -> DataFrame:
    """Rows and units per class of Bronze quantity."""
    return quality.quantity_range_report(Inputs(spark, directory).bronze)


def price_anomalies_report(spark: SparkSession, directory: str) -> DataFrame:
    """Rows and products per class of Bronze unit price."""
    return quality.price_anomalies_report(Inputs(spark, directory).bronze)


def duplicate_rows_report(spark: SparkSession, directory: str) -> DataFrame:
    """Bronze rows loaded more than once."""
    return quality.duplicate_rows_report(Inputs(spark, directory).bronze)


def conflicting_sale_ids(spark: SparkSession, directory: str) -> DataFrame:
    """Sale ids whose lines disagree on the sale header."""
    return quality.conflicting_sale_ids(Inputs(spark, directory).bronze)


def customer_attribute_conflicts(spark: SparkSession, directory: str) -> DataFrame:
    """Customers seen with more than one state."""
    return quality.customer_attribute_conflicts(_silver(spark, directory))


def column_completeness_by_date(spark: SparkSession, directory: str) -> DataFrame:
    """Rows and NULL counts per Silver date."""
    return quality.column_completeness_by_date(_silver(spark, directory))


def gold_silver_reconciliation(spark: SparkSession, directory: str) -> DataFrame:
    """Per date, the stored Silver's figures next to the sums of the stored Gold."""
    return quality.gold_silver_reconciliation(_stored_silver(spark, directory), _stored_gold(spark, directory))


# ------------------------------------------- expected-result SQL (DuckDB dialect)

TOP_PRODUCTS_MONTH_SQL = with_silver(
    """SELECT produto, categoria_produto, sum(faturamento_total) AS receita_total,
       CAST(sum(total_itens_vendidos) AS BIGINT) AS unidades_vendidas, CAST(sum(qtd_pedidos) AS BIGINT) AS num_pedidos
FROM gold WHERE data >= date_trunc('month', current_date)
GROUP BY ALL ORDER BY receita_total DESC NULLS LAST, produto ASC NULLS LAST, categoria_produto ASC NULLS LAST LIMIT 10"""
)

DAILY_REGIONAL_REVENUE_SQL = with_silver(
    f"""SELECT data, regiao_cliente, {REVENUE} AS faturamento, count(DISTINCT id_cliente) AS clientes_unicos
FROM silver WHERE data BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
GROUP BY ALL ORDER BY data, faturamento DESC NULLS LAST, regiao_cliente NULLS LAST"""
)

AVERAGE_TICKET_BY_CHANNEL_SQL = with_silver(
    f"""SELECT canal_venda,
       {ticket_sql('count(DISTINCT id_venda)')} AS ticket_medio,
       count(DISTINCT id_venda) AS total_pedidos
FROM silver WHERE data >= CAST(current_date - INTERVAL 30 DAY AS DATE)
GROUP BY ALL ORDER BY ticket_medio DESC NULLS LAST, canal_venda NULLS LAST"""
)

CUSTOMERS_BY_STATE_SQL = with_silver(
    """SELECT estado, count(*) AS total_clientes
FROM (SELECT DISTINCT id_cliente, uf_cliente AS estado FROM silver)
GROUP BY ALL ORDER BY total_clientes DESC, estado NULLS LAST"""
)

GOLD_ROLLUP_MONTH_CATEGORY_SQL = with_silver(
    """SELECT CAST(date_trunc('month', data) AS DATE) AS mes, categoria_produto,
       CAST(sum(total_itens_vendidos) AS BIGINT) AS unidades, sum(faturamento_total) AS faturamento,
       CAST(sum(qtd_pedidos) AS BIGINT) AS pedidos
FROM gold GROUP BY ALL"""
)

MONTHLY_REVENUE_BY_CATEGORY_SQL = with_silver(
    f"""SELECT CAST(date_trunc('month', data) AS DATE) AS mes, categoria_produto, count(*) AS linhas,
       CAST(sum(quantidade) AS BIGINT) AS unidades, {REVENUE} AS faturamento, count(DISTINCT id_venda) AS vendas
FROM silver GROUP BY ALL"""
)

REVENUE_BY_STATE_CATEGORY_SQL = with_silver(
    f"""SELECT uf_cliente, categoria_produto, {REVENUE} AS faturamento,
       CAST(sum(quantidade) AS BIGINT) AS unidades, count(DISTINCT id_cliente) AS clientes
FROM silver GROUP BY ALL"""
)

REVENUE_BY_CHANNEL_PAYMENT_SQL = with_silver(
    f"""SELECT canal_venda, metodo_pagamento, count(DISTINCT id_venda) AS vendas, {REVENUE} AS faturamento,
       {ticket_sql('count(DISTINCT id_venda)')} AS ticket_medio
FROM silver GROUP BY ALL"""
)

SALE_TICKETS_SQL = with_silver(
    f"""SELECT id_venda, count(*) AS linhas, CAST(sum(quantidade) AS BIGINT) AS unidades, {REVENUE} AS valor,
       min(data) AS data, min(id_cliente) AS id_cliente
FROM silver WHERE id_venda IS NOT NULL GROUP BY ALL"""
)

CUSTOMER_REVENUE_SUMMARY_SQL = with_silver(
    f"""SELECT id_cliente, count(DISTINCT id_venda) AS vendas, count(*) AS linhas, {REVENUE} AS faturamento,
       min(data) AS primeira_compra, max(data) AS ultima_compra
FROM silver GROUP BY ALL"""
)

REPEAT_CUSTOMERS_BY_MONTH_SQL = with_silver(
    """SELECT mes, count(*) AS clientes, count(*) FILTER (WHERE n >= 2) AS recorrentes,
       count(*) FILTER (WHERE n >= 2) / count(*) AS taxa_recorrencia
FROM (SELECT CAST(date_trunc('month', data) AS DATE) AS mes, id_cliente, count(DISTINCT id_venda) AS n
      FROM silver WHERE data IS NOT NULL AND id_cliente IS NOT NULL GROUP BY ALL)
GROUP BY ALL"""
)

PRODUCT_RATING_SUMMARY_SQL = with_silver(
    """SELECT id_produto, count(*) AS linhas, count(avaliacao) AS avaliacoes, avg(avaliacao) AS nota_media,
       min(avaliacao) AS nota_min, max(avaliacao) AS nota_max
FROM silver GROUP BY ALL"""
)

REVENUE_BY_AGE_BAND_GENDER_SQL = with_silver(
    f"""SELECT CAST(floor(idade_cliente / 10) * 10 AS INTEGER) AS faixa_etaria, genero_cliente,
       count(DISTINCT id_cliente) AS clientes, {REVENUE} AS faturamento
FROM silver GROUP BY ALL"""
)

TRAILING_7D_REVENUE_BY_CATEGORY_SQL = with_silver(
    f"""SELECT data, categoria_produto, faturamento_dia,
       sum(faturamento_dia) OVER (PARTITION BY categoria_produto ORDER BY data
                                  RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS faturamento_7d
FROM (SELECT data, categoria_produto, {REVENUE} AS faturamento_dia FROM silver
      WHERE data IS NOT NULL GROUP BY ALL)"""
)

TOP_PRODUCTS_PER_CATEGORY_SQL = with_silver(
    f"""SELECT categoria_produto, posicao, produto, faturamento FROM (
  SELECT categoria_produto, produto, faturamento,
         CAST(row_number() OVER (PARTITION BY categoria_produto
                                 ORDER BY faturamento DESC NULLS LAST, produto ASC) AS INTEGER) AS posicao
  FROM (SELECT categoria_produto, produto, {REVENUE} AS faturamento FROM silver
        WHERE categoria_produto IS NOT NULL AND produto IS NOT NULL GROUP BY ALL))
WHERE posicao <= 3"""
)

TOP_CITIES_BY_STATE_SQL = with_silver(
    f"""SELECT uf_cliente, posicao, cidade_cliente, faturamento FROM (
  SELECT uf_cliente, cidade_cliente, faturamento,
         CAST(row_number() OVER (PARTITION BY uf_cliente
                                 ORDER BY faturamento DESC NULLS LAST, cidade_cliente ASC) AS INTEGER) AS posicao
  FROM (SELECT uf_cliente, cidade_cliente, {REVENUE} AS faturamento FROM silver
        WHERE uf_cliente IS NOT NULL AND cidade_cliente IS NOT NULL GROUP BY ALL))
WHERE posicao <= 5"""
)

HOURLY_SALES_PROFILE_SQL = with_silver(
    f"""SELECT CAST(hour(horario) AS INTEGER) AS hora, count(*) AS linhas,
       CAST(sum(quantidade) AS BIGINT) AS unidades, {REVENUE} AS faturamento
FROM silver GROUP BY ALL"""
)

WEEKDAY_SALES_PROFILE_SQL = with_silver(
    f"""SELECT CAST(isodow(data) AS INTEGER) AS dia_semana, count(*) AS linhas,
       count(DISTINCT id_venda) AS vendas, {REVENUE} AS faturamento
FROM silver GROUP BY ALL"""
)

FUTURE_DATED_ROWS_SQL = with_silver(
    f"""SELECT data, count(*) AS linhas, {REVENUE} AS faturamento
FROM silver WHERE data > current_date GROUP BY ALL"""
)

HISTORY_VS_NEW_OVERLAP_SQL = with_silver(
    """SELECT h.data, h.n AS linhas_historico, s.n AS linhas_novas
FROM (SELECT data, count(*) AS n FROM silver_historico WHERE data IS NOT NULL GROUP BY ALL) h
JOIN (SELECT data, count(*) AS n FROM silver WHERE data IS NOT NULL GROUP BY ALL) s USING (data)"""
)

FRESHNESS_YESTERDAY_SQL = """SELECT count(*) AS registros_hoje FROM silver_historico
WHERE data = CAST(current_date - INTERVAL 1 DAY AS DATE)"""

NULL_CATEGORIES_BY_PRODUCT_SQL = """SELECT produto, count(*) AS qtd_nulos FROM silver_historico
WHERE categoria_produto IS NULL GROUP BY ALL ORDER BY qtd_nulos DESC, produto NULLS LAST"""

INVALID_STATE_CODES_SQL = """SELECT uf_cliente, count(*) AS qtd FROM silver_historico
WHERE uf_cliente IS NULL OR length(uf_cliente) <> 2 GROUP BY ALL"""

LAYER_ROW_COUNTS_SQL = with_silver(
    """SELECT 'bronze' AS camada, count(*) AS total FROM vendas_bronze
UNION ALL SELECT 'silver', count(*) FROM silver"""
)

VALIDATION_SUITE_SQL = with_silver(
    """SELECT checagem, valor, CASE WHEN checagem = 'freshness' THEN valor > 0 ELSE valor = 0 END AS aprovado FROM (
  SELECT 'freshness' AS checagem, count(*) AS valor FROM silver WHERE data = CAST(current_date - INTERVAL 1 DAY AS DATE)
  UNION ALL SELECT 'null_categories', count(*) FROM silver WHERE categoria_produto IS NULL
  UNION ALL SELECT 'invalid_states', count(*) FROM silver WHERE uf_cliente IS NULL OR length(uf_cliente) <> 2
  UNION ALL SELECT 'layer_counts', (SELECT count(*) FROM vendas_bronze) - (SELECT count(*) FROM silver))"""
)

INVALID_DATES_REPORT_SQL = f"""SELECT motivo, count(*) AS linhas, count(DISTINCT ID_venda) AS vendas FROM (
  SELECT ID_venda, CASE WHEN Ano IS NULL OR Mes IS NULL OR Dia IS NULL THEN 'parte_nula'
                        WHEN ({strict_date()}) IS NULL THEN 'data_inexistente' END AS motivo
  FROM vendas_bronze) WHERE motivo IS NOT NULL GROUP BY ALL"""

INVALID_TIMES_REPORT_SQL = f"""SELECT Horario, count(*) AS linhas FROM vendas_bronze
WHERE NOT {TIME_OK} GROUP BY ALL"""

UNKNOWN_PRODUCTS_REPORT_SQL = """SELECT Produto AS produto, count(*) AS linhas,
       count(*) FILTER (WHERE Categoria_produto IS NULL) AS sem_categoria, count(DISTINCT ID_produto) AS id_produtos
FROM vendas_bronze WHERE Produto IS NOT NULL
  AND Produto NOT IN (SELECT produto FROM produto_categoria WHERE produto IS NOT NULL)
GROUP BY ALL"""

UNMAPPED_STATE_VALUES_SQL = """SELECT UF_cliente AS uf_origem, count(*) AS linhas, count(DISTINCT ID_cliente) AS clientes
FROM vendas_bronze b WHERE NOT EXISTS (SELECT 1 FROM estado_uf e WHERE e.estado = b.UF_cliente)
GROUP BY ALL"""

QUANTITY_RANGE_REPORT_SQL = """SELECT classe, count(*) AS linhas, CAST(sum(Quantidade) AS BIGINT) AS unidades FROM (
  SELECT Quantidade, CASE WHEN Quantidade IS NULL THEN 'nula' WHEN Quantidade < 0 THEN 'negativa'
                          WHEN Quantidade = 0 THEN 'zero' WHEN Quantidade > 2147483647 THEN 'acima_de_int'
                          ELSE 'normal' END AS classe FROM vendas_bronze) GROUP BY ALL"""

PRICE_ANOMALIES_REPORT_SQL = """SELECT classe, count(*) AS linhas, count(DISTINCT ID_produto) AS produtos FROM (
  SELECT ID_produto, CASE WHEN Preco_unitario IS NULL THEN 'nulo' WHEN Preco_unitario < 0 THEN 'negativo'
                          WHEN Preco_unitario = 0 THEN 'zero'
                          WHEN abs(Preco_unitario * 100 - round(Preco_unitario * 100)) > 0.000001 THEN 'fracao_de_centavo'
                          ELSE 'normal' END AS classe FROM vendas_bronze) GROUP BY ALL"""

DUPLICATE_ROWS_REPORT_SQL = """SELECT *, count(*) AS copias FROM vendas_bronze GROUP BY ALL HAVING count(*) > 1"""

CONFLICTING_SALE_IDS_SQL = """SELECT ID_venda, CAST(sum(n) AS BIGINT) AS linhas, count(*) AS variantes FROM (
  SELECT ID_venda, Ano, Mes, Dia, Horario, Canal_venda, ID_cliente, count(*) AS n FROM vendas_bronze
  WHERE ID_venda IS NOT NULL GROUP BY ALL) GROUP BY ALL HAVING count(*) > 1"""

CUSTOMER_ATTRIBUTE_CONFLICTS_SQL = with_silver(
    """SELECT s.id_cliente, s.estados, l.linhas, s.estado_principal FROM (
  SELECT id_cliente, count(*) AS estados, arg_min(uf_cliente, (-n, uf_cliente)) AS estado_principal
  FROM (SELECT id_cliente, uf_cliente, count(*) AS n FROM silver
        WHERE id_cliente IS NOT NULL AND uf_cliente IS NOT NULL GROUP BY ALL)
  GROUP BY ALL HAVING count(*) > 1) s
JOIN (SELECT id_cliente, count(*) AS linhas FROM silver WHERE id_cliente IS NOT NULL GROUP BY ALL) l USING (id_cliente)"""
)

COLUMN_COMPLETENESS_BY_DATE_SQL = with_silver(
    """SELECT data, count(*) AS linhas, count(*) FILTER (WHERE id_venda IS NULL) AS sem_id_venda,
       count(*) FILTER (WHERE horario IS NULL) AS sem_horario,
       count(*) FILTER (WHERE categoria_produto IS NULL) AS sem_categoria,
       count(*) FILTER (WHERE preco_unitario IS NULL) AS sem_preco,
       count(*) FILTER (WHERE quantidade IS NULL) AS sem_quantidade,
       count(*) FILTER (WHERE uf_cliente IS NULL) AS sem_uf
FROM silver GROUP BY ALL"""
)

GOLD_SILVER_RECONCILIATION_SQL = with_silver(
    f"""SELECT s.data, s.unidades_silver, g.unidades_gold, s.faturamento_silver, g.faturamento_gold,
       s.linhas_com_id, g.pedidos_gold
FROM (SELECT data, CAST(sum(quantidade) AS BIGINT) AS unidades_silver, {REVENUE} AS faturamento_silver,
             count(id_venda) AS linhas_com_id FROM silver GROUP BY ALL) s
LEFT JOIN (SELECT data, CAST(sum(total_itens_vendidos) AS BIGINT) AS unidades_gold,
                  sum(faturamento_total) AS faturamento_gold, CAST(sum(qtd_pedidos) AS BIGINT) AS pedidos_gold
           FROM gold GROUP BY ALL) g ON s.data IS NOT DISTINCT FROM g.data"""
)

DAILY_REVENUE_CHANGE_BY_CATEGORY_SQL = with_silver(
    f"""WITH d AS (SELECT data, categoria_produto, {REVENUE} AS faturamento FROM silver
           WHERE data IS NOT NULL GROUP BY ALL)
SELECT d.data, d.categoria_produto, d.faturamento, p.faturamento AS faturamento_anterior,
       d.faturamento - p.faturamento AS variacao
FROM d LEFT JOIN d p ON p.categoria_produto IS NOT DISTINCT FROM d.categoria_produto AND p.data = d.data - 1"""
)

_SPELLING = ("trim(regexp_replace(lower(translate({c}, '" + reports._ACCENTED + "', '" + reports._PLAIN
             + "')), '\\s+', ' ', 'g'))")

CHANNEL_TEXT_VARIANTS_SQL = """WITH long AS (
  SELECT 'Canal_venda' AS coluna, Canal_venda AS variante FROM vendas_bronze
  UNION ALL SELECT 'Categoria_produto', Categoria_produto FROM vendas_bronze
  UNION ALL SELECT 'Metodo_pagamento', Metodo_pagamento FROM vendas_bronze),
c AS (SELECT coluna, """ + _SPELLING.format(c="variante") + """ AS chave, variante, count(*) AS linhas
      FROM long WHERE variante IS NOT NULL GROUP BY ALL)
SELECT coluna, chave, variante, linhas, count(*) OVER (PARTITION BY coluna, chave) AS variantes
FROM c QUALIFY count(*) OVER (PARTITION BY coluna, chave) > 1"""

CUSTOMER_MONTHLY_COHORTS_SQL = with_silver(
    """WITH a AS (SELECT DISTINCT id_cliente, CAST(date_trunc('month', data) AS DATE) AS mes FROM silver
           WHERE data IS NOT NULL AND id_cliente IS NOT NULL),
f AS (SELECT id_cliente, min(mes) AS coorte FROM a GROUP BY ALL),
s AS (SELECT coorte, count(*) AS tamanho_coorte FROM f GROUP BY ALL)
SELECT f.coorte, a.mes, CAST(datediff('month', f.coorte, a.mes) AS INTEGER) AS meses,
       count(*) AS clientes_ativos, s.tamanho_coorte, count(*) / s.tamanho_coorte AS taxa_ativos
FROM a JOIN f USING (id_cliente) JOIN s USING (coorte) GROUP BY f.coorte, a.mes, s.tamanho_coorte"""
)
