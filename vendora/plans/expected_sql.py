"""Expected-result SQL (DuckDB dialect): what each job returns, stated independently.

Each constant reads the input tables registered as views under their own
names (``vendas_bronze``, ``estado_uf``, ...) and is compared with the Spark
job of the same name in the tests. Money sums are plain double sums, as in the
jobs, so results agree up to floating-point rounding.
"""

from __future__ import annotations

# The strict sale date of Ano, Mes, Dia (NULL unless a real calendar date).
_STRICT_DATE = """CASE WHEN {y} BETWEEN 1 AND 9999 AND {m} BETWEEN 1 AND 12 AND {d} >= 1
          AND {d} <= CASE WHEN {m} = 2 THEN CASE WHEN ({y} % 4 = 0 AND {y} % 100 <> 0) OR {y} % 400 = 0
                                                 THEN 29 ELSE 28 END
                          WHEN {m} IN (4, 6, 9, 11) THEN 30 ELSE 31 END
     THEN make_date(CAST({y} AS INTEGER), CAST({m} AS INTEGER), CAST({d} AS INTEGER)) END"""


def strict_date(y: str = "Ano", m: str = "Mes", d: str = "Dia") -> str:
    return _STRICT_DATE.format(y=y, m=m, d=d)


TIME_OK = "coalesce(regexp_full_match(Horario, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false)"

# Bronze cleaned into the 19 Silver columns.
SILVER_SQL = f"""
SELECT b.ID_venda AS id_venda,
       {strict_date('b.Ano', 'b.Mes', 'b.Dia')} AS data,
       CASE WHEN {TIME_OK.replace('Horario', 'b.Horario')} THEN CAST('1970-01-01 ' || b.Horario AS TIMESTAMP) END AS horario,
       b.Canal_venda AS canal_venda, b.Origem_venda AS origem_venda, b.ID_produto AS id_produto,
       b.Produto AS produto, coalesce(b.Categoria_produto, p.categoria) AS categoria_produto,
       b.Preco_unitario AS preco_unitario, TRY_CAST(b.Quantidade AS INTEGER) AS quantidade,
       b.Metodo_pagamento AS metodo_pagamento, b.ID_cliente AS id_cliente, b.Nome_cliente AS nome_cliente,
       b.Genero_cliente AS genero_cliente, TRY_CAST(b.Idade_cliente AS INTEGER) AS idade_cliente,
       b.Cidade_cliente AS cidade_cliente, e.uf AS uf_cliente, b.Regiao_cliente AS regiao_cliente,
       TRY_CAST(b.Avaliacao AS INTEGER) AS avaliacao
FROM vendas_bronze b
LEFT JOIN (SELECT estado, min(uf) AS uf FROM estado_uf WHERE estado IS NOT NULL GROUP BY estado) e
       ON b.UF_cliente = e.estado
LEFT JOIN (SELECT produto, min(categoria) AS categoria FROM produto_categoria WHERE produto IS NOT NULL GROUP BY produto) p
       ON b.Produto = p.produto
"""

REVENUE = "sum(quantidade * preco_unitario)"

GOLD_SQL = f"""
SELECT data, categoria_produto, produto,
       CAST(sum(quantidade) AS BIGINT) AS total_itens_vendidos,
       {REVENUE} AS faturamento_total,
       count(id_venda) AS qtd_pedidos
FROM silver GROUP BY ALL
"""


def _chain(ctes: str, body: str) -> str:
    """Put common table expressions before a body, merging with the body's own WITH."""
    body = body.lstrip()
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def with_silver(body: str) -> str:
    """A query over ``silver`` (and ``gold``) derived from the Bronze views."""
    return _chain(f"silver AS ({SILVER_SQL}), gold AS ({GOLD_SQL})", body)


# --------------------------------------------------------- landing lines

CSV_HEADER_TEXT = (
    "ID_venda,Ano,Mes,Dia,Horario,Canal_venda,Origem_venda,ID_produto,Produto,Categoria_produto,"
    "Preco_unitario,Quantidade,Metodo_pagamento,ID_cliente,Nome_cliente,Genero_cliente,Idade_cliente,"
    "Cidade_cliente,UF_cliente,Regiao_cliente,Avaliacao"
)


def _field_re(sep: str) -> str:
    return f'(?:"(?:[^"]|"")*"|[^"{sep}]*)'



_BRONZE_TYPES = [
    ("ID_venda", "BIGINT"), ("Ano", "BIGINT"), ("Mes", "BIGINT"), ("Dia", "BIGINT"), ("Horario", "VARCHAR"),
    ("Canal_venda", "VARCHAR"), ("Origem_venda", "VARCHAR"), ("ID_produto", "BIGINT"), ("Produto", "VARCHAR"),
    ("Categoria_produto", "VARCHAR"), ("Preco_unitario", "DOUBLE"), ("Quantidade", "BIGINT"),
    ("Metodo_pagamento", "VARCHAR"), ("ID_cliente", "BIGINT"), ("Nome_cliente", "VARCHAR"),
    ("Genero_cliente", "VARCHAR"), ("Idade_cliente", "BIGINT"), ("Cidade_cliente", "VARCHAR"),
    ("UF_cliente", "VARCHAR"), ("Regiao_cliente", "VARCHAR"), ("Avaliacao", "BIGINT"),
]


def _csv_field(i: int, name: str, typ: str, sep: str) -> str:
    field = _field_re(sep)
    raw = f"regexp_extract(conteudo, '^(?:{field}{sep}){{{i}}}({field})', 1)"
    text = f"(CASE WHEN {raw} LIKE '\"%' THEN replace(substr({raw}, 2, length({raw}) - 2), '\"\"', '\"') " \
           f"WHEN {raw} = '' THEN NULL ELSE {raw} END)"
    if typ == "VARCHAR":
        return text
    if typ == "BIGINT":
        return f"CASE WHEN regexp_full_match(trim({text}), '[+-]?[0-9]+') THEN TRY_CAST(trim({text}) AS BIGINT) END"
    return f"TRY_CAST({text} AS DOUBLE)"


def _json_field(name: str, typ: str) -> str:
    t = f"json_type(conteudo, '$.\"{name}\"')"
    v = f"json_extract(conteudo, '$.\"{name}\"')"
    if typ == "VARCHAR":
        return f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(conteudo, '$.\"{name}\"') END"
    if typ == "BIGINT":
        return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({v} AS BIGINT) END"
    return f"CASE WHEN {t} IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST({v} AS DOUBLE) END"


def _typed_columns(extra_json: list[tuple[str, str]], sep: str) -> str:
    cols = [
        f"CASE WHEN NOT aceita THEN NULL WHEN formato = 'csv' THEN {_csv_field(i, n, t, sep)} "
        f"ELSE {_json_field(n, t)} END AS {n}"
        for i, (n, t) in enumerate(_BRONZE_TYPES)
    ]
    cols += [f"CASE WHEN aceita AND formato = 'json' THEN {_json_field(n, t)} END AS {n}" for n, t in extra_json]
    return ",\n       ".join(cols)


def parsed_lines_sql(first_only: bool = True, extra_json: list[tuple[str, str]] = (), sep: str = ",") -> str:
    """Data lines of the landing table with ``aceita``, ``motivo`` and the typed Bronze columns."""
    line = f"{_field_re(sep)}(?:{sep}{_field_re(sep)}){{20}}"
    first_join = "JOIN firsts f USING (arquivo, recebido_em)" if first_only else ""
    return f"""
WITH firsts AS (SELECT arquivo, min(recebido_em) AS recebido_em FROM vendas_entrada GROUP BY arquivo),
hdr AS (SELECT arquivo, recebido_em,
               coalesce(bool_or(num_linha = 0 AND conteudo = '{CSV_HEADER_TEXT.replace(',', sep)}'), false) AS cabecalho_ok
        FROM vendas_entrada GROUP BY ALL),
lines AS (SELECT v.*, h.cabecalho_ok FROM vendas_entrada v {first_join}
          JOIN hdr h USING (arquivo, recebido_em)
          WHERE NOT (v.formato = 'csv' AND v.num_linha = 0)),
judged AS (SELECT *, CASE WHEN formato = 'csv'
                          THEN cabecalho_ok AND coalesce(regexp_full_match(conteudo, '{line}'), false)
                          ELSE CASE WHEN coalesce(json_valid(conteudo), false) THEN json_type(conteudo) = 'OBJECT' ELSE false END END AS aceita
           FROM lines)
SELECT arquivo, formato, recebido_em, num_linha, conteudo, aceita,
       CASE WHEN aceita THEN NULL
            WHEN formato = 'csv' AND NOT cabecalho_ok THEN 'cabecalho_invalido'
            WHEN formato = 'csv' AND (length(conteudo) - length(replace(conteudo, '"', ''))) % 2 = 1
                 THEN 'aspas_nao_fechadas'
            WHEN formato = 'csv' THEN 'numero_de_campos'
            ELSE 'json_invalido' END AS motivo,
       {_typed_columns(extra_json, sep)}
FROM judged"""


BRONZE_NAMES = ", ".join(n for n, _ in _BRONZE_TYPES)


def accepted_sql(first_only: bool = True, formato: str | None = None) -> str:
    """Accepted landing rows: 21 Bronze columns, file, line, arrival and strict date."""
    where = f" AND formato = '{formato}'" if formato else ""
    return f"""SELECT {BRONZE_NAMES}, arquivo, num_linha, recebido_em,
       {strict_date()} AS data
FROM ({parsed_lines_sql(first_only)}) WHERE aceita{where}"""


def with_landed(body: str) -> str:
    """A query over ``landed`` (accepted first-delivery rows) and its Silver ``silver``/``gold``."""
    silver = SILVER_SQL.replace("FROM vendas_bronze b", "FROM landed b")
    return _chain(f"landed AS ({accepted_sql()}), silver AS ({silver}), gold AS ({GOLD_SQL})", body)


def ticket_sql(count: str) -> str:
    """Exact revenue / count rounded half away from zero to cents, in integer micro-units."""
    total = "sum(CAST(quantidade * preco_unitario AS DECIMAL(38,6)))"
    units = f"CAST(abs({total}) * 1000000 AS HUGEINT)"
    return (f"CASE WHEN {count} > 0 THEN sign({total}) * "
            f"CAST((2 * {units} + 10000 * {count}) // (20000 * {count}) AS DOUBLE) / 100 END")
