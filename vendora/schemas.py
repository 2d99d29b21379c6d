"""Table schemas and column contracts of the sales layers.

Column names keep the Portuguese words of the source system, because they are
the contract with the people and tools that read these tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 columns of a raw sale line, in source order.
BRONZE_FIELDS: list[tuple[str, T.DataType]] = [
    ("ID_venda", T.LongType()),
    ("Ano", T.LongType()),
    ("Mes", T.LongType()),
    ("Dia", T.LongType()),
    ("Horario", T.StringType()),
    ("Canal_venda", T.StringType()),
    ("Origem_venda", T.StringType()),
    ("ID_produto", T.LongType()),
    ("Produto", T.StringType()),
    ("Categoria_produto", T.StringType()),
    ("Preco_unitario", T.DoubleType()),
    ("Quantidade", T.LongType()),
    ("Metodo_pagamento", T.StringType()),
    ("ID_cliente", T.LongType()),
    ("Nome_cliente", T.StringType()),
    ("Genero_cliente", T.StringType()),
    ("Idade_cliente", T.LongType()),
    ("Cidade_cliente", T.StringType()),
    ("UF_cliente", T.StringType()),
    ("Regiao_cliente", T.StringType()),
    ("Avaliacao", T.LongType()),
]
BRONZE_COLUMNS = [name for name, _ in BRONZE_FIELDS]
BRONZE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in BRONZE_FIELDS])

# Header line of a landing CSV file: the Bronze names joined by commas.
CSV_HEADER = ",".join(BRONZE_COLUMNS)

# The 19 typed columns of the Silver table, in table order.
SILVER_FIELDS: list[tuple[str, T.DataType]] = [
    ("id_venda", T.LongType()),
    ("data", T.DateType()),
    ("horario", T.TimestampType()),
    ("canal_venda", T.StringType()),
    ("origem_venda", T.StringType()),
    ("id_produto", T.LongType()),
    ("produto", T.StringType()),
    ("categoria_produto", T.StringType()),
    ("preco_unitario", T.DoubleType()),
    ("quantidade", T.IntegerType()),
    ("metodo_pagamento", T.StringType()),
    ("id_cliente", T.LongType()),
    ("nome_cliente", T.StringType()),
    ("genero_cliente", T.StringType()),
    ("idade_cliente", T.IntegerType()),
    ("cidade_cliente", T.StringType()),
    ("uf_cliente", T.StringType()),
    ("regiao_cliente", T.StringType()),
    ("avaliacao", T.IntegerType()),
]
SILVER_COLUMNS = [name for name, _ in SILVER_FIELDS]
SILVER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SILVER_FIELDS])

# Gold: one row per date, category and product.
GOLD_FIELDS: list[tuple[str, T.DataType]] = [
    ("data", T.DateType()),
    ("categoria_produto", T.StringType()),
    ("produto", T.StringType()),
    ("total_itens_vendidos", T.LongType()),
    ("faturamento_total", T.DoubleType()),
    ("qtd_pedidos", T.LongType()),
]
GOLD_COLUMNS = [name for name, _ in GOLD_FIELDS]
GOLD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in GOLD_FIELDS])

# Customer table: each customer id with each state code it appears with.
CUSTOMER_SCHEMA = T.StructType(
    [T.StructField("id_cliente", T.LongType(), True), T.StructField("estado", T.StringType(), True)]
)

# One physical line of a delivered landing file.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("arquivo", T.StringType(), True),
        T.StructField("formato", T.StringType(), True),
        T.StructField("recebido_em", T.TimestampType(), True),
        T.StructField("num_linha", T.IntegerType(), True),
        T.StructField("conteudo", T.StringType(), True),
    ]
)

# A Bronze row read from a landing file keeps its file and line.
LANDED_BRONZE_SCHEMA = T.StructType(
    list(BRONZE_SCHEMA.fields)
    + [T.StructField("arquivo", T.StringType(), True), T.StructField("num_linha", T.IntegerType(), True)]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("arquivo", T.StringType(), True),
        T.StructField("num_linha", T.IntegerType(), True),
        T.StructField("formato", T.StringType(), True),
        T.StructField("conteudo", T.StringType(), True),
        T.StructField("motivo", T.StringType(), True),
    ]
)

# The Bronze -> Silver contract: (source column, target column, target type).
# Date and time are derived, not copied, so they are not in this list.
SILVER_CONTRACT: list[tuple[str, str, str]] = [
    ("ID_venda", "id_venda", "bigint"),
    ("Canal_venda", "canal_venda", "string"),
    ("Origem_venda", "origem_venda", "string"),
    ("ID_produto", "id_produto", "bigint"),
    ("Produto", "produto", "string"),
    ("Categoria_produto", "categoria_produto", "string"),
    ("Preco_unitario", "preco_unitario", "double"),
    ("Quantidade", "quantidade", "int"),
    ("Metodo_pagamento", "metodo_pagamento", "string"),
    ("ID_cliente", "id_cliente", "bigint"),
    ("Nome_cliente", "nome_cliente", "string"),
    ("Genero_cliente", "genero_cliente", "string"),
    ("Idade_cliente", "idade_cliente", "int"),
    ("Cidade_cliente", "cidade_cliente", "string"),
    ("UF_cliente", "uf_cliente", "string"),
    ("Regiao_cliente", "regiao_cliente", "string"),
    ("Avaliacao", "avaliacao", "int"),
]


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL text, for CREATE TABLE statements."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
