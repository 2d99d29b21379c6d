"""Cleansing of raw sale lines into the typed Silver layout.

Each step is a plain function of DataFrames so that it can be used alone or
chained with ``DataFrame.transform``. No step drops, adds or reorders rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendora.functions.dates import date_from_parts, date_from_parts_lenient, time_of_day
from vendora.operators.lookup import lookup, unique_dictionary
from vendora.schemas import SILVER_COLUMNS, SILVER_CONTRACT

log = logging.getLogger(__name__)


class EmptyDatasetError(ValueError):
    """Raised when a dataset that must hold rows holds none."""


class ContractError(ValueError):
    """Raised when a frame lacks a column that the contract requires."""


def require_rows(df: DataFrame, name: str) -> DataFrame:
    """Return ``df`` unchanged if it has at least one row, else raise naming it.

    ``isEmpty`` stops at the first row found, so the check costs far less than
    a count on a large table.
    """
    if df.isEmpty():
        log.error("dataset %s is empty", name)
        raise EmptyDatasetError(f"dataset '{name}' has no rows")
    return df


def recode_states(
    df: DataFrame,
    states: DataFrame,
    column: str = "UF_cliente",
    output: str | None = None,
) -> DataFrame:
    """Replace a full state name by its two-letter code.

    Matching is exact: case, accents and spaces count. Anything that is not a
    known name, codes such as 'SP' included, becomes NULL. ``states`` holds
    ``estado`` (name) and ``uf`` (code). The result goes to ``output``, in place
    by default.
    """
    output = output or column
    joined = lookup(df, states, column, "estado", ["uf"], prefix="__uf_")
    if output in df.columns:
        cols = [F.col("__uf_uf").alias(output) if c == output else F.col(c) for c in df.columns]
        return joined.select(*cols)
    return joined.select(*[F.col(c) for c in df.columns], F.col("__uf_uf").alias(output))


def equal_rows_together(df: DataFrame, rows_per_task: int = 1_000_000) -> DataFrame:
    """Deal rows out by all their columns, for a distinct or a count of copies.

    Spark would first gather the different rows of each input split in memory;
    sale lines rarely repeat, and a small Parquet split holds millions of them.
    Dealt out first, a task holds about ``rows_per_task`` rows however large the
    table and its files are.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // rows_per_task)
    return df.repartition(tasks, *df.columns)


def impute_categories(
    df: DataFrame,
    products: DataFrame,
    product: str = "Produto",
    category: str = "Categoria_produto",
    output: str | None = None,
) -> DataFrame:
    """Fill a NULL category from the product dictionary.

    An existing category, even '' or 'Outros', is kept. An unknown product
    stays NULL. ``products`` holds ``produto`` and ``categoria``; names match
    exactly.
    """
    output = output or category
    joined = lookup(df, products, product, "produto", ["categoria"], prefix="__pc_")
    filled = F.coalesce(F.col(category), F.col("__pc_categoria"))
    if output in df.columns:
        cols = [filled.alias(output) if c == output else F.col(c) for c in df.columns]
        return joined.select(*cols)
    return joined.select(*[F.col(c) for c in df.columns], filled.alias(output))


def to_silver(
    bronze: DataFrame,
    states: DataFrame,
    products: DataFrame,
    lenient_dates: bool = False,
    extra: list[str] | None = None,
) -> DataFrame:
    """Clean Bronze sale lines into the 19 typed Silver columns.

    One output row per input row. ``data`` is the strict date of Ano, Mes and
    Dia (or the permissive reading when ``lenient_dates``), ``horario`` the
    parsed time of day, ``uf_cliente`` the recoded state (as
    ``recode_states``) and ``categoria_produto`` the imputed category (as
    ``impute_categories``); the other columns are copied under their
    lower-case names, narrowed to int where the contract says so; a value that
    does not fit gives NULL. A missing source column raises naming it, and
    columns outside the contract are dropped. ``extra``
    lists further Bronze columns to carry, lower-cased, after the 19. Both
    lookups are joined first and every column is produced by one projection.
    """
    missing = [src for src, _, _ in SILVER_CONTRACT if src not in bronze.columns]
    if missing:
        raise ContractError(f"missing source columns: {', '.join(missing)}")
    make_date = date_from_parts_lenient if lenient_dates else date_from_parts
    st = unique_dictionary(states, "estado", ["uf"], "__uf_")
    pc = unique_dictionary(products, "produto", ["categoria"], "__pc_")
    joined = bronze.join(st, bronze["UF_cliente"] == st["__uf_estado"], "left").join(
        pc, bronze["Produto"] == pc["__pc_produto"], "left"
    )
    typed = {dst: F.col(src).try_cast(typ).alias(dst) for src, dst, typ in SILVER_CONTRACT}
    typed["data"] = make_date("Ano", "Mes", "Dia").alias("data")
    typed["horario"] = time_of_day("Horario").alias("horario")
    typed["uf_cliente"] = F.col("__uf_uf").alias("uf_cliente")
    typed["categoria_produto"] = F.coalesce(F.col("Categoria_produto"), F.col("__pc_categoria")).alias(
        "categoria_produto"
    )
    out = [typed[c] for c in SILVER_COLUMNS]
    out += [F.col(c).alias(c.lower()) for c in (extra or [])]
    return joined.select(*out)
