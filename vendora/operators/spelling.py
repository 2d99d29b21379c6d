"""One spelling for texts that differ only by case, accents or white space."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def variant_key(text: str) -> str:
    """What variants of a text have in common: no case, no accents, no white space."""
    letters = unicodedata.normalize("NFD", text.lower())
    return "".join(c for c in letters if not unicodedata.combining(c) and not c.isspace())


@F.pandas_udf(StringType())
def _variant_keys(texts: pd.Series) -> pd.Series:
    return texts.map(variant_key)


def spelling_rules(df: DataFrame, columns: list[str]) -> DataFrame:
    """The texts to replace: coluna, antigo, novo and linhas, the rows that each rule changes.

    Every text gives way to the one, among itself and its variants, that most
    rows carry, or the lowest of several. Only distinct texts meet Python code:
    Spark has no function that splits off accents.
    """
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).alias("antigo")) for c in columns])).alias("t"))
    counts = long.select("t.*").where("antigo is not null").groupBy("coluna", "antigo").agg(F.count("*").alias("linhas"))
    keyed = counts.withColumn("chave", _variant_keys("antigo"))
    best = keyed.groupBy("coluna", "chave").agg(F.min(F.struct((-F.col("linhas")).alias("n"), "antigo")).alias("best"))
    return keyed.join(best, ["coluna", "chave"]).select("coluna", "antigo", F.col("best.antigo").alias("novo"), "linhas").where("antigo <> novo")


def matched_values(texts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The dictionary value of every distinct text that is a variant of an entry's name.

    ``texts`` has one column and ``dictionary`` two, name and value. An entry of
    exactly the same text comes first, then the lowest value. Returns texto and
    valor; texts that match no entry are left out.
    """
    asked = texts.toDF("texto").where("texto is not null").distinct().withColumn("chave", _variant_keys("texto"))
    known = dictionary.toDF("nome", "valor").where("nome is not null and valor is not null").withColumn("chave", _variant_keys("nome"))
    best = F.min(F.struct((F.col("nome") != F.col("texto")).alias("other"), "valor")).alias("best")
    return asked.join(known, "chave").groupBy("texto").agg(best).select("texto", "best.valor")


def nearest_names(texts: DataFrame, names: DataFrame, codes: DataFrame, edits: int = 2) -> DataFrame:
    """Read mistyped names: (texto, valor, edicoes) for each distinct text that is near enough to one value.

    ``texts`` has one column; ``names`` and ``codes`` have two, text and value.
    Case, accents and white space do not count. A text equal to a code has its
    value with 0 edits; any other that of the name that the fewest inserted,
    removed or replaced letters lead to, if that takes at most ``edits`` and no
    other value is as near. Texts without such a value are left out.

    Two texts within that many edits become equal when each loses as many
    letters or fewer, so they meet in a join on what is left of them.
    """
    asked = texts.toDF("texto").where("texto is not null").distinct().withColumn("chave", _variant_keys("texto"))
    known = names.toDF("nome", "valor").dropna().withColumn("nome", _variant_keys("nome"))
    longest = known.agg(F.max(F.length("nome"))).first()[0] or 0
    exact = codes.toDF("nome", "valor").dropna().withColumn("nome", _variant_keys("nome"))
    exact = asked.join(exact, F.col("chave") == F.col("nome")).groupBy("texto").agg(F.min("valor").alias("valor"), F.lit(0).alias("edicoes"))
    short = asked.where(F.length("chave") <= longest + edits).join(exact, "texto", "left_anti")
    rest = lambda df, column: df.withColumn("resto", F.explode(_shortened(F.col(column), edits)))
    met = rest(short, "chave").join(rest(known, "nome"), "resto").select("texto", "chave", "nome", "valor").distinct()
    met = met.withColumn("edicoes", F.levenshtein("chave", "nome")).where(F.col("edicoes") <= edits)
    best = met.groupBy("texto", "edicoes").agg(F.min("valor").alias("valor"), F.count_distinct("valor").alias("n"))
    best = best.groupBy("texto").agg(F.min(F.struct("edicoes", "valor", "n")).alias("b")).where("b.n = 1")
    return exact.union(best.select("texto", "b.valor", "b.edicoes"))


def _shortened(text: Column, letters: int) -> Column:
    """The text and all that is left of it when up to ``letters`` of its letters are removed."""
    without = lambda t: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
        lambda k: F.concat(F.substring(t, F.lit(1), k - 1), F.substring(t, k + 1, F.length(t))),
    )
    found = F.array(text)
    for _ in range(letters):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, without))))
    return found


def apply_spelling(df: DataFrame, rules: DataFrame, columns: list[str]) -> DataFrame:
    """Replace texts by the rules; rows and other columns stay as they are."""
    result = df
    for c in columns:
        rule = rules.where(F.col("coluna") == c).select(F.col("antigo").alias("_old"), F.col("novo").alias("_new"))
        result = result.join(rule, F.col(c) == F.col("_old"), "left").withColumn(c, F.coalesce("_new", c)).drop("_old", "_new")
    return result.select(*df.columns)
