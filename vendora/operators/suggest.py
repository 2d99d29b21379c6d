"""Suggest a category for products the dictionary does not know.

A multinomial Naive Bayes model over the words of product names, built and
applied with joins and aggregations only:

* training documents are the dictionary's (name, category) pairs plus every
  sale line whose recorded category is exactly one of the dictionary's
  categories, so a product missing from the dictionary learns from its own
  labelled lines;
* a product is scored only against the categories that share at least one
  word with it (an equi-join on the word), never against every category, and
  the best-scoring one is suggested with its share of the candidates'
  probability.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendora.operators.lookup import unique_dictionary


def name_words(name: Column) -> Column:
    """Lower-cased words of a name; numbers and one-letter words carry no category."""
    words = F.split(F.lower(F.trim(name)), r"[^\p{L}]+")
    return F.filter(words, lambda w: F.length(w) > 1)


def training_documents(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Weighted (produto, categoria, peso) documents: the dictionary plus labelled sale lines.

    Sale lines are first reduced to one row per distinct (name, category) with
    their line count as weight, so the words of a name are split once however
    many lines carry it.
    """
    categories = products.select(F.col("categoria").alias("__cat")).distinct()
    labelled = (
        sales.join(categories, sales["Categoria_produto"] == categories["__cat"], "inner")
        .groupBy(F.col("Produto").alias("produto"), F.col("__cat").alias("categoria"))
        .agg(F.count(F.lit(1)).alias("peso"))
    )
    dictionary = products.select("produto", "categoria", F.lit(1).cast("bigint").alias("peso"))
    return dictionary.unionByName(labelled)


def fit(documents: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Per (word, category): log P(word | category) and the category's unseen-word log probability and prior.

    ``documents`` holds ``produto``, ``categoria`` and optionally ``peso``, the
    number of documents the row stands for (1 when absent).
    """
    if "peso" not in documents.columns:
        documents = documents.select("produto", "categoria", F.lit(1).cast("bigint").alias("peso"))
    docs = documents.where(F.col("produto").isNotNull() & F.col("categoria").isNotNull())
    words = docs.select("categoria", "peso", F.explode(name_words(F.col("produto"))).alias("palavra"))
    counts = words.groupBy("palavra", "categoria").agg(F.sum("peso").alias("n"))
    per_cat = words.groupBy("categoria").agg(F.sum("peso").alias("n_cat"))
    priors = docs.groupBy("categoria").agg(F.sum("peso").alias("docs"))
    vocab = words.agg(F.count_distinct("palavra").alias("v"))
    total = docs.agg(F.sum("peso").alias("total"))
    # vocab and total are single-row global figures attached to each category.
    cat = (
        per_cat.join(priors, "categoria")
        .crossJoin(vocab)
        .crossJoin(total)
        .select(
            "categoria",
            F.log((F.lit(smoothing)) / (F.col("n_cat") + smoothing * F.col("v"))).alias("log_unseen"),
            F.log(F.col("docs") / F.col("total")).alias("log_prior"),
            (F.col("n_cat") + smoothing * F.col("v")).alias("denom"),
        )
    )
    return counts.join(cat, "categoria").select(
        "palavra",
        "categoria",
        F.log((F.col("n") + smoothing) / F.col("denom")).alias("log_p"),
        "log_unseen",
        "log_prior",
    )


def predict(names: DataFrame, model: DataFrame) -> DataFrame:
    """Best category per ``produto`` of ``names`` with its probability share among candidates.

    Products with no word known to the model get a NULL suggestion.
    """
    words = names.select("produto", F.explode(name_words(F.col("produto"))).alias("palavra"))
    n_words = words.groupBy("produto").agg(F.count(F.lit(1)).alias("__n"))
    matched = words.join(model, "palavra").groupBy("produto", "categoria").agg(
        F.sum("log_p").alias("__sum"),
        F.count(F.lit(1)).alias("__m"),
        F.first("log_unseen").alias("__unseen"),
        F.first("log_prior").alias("__prior"),
    )
    scored = matched.join(n_words, "produto").select(
        "produto",
        "categoria",
        (F.col("__prior") + F.col("__sum") + (F.col("__n") - F.col("__m")) * F.col("__unseen")).alias("score"),
    )
    best = scored.groupBy("produto").agg(
        F.max("score").alias("__best"),
        F.min(F.struct((-F.col("score")).alias("s"), F.col("categoria").alias("c"))).alias("__top"),
    )
    shares = scored.join(best, "produto").groupBy("produto").agg(
        F.first(F.col("__top.c")).alias("categoria_sugerida"),
        (1 / F.sum(F.exp(F.col("score") - F.col("__best")))).alias("confianca"),
    )
    return names.join(shares, "produto", "left")


def suggest_categories(sales: DataFrame, products: DataFrame) -> DataFrame:
    """For each sold product name missing from the dictionary: lines and a suggested category."""
    known = unique_dictionary(products, "produto", [], "__k_")
    unknown = (
        sales.where(F.col("Produto").isNotNull())
        .join(known, sales["Produto"] == known["__k_produto"], "left_anti")
        .groupBy(F.col("Produto").alias("produto"))
        .agg(F.count(F.lit(1)).alias("linhas"))
    )
    model = fit(training_documents(products, sales))
    return predict(unknown, model).select("produto", "linhas", "categoria_sugerida", "confianca")
