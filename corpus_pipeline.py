"""Prepare a text corpus for training a language model, stage by stage.

Each stage takes (spark, docs, directory) and returns a DataFrame. Its result is
written as Parquet and read again as the next stage's documents, so a lost
executor or a restart never reaches back beyond one stage. All stages but the
last return the columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.llm import boilerplate, bpe, jobs, leaks, line_quality, simhash
from vendora.plans.warehouse import shared_root
from vendora.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, directory: str) -> DataFrame:
    """Drop documents that the line model, learned from the labelled ones, finds more likely bad than good.

    NULL and empty texts get the share of good ones among the labelled texts.
    """
    scored = line_quality.with_quality(docs, jobs.quality_model(spark, docs, directory))
    return scored.where("quality_score >= 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, directory: str) -> DataFrame:
    """Drop the lines that a source repeats in over a tenth of its documents; every document stays.

    Documents with over four fifths of such lines are copies or near copies of
    each other and do not count: the next stage keeps one of them, which must
    still have its text. NULL and empty texts stay as they are.
    """
    cleaned = boilerplate.drop_boilerplate_lines(
        docs, F.col("source"), F.split("text", "\n"), max_ratio=0.1, min_pages=3, copies_share=0.8
    )
    text = F.array_join("kept_lines", "\n")
    return cleaned.withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, directory: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates; all texts without a word are one group."""
    return simhash.keep_one_per_group(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, directory: str) -> DataFrame:
    """Drop documents that hold a benchmark item; NULL and empty texts hold none."""
    found = leaks.with_leaks(docs, read_table(spark, directory, "benchmark"))
    return found.where(F.size("leaks") == 0).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, directory: str) -> DataFrame:
    """Token ids of every document that is left; NULL texts count as empty."""
    return bpe.encode_texts(docs, jobs.default_tokenizer()).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long")
    )


STAGES = [
    ("quality", keep_good_quality),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("encode", encode),
]


def run(spark: SparkSession, directory: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result as written."""
    docs = read_table(spark, directory, "documents")
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, directory).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
