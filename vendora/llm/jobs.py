"""Jobs that apply the text operators to the whole tables of an input folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendora.llm import (
    adaptive_rules,
    boilerplate,
    bpe,
    conversation_trie,
    leaks,
    licences,
    line_quality,
    mixing,
    repeats,
    sharding,
    simhash,
    spelling_variants,
    suffix_tree,
)
from vendora.sources.tables import read_table


def removed_repeats(spark: SparkSession, directory: str) -> DataFrame:
    """What stays of each document when passages of 50 words or more are kept only where they first appear."""
    return repeats.remove_repeats(read_table(spark, directory, "documents"), window=50).drop("kept_text")


def near_duplicate_groups(spark: SparkSession, directory: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by at most 4 differing bits."""
    groups = simhash.near_duplicates(read_table(spark, directory, "documents"), shingle_words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def balanced_shards(spark: SparkSession, directory: str) -> DataFrame:
    """Deal all documents into 40 shards of nearly equal bytes, equal texts together."""
    dealt = sharding.assign_shards(read_table(spark, directory, "documents"), shards=40)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def adaptive_quality_rules(spark: SparkSession, directory: str) -> DataFrame:
    """Judge every document by limits that follow its language and source."""
    judged = adaptive_rules.judge_documents(read_table(spark, directory, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def pages_without_boilerplate(spark: SparkSession, directory: str) -> DataFrame:
    """The text of every web page without the lines that its site repeats on over a tenth of its pages."""
    pages = read_table(spark, directory, "pages").select(
        "page_id", boilerplate.url_host(F.col("url")).alias("host"), boilerplate.html_lines(F.col("html")).alias("lines")
    )
    cleaned = boilerplate.drop_boilerplate_lines(pages, F.col("host"), F.col("lines"), max_ratio=0.1, min_pages=3)
    return cleaned.select(
        "page_id",
        "host",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept_lines")).cast("long").alias("n_dropped"),
        boilerplate.unescape(F.array_join("kept_lines", "\n")).alias("text"),
    )


def encoded_texts(spark: SparkSession, directory: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count and digests of every document encoded and decoded again with a word-level BPE vocabulary."""
    texts = read_table(spark, directory, "documents").select("doc_id", "text")
    coded = bpe.encode_texts(texts, tokenizer_file or default_tokenizer())
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _id_remainder(parts: int) -> Column:
    """Splits documents for held-out tests: the CRC32 of the id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def quality_model(spark: SparkSession, docs: DataFrame, directory: str) -> line_quality.LineChain:
    """The line model learned from the labelled documents outside the held-out third."""
    return line_quality.train(docs, read_table(spark, directory, "labels"), learn_from=_id_remainder(3) != 1)


def document_quality(spark: SparkSession, directory: str) -> DataFrame:
    """Quality score of every document."""
    docs = read_table(spark, directory, "documents").select("doc_id", "text")
    scored = line_quality.with_quality(docs, quality_model(spark, docs, directory))
    return scored.select(
        "doc_id",
        (_id_remainder(3) == 1).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, directory: str) -> DataFrame:
    """Score every document with a suffix tree learned from the nine tenths that are not held out."""
    docs = read_table(spark, directory, "documents")
    scored = suffix_tree.score_texts(docs, learn_from=_id_remainder(10) != 0)
    return scored.withColumn("held_out", _id_remainder(10) == 0)


def benchmark_leaks(spark: SparkSession, directory: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item: one row per pair."""
    docs = read_table(spark, directory, "documents").select("doc_id", "text")
    found = leaks.with_leaks(docs, read_table(spark, directory, "benchmark"))
    found = found.select("doc_id", F.explode("leaks").alias("leak"))
    return found.select("doc_id", F.col("leak.item_id").cast("long").alias("item_id"), "leak.score", "leak.overlap")


def document_licences(spark: SparkSession, directory: str) -> DataFrame:
    """Every licence that a document declares: one row per declaration."""
    found = licences.with_licences(read_table(spark, directory, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.inline("licences"))


def source_mix(spark: SparkSession, directory: str) -> DataFrame:
    """A training mix of one and a half times all words, the sources weighing 5, 2 and 1 in turn, none taken over twice."""
    mixed = mixing.mix_sources(read_table(spark, directory, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def word_variants(spark: SparkSession, directory: str) -> DataFrame:
    """The likely intended form of every word of seven letters or more in the documents."""
    found = read_table(spark, directory, "documents").select(F.explode(spelling_variants.long_words(F.col("text"), 7)).alias("word"))
    return spelling_variants.group_variants(found, least_length=7, least_count=2, ratio=10)


def shared_beginnings(spark: SparkSession, directory: str) -> DataFrame:
    """Every distinct beginning of the conversations, with the characters that storing it once would save."""
    return beginnings(conversation_trie.gather_turns(read_table(spark, directory, "conversations")))


def beginnings(conversations: DataFrame) -> DataFrame:
    """The trie of gathered conversations, each node with a digest of the conversations that end there."""
    nodes, members = conversation_trie.prefix_trie(conversations)
    joined = nodes.join(conversation_trie.member_digests(members), ["conv_id", "depth"], "left")
    return joined.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
