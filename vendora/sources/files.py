"""Reading delivered landing files directly with Spark's CSV and JSON sources.

Use these when landing files sit in a folder rather than in a table of
lines. The declared Bronze schema is applied (nothing is inferred), each row
keeps the path it came from, and rows Spark cannot read whole are set aside
with their raw text instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendora.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA

CORRUPT = "_linha_corrompida"
_READ_SCHEMA = T.StructType(list(BRONZE_SCHEMA.fields) + [T.StructField(CORRUPT, T.StringType(), True)])


def _finish(df: DataFrame) -> DataFrame:
    return df.select(
        *BRONZE_COLUMNS,
        F.col("_metadata.file_path").alias("arquivo"),
        F.col("_metadata.file_modification_time").alias("recebido_em"),
        F.col(CORRUPT).alias("linha_rejeitada"),
    )


def read_csv_files(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Bronze rows of the CSV files under ``path`` (header line, double-quoted text).

    An unquoted empty field is NULL and a quoted empty field is ''. A line
    with the wrong number of fields or a value of the wrong type keeps its raw
    text in ``linha_rejeitada``.
    """
    df = (
        spark.read.schema(_READ_SCHEMA)
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        # Unquoted empty fields come back as the NULL marker, quoted ones as ''.
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("enforceSchema", False)
        .csv(path)
    )
    return _finish(df)


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Bronze rows of the JSON-lines files under ``path``; unreadable lines keep their text."""
    df = (
        spark.read.schema(_READ_SCHEMA)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .json(path)
    )
    return _finish(df)


def line_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream of the lines of all .csv and .json files under ``folder``, with where each was found.

    Lines end in a line feed. Files that keep an old time of change when they
    are copied into the folder are taken in as well.
    """
    reader = spark.readStream.option("recursiveFileLookup", True).option("pathGlobFilter", "*.{csv,json}")
    lines = reader.option("lineSep", "\n").option("maxFileAge", "36500d").text(folder)
    return lines.select(
        F.col("value").alias("conteudo"),
        F.col("_metadata.file_path").alias("arquivo"),
        F.col("_metadata.file_modification_time").alias("recebido_em"),
        F.col("_metadata.file_block_start").alias("_block"),
    )


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Landing lines from one batch of ``line_file_stream``: numbered from 0 in CSV files, from 1 in JSON files.

    Spark reads a large file in blocks, each by one task from top to bottom. So
    a line's number is its place in the block plus the lines of the blocks
    before it, and no file has to be gathered or sorted.
    """
    placed = lines.withColumn("_place", F.monotonically_increasing_id())
    blocks = placed.groupBy("arquivo", "_block").agg(F.min("_place").alias("_first"), F.count("*").alias("_lines"))
    before = Window.partitionBy("arquivo").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("arquivo", "_block", "_first", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_before"))
    kind = F.when(F.col("arquivo").endswith(".csv"), "csv").otherwise("json")
    number = F.col("_before") + F.col("_place") - F.col("_first") + F.when(kind == "csv", 0).otherwise(1)
    return placed.join(blocks, ["arquivo", "_block"]).select(
        "arquivo", kind.alias("formato"), "recebido_em", number.cast("int").alias("num_linha"), "conteudo"
    )
