"""Reading landing files: CSV and JSON-lines sale files, one row per physical line.

A landing table holds ``arquivo`` (file path), ``formato`` ('csv' or 'json'),
``recebido_em`` (when this delivery arrived), ``num_linha`` (0 is a CSV
header) and ``conteudo`` (the line's text). Lines are parsed with Spark's own
regular-expression and JSON functions, so parsing runs in the JVM, in
parallel, with no Python per row.

Rules, per delivery of a file:

* CSV: line 0 must be the 21 Bronze names joined by commas, otherwise every
  line of the file is rejected. A data line is 21 comma-separated fields; a
  field in double quotes may hold commas and ``""`` stands for one quote. An
  unclosed quote or another number of fields rejects the line. An unquoted
  empty field is NULL and a quoted empty field is ''. Numbers that do not read
  as their type become NULL and the line is kept.
* JSON: each line must be one complete JSON object. Keys match the Bronze
  names exactly; other keys are ignored and a missing key gives NULL. A value
  whose JSON type does not fit its column becomes NULL and the line is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendora.schemas import BRONZE_FIELDS, BRONZE_SCHEMA, CSV_HEADER


def _field_pattern(separator: str) -> str:
    """One CSV field: a quoted text with "" for a quote, or bare text without quotes or separators.

    Possessive quantifiers keep matching linear on long lines.
    """
    return rf'"(?:[^"]|"")*+"|[^"{separator}]*+'


def csv_line_pattern(separator: str) -> str:
    """A whole valid data line: exactly as many fields as Bronze has columns."""
    field = f"(?:{_field_pattern(separator)})"
    return rf"^{field}(?:{separator}{field}){{{len(BRONZE_FIELDS) - 1}}}\z"


def csv_field_pattern(separator: str) -> str:
    """Each field with the separator that ends it, captured for extraction."""
    return rf"({_field_pattern(separator)})(?:{separator}|\z)"


# A decimal number, with spaces around it at most.
NUMBER_PATTERN = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"

# Short, stable reasons for rejected lines.
BAD_HEADER = "cabecalho_invalido"
UNCLOSED_QUOTE = "aspas_nao_fechadas"
FIELD_COUNT = "numero_de_campos"
BAD_JSON = "json_invalido"


def deliveries(lines: DataFrame) -> DataFrame:
    """One row per delivery (arquivo, recebido_em) with its format, header check and order.

    ``cabecalho_ok`` is true when the delivery's line 0 is the CSV header;
    ``primeira`` is true for the earliest delivery of each path; ``linhas``
    counts its lines, ``linhas_dados`` those other than a CSV header and
    ``marca`` tells one set of their line numbers from another. The
    lines are aggregated once, with map-side combine, so a file with a huge
    number of lines only costs one partial row per task.
    """
    is_header = (F.col("formato") == "csv") & (F.col("num_linha") == 0)
    per_delivery = lines.groupBy("arquivo", "recebido_em").agg(
        F.min("formato").alias("formato"),
        F.max(F.when(F.col("num_linha") == 0, F.col("conteudo") == F.lit(CSV_HEADER))).alias("__header"),
        F.count(F.lit(1)).alias("linhas"),
        F.count(F.when(~is_header, True)).alias("linhas_dados"),
        F.coalesce(F.bit_xor(F.when(~is_header, F.xxhash64("num_linha"))), F.lit(0)).alias("marca"),
    )
    first = per_delivery.groupBy("arquivo").agg(F.min("recebido_em").alias("__first"))
    return per_delivery.join(first, "arquivo").select(
        "arquivo",
        "recebido_em",
        "formato",
        F.coalesce(F.col("__header"), F.lit(False)).alias("cabecalho_ok"),
        (F.col("recebido_em") == F.col("__first")).alias("primeira"),
        "linhas",
        "linhas_dados",
        "marca",
    )


def with_delivery(lines: DataFrame, only_first: bool = True) -> DataFrame:
    """Lines with their delivery's ``cabecalho_ok`` and ``primeira`` flags.

    With ``only_first`` only the lines of each path's first delivery are kept,
    which is how a file is loaded exactly once.
    """
    d = deliveries(lines).select("arquivo", "recebido_em", "cabecalho_ok", "primeira")
    if only_first:
        d = d.where("primeira")
    return lines.join(d, ["arquivo", "recebido_em"], "inner")


def _unquote(raw: Column) -> Column:
    inner = F.substring(raw, F.lit(2), F.length(raw) - 2)
    return (
        F.when(raw.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
        .when(raw == "", F.lit(None).cast("string"))
        .otherwise(raw)
    )


def _csv_value(tokens: Column, position: int, dtype: T.DataType) -> Column:
    text = _unquote(F.try_element_at(tokens, F.lit(position)))
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DoubleType):  # a cast would also take words and type suffixes, such as NaN or 49.9d
        return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(dtype))
    return text.try_cast(dtype)


def _json_value(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
    if isinstance(dtype, T.DoubleType):  # a text such as "NaN" would otherwise read as a number
        return F.when(F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.try_variant_get(value, "$", "double"))
    return value


def _one_json_object(text: Column) -> Column:
    """True when the text is one whole JSON object and nothing else.

    A reader stops after the first value, so what follows it only shows when
    the text stands inside something that must be closed: as the only element
    of a list and as the value of a key.
    """
    strict = {"allowSingleQuotes": "false"}
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<variant>", strict)
    keyed = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v variant", strict)["v"]
    return (F.size(listed) == 1) & F.schema_of_variant(keyed).startswith("OBJECT")


def parse_lines(
    lines: DataFrame, extra_json: list[tuple[str, T.DataType]] | None = None, separator: str = ","
) -> DataFrame:
    """Parse landing lines into typed Bronze values with an accept flag and reason.

    Input: landing lines plus ``cabecalho_ok`` (see ``with_delivery``). CSV
    header lines (line 0) are dropped. Output: the landing columns, ``aceita``,
    ``motivo`` (NULL when accepted) and the 21 Bronze columns, plus any
    ``extra_json`` keys read from JSON lines (NULL for CSV lines). ``separator``,
    a comma or a semicolon, stands between the fields of CSV lines.
    """
    extra_json = extra_json or []
    is_csv = F.col("formato") == "csv"
    data_lines = lines.where(~(is_csv & (F.col("num_linha") == 0)))
    text = F.col("conteudo")

    csv_ok = F.coalesce(text.rlike(csv_line_pattern(separator)), F.lit(False))
    odd_quotes = (F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))) % 2 == 1
    json_ok = _one_json_object(text)
    accepted = F.when(is_csv, F.col("cabecalho_ok") & csv_ok).otherwise(F.coalesce(json_ok, F.lit(False)))
    # The verdict is computed once per line and then referenced by column.
    judged = data_lines.select(
        "arquivo", "formato", "recebido_em", "num_linha", "conteudo", "cabecalho_ok", accepted.alias("aceita")
    )
    reason = (
        F.when(F.col("aceita"), F.lit(None).cast("string"))
        .when(is_csv & ~F.col("cabecalho_ok"), F.lit(BAD_HEADER))
        .when(is_csv & odd_quotes, F.lit(UNCLOSED_QUOTE))
        .when(is_csv, F.lit(FIELD_COUNT))
        .otherwise(F.lit(BAD_JSON))
    )
    # Text and prices are read as VARIANT so that their JSON type can be checked: a
    # number where text is expected gives NULL instead of the number's digits.
    json_fields = [(f.name, f.dataType) for f in BRONZE_SCHEMA.fields] + list(extra_json)
    json_schema = T.StructType(
        [T.StructField(n, T.VariantType() if isinstance(t, (T.StringType, T.DoubleType)) else t) for n, t in json_fields]
    )
    staged = judged.select(
        "arquivo",
        "formato",
        "recebido_em",
        "num_linha",
        "conteudo",
        "aceita",
        reason.alias("motivo"),
        F.when(is_csv & F.col("aceita"), F.regexp_extract_all(text, F.lit(csv_field_pattern(separator)), 1)).alias("__tokens"),
        F.when(~is_csv & F.col("aceita"), F.from_json(text, json_schema)).alias("__json"),
    )
    values = [
        F.when(is_csv, _csv_value(F.col("__tokens"), i + 1, dtype))
        .otherwise(_json_value(F.col("__json")[name], dtype))
        .alias(name)
        for i, (name, dtype) in enumerate(BRONZE_FIELDS)
    ]
    values += [_json_value(F.col("__json")[name], dtype).alias(name) for name, dtype in extra_json]
    return staged.select("arquivo", "formato", "recebido_em", "num_linha", "conteudo", "aceita", "motivo", *values)


def accepted_rows(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted lines as Bronze rows: the 21 columns, file and line, plus ``keep``."""
    cols = [name for name, _ in BRONZE_FIELDS] + ["arquivo", "num_linha"] + (keep or [])
    return parsed.where("aceita").select(*cols)


def rejected_lines(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rejected lines for the quarantine: file, line, format, text exactly as received, reason."""
    return parsed.where(~F.col("aceita")).select(
        "arquivo", "num_linha", "formato", "conteudo", "motivo", *(keep or [])
    )


def read_first_deliveries(lines: DataFrame, formato: str | None = None) -> DataFrame:
    """Parsed lines of each path's first delivery, optionally of one format only."""
    if formato is not None:
        lines = lines.where(F.col("formato") == formato)
    return parse_lines(with_delivery(lines, only_first=True))
