"""Landing-file jobs: parse delivered CSV and JSON lines and load each file once.

The landing store keeps, under one folder:

* ``bronze``     - accepted rows: the 21 Bronze columns, ``arquivo``,
  ``num_linha`` and ``recebido_em``, partitioned by the strict sale ``data``
  and by ``lote`` (the load that wrote them);
* ``quarentena`` - rejected lines with their reason, partitioned by ``lote``;
* ``arquivos``   - the registry of loaded paths, partitioned by ``lote``.

A load writes only partitions of its own ``lote`` and writes the registry
last, so a load that failed half-way is replayed with the same ``lote`` and
replaces its own partial output: each file ends up loaded exactly once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendora.functions.dates import date_from_parts
from vendora.operators.cleanse import to_silver
from vendora.plans.layers import ensure_layer, read_layer, register_table, write_layer
from vendora.plans.medallion import Layers, add_columns, silver_from_inputs, write_silver
from vendora.plans.expected_sql import SILVER_SQL, accepted_sql, parsed_lines_sql, with_landed, with_silver
from vendora.plans.warehouse import job_warehouse
from vendora.schemas import BRONZE_COLUMNS, LANDED_BRONZE_SCHEMA, QUARANTINE_SCHEMA
from vendora.sources import landing
from vendora.sources.tables import Inputs

STORED_BRONZE_SCHEMA = T.StructType(
    list(LANDED_BRONZE_SCHEMA.fields)
    + [
        T.StructField("recebido_em", T.TimestampType(), True),
        T.StructField("data", T.DateType(), True),
        T.StructField("lote", T.LongType(), True),
    ]
)
STORED_QUARANTINE_SCHEMA = T.StructType(
    list(QUARANTINE_SCHEMA.fields)
    + [T.StructField("recebido_em", T.TimestampType(), True), T.StructField("lote", T.LongType(), True)]
)
REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("arquivo", T.StringType(), True),
        T.StructField("recebido_em", T.TimestampType(), True),
        T.StructField("cabecalho_ok", T.BooleanType(), True),
        T.StructField("linhas_dados", T.LongType(), True),
        T.StructField("marca", T.LongType(), True),
        T.StructField("lote", T.LongType(), True),
    ]
)


#: What tells one landing line from all others.
LINE_KEYS = ["arquivo", "recebido_em", "num_linha"]

BRONZE_TABLE = "bronze_entrada"
QUARANTINE_TABLE = "quarentena_entrada"


@dataclass(frozen=True)
class LandingStore:
    """Folders of the landing store (see the module docstring)."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarentena"

    @property
    def registry(self) -> str:
        return f"{self.root}/arquivos"

    def ensure(self, spark: SparkSession) -> None:
        ensure_layer(spark, self.bronze, STORED_BRONZE_SCHEMA, ["data", "lote"])
        ensure_layer(spark, self.quarantine, STORED_QUARANTINE_SCHEMA, ["lote"])
        ensure_layer(spark, self.registry, REGISTRY_SCHEMA, ["lote"])

    def read_bronze(self, spark: SparkSession) -> DataFrame:
        return read_layer(spark, self.bronze, STORED_BRONZE_SCHEMA)

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        """Rejected lines, without those that have since been replayed or whose file's missing header has come."""
        headed = self.read_registry(spark).where("cabecalho_ok").select("arquivo", "recebido_em").distinct()
        stored = read_layer(spark, self.quarantine, STORED_QUARANTINE_SCHEMA)
        waited = (F.col("q.motivo") == landing.BAD_HEADER) & (F.col("h.arquivo").isNotNull())
        joined = stored.alias("q").join(headed.alias("h"), ["arquivo", "recebido_em"], "left")
        left = joined.where(~F.coalesce(waited, F.lit(False))).select(*[f"q.{c}" for c in stored.columns])
        return left.join(self.read_replayed(spark).select(*LINE_KEYS), LINE_KEYS, "left_anti").select(*stored.columns)

    def read_replayed(self, spark: SparkSession) -> DataFrame:
        """Bronze rows that replays have recovered from the quarantine; their loads are numbered below zero."""
        return self.read_bronze(spark).where("lote < 0")

    def read_registry(self, spark: SparkSession) -> DataFrame:
        return read_layer(spark, self.registry, REGISTRY_SCHEMA)

    def register(self, spark: SparkSession, database: str | None = None) -> None:
        """Make the loaded rows and the quarantine queryable by name."""
        register_table(spark, BRONZE_TABLE, self.bronze, STORED_BRONZE_SCHEMA, ["data", "lote"], database)
        register_table(spark, QUARANTINE_TABLE, self.quarantine, STORED_QUARANTINE_SCHEMA, ["lote"], database)

    def next_lote(self, spark: SparkSession) -> int:
        """Number for a new batch load: one more than the last registered load."""
        last = self.read_registry(spark).agg(F.max("lote")).first()[0]
        return 0 if last is None else int(last) + 1


def load_deliveries(
    spark: SparkSession, lines: DataFrame, store: LandingStore, lote: int
) -> list[dt.date | None]:
    """Load the not-yet-loaded lines among ``lines`` into the store as load ``lote``.

    A path is loaded from one delivery: the earliest in the load that first
    meets it. Later deliveries of the path add nothing. The lines of a delivery
    may come in several loads, in any order: each load adds those that the
    store does not hold, and CSV lines that came before their header wait in
    the quarantine until it comes. The registry keeps the number and a mark of
    each delivery's lines, so a load that repeats a whole delivery is told by
    these two alone.

    Accepted lines go to Bronze and rejected ones to the quarantine, then the
    deliveries are registered (last, so that a load that fails before it is
    replayed in full). Returns the sale dates touched (None for rows without a
    date), which are the Silver and Gold partitions to rebuild.
    """
    store.ensure(spark)
    keys = ["arquivo", "recebido_em"]
    new = _deliveries_to_load(store.read_registry(spark).where(F.col("lote") != lote), landing.deliveries(lines)).persist()
    # Counting fills the cache, so the joins below know how small the list is.
    known, headers = new.agg(F.count_if("conhecida"), F.count_if("cabecalho_novo")).first()
    fresh = lines.join(new.select(*keys, "cabecalho_ok"), keys)
    if known:
        fresh = fresh.join(_stored_lines(spark, store, lote, new.where("conhecida").select(*keys)), [*keys, "num_linha"], "left_anti")
    waiting = None
    if headers:
        held = read_layer(spark, store.quarantine, STORED_QUARANTINE_SCHEMA).where(
            (F.col("lote") != lote) & (F.col("motivo") == landing.BAD_HEADER)
        )
        waiting = held.join(new.where("cabecalho_novo").select(*keys), keys).withColumn("cabecalho_ok", F.lit(True))
    to_parse = fresh if waiting is None else fresh.unionByName(waiting.select(*fresh.columns))
    parsed = landing.parse_lines(to_parse).persist()
    this_load = F.lit(lote).cast("bigint").alias("lote")
    try:
        rows = landing.accepted_rows(parsed, keep=["recebido_em"]).select(
            "*", date_from_parts("Ano", "Mes", "Dia").alias("data"), this_load
        )
        write_layer(rows, store.bronze, ["data", "lote"], mode="partitions")
        rejected = landing.rejected_lines(parsed, keep=["recebido_em"]).select("*", this_load)
        write_layer(rejected, store.quarantine, ["lote"], mode="partitions")
        # One value per sale date: bounded by the calendar, not by the data volume.
        touched = [r["data"] for r in rows.select("data").distinct().collect()]
        added = landing.deliveries(fresh.drop("cabecalho_ok")).select(*keys, "linhas_dados", "marca")
        registered = new.select(*keys, "cabecalho_ok").join(added, keys, "left").select(
            *keys, "cabecalho_ok", F.coalesce("linhas_dados", F.lit(0)).alias("linhas_dados"), F.coalesce("marca", F.lit(0)).alias("marca"), this_load
        )
        write_layer(registered, store.registry, ["lote"], mode="partitions")
    finally:
        parsed.unpersist()
        new.unpersist()
    return touched


def _deliveries_to_load(registry: DataFrame, arrived: DataFrame) -> DataFrame:
    """Arrived deliveries of new paths, and registered ones that may bring further lines.

    ``conhecida`` tells the latter, ``cabecalho_novo`` those whose header comes
    only now.
    """
    loaded = registry.groupBy("arquivo").agg(
        F.min("recebido_em").alias("__carregada"),
        F.bool_or("cabecalho_ok").alias("__cabecalho"),
        F.sum("linhas_dados").alias("__linhas"),
        F.bit_xor("marca").alias("__marca"),
    )
    known = F.col("__carregada").isNotNull()
    headed = F.coalesce("__cabecalho", F.lit(False))
    complete = (F.col("linhas_dados") == F.col("__linhas")) & (F.col("marca") == F.col("__marca")) & (headed | ~F.col("cabecalho_ok"))
    wanted = F.when(known, (F.col("recebido_em") == F.col("__carregada")) & ~complete).otherwise(F.col("primeira"))
    return arrived.join(loaded, "arquivo", "left").where(wanted).select(
        "arquivo",
        "recebido_em",
        (F.col("cabecalho_ok") | headed).alias("cabecalho_ok"),
        known.alias("conhecida"),
        (known & F.col("cabecalho_ok") & ~headed).alias("cabecalho_novo"),
    )


def _stored_lines(spark: SparkSession, store: LandingStore, lote: int, deliveries: DataFrame) -> DataFrame:
    """Lines of the given deliveries that other loads put into Bronze or the quarantine."""
    columns = ["arquivo", "recebido_em", "num_linha", "lote"]
    stored = store.read_bronze(spark).select(*columns).union(
        read_layer(spark, store.quarantine, STORED_QUARANTINE_SCHEMA).select(*columns)
    )
    return stored.where(F.col("lote") != lote).drop("lote").join(deliveries, ["arquivo", "recebido_em"], "left_semi")


def first_delivery_rows(lines: DataFrame) -> DataFrame:
    """Accepted lines of each path's first delivery with recebido_em and strict date."""
    parsed = landing.parse_lines(landing.with_delivery(lines, only_first=True))
    return landing.accepted_rows(parsed, keep=["recebido_em"]).select(
        "*", date_from_parts("Ano", "Mes", "Dia").alias("data")
    )


# ------------------------------------------------------------ file reports


def file_quality(lines: DataFrame) -> DataFrame:
    """Per delivery: lines, data lines, accepted and rejected lines, and whether it is a repeat."""
    d = landing.deliveries(lines)
    keys = ["arquivo", "recebido_em"]
    parsed = landing.parse_lines(lines.join(d.select(*keys, "cabecalho_ok"), keys))
    verdicts = parsed.groupBy(*keys).agg(
        F.count(F.when(F.col("aceita"), True)).alias("aceitas"),
        F.count(F.when(~F.col("aceita"), True)).alias("rejeitadas"),
    )
    return (
        d.join(verdicts, keys, "left")
        .select(
            "arquivo",
            "recebido_em",
            "formato",
            "linhas",
            "linhas_dados",
            F.coalesce("aceitas", F.lit(0)).alias("aceitas"),
            F.coalesce("rejeitadas", F.lit(0)).alias("rejeitadas"),
            (~F.col("primeira")).alias("reentrega"),
        )
    )


def redelivered(lines: DataFrame) -> DataFrame:
    """Paths delivered more than once, and whether all deliveries hold the same lines.

    Deliveries are identical exactly when each holds as many distinct
    (num_linha, conteudo) pairs as all of them together, so the check is two
    aggregations, with no group ever gathered in one place.
    """
    pair = F.struct("num_linha", "conteudo")
    per_delivery = lines.groupBy("arquivo", "recebido_em").agg(F.count_distinct(pair).alias("__n"))
    union = lines.groupBy("arquivo").agg(F.count_distinct(pair).alias("__u"))
    agg = per_delivery.groupBy("arquivo").agg(
        F.count(F.lit(1)).alias("entregas"),
        F.min("recebido_em").alias("primeira"),
        F.max("recebido_em").alias("ultima"),
        F.min("__n").alias("__min"),
        F.max("__n").alias("__max"),
    )
    return (
        agg.where(F.col("entregas") > 1)
        .join(union, "arquivo")
        .select(
            "arquivo",
            "entregas",
            "primeira",
            "ultima",
            ((F.col("__min") == F.col("__u")) & (F.col("__max") == F.col("__u"))).alias("identicas"),
        )
    )


def _utc_date(ts: str) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def arrival_lag(lines: DataFrame) -> DataFrame:
    """Per first-delivered file: accepted lines, latest sale date and days late (UTC)."""
    firsts = landing.deliveries(lines).where("primeira").select("arquivo", "recebido_em")
    rows = first_delivery_rows(lines).groupBy("arquivo").agg(
        F.count(F.lit(1)).alias("linhas_validas"), F.max("data").alias("data_max")
    )
    return firsts.join(rows, "arquivo", "left").select(
        "arquivo",
        "recebido_em",
        F.coalesce("linhas_validas", F.lit(0)).cast("bigint").alias("linhas_validas"),
        "data_max",
        F.datediff(_utc_date("recebido_em"), F.col("data_max")).alias("atraso_dias"),
    )


def dates_touched(lines: DataFrame) -> DataFrame:
    """Per first-delivered file and sale date (NULL included): its arrival and accepted lines."""
    return first_delivery_rows(lines).groupBy("arquivo", "data").agg(
        F.min("recebido_em").alias("recebido_em"), F.count(F.lit(1)).alias("linhas")
    )


def freshness_by_date(rows: DataFrame) -> DataFrame:
    """Per sale date (NULL a group): accepted lines and first and last arrival."""
    return rows.groupBy("data").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.min("recebido_em").alias("primeira_chegada"),
        F.max("recebido_em").alias("ultima_chegada"),
    )


def late_arrivals(rows: DataFrame) -> DataFrame:
    """Per sale date: rows that arrived after the date's first delivery, which forced a rebuild.

    ``rows`` are accepted landing rows with ``data`` and ``recebido_em``. Only
    dates with at least one late row are listed. Rows are first reduced to one
    row per (date, delivery), so no date's rows are ever gathered in one task.
    """
    per_delivery = (
        rows.where(F.col("data").isNotNull())
        .groupBy("data", "arquivo", "recebido_em")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    first = per_delivery.groupBy("data").agg(F.min("recebido_em").alias("primeira_chegada"))
    late = per_delivery.join(first, "data").where(F.col("recebido_em") > F.col("primeira_chegada"))
    return late.groupBy("data", "primeira_chegada").agg(
        F.sum("__n").cast("bigint").alias("linhas_tardias"),
        F.count(F.lit(1)).alias("entregas_tardias"),
        F.max("recebido_em").alias("ultima_chegada"),
    )


# ------------------------------------------------------- jobs over a folder


def _landed(parsed: DataFrame) -> DataFrame:
    return landing.accepted_rows(parsed)


def ingest_csv_files(spark: SparkSession, directory: str) -> DataFrame:
    """Typed Bronze rows of the CSV landing files (first deliveries), with file and line."""
    return _landed(landing.read_first_deliveries(Inputs(spark, directory).landing, "csv"))


def ingest_json_files(spark: SparkSession, directory: str) -> DataFrame:
    """Typed Bronze rows of the JSON-lines landing files (first deliveries), with file and line."""
    return _landed(landing.read_first_deliveries(Inputs(spark, directory).landing, "json"))


def _store(spark: SparkSession, directory: str, job: str, warehouse: str | None) -> LandingStore:
    return LandingStore(warehouse or job_warehouse(spark, directory, job))


def landing_to_bronze(spark: SparkSession, directory: str, *, warehouse: str | None = None) -> DataFrame:
    """Append every not-yet-loaded landing file into the Bronze store; returns the store's rows.

    Running again adds nothing, since every path is already registered.
    """
    store = _store(spark, directory, "landing_to_bronze", warehouse)
    store.ensure(spark)
    load_deliveries(spark, Inputs(spark, directory).landing, store, store.next_lote(spark))
    store.register(spark)
    return store.read_bronze(spark).select(*LANDED_BRONZE_SCHEMA.fieldNames())


def malformed_lines_quarantine(spark: SparkSession, directory: str, *, warehouse: str | None = None) -> DataFrame:
    """Load the landing files once and return the quarantine table of rejected lines."""
    store = _store(spark, directory, "malformed_lines_quarantine", warehouse)
    store.ensure(spark)
    load_deliveries(spark, Inputs(spark, directory).landing, store, store.next_lote(spark))
    store.register(spark)
    return store.read_quarantine(spark).select(*QUARANTINE_SCHEMA.fieldNames())


def landing_file_quality(spark: SparkSession, directory: str) -> DataFrame:
    """Lines received, accepted and rejected per delivery, and whether it is a repeat."""
    return file_quality(Inputs(spark, directory).landing)


def redelivered_files(spark: SparkSession, directory: str) -> DataFrame:
    """Files delivered more than once and whether the deliveries are identical."""
    return redelivered(Inputs(spark, directory).landing)


def file_arrival_lag(spark: SparkSession, directory: str) -> DataFrame:
    """How many days after its latest sale date each landing file arrived."""
    return arrival_lag(Inputs(spark, directory).landing)


def dates_touched_by_arrivals(spark: SparkSession, directory: str) -> DataFrame:
    """The sale dates each newly arrived file touches."""
    return dates_touched(Inputs(spark, directory).landing)


def late_arrivals_by_date(spark: SparkSession, directory: str) -> DataFrame:
    """Per sale date, the rows delivered after the date's first delivery (first deliveries only)."""
    return late_arrivals(first_delivery_rows(Inputs(spark, directory).landing))


def evolve_schema_additive(spark: SparkSession, directory: str, *, warehouse: str | None = None) -> DataFrame:
    """Widen Silver with the coupon field carried by JSON landing lines.

    Silver is first written from ``vendas_bronze`` (no coupon); then the
    accepted JSON lines, read with their ``Cupom`` key, are cleaned the same
    way and appended after ``cupom`` is registered. Older rows read NULL.
    """
    inputs = Inputs(spark, directory)
    layers = Layers(warehouse or job_warehouse(spark, directory, "evolve_schema_additive")).staged("cupom")
    write_silver(spark, silver_from_inputs(inputs), layers)
    json_lines = inputs.landing.where(F.col("formato") == "json")
    parsed = landing.parse_lines(landing.with_delivery(json_lines), extra_json=[("Cupom", T.StringType())])
    new_rows = parsed.where("aceita").select(*BRONZE_COLUMNS, "Cupom")
    wider = to_silver(new_rows, inputs.states, inputs.products, extra=["Cupom"])
    return add_columns(spark, wider, layers)


# ------------------------------------------- expected-result SQL (DuckDB dialect)

INGEST_CSV_FILES_SQL = f"SELECT * EXCLUDE (recebido_em, data) FROM ({accepted_sql(formato='csv')})"

INGEST_JSON_FILES_SQL = f"SELECT * EXCLUDE (recebido_em, data) FROM ({accepted_sql(formato='json')})"

LANDING_TO_BRONZE_SQL = f"SELECT * EXCLUDE (recebido_em, data) FROM ({accepted_sql()})"

MALFORMED_LINES_QUARANTINE_SQL = f"""SELECT arquivo, num_linha, formato, conteudo, motivo FROM ({parsed_lines_sql()})
WHERE NOT aceita"""

EVOLVE_SCHEMA_ADDITIVE_SQL = with_silver(
    f"""SELECT *, CAST(NULL AS VARCHAR) AS cupom FROM silver
UNION ALL
SELECT * FROM ({SILVER_SQL.replace("b.avaliacao", "b.avaliacao").replace(
        "AS avaliacao", "AS avaliacao, b.Cupom AS cupom").replace(
        "FROM vendas_bronze b", "FROM (SELECT * FROM (" + parsed_lines_sql(extra_json=[("Cupom", "VARCHAR")])
        + ") WHERE aceita AND formato = 'json') b")})"""
)

LANDING_FILE_QUALITY_SQL = f"""WITH p AS ({parsed_lines_sql(first_only=False)}),
d AS (SELECT arquivo, recebido_em, min(formato) AS formato, count(*) AS linhas,
             count(*) FILTER (WHERE NOT (formato = 'csv' AND num_linha = 0)) AS linhas_dados,
             recebido_em > min(min(recebido_em)) OVER (PARTITION BY arquivo) AS reentrega
      FROM vendas_entrada GROUP BY arquivo, recebido_em),
v AS (SELECT arquivo, recebido_em, count(*) FILTER (WHERE aceita) AS aceitas,
             count(*) FILTER (WHERE NOT aceita) AS rejeitadas FROM p GROUP BY ALL)
SELECT d.arquivo, d.recebido_em, d.formato, d.linhas, d.linhas_dados,
       coalesce(v.aceitas, 0) AS aceitas, coalesce(v.rejeitadas, 0) AS rejeitadas, d.reentrega
FROM d LEFT JOIN v USING (arquivo, recebido_em)"""

REDELIVERED_FILES_SQL = """WITH d AS (SELECT arquivo, recebido_em, list(DISTINCT (num_linha, conteudo) ORDER BY (num_linha, conteudo)) AS s
           FROM vendas_entrada GROUP BY ALL)
SELECT arquivo, count(*) AS entregas, min(recebido_em) AS primeira, max(recebido_em) AS ultima,
       count(DISTINCT s) = 1 AS identicas
FROM d GROUP BY arquivo HAVING count(*) > 1"""

FILE_ARRIVAL_LAG_SQL = f"""WITH a AS ({accepted_sql()}),
f AS (SELECT arquivo, min(recebido_em) AS recebido_em FROM vendas_entrada GROUP BY arquivo)
SELECT f.arquivo, f.recebido_em, count(a.arquivo) AS linhas_validas, max(a.data) AS data_max,
       CAST(CAST(timezone('UTC', f.recebido_em) AS DATE) - max(a.data) AS INTEGER) AS atraso_dias
FROM f LEFT JOIN a USING (arquivo) GROUP BY f.arquivo, f.recebido_em"""

DATES_TOUCHED_BY_ARRIVALS_SQL = f"""SELECT arquivo, data, min(recebido_em) AS recebido_em, count(*) AS linhas
FROM ({accepted_sql()}) GROUP BY arquivo, data"""

STREAMING_FRESHNESS_BY_DATE_SQL = f"""SELECT data, count(*) AS linhas, min(recebido_em) AS primeira_chegada,
       max(recebido_em) AS ultima_chegada FROM ({accepted_sql()}) GROUP BY data"""

LOAD_NEW_FILES_SQL = with_landed("SELECT * FROM silver")

STREAMING_DAILY_KPIS_SQL = with_landed("SELECT * FROM gold")

ARRIVAL_VOLUME_BY_HOUR_SQL = """SELECT time_bucket(INTERVAL 1 HOUR, recebido_em) AS janela_inicio,
       count(DISTINCT (arquivo, recebido_em)) AS entregas, count(DISTINCT arquivo) AS arquivos, count(*) AS linhas
FROM vendas_entrada GROUP BY ALL"""

LATE_ARRIVALS_BY_DATE_SQL = f"""WITH a AS ({accepted_sql()}),
f AS (SELECT data, min(recebido_em) AS primeira_chegada FROM a WHERE data IS NOT NULL GROUP BY data)
SELECT a.data, f.primeira_chegada, count(*) AS linhas_tardias,
       count(DISTINCT (a.arquivo, a.recebido_em)) AS entregas_tardias, max(a.recebido_em) AS ultima_chegada
FROM a JOIN f USING (data) WHERE a.recebido_em > f.primeira_chegada
GROUP BY a.data, f.primeira_chegada"""
