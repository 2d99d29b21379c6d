"""Input tables of the lakehouse, stored as Parquet files in one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

BRONZE = "vendas_bronze"
LANDING = "vendas_entrada"
SILVER_HISTORY = "silver_historico"
PRODUCTS = "produto_categoria"
STATES = "estado_uf"


def table_path(directory: str, name: str) -> str:
    return f"{directory.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read one input table; Parquet carries its own schema, so nothing is inferred."""
    return spark.read.parquet(table_path(directory, name))


@dataclass(frozen=True)
class Inputs:
    """The input tables of one folder, read lazily."""

    spark: SparkSession
    directory: str

    @property
    def bronze(self) -> DataFrame:
        return read_table(self.spark, self.directory, BRONZE)

    @property
    def landing(self) -> DataFrame:
        return read_table(self.spark, self.directory, LANDING)

    @property
    def history(self) -> DataFrame:
        return read_table(self.spark, self.directory, SILVER_HISTORY)

    @property
    def products(self) -> DataFrame:
        return read_table(self.spark, self.directory, PRODUCTS)

    @property
    def states(self) -> DataFrame:
        return read_table(self.spark, self.directory, STATES)
