"""The state a customer was known to live in at the time of a sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_state_at_sale(silver: DataFrame) -> DataFrame:
    """Add ``uf_na_venda``: the row's own state, or the one last known for its customer by then.

    Rows are ordered by date and time of day, a NULL time coming first. Of
    several states known at the same moment the first in the alphabet counts.
    Rows without a state whose customer or date is NULL keep NULL.

    No task holds all sales of a customer: states are first reduced to one per
    customer, date and time, then read forward within each date, and only each
    date's last state is carried on to later dates.
    """
    sale = ["id_cliente", "data", "horario"]
    asked = F.col("uf_cliente").isNull() & F.col("id_cliente").isNotNull() & F.col("data").isNotNull()
    times = silver.where("id_cliente is not null and data is not null").groupBy(*sale).agg(
        F.min("uf_cliente").alias("uf"), F.max(F.col("uf_cliente").isNull()).alias("asked")
    )
    last = F.max(F.when(F.col("uf").isNotNull(), F.struct(F.col("horario").isNotNull().alias("timed"), "horario", "uf")))
    days = times.groupBy("id_cliente", "data").agg(last["uf"].alias("uf"))
    earlier = Window.partitionBy("id_cliente").orderBy("data").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("id_cliente", "data", F.last("uf", ignorenulls=True).over(earlier).alias("before"))
    so_far = Window.partitionBy("id_cliente", "data").orderBy(F.asc_nulls_first("horario"))
    known = times.withColumn("uf", F.last("uf", ignorenulls=True).over(so_far)).where("asked").join(days, ["id_cliente", "data"])
    known = known.select(*[F.col(c).alias(f"_{c}") for c in sale], F.coalesce("uf", "before").alias("uf_na_venda")).checkpoint()

    same = (F.col("id_cliente") == F.col("_id_cliente")) & (F.col("data") == F.col("_data")) & F.col("horario").eqNullSafe(F.col("_horario"))
    filled = silver.where(asked).join(known, same, "left").select(*silver.columns, "uf_na_venda")
    return silver.where(~asked).withColumn("uf_na_venda", F.col("uf_cliente")).unionByName(filled)
