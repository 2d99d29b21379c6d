"""Dictionary lookups as joins, broadcast only behind a checked size.

By default the broadcast decision is Spark's: the planner broadcasts a side
only when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``,
and adaptive execution checks the real size again at run time; anything
larger takes a shuffled join. Callers that want a hard guarantee pass
``max_rows``: the dictionary is then broadcast only after a bounded count
proves it has at most that many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A typical bound for dictionaries that are broadcast on a proven row count.
MAX_BROADCAST_ROWS = 100_000


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when the frame has at most ``max_rows`` rows; reads at most max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a side for broadcast when its row count is proven small, else leave it to the planner."""
    return F.broadcast(df) if fits(df, max_rows) else df


def unique_dictionary(df: DataFrame, key: str, values: list[str], prefix: str) -> DataFrame:
    """One row per non-NULL key; a repeated key keeps its smallest values, deterministically.

    Output columns are ``prefix + name`` so that they never clash with the
    columns of the frame being looked up. The rows are dealt out by a hash of
    the key, so that Spark deals them out anew for a join on the key; it splits
    a frequent key's rows only if neither side comes straight from an aggregation.
    """
    keyed = df.where(F.col(key).isNotNull())
    if not values:
        return keyed.select(F.col(key).alias(prefix + key)).distinct()
    agg = [F.min(v).alias(prefix + v) for v in values]
    return keyed.groupBy(key).agg(*agg).repartition(F.xxhash64(key)).withColumnRenamed(key, prefix + key)


def lookup(
    df: DataFrame,
    dictionary: DataFrame,
    left_key: str,
    key: str,
    values: list[str],
    prefix: str = "__lk_",
    max_rows: int | None = None,
) -> DataFrame:
    """Left join ``df`` to a dictionary on exact key equality.

    Adds ``prefix + value`` columns, NULL when the key is NULL or unknown. Every
    row of ``df`` is kept exactly once because the dictionary is made unique on
    its key first; being unique, it is also dropped from the plan by Catalyst
    when no looked-up column is used. See the module docstring for
    ``max_rows``.
    """
    d = unique_dictionary(dictionary, key, values, prefix)
    if max_rows is not None:
        d = bounded_broadcast(d, max_rows)
    return df.join(d, df[left_key] == d[prefix + key], "left").drop(prefix + key)
