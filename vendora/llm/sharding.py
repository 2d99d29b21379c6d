"""Deal documents into shards of nearly equal size, equal texts together.

The atomic groups are hash buckets of texts: equal texts share a bucket, and the
number of buckets is fixed, so their sizes are a small table for any corpus.
The buckets are put in order and each shard takes a contiguous stretch.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: log2 of the number of hash buckets; their sizes are the only thing collected.
BUCKET_BITS = 16
#: Row numbers within a shard are dealt in so many independent parts.
SLOT_PARTS = 256


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity at which greedy filling needs at most ``shards`` contiguous stretches."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    low, high = int(max(sizes.max(initial=0), -(-ends[-1] // shards))), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if len(_greedy_cuts(ends, middle, shards)) <= shards else (middle + 1, high)
    return low


def _greedy_cuts(ends: np.ndarray, capacity: int, most: int) -> list[int]:
    """Cuts after as many groups as fit, one more than ``most`` if that is not enough."""
    cuts, at = [], 0
    while at < len(ends) - 1 and len(cuts) <= most:
        at = int(np.searchsorted(ends, ends[at] + capacity, "right")) - 1
        cuts.append(at)
    return cuts


def contiguous_shards(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each group, in order; no shard exceeds the smallest feasible capacity.

    Within that capacity each cut goes where the shard comes closest to an
    equal share of what is left, so the last shards are not left short.
    """
    ends = np.concatenate([[0], np.cumsum(sizes)])
    capacity = smallest_capacity(sizes, shards)
    # The earliest cuts after which the remaining shards can still hold the rest.
    back = [len(sizes)]
    for _ in range(shards - 1):
        back.append(int(np.searchsorted(ends, ends[back[-1]] - capacity, "left")))
    shard, at = np.zeros(len(sizes), np.int64), 0
    for k in range(shards):
        share = ends[at] + (ends[-1] - ends[at]) / (shards - k)
        near = int(np.searchsorted(ends, share))
        if near > at + 1 and share - ends[near - 1] < ends[min(near, len(sizes))] - share:
            near -= 1
        latest = int(np.searchsorted(ends, ends[at] + capacity, "right")) - 1
        to = min(max(near, back[shards - 1 - k]), latest)
        shard[at:to] = k
        at = to
    return shard


def group_order(sizes: np.ndarray, shards: int) -> np.ndarray:
    """An order of the groups in which contiguous stretches can be nearly equal.

    Groups above an equal share come first, each for a shard of its own. The
    others are dealt by size into one run per remaining shard, back and forth,
    each run from large to small, so that cuts fall between small groups.
    """
    order = np.argsort(-sizes, kind="stable")
    alone, rest = 0, int(sizes.sum())
    while alone < min(len(sizes), shards - 1) and int(sizes[order[alone]]) * (shards - alone) > rest:
        rest -= int(sizes[order[alone]])
        alone += 1
    runs = shards - alone
    turn, run = np.divmod(np.arange(len(sizes) - alone), runs)
    run = np.where(turn % 2, runs - 1 - run, run)
    return np.concatenate([order[:alone], order[alone:][np.lexsort((turn, run))]])


def assign_shards(
    docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text", row_bytes: int = 16
) -> DataFrame:
    """Give every row a shard so that the shards' bytes are as equal as whole groups of equal texts allow.

    A row's size is its text's UTF-8 length plus ``row_bytes``; a NULL text
    counts as empty and belongs with the empty ones. Returns the id, ``size``,
    ``text_crc32``, ``shard`` and ``slot``, a gapless number from 0 within the
    shard. An empty table gives no rows. A group larger than an equal share
    gets a shard of its own. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + F.lit(row_bytes)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - BUCKET_BITS).cast("int").alias("bucket"),
    )
    buckets = rows.groupBy("bucket").agg(F.sum("size").alias("size")).orderBy("bucket").toPandas()
    sizes = buckets["size"].to_numpy(np.int64)
    order = group_order(sizes, shards)
    shard = np.full(1 << BUCKET_BITS, -1)
    if len(sizes):
        shard[buckets["bucket"].to_numpy()[order]] = contiguous_shards(sizes[order], shards)
    placed = docs.sparkSession.createDataFrame(
        [(b, int(s)) for b, s in enumerate(shard) if s >= 0], "bucket int, shard int"
    )
    # At most 2**BUCKET_BITS rows of two ints.
    rows = rows.join(F.broadcast(placed), "bucket").withColumn("part", F.pmod(F.xxhash64("id", "size"), F.lit(SLOT_PARTS)))
    return _number_rows(rows).select(F.col("id").alias(id_column), "size", "text_crc32", "shard", "slot")


def _number_rows(rows: DataFrame) -> DataFrame:
    """``slot``: numbers within (shard, part), moved up by the rows of the shard's earlier parts."""
    counts = rows.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "text_crc32", "size"))
    # At most shards * SLOT_PARTS rows of offsets.
    return rows.withColumn("number", number).join(F.broadcast(offsets), ["shard", "part"]).withColumn(
        "slot", (F.col("before") + F.col("number") - 1).cast("long")
    )
