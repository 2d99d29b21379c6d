"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Fingerprints are grouped into tiles that share one population count. Two
fingerprints within r bits differ by at most r in their counts, so only tiles
whose counts are that close are compared, each pair of tiles in one numpy
exclusive-or. A pair of tiles yields a spanning forest of its links instead of
all linked pairs, so a group of n near copies costs n links, not n squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendora.llm.components import connected_components

#: Fingerprints per tile, about.
TILE = 16_384


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Fingerprint every text and find the groups linked by close fingerprints.

    Returns one row per input row: the id, ``fingerprint`` (long) and
    ``component_id``, the smallest id reachable over links of at most
    ``max_bits`` differing bits. Texts without a word, NULL ones too, have
    fingerprint zero and are linked like any other. A row without an id gets
    its group's smallest id, or NULL if the group has none. Other columns are
    ignored.
    """
    prints = fingerprints(docs, id_column, text_column, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    linked = distinct.join(roots, distinct.fingerprint == roots.node)
    reach = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(reach, "root").select("fingerprint", "component_id")
    groups = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    # Stored, because Spark splits the rows of a frequent fingerprint only if neither side of the join is an aggregation on it.
    groups = groups.checkpoint()
    return prints.join(groups, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Drop every document that has a near duplicate with a smaller id; rows without an id stay."""
    groups = near_duplicates(docs, shingle_words=shingle_words, max_bits=max_bits)
    return docs.join(groups.where("doc_id > component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """(id, fingerprint) per row: the majority bits of the text's shingle hashes."""
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(partial(_fingerprint_batches, size=shingle_words), "id long, fingerprint long")


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(t.as_py(), size) for t in batch.column(1).cast(pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["id", "fingerprint"])


def fingerprint(text: bytes | None, size: int) -> int:
    """SimHash of a text's word shingles, A-Z in lower case, hashed by XXH64 with seed 42."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(size, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], 42) for a, b in zip(starts[: len(words) - span].tolist(), ends[span:].tolist())], np.uint64
    )
    return _majority(hashes)


def _majority(hashes: np.ndarray) -> int:
    """The bits set in more than half of the hashes, four 16-bit counters to a 64-bit sum."""
    counts = np.zeros((16, 4), np.int64)
    lanes = np.uint64(0x0001000100010001)
    for at in range(0, len(hashes), 65_535):
        part = hashes[at : at + 65_535]
        sums = np.array([((part >> np.uint64(bit)) & lanes).sum(dtype=np.uint64) for bit in range(16)])
        counts += (sums[:, None] >> np.arange(0, 64, 16, dtype=np.uint64) & np.uint64(0xFFFF)).astype(np.int64)
    bits = (2 * counts > len(hashes)).T.ravel()  # bit 16 * lane + offset
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` bits of each other."""
    counted = distinct.withColumn("ones", F.bit_count("fingerprint").cast("int"))
    # At most 65 rows: how many tiles the fingerprints of each population count fill.
    tiles = {r.ones: -(-r["count"] // TILE) for r in counted.groupBy("ones").count().collect()}
    parts = F.array(*[F.lit(tiles.get(n, 0)) for n in range(65)])
    tile = F.struct("ones", F.pmod(F.xxhash64("fingerprint"), F.get(parts, F.col("ones"))).cast("int").alias("part"))
    grouped = counted.groupBy(tile.alias("tile")).agg(F.collect_list("fingerprint").alias("prints"))
    # Each tile goes to every pair it belongs to: those with tiles of a close enough count.
    near = F.sequence(F.greatest(F.col("tile.ones") - max_bits, F.lit(0)), F.least(F.col("tile.ones") + max_bits, F.lit(64)))
    others = F.flatten(
        F.transform(
            F.filter(near, lambda n: F.get(parts, n) > 0),
            lambda n: F.transform(F.sequence(F.lit(0), F.get(parts, n) - 1), lambda p: F.struct(n.alias("ones"), p.alias("part"))),
        )
    )
    pairs = (
        grouped.select("tile", "prints", F.explode(others).alias("other"))
        .select(F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "prints")
        .groupBy("low", "high")
        .agg(F.collect_list("prints").alias("sides"))
        .select("sides")
    )
    return pairs.mapInArrow(partial(_link_batches, max_bits=max_bits), "a long, b long")


def _link_batches(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sides in batch.column(0):
            sides = [side.values.to_numpy(zero_copy_only=False).view(np.uint64) for side in sides]
            a, b = tile_links(sides[0], sides[-1], max_bits, same=len(sides) == 1)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def tile_links(left: np.ndarray, right: np.ndarray, max_bits: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between two tiles, or within one."""
    every = left if same else np.concatenate([left, right])
    shift = 0 if same else len(left)
    group = np.arange(len(every))
    step = max(1, (1 << 17) // max(1, len(right)))
    for at in range(0, len(left), step):
        close = np.bitwise_count(left[at : at + step, None] ^ right[None, :]) <= max_bits
        hits = np.flatnonzero(close)
        rows, cols = np.divmod(hits, len(right))
        a, b = group[at + rows], group[shift + cols]
        apart = a != b
        if apart.any():
            group = _merge(group, np.unique(np.stack([a[apart], b[apart]], 1), axis=0))
    moved = np.flatnonzero(group != np.arange(len(every)))
    return every[moved], every[group[moved]]


def _merge(group: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Join the named groups; a group is named by its first member."""
    root = np.arange(len(group))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for a, b in pairs.tolist():
        a, b = find(a), find(b)
        if a != b:
            root[max(a, b)] = min(a, b)
    while not np.array_equal(upper := root[root], root):
        root = upper
    return root[group]
