"""Mix text sources to target sizes by balanced sampling, the cube method.

Every document starts with the inclusion probability that its source's target
asks for. Probabilities then move, three documents at a time, along the one
direction that keeps both the expected words and the expected documents of the
source, until one of the three is decided. At most two documents of a block
stay undecided; those of all blocks meet in the next pass, and the last two of
a source are rounded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents of one source that are decided together.
BLOCK = 10_000
#: Probabilities this close to 0 or 1 are decided.
NEAR = 1e-9


def weighted_targets(sizes: Sequence[float], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Split ``share`` times all sizes by weight, none above ``most`` times its own size.

    What a full source cannot take goes to the others by their weights.
    """
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while open_.any():
        rest = share * sizes.sum() - targets[~open_].sum()
        wanted = np.where(open_, rest * weights / max(weights[open_].sum(), 1e-300), targets)
        over = open_ & (wanted > most * sizes)
        targets = np.where(over, most * sizes, wanted)
        if not over.any():
            break
        open_ &= ~over
    return targets.tolist()


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    share: float = 1.5,
    most: float = 2.0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Choose how often a training mix takes each document.

    The sources, in code-point order with NULL last, get the weights in turn,
    repeating them. The mix holds ``share`` times the words of the table,
    split by weight; a source gives each document ``most`` times at most.
    Returns per row: the id, ``source``, ``size`` (words of the text; NULL has
    none), ``source_size``, ``target`` (words wanted of the source) and
    ``copies`` (how often the document is taken). The copies of a document are
    its source's ratio of target to size, rounded down or up, and the words
    taken of a source miss its target by less than a document. The same table
    and seed give the same mix, whatever its order. Other columns are ignored.

    One row per source is gathered to set the targets, nothing per document.
    """
    size = F.regexp_count(F.coalesce(F.col(text_column).cast("string"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    sized = docs.select(
        F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"), size.cast("long").alias("size")
    ).checkpoint()
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    found.sort(key=lambda r: (r.source is None, r.source))
    targets = weighted_targets([r.size for r in found], [weights[k % len(weights)] for k in range(len(found))], share, most)
    plan = sized.sparkSession.createDataFrame(
        [(k, r.source, r.size, t, t / r.size if r.size else 0.0, r.rows) for k, (r, t) in enumerate(zip(found, targets))],
        "number int, from_source string, source_size long, target double, ratio double, rows long",
    )
    units = sized.join(plan, F.col("source").eqNullSafe(F.col("from_source"))).drop("from_source")
    units = units.withColumns({"copies": F.floor("ratio").cast("int"), "chance": F.col("ratio") - F.floor("ratio")})
    decided = _decide(units, max((r.rows for r in found), default=0), seed)
    return decided.select(
        F.col("id").alias(id_column),
        F.col("source").alias(source_column),
        "size",
        "source_size",
        "target",
        (F.col("copies") + F.col("chance").cast("int")).alias("copies"),
    )


def _decide(units: DataFrame, rows: int, seed: int) -> DataFrame:
    """Run passes until every chance is 0 or 1; each leaves two documents of a block at most."""
    done, turn = [], 0
    while True:
        blocks = F.ceil(F.col("rows") / BLOCK)
        placed = units.withColumns({"block": F.pmod(F.xxhash64("id", "size", F.lit(turn)), blocks), "last": blocks == 1})
        units = placed.groupBy("number", "block").applyInArrow(_settle(seed + turn), placed.schema)
        units = units.drop("block", "last").checkpoint()
        if rows <= BLOCK:
            break
        done.append(units.where("chance in (0, 1)"))
        units = units.where("chance not in (0, 1)").withColumn("rows", 2 * blocks)
        rows, turn = 2 * -(-rows // BLOCK), turn + 1
    for part in done:
        units = units.unionByName(part)
    return units


def _settle(seed: int) -> Callable:
    def block_settled(block: pa.Table) -> pa.Table:
        block = block.sort_by([("id", "ascending"), ("size", "ascending")])
        row = block.slice(0, 1).to_pylist()[0]
        sizes, before = block["size"].to_numpy(), block["chance"].to_numpy()
        chances = flight(before, sizes, np.random.default_rng([seed, row["number"], row["block"]]))
        if row["last"]:
            chances = landing(chances, sizes, float(before @ sizes))
        return block.set_column(block.schema.get_field_index("chance"), "chance", pa.array(chances))

    return block_settled


def flight(chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Decide all but two chances at most, keeping their sum and their sum weighted by size."""
    chance, size = chances.tolist(), sizes.tolist()
    draws = iter(random.random(len(chance) + 1).tolist())
    held: list[int] = []
    for k in np.flatnonzero((chances > NEAR) & (chances < 1 - NEAR)).tolist():
        held.append(k)
        if len(held) < 3:
            continue
        a, b, c = held
        way = (size[c] - size[b], size[a] - size[c], size[b] - size[a])
        if not any(way):
            way = (1, -1, 0)
        # How far the three can go along the way, and back, before one is decided.
        ahead = min((1 - chance[i] if w > 0 else chance[i]) / abs(w) for i, w in zip(held, way) if w)
        back = min((chance[i] if w > 0 else 1 - chance[i]) / abs(w) for i, w in zip(held, way) if w)
        step = ahead if next(draws) * (ahead + back) < back else -back
        for i, w in zip(held, way):
            chance[i] += step * w
        held = [i for i in held if NEAR < chance[i] < 1 - NEAR]
    result = np.array(chance, float)
    return np.where(result <= NEAR, 0.0, np.where(result >= 1 - NEAR, 1.0, result))


def landing(chances: np.ndarray, sizes: np.ndarray, wanted: float) -> np.ndarray:
    """Round the chances that are left so that the sizes taken come nearest to ``wanted``.

    Then taken documents change places with ones left out, as long as that comes much nearer.
    """
    left = np.flatnonzero((chances > 0) & (chances < 1))
    result = chances.copy()
    options = [[n >> bit & 1 for bit in range(len(left))] for n in range(1 << len(left))]
    fixed = float(np.where((chances > 0) & (chances < 1), 0, chances) @ sizes)
    result[left] = min(options, key=lambda taken: abs(fixed + float(np.dot(taken, sizes[left])) - wanted))
    while _swap(result, sizes, float(result @ sizes) - wanted):
        pass
    return result


def _swap(result: np.ndarray, sizes: np.ndarray, excess: float) -> bool:
    """Exchange the taken document and the one left out that bring ``excess`` nearest to 0; False if none halves it."""
    taken, out = np.flatnonzero(result == 1), np.flatnonzero(result == 0)
    if not len(taken) or not len(out):
        return False
    out = out[np.argsort(sizes[out], kind="stable")]
    place = np.searchsorted(sizes[out], sizes[taken] - excess)
    near = np.stack([np.minimum(place, len(out) - 1), np.maximum(place - 1, 0)])
    misses = np.abs(excess - sizes[taken] + sizes[out[near]])
    side, swap = np.unravel_index(misses.argmin(), misses.shape)
    if misses[side, swap] > abs(excess) / 2:
        return False
    result[taken[swap]], result[out[near[side, swap]]] = 0.0, 1.0
    return abs(excess) > 0
