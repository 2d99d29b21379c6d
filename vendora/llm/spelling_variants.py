"""Group spelling variants: words that differ by one letter, found through bit-sliced position indexes.

An index holds, for each position and letter, a bitset of the words that have
the letter there. A word is read letter by letter; each step updates, for all
indexed words at once, the set that agrees so far and the sets that agree but
for one replaced or one additional letter.

One difference leaves the first or the second half of a word as it was, so only
words that share a half are indexed together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words indexed together, about. More of them that share a half are split into tiles.
BLOCK = 4096
#: Words looked up at once.
STEP = 512
LETTERS = r"A-Za-z\u00C0-\u00FF"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_FOUND = "word string, near long, best_n long, best string"


def long_words(text: Column, least: int) -> Column:
    """All runs of at least ``least`` Latin letters, with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _UPPER.lower()), F.lit(f"[{LETTERS}]{{{least},}}+"), F.lit(0))


def group_variants(
    words: DataFrame, word_column: str = "word", least_length: int = 7, least_count: int = 2, ratio: float = 10
) -> DataFrame:
    """Find the likely intended form of each word.

    ``words`` has one row per occurrence; NULL and words under ``least_length``
    code points or ``least_count`` occurrences are left out. Two words are
    near if one inserted, deleted or replaced code point turns one into the
    other. Returns per word: ``n`` (occurrences), ``n_near`` (near words),
    ``form`` and ``form_n``: its most frequent near word (ties: the first in
    code-point order) if that occurs at least ``ratio`` times as often, else
    NULL; and ``root``, the end of the chain of forms, the word itself if it
    has no form. An empty table gives no rows. Other columns are ignored.
    """
    counted = words.select(F.col(word_column).cast("string").alias("word")).where(F.length("word") >= least_length)
    counted = counted.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count).checkpoint()
    found = _same_halves(counted, least_length).mapInArrow(_near_batches, _FOUND)
    best = F.min(F.struct((-F.col("best_n")).alias("rank"), "best"))
    found = found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("first"))
    clear = F.col("n") * ratio <= -F.col("first.rank")
    near = counted.join(found, "word", "left").select(
        "word",
        F.when(clear, F.col("first.best")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(clear, -F.col("first.rank")).alias("form_n"),
    ).checkpoint()
    return near.join(_roots(near, ratio), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(near: DataFrame, ratio: float) -> DataFrame:
    """(word, root) of the words that have a form. Each pass doubles the length of the chains followed."""
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is ``ratio`` times as frequent as the word before it, which bounds a chain's length.
    longest = math.log(near.agg(F.max("n")).first()[0] or 1, ratio)
    for _ in range(math.ceil(math.log2(max(longest, 1)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return roots


def _same_halves(counted: DataFrame, least_length: int) -> DataFrame:
    """One row per word and half, sorted so that the words to compare stand together.

    ``short`` is the length of the shorter word of a pair: a word is compared
    with those of its own length, and with those one longer or shorter. A row
    belongs to group ``own`` and is compared with group ``other``: the same
    one, or each other tile if too many words share the half.
    """
    long = F.length("word")
    halves = [
        F.struct(short.alias("short"), F.lit(tail).alias("tail"), half.alias("half"))
        for short in (long, long - 1)
        for tail, half in (
            (False, F.substring("word", F.lit(1), F.floor(short / 2).cast("int"))),
            (True, F.right("word", F.ceil(short / 2).cast("int"))),
        )
    ]
    rows = counted.select("word", "n", F.inline(F.array(*halves))).where(F.col("short") >= least_length)
    rows = rows.withColumn("half", F.xxhash64("short", "tail", "half"))
    # At most one row per BLOCK rows.
    large = rows.groupBy("half").count().where(F.col("count") > BLOCK)
    large = large.select("half", F.ceil(F.col("count") / BLOCK).cast("int").alias("tiles")).checkpoint()
    tiles = F.coalesce("tiles", F.lit(1))
    rows = rows.join(large, "half", "left").withColumn("tile", F.pmod(F.hash("word"), tiles))
    rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0), tiles - 1)))
    rows = rows.withColumn("pair", F.xxhash64("half", F.least("tile", "with"), F.greatest("tile", "with")))
    groups = F.xxhash64("pair", "tile").alias("own"), F.xxhash64("pair", "with").alias("other")
    return rows.select("short", "pair", *groups, "tail", "word", "n").repartition("pair").sortWithinPartitions("short", "pair")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Stretches of about BLOCK rows with one ``short`` that split no ``pair``."""
    held = None
    for batch in batches:
        part = pa.Table.from_batches([batch])
        held = part if held is None else pa.concat_tables([held, part])
        if held.num_rows < 2 * BLOCK:
            continue
        *full, held = _cut(held)
        yield from full
    if held is not None:
        yield from _cut(held)


def _cut(rows: pa.Table) -> list[pa.Table]:
    short, pair = rows["short"].to_numpy(), rows["pair"].to_numpy()
    new_length = np.diff(short) != 0
    ends = np.append(np.flatnonzero(new_length | (np.diff(pair) != 0)) + 1, rows.num_rows)
    must = np.append(np.flatnonzero(new_length) + 1, rows.num_rows)
    parts, at = [], 0
    while at < rows.num_rows:
        to = ends[max(np.searchsorted(ends, at + BLOCK, "right") - 1, np.searchsorted(ends, at, "right"))]
        to = min(int(to), int(must[np.searchsorted(must, at, "right")]))
        parts.append(rows.slice(at, to - at))
        at = to
    return parts


def _near_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word with near words in its block: how many, and the most frequent one."""
    for block in _blocks(batches):
        texts = block["word"].to_pylist()
        words, n = np.array(texts), block["n"].to_numpy()
        groups = np.unique(np.concatenate([block["own"].to_numpy(), block["other"].to_numpy()]), return_inverse=True)[1]
        a, b = near_pairs(words, groups[: len(words)], groups[len(words) :], block["short"][0].as_py(), block["tail"].to_numpy())
        order = np.lexsort((np.argsort(np.argsort(words))[b], -n[b], a))
        a, b = a[order], b[order]
        word, first, near = np.unique(a, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(words[word], pa.string()), pa.array(near), pa.array(n[b[first]]), pa.array(words[b[first]], pa.string())],
            ["word", "near", "best_n", "best"],
        )


def near_pairs(
    words: np.ndarray, own: np.ndarray, other: np.ndarray, short: int, tail: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (a, b) of words one edit apart, both ways round, the shorter one of length ``short``.

    Only words whose group is the other's ``other`` are paired. Pairs grouped
    by their second half are left out if they share the first half too.
    """
    size = len(words)
    letters = np.ascontiguousarray(words.astype(f"U{short + 1}")).view(np.uint32).reshape(size, short + 1)
    longer = letters[:, short] != 0
    code = np.unique(letters, return_inverse=True)[1].reshape(letters.shape)
    has_letter = [_bitsets(code[:, k], int(code.max()) + 1) for k in range(short + 1)]
    in_group = _bitsets(own, int(max(own.max(), other.max())) + 1)
    same, one_more = _bitsets(longer.astype(int), 2)
    found = []
    asked = np.flatnonzero(~longer)
    for at in range(0, len(asked), STEP):
        rows = asked[at : at + STEP]
        exact = in_group[other[rows]]
        replaced, inserted = np.zeros_like(exact), np.zeros_like(exact)
        for k in range(short):
            here, after = has_letter[k][code[rows, k]], has_letter[k + 1][code[rows, k]]
            inserted |= exact
            inserted &= after
            replaced &= here
            replaced |= exact & ~here
            exact &= here
        near = ((inserted | exact) & one_more | replaced & same).view(np.uint8)
        row, byte = np.nonzero(near)
        hit, bit = np.nonzero(np.unpackbits(near[row, byte][:, None], axis=1, bitorder="little"))
        found.append((rows[row[hit]], byte[hit] * 8 + bit))
    a, b = (np.concatenate([pair[side] for pair in found] or [np.empty(0, int)]) for side in (0, 1))
    first = short // 2
    keep = ~tail[a] | (letters[a, :first] != letters[b, :first]).any(1)
    a, b = a[keep], b[keep]
    back = longer[b]  # the longer word was not looked up itself
    return np.concatenate([a, b[back]]), np.concatenate([b, a[back]])


def _bitsets(values: np.ndarray, kinds: int) -> np.ndarray:
    """For each value below ``kinds``: the set of places that have it, one bit per place."""
    flags = np.zeros((kinds, -(-len(values) // 64) * 64), bool)
    flags[values, np.arange(len(values))] = True
    return np.packbits(flags, axis=1, bitorder="little").view(np.uint64)
