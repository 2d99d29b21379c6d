"""Remove passages that an earlier document already holds: seed and extend.

Seeds are winnowed anchors: of the hashes of all short word runs, the least in
every stretch that one passage can cover, so two equal passages always share an
anchor. Only around anchors that several documents have are matches extended
both ways, window by window, and what several overlapping windows cover
together is one maximal repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendora.llm.words import Words, run_hashes, slices, split, word_hashes

#: In place of a window's position: every word of the document.
WHOLE = -1


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 50) -> DataFrame:
    """Drop each word covered by a window of words that also starts in a document with a smaller id.

    Returns per row: the id, ``n_words``, ``n_removed``, ``kept_text`` (the
    other words, joined by one space) and ``kept_sha256`` of that text. Words
    are separated by ASCII white space and compared unchanged. Windows are
    judged on the input. Texts shorter than the window, empty and NULL ones
    and rows without an id lose nothing and take nothing from others; rows
    that share an id are no repeats of each other. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    copies = _later_copies(rows)
    anchors = rows.mapInArrow(partial(_anchors, window=window), "hash long, id long, at int")
    anchors = anchors.join(copies, "id", "left_anti")
    shared = _held_by_several(anchors, "hash")
    seeds = anchors.join(shared, "hash").groupBy("id").agg(F.collect_list("at").alias("at"))
    windows = rows.join(seeds, "id", "left").select("id", "text", "at").mapInArrow(
        partial(_windows, window=window), "hash long, id long, at int"
    )
    repeated = windows.join(_held_by_several(windows, "hash"), "hash").where("id > low").select("id", "at")
    removed = repeated.union(copies.select("id", F.lit(WHOLE))).groupBy("id").agg(F.collect_list("at").alias("at"))
    kept = rows.join(removed, "id", "left").select("id", "text", "at").mapInArrow(
        partial(_kept, window=window), "id long, n_words long, n_removed long, kept_text string, kept_sha256 string"
    )
    return kept.withColumnRenamed("id", id_column)


def _later_copies(rows: DataFrame) -> DataFrame:
    """Ids of documents whose whole text a smaller id has: they need no seeds."""
    keyed = rows.where("id is not null and text is not null").select("id", F.sha2("text", 256).alias("key"))
    return keyed.join(_held_by_several(keyed, "key"), "key").where("id > low").select("id").distinct()


def _held_by_several(rows: DataFrame, key: str) -> DataFrame:
    """The keys that more than one id has, with the smallest of these ids (``low``).

    Grouping by a hash of the key as well makes Spark deal the result out anew
    for a join on the key; it splits a frequent key's rows only if neither side
    comes straight from an aggregation.
    """
    grouped = rows.groupBy(key, F.xxhash64(key).alias("again")).agg(F.min("id").alias("low"), F.max("id").alias("high"))
    return grouped.where("low < high").select(key, "low")


def _sliding(values: np.ndarray, length: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``length`` neighbours, by doubling."""
    span = 1
    while span < length:
        step = min(span, length - span)
        values = pick(values[:-step], values[step:])
        span += step
    return values


def anchor_positions(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the anchors: every window of one text holds a whole anchor."""
    run = (window + 1) // 2
    if len(hashes) < window:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    runs = run_hashes(hashes, run)
    stretch = window - run + 1
    least = _sliding(runs, stretch, np.minimum)
    edge = np.zeros(stretch - 1, np.uint64)
    chosen = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), stretch, np.maximum) == runs)
    text = words.text_of_word()
    chosen = chosen[(text[chosen] == text[chosen + run - 1]) & (np.diff(words.first)[text[chosen]] >= window)]
    # One word over and over gives the same anchor at every place: one in each stretch is enough, and the last.
    follows = np.append(False, (np.diff(chosen) == 1) & (runs[chosen[1:]] == runs[chosen[:-1]]))
    place = np.arange(len(chosen))
    spare = (place - np.maximum.accumulate(np.where(follows, 0, place))) % stretch > 0
    chosen = chosen[~(spare & np.append(follows[1:], False))]
    return chosen, runs[chosen]


def _rows(hashes: np.ndarray, ids: pa.Array, text: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(hashes.view(np.int64)), ids.take(pa.array(text)), pa.array(at.astype(np.int32))]
    return pa.RecordBatch.from_arrays(columns, ["hash", "id", "at"])


def _anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, "text")):
        words = split(batch.column("text"))
        chosen, hashes = anchor_positions(words, word_hashes(words), window)
        text = words.text_of_word()[chosen]
        named = batch.column("id").is_valid().to_numpy(zero_copy_only=False)[text]
        chosen, hashes, text = chosen[named], hashes[named], text[named]
        yield _rows(hashes, batch.column("id"), text, chosen - words.first[text])


def _positions(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The lists of column ``at``: text and position of each entry."""
    lists = batch.column("at")
    sizes = np.diff(lists.offsets.to_numpy())  # a NULL list is empty
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def _covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the ranges."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps)[:size] > 0


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """All windows that hold one of the text's seeds, with their hashes."""
    run = (window + 1) // 2
    for whole in batches:
        for batch in slices(whole.filter(whole.column("at").is_valid()), "text"):
            words = split(batch.column("text"))
            text, seed = _positions(batch)
            seed += words.first[text]
            low = np.maximum(seed + run - window, words.first[text])
            high = np.minimum(seed, words.first[text + 1] - window)
            at = np.flatnonzero(_covered(low, high + 1, len(words.starts)))
            of = words.text_of_word()[at]
            yield _rows(run_hashes(word_hashes(words), window)[at], batch.column("id"), of, at - words.first[of])


def _kept(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, "text")):
        words = split(batch.column("text"))
        text, at = _positions(batch)
        sizes = np.diff(words.first)
        whole = np.where(at == WHOLE, sizes[text], window)
        at = np.maximum(at, 0) + words.first[text]
        fits = whole >= window
        gone = _covered(at[fits], (at + whole)[fits], len(words.starts))
        kept = []
        source = words.data.tobytes()
        stay = np.flatnonzero(~gone)
        spans = list(zip(words.starts[stay].tolist(), words.ends[stay].tolist()))
        borders = np.searchsorted(stay, words.first).tolist()
        for a, b in zip(borders, borders[1:]):
            kept.append(b" ".join([source[s:e] for s, e in spans[a:b]]))
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array(sizes),
                pa.array(removed.astype(np.int64)),
                pa.array(kept, pa.binary()).cast(pa.string()),
                pa.array([hashlib.sha256(k).hexdigest() for k in kept]),
            ],
            ["id", "n_words", "n_removed", "kept_text", "kept_sha256"],
        )
