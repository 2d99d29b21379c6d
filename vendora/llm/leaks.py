"""Find benchmark items inside training texts, by BM25 search and an overlap check.

The index holds the benchmark as posting lists. Every text is read as
overlapping passages, each a query. Items stand in blocks; a block's greatest
impact per term bounds what a passage can score in it, and blocks that cannot
reach the threshold are skipped, as in block-max WAND. The others are scored in
full, and an item above the threshold is a leak only if the text holds its
question and its answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendora.llm.words import NOT_ALPHANUMERIC, slices, split, run_hashes, word_hashes

K1, B = 1.2, 0.75
#: Items per block of the index.
BLOCK = 8
#: Benchmark items searched for in one pass over the texts, about.
ITEMS_PER_PASS = 10_000
#: Consecutive words compared in the overlap check.
SHINGLE = 5
#: A term in more than one of so many blocks has its bounds in a table instead of a list.
COMMON = 8


@dataclass
class Statistics:
    """What scores depend on besides the item itself, taken over the whole benchmark."""

    items: int
    mean_length: float
    longest: int
    terms: np.ndarray  # sorted hashes
    found: np.ndarray  # in how many items each term occurs


@dataclass
class ItemIndex:
    """Impacts are shares of the item's own score, so an item scores 1 for itself."""

    ids: list
    terms: np.ndarray  # sorted hashes
    table_row: np.ndarray  # each term's row in the table of bounds, -1 if it has a list
    table: np.ndarray  # [row, block]: greatest impact of a common term
    first: np.ndarray  # where each term's list begins
    blocks: np.ndarray
    bounds: np.ndarray
    block_terms: list[np.ndarray]
    impacts: list[np.ndarray]  # of each block: [term, item]
    parts: list[list[np.ndarray]]  # shingles of each item's question and answer
    passage: int  # words per half passage: the longest item fits into any two


def item_terms(text: str | None) -> np.ndarray:
    """Hashes of a text's words, in order."""
    return word_hashes(split(pa.array([text or ""]), NOT_ALPHANUMERIC, lower=True))


def build_index(items: list[tuple], whole: Statistics) -> ItemIndex:
    """Index (id, text) pairs; items without a word are left out."""
    items = [(name, text, hashes) for name, text in items if len(hashes := item_terms(text))]
    blocks = -(-len(items) // BLOCK)
    block_terms, impacts = [], []
    for at in range(0, len(items), BLOCK):
        part = [hashes for _, _, hashes in items[at : at + BLOCK]]
        terms, term = np.unique(np.concatenate(part), return_inverse=True)
        counts = np.zeros((len(terms), BLOCK))
        np.add.at(counts, (term, np.repeat(np.arange(len(part)), [len(h) for h in part])), 1)
        found = whole.found[np.searchsorted(whole.terms, terms)][:, None]
        idf = np.log(1 + (whole.items - found + 0.5) / (found + 0.5))
        score = idf * counts * (K1 + 1) / (counts + K1 * (1 - B + B * counts.sum(0) / whole.mean_length))
        block_terms.append(terms)
        impacts.append((score / np.maximum(score.sum(0), 1e-9)).astype(np.float32))
    # Posting lists: for each term, the blocks that have it, each with its greatest impact.
    every = np.concatenate([*block_terms, np.empty(0, np.uint64)])
    block = np.repeat(np.arange(blocks), [len(t) for t in block_terms])
    bound = np.concatenate([*(i.max(1) for i in impacts), np.empty(0, np.float32)])
    order = np.argsort(every, kind="stable")
    terms, first, size = np.unique(every[order], return_index=True, return_counts=True)
    common = size * COMMON > blocks
    table_row = np.where(common, np.cumsum(common) - 1, -1)
    table = np.zeros((int(common.sum()), blocks), np.float32)
    row = np.repeat(table_row, size)
    table[row[row >= 0], block[order][row >= 0]] = bound[order][row >= 0]
    listed = row < 0
    first = np.concatenate([[0], np.cumsum(np.where(common, 0, size))])
    parts = [_parts(text, hashes) for _, text, hashes in items]
    return ItemIndex(
        [name for name, _, _ in items], terms, table_row, table, first, block[order][listed], bound[order][listed],
        block_terms, impacts, parts, whole.longest,
    )


def _parts(text: str, hashes: np.ndarray) -> list[np.ndarray]:
    """Shingles of the question and of the answer, which is the item's last line or else its last sentence.

    A part shorter than a shingle is judged together with the other one.
    """
    body = text.rstrip(" \t\r\n.!?")
    cut = max(body.rfind("\n"), 0) or max(body.rfind(mark) for mark in (". ", "? ", "! "))
    question = len(split(pa.array([body[: max(cut, 0)]]), NOT_ALPHANUMERIC).starts)
    if min(question, len(hashes) - question) < SHINGLE:
        return [_shingles(hashes)]
    return [_shingles(hashes[:question]), _shingles(hashes[question:])]


def _shingles(hashes: np.ndarray) -> np.ndarray:
    return np.unique(run_hashes(hashes, min(SHINGLE, len(hashes))))


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, overlap: float = 0.8, text_column: str = "text"
) -> DataFrame:
    """Add ``leaks`` to every row: the benchmark items that its text holds.

    Each leak has ``item_id`` (as text), ``score``, the item's BM25 score for
    the best passage as a share of its score for itself, at least
    ``threshold``, and ``overlap``, the lower of the shares of the question's
    and the answer's five-word shingles found in the text, at least
    ``overlap``. Words are runs of letters and digits without regard to case
    (A-Z). NULL texts, and all texts if the benchmark is empty, have an empty
    list. ``benchmark`` has item_id and text; items without a word are never
    found. Other columns are kept; one called leaks is replaced.
    """
    kept = docs.drop("leaks")
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("text is not null").distinct()
    kind = "array<struct<item_id:string,score:double,overlap:double>>"
    result = kept.withColumn("leaks", F.array().cast(kind))
    listed = items.mapInArrow(_list_terms, "item_id string, text string, terms array<long>").where("size(terms) > 0").checkpoint()
    size, mean, longest = listed.agg(F.count("*"), F.avg(F.size("terms")), F.max(F.size("terms"))).first()
    passes = -(-size // ITEMS_PER_PASS)
    listed = listed.withColumn("pass", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(passes, 1))))
    terms = listed.select("pass", F.explode(F.array_distinct("terms")).alias("term"))
    found = terms.groupBy("term").agg(F.count("*").alias("found"), F.collect_set("pass").alias("passes")).checkpoint()
    for k in range(passes):
        # About ITEMS_PER_PASS items and their terms are gathered for each pass over the texts.
        part = listed.where(F.col("pass") == k).select("item_id", "text").orderBy("item_id", "text").collect()
        known = found.where(F.array_contains("passes", F.lit(k).cast("long"))).select("term", "found").toPandas()
        names = known["term"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(names)
        whole = Statistics(size, mean, longest, names[order], known["found"].to_numpy()[order])
        index = docs.sparkSession.sparkContext.broadcast(build_index([tuple(r) for r in part], whole))
        search = partial(_search, index=index, limits=(threshold, overlap), column=text_column)
        result = result.mapInArrow(search, result.schema)
    return result


def _list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [item_terms(text.as_py()).view(np.int64) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(terms, pa.list_(pa.int64()))], ["item_id", "text", "terms"])


def _search(batches: Iterator[pa.RecordBatch], index, limits: tuple[float, float], column: str) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, column)):
        at = batch.schema.get_field_index("leaks")
        found = find_leaks(batch.column(column), index.value, *limits)
        leaks = [before + new for before, new in zip(batch.column(at).to_pylist(), found)]
        yield batch.set_column(at, "leaks", pa.array(leaks, batch.schema.field(at).type))


def find_leaks(texts: pa.Array, index: ItemIndex, threshold: float, overlap: float) -> list[list[dict]]:
    """The leaks of each text."""
    leaks: list[list[dict]] = [[] for _ in range(len(texts))]
    words = split(texts, NOT_ALPHANUMERIC, lower=True)
    hashes = word_hashes(words)
    if not len(index.terms) or not len(hashes):
        return leaks
    term = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
    place = np.flatnonzero(index.terms[term] == hashes)
    term = term[place]
    # Half passages by text; a passage is a half and the next one of the same text, and has each of its terms once.
    halves = -(-np.diff(words.first) // index.passage)
    begin = np.concatenate([[0], np.cumsum(halves)])
    text = words.text_of_word()[place]
    half = begin[text] + (place - words.first[text]) // index.passage
    again = half > begin[text]
    both = np.sort(np.concatenate([half, half[again] - 1]) * len(index.terms) + np.concatenate([term, term[again]]))
    passage, term = np.divmod(both[np.diff(both, prepend=-1) > 0], len(index.terms))
    reach = _passage_bounds(index, term, passage, int(begin[-1]))
    owner = np.repeat(np.arange(len(texts)), halves)
    found: dict[tuple[int, int], float] = {}
    borders = np.searchsorted(passage, np.arange(begin[-1] + 1))
    for at, block in np.argwhere(reach >= threshold).tolist():
        here, terms = index.terms[term[borders[at] : borders[at + 1]]], index.block_terms[block]
        row = np.minimum(np.searchsorted(terms, here), len(terms) - 1)
        scores = index.impacts[block][row[terms[row] == here]].sum(0)
        for k in np.flatnonzero(scores >= threshold).tolist():
            pair = int(owner[at]), block * BLOCK + k
            found[pair] = max(found.get(pair, 0.0), float(scores[k]))
    for (t, item), score in sorted(found.items()):
        own = hashes[words.first[t] : words.first[t + 1]]
        share = min(_share(part, own) for part in index.parts[item])
        if share >= overlap:
            leaks[t].append({"item_id": index.ids[item], "score": min(score, 1.0), "overlap": share})
    return leaks


def _passage_bounds(index: ItemIndex, term: np.ndarray, passage: np.ndarray, passages: int) -> np.ndarray:
    """[passage, block]: the most that the passage's terms can score for any item of the block."""
    bounds = np.zeros((passages, index.table.shape[1]), np.float32)
    row = index.table_row[term]
    if (row >= 0).any():
        filled, starts = np.unique(passage[row >= 0], return_index=True)
        bounds[filled] = np.add.reduceat(index.table[row[row >= 0]], starts, axis=0)
    rare, place = term[row < 0], passage[row < 0]
    size = index.first[rare + 1] - index.first[rare]
    entry = np.arange(size.sum()) + np.repeat(index.first[rare] - np.cumsum(size) + size, size)
    np.add.at(bounds, (np.repeat(place, size), index.blocks[entry]), index.bounds[entry])
    return bounds


def _share(part: np.ndarray, hashes: np.ndarray) -> float:
    """Share of a part's shingles that a text has."""
    return float(np.isin(part, run_hashes(hashes, min(SHINGLE, len(hashes)))).mean())
