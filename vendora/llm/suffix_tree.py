"""Score texts with a probabilistic suffix tree over words.

The tree predicts a word from the longest kept context, up to DEPTH words,
before it. A context is kept if it is frequent and if what follows it differs
enough from what follows its own suffix. A word seen once after a context says
only how often new words follow there; their share is dealt out as the suffix
predicts. At the root the same holds for words seen once in all, so that the
chances of all known words, a new word and the end add up to one.

Every run of up to DEPTH + 1 words is counted over the whole corpus. Texts are
read in chunks; each chunk sends its distinct runs, sorted by hash and packed,
and gets their counts back in the same order; contexts are judged in the same
way. Runs are dealt out by ranges of their own hashes, so a frequent word or
context never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendora.llm.words import mix, slices, split, word_hashes

#: The longest context, in words.
DEPTH = 2
#: A context needs so many occurrences in the training texts.
LEAST_SEEN = 100
#: UTF-8 bytes of text per chunk, about.
CHUNK_BYTES = 8 << 20
#: Bits of the hashes of words, whose counts are returned, and of longer runs, of which a few may coincide.
WORD_BITS, RUN_BITS = 56, 48
#: Stands for the end of a text, and before its first word.
END = np.uint64(0x5851F42D4C957F2D)

_SENT = "chunk int, length int, part int, size int, hashes binary, "
_BACK = "chunk int, length int, part int, size int, counts binary, tokens long, kinds long, once long"


def score_texts(docs: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text by the suffix tree and by smoothed word frequencies.

    Both learn from the rows for which ``learn_from`` holds. Texts are put in
    lower case (A-Z) and split at ASCII white space; the end of the text is one
    more token. Returns the id, ``n_tokens``, ``n_known`` (tokens that the
    training rows have), ``train_tokens``, ``base_score`` (log10 probability by
    word frequency, each count raised by a tenth) and ``score`` (log10
    probability by the tree). NULL and empty texts hold only their end; rows
    that repeat count each time. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text"), F.coalesce(learn_from, F.lit(False)).alias("learn"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = 1 + size // CHUNK_BYTES
    chunk = F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(parts)).cast("int")
    chunks = rows.withColumn("chunk", chunk).groupBy("chunk")
    runs = chunks.applyInArrow(lambda key, texts: _send_runs(key, texts, parts), _SENT + "counts binary")
    counted = runs.groupBy("length", "part").applyInArrow(_add_up, _BACK)
    tried = chunks.cogroup(counted.groupBy("chunk")).applyInArrow(_try_contexts, _SENT + "seen binary, once binary, gain binary")
    judged = tried.groupBy("length", "part").applyInArrow(_judge, _BACK)
    scored = chunks.cogroup(counted.union(judged).groupBy("chunk")).applyInArrow(
        _score_chunk, "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return scored.withColumnRenamed("id", id_column)


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers in little space: all lowest bytes first, then the next ones."""
    return pa.compress(values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpack(rows: pa.Table, column: str) -> list[np.ndarray]:
    """The packed numbers of each row."""
    sizes = rows["size"].to_pylist()
    flat = (pa.decompress(row.as_buffer(), 8 * size, "zstd") for row, size in zip(rows[column], sizes))
    return [np.frombuffer(b, np.uint8).reshape(8, n).T.copy().view("<i8").ravel() for b, n in zip(flat, sizes)]


def _send(chunk: int, length: int, hashes: np.ndarray, parts: int, **columns: np.ndarray) -> pa.Table:
    """Sorted hashes and what belongs to them, a row for each range of hashes."""
    bits = WORD_BITS if abs(length) == 1 else RUN_BITS
    cuts = np.searchsorted(hashes, np.array([(part << bits) // parts for part in range(parts + 1)], np.uint64))
    ranges = list(zip(cuts, cuts[1:]))
    same = lambda value: pa.array(np.full(parts, value, np.int32))
    sent = {"chunk": same(chunk), "length": same(length), "part": pa.array(np.arange(parts, dtype=np.int32))}
    sent["size"] = pa.array(np.diff(cuts).astype(np.int32))
    sent["hashes"] = pa.array([_pack(np.diff(hashes[a:b], prepend=np.uint64(0))) for a, b in ranges], pa.binary())
    for name, values in columns.items():
        sent[name] = pa.array([_pack(values[a:b]) for a, b in ranges], pa.binary())
    return pa.table(sent)


def _meet(rows: pa.Table) -> tuple[np.ndarray, int]:
    """For the hashes that all chunks sent of one range, which distinct one each is, and how many there are."""
    some, which = np.unique(np.concatenate([np.cumsum(hashes) for hashes in _unpack(rows, "hashes")]), return_inverse=True)
    return which, len(some)


def _send_back(rows: pa.Table, counts: np.ndarray, tokens: int = 0, kinds: int = 0, once: int = 0) -> pa.Table:
    """Give each chunk its counts in the order in which it sent the hashes."""
    packed = [_pack(part) for part in np.split(counts, np.cumsum(rows["size"].to_numpy())[:-1])]
    back = rows.select(["chunk", "length", "part", "size"]).append_column("counts", pa.array(packed, pa.binary()))
    for name, value in (("tokens", tokens), ("kinds", kinds), ("once", once)):
        back = back.append_column(name, pa.array(np.full(len(rows), value, np.int64)))
    return back


def _received(back: pa.Table, length: int) -> np.ndarray:
    return np.concatenate(_unpack(back.filter(pc.equal(back["length"], length)).sort_by("part"), "counts"))


@dataclass
class Tokens:
    """The tokens of a chunk's texts on end, an END before and after each text."""

    hashes: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    learn: np.ndarray

    def runs(self) -> Iterator[np.ndarray]:
        """By length, the run of words that ends at each token; 0 where the text has no such run."""
        found = self.hashes
        yield found
        for _ in range(DEPTH):
            before = _before(found)
            found = mix(before * np.uint64(0x9E3779B97F4A7C15) + self.hashes) >> np.uint64(64 - RUN_BITS)
            found[self.first | (before == 0)] = 0
            yield found


def _before(values: np.ndarray) -> np.ndarray:
    """The value of the token before each token."""
    return np.roll(values, 1)


def _tokens(texts: pa.Table) -> Tokens:
    hashes, lengths = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for whole in texts.select(["text"]).to_batches():
        for batch in slices(whole, "text"):
            words = split(batch.column("text"), lower=True)
            found = np.insert(word_hashes(words), np.repeat(words.first, 2)[1:-1], END)
            hashes.append(found >> np.uint64(64 - WORD_BITS))
            lengths.append(np.diff(words.first) + 2)
    length = np.concatenate(lengths)
    first = np.zeros(length.sum(), bool)
    first[np.cumsum(length) - length] = True
    return Tokens(np.concatenate(hashes), length, first, np.repeat(texts["learn"].to_numpy().astype(bool), length) & ~first)


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts the values, where in it a new value begins, and the distinct values."""
    order = np.argsort(values)
    ordered = values[order]
    begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(values)])
    return order, begins, ordered[begins]


def _send_runs(key: tuple[pa.Scalar, ...], texts: pa.Table, parts: int) -> pa.Table:
    """The distinct runs of a chunk and how often its training texts have them."""
    tokens, sent = _tokens(texts), []
    for length, runs in enumerate(tokens.runs(), 1):
        order, begins, some = _distinct(runs)
        counts = np.add.reduceat((tokens.learn & (runs > 0))[order], begins, dtype=np.int64)
        sent.append(_send(key[0].as_py(), length, some, parts, counts=counts))
    return pa.concat_tables(sent)


def _add_up(runs: pa.Table) -> pa.Table:
    """Count a range of runs over all chunks."""
    which, distinct = _meet(runs)
    total = np.bincount(which, np.concatenate(_unpack(runs, "counts")), distinct).astype(np.int64)
    return _send_back(runs, total[which], total.sum(), np.count_nonzero(total), np.count_nonzero(total == 1))


def _with_counts(tokens: Tokens, counted: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """By length, the run that ends at each token and how often the training texts have it."""
    for length, runs in enumerate(tokens.runs(), 1):
        order, begins, _ = _distinct(runs)
        counts = np.empty(len(runs), np.int64)
        counts[order] = np.repeat(_received(counted, length), np.diff(begins, append=len(runs)))
        yield runs, counts


def _corpus_sums(counted: pa.Table) -> tuple[int, int, int]:
    """Training tokens, distinct ones, and those seen once."""
    words = counted.filter(pc.equal(counted["length"], 1))
    return tuple(pc.sum(words[name]).as_py() for name in ("tokens", "kinds", "once"))


def _try_contexts(key: tuple[pa.Scalar, ...], texts: pa.Table, counted: pa.Table) -> pa.Table:
    """For each frequent context in a chunk, what the chunk's training texts say for keeping it.

    ``once`` counts the words seen once after it. ``gain`` is how much likelier
    the others are than after its suffix, less half of log n for each of them,
    in thousandths.
    """
    tokens, sent = _tokens(texts), []
    parts = pc.max(counted["part"]).as_py() + 1
    steps = _with_counts(tokens, counted)
    context, seen = next(steps)
    shorter = seen / (_corpus_sums(counted)[0] + 1)
    for length, (runs, count) in enumerate(steps, 1):
        seen = _before(seen)
        own = count / (seen + 1)
        at = np.flatnonzero((runs > 0) & (seen >= LEAST_SEEN))
        order, begins, some = _distinct(_before(context)[at])
        at = at[order]
        learn, n = tokens.learn[at], np.maximum(count[at], 1)
        ratio = np.maximum(own[at], 1e-300) / np.maximum(shorter[at], 1e-300)
        gain = np.where(learn & (n > 1), 1000 * (np.log(ratio) - 0.5 * np.log(seen[at]) / n), 0)
        add = lambda values: np.add.reduceat(values, begins, dtype=values.dtype) if len(begins) else values
        once = add((learn & (count[at] == 1)).astype(np.int64))
        sent.append(_send(key[0].as_py(), -length, some, parts, seen=seen[at[begins]], once=once, gain=np.rint(add(gain))))
        context, seen, shorter = runs, count, own
    return pa.concat_tables(sent)


def _judge(tried: pa.Table) -> pa.Table:
    """For each context, one more than the number of words seen once after it; 0 if it is not kept."""
    which, distinct = _meet(tried)
    once, gain = (np.bincount(which, np.concatenate(_unpack(tried, name)), distinct)[which] for name in ("once", "gain"))
    seen = np.concatenate(_unpack(tried, "seen"))
    kept = gain / 1000 + once * np.log((once + 1) / (seen + 1)) > 0
    return _send_back(tried, np.where(kept, once + 1, 0).astype(np.int64))


def _score_chunk(key: tuple[pa.Scalar, ...], texts: pa.Table, learned: pa.Table) -> pa.Table:
    tokens = _tokens(texts)
    total, kinds, once = _corpus_sums(learned)
    starts = np.cumsum(tokens.lengths) - tokens.lengths
    of_text = lambda values: np.add.reduceat(np.where(tokens.first, 0, values), starts)
    steps = _with_counts(tokens, learned)
    context, seen = next(steps)
    scores = {
        "id": texts["id"],
        "n_tokens": tokens.lengths - 1,
        "n_known": of_text((seen > 0).astype(np.int64)),
        "train_tokens": np.full(len(texts), total, np.int64),
        "base_score": of_text(np.log10((seen + 0.1) / (total + 0.1 * (kinds + 1)))),
    }
    chance = np.where(seen > 1, seen, once + 1) / (total + 1)
    for length, (runs, count) in enumerate(steps, 1):
        seen = _before(seen)
        at = np.flatnonzero((runs > 0) & (seen >= LEAST_SEEN))
        order, begins, _ = _distinct(_before(context)[at])
        new = np.repeat(_received(learned, -length), np.diff(begins, append=len(at)))
        at, new = at[order][new > 0], new[new > 0]
        chance[at] = (np.where(count[at] > 1, count[at], 0) + new * chance[at]) / (seen[at] + 1)
        context, seen = runs, count
    return pa.table(scores | {"score": of_text(np.log10(chance))})
