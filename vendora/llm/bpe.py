"""Byte-pair encoding and decoding of whole texts, many words at a time.

Texts are cut at white space, which no token crosses, and every distinct piece
is encoded once per batch. All new pieces merge together in rounds: their
symbols stand in one flat array, each round finds the lowest-ranked pair of
every word by binary search over the sorted pair keys, and merges it.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendora.llm.words import slices

#: White space that Python's str.split() adds to Unicode's: separators that are ordinary symbols here.
SEPARATORS = regex.compile("[\x1c-\x1f]")
WHITE_SPACE = regex.compile(r"\p{White_Space}+")
#: Distinct pieces remembered between batches of one task.
REMEMBERED = 200_000
NO_RANK = np.int64(1 << 40)


def load_vocabulary(path: str) -> dict:
    """The parts of a tokenizer's JSON file that encoding needs."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
    return {
        "vocab": spec["model"]["vocab"],
        "merges": [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]],
        "end": spec["model"]["end_of_word_suffix"] or "",
        "special": {t["content"]: t["id"] for t in spec["added_tokens"]},
        "pattern": pattern,
    }


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if it prints, else the next one from 256 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(256, 512))
    return [chr(b) if b in prints else chr(next(others)) for b in range(256)]


class WordBpe:
    """Encodes lists of texts; remembers the pieces it has seen."""

    def __init__(self, vocabulary: dict):
        vocab, end = vocabulary["vocab"], vocabulary["end"]
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.final = np.array([vocab[s + end] for s in symbols], np.int64)
        pairs = np.array([(vocab[a] << 32 | vocab[b], vocab[a + b]) for a, b in vocabulary["merges"]], np.int64).reshape(-1, 2)
        self.ranks = np.argsort(pairs[:, 0], kind="stable")
        self.keys, self.merged = pairs[self.ranks].T.copy()
        self.special = vocabulary["special"]
        self.special_at = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pattern = regex.compile(vocabulary["pattern"])
        names = {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.decoded: list[str] = []
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Token ids of all texts on end, where each text's begin, and each text's decoded form."""
        if len(self.known) > REMEMBERED:
            self.forget()
        pieces = [WHITE_SPACE.split(t) if SEPARATORS.search(t) else t.split() for t in texts]
        pieces = [[p for p in row if p] if row and not (row[0] and row[-1]) else row for row in pieces]
        known = self.known
        new = {p: None for row in pieces for p in row if p not in known}
        if new:
            self._learn(list(new))
        coded = [[*map(known.__getitem__, row)] for row in pieces]
        decoded = [" ".join([*map(self.decoded.__getitem__, row)]) for row in coded]
        flat = np.fromiter((c for row in coded for c in row), np.int64, sum(map(len, coded)))
        sizes = self.ends[flat + 1] - self.ends[flat]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.ends[flat] - before[:-1], sizes) + np.arange(before[-1])]
        return ids, before[np.concatenate([[0], np.cumsum([len(r) for r in coded])]).astype(np.int64)], decoded

    def _learn(self, new: list[str]) -> None:
        """Encode pieces not seen before."""
        parts = [[(p, None)] for p in new]
        if self.special_at:
            for k, piece in enumerate(new):
                if "<" in piece and self.special_at.search(piece):
                    parts[k] = [(s, self.special.get(s)) for s in self.special_at.split(piece) if s]
        plain = "\n".join(s for row in parts for s, special in row if special is None)
        tokens, token_ends = self._encode_lines(plain)
        ids, sizes, at = [], [], 0
        if all(len(row) == 1 and row[0][1] is None for row in parts):
            ids, sizes = tokens, np.diff(token_ends)
        else:
            for row in parts:
                size = 0
                for _, special in row:
                    got = tokens[token_ends[at] : token_ends[at + 1]] if special is None else np.array([special])
                    at += special is None
                    ids.append(got)
                    size += len(got)
                sizes.append(size)
            ids = np.concatenate(ids)
        ends = self.ends[-1] + np.cumsum(sizes)
        names = [*map(self.names.__getitem__, ids.tolist())]
        stops = np.concatenate([[0], np.cumsum(sizes)]).tolist()
        self.decoded += [" ".join(names[a:b]) for a, b in zip(stops, stops[1:])]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        self.ends = np.concatenate([self.ends, ends])

    def _encode_lines(self, lines: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces that stand one to a line, and where each piece's begin."""
        # Lower case goes character by character, so a sigma at a word's end is an ordinary one.
        text = unicodedata.normalize("NFC", lines).replace("Σ", "σ").lower()
        data = np.frombuffer((self.pattern.sub(r"\g<0> ", text) + "\n").encode("utf-8", "surrogatepass"), np.uint8)
        space, line = data == 0x20, data == 0x0A
        stops = np.flatnonzero(space)
        per_line = np.searchsorted(stops, np.flatnonzero(line))
        kept = ~(space | line)
        last = np.zeros(len(data), bool)
        last[stops - 1] = True
        word = (np.cumsum(space) - space)[kept]
        ids, owner = self._merge(np.where(last, self.final[data], self.inner[data])[kept], word)
        begins = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(stops)))])
        return ids, begins[np.concatenate([[0], per_line])]

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every word's lowest-ranked pair, round after round, until no known pair is left."""
        done = []
        while len(symbols):
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            found = (self.keys[at] == pair) & (word[:-1] == word[1:])
            rank = np.append(np.where(found, self.ranks[at], NO_RANK), NO_RANK)
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(np.append(starts, len(word)))
            best = np.minimum.reduceat(rank, starts)
            active = np.repeat(best < NO_RANK, sizes)
            done.append((symbols[~active], word[~active]))
            chosen = active & (rank == np.repeat(best, sizes))
            # In a run like "aaa" the pairs overlap: take every second one from the left.
            begins = chosen & ~np.concatenate([[False], chosen[:-1]])
            place = np.arange(len(chosen))
            chosen &= (place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0
            hits = np.flatnonzero(chosen)
            symbols[hits] = self.merged[at[hits]]
            active[hits + 1] = False
            symbols, word = symbols[active], word[active]
        if not done:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        ids, owner = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return ids[order], owner[order]


def encode_texts(docs: DataFrame, tokenizer_file: str, text_column: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``decoded_text`` to every row, the whole text encoded and decoded again.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers
    (``numpy.frombuffer(token_ids, "<u4")``). Names of special tokens in a text
    become those tokens. NULL and empty texts have no tokens. Other columns
    are kept; the text itself is not, and columns with the two new names are
    replaced. ``tokenizer_file`` is read once, by the caller's process.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(tokenizer_file))
    others = [c for c in docs.columns if c not in (text_column, "token_ids", "decoded_text")]
    rows = docs.select(*[F.col(f"`{c}`") for c in others], F.col(text_column).cast("string").alias(text_column))
    out = rows.drop(text_column).withColumns({"token_ids": F.lit(b""), "decoded_text": F.lit("")}).schema
    return rows.mapInArrow(partial(_encode_batches, vocabulary=vocabulary, column=text_column), out)


def _encode_batches(batches: Iterator[pa.RecordBatch], vocabulary, column: str) -> Iterator[pa.RecordBatch]:
    bpe = None
    for batch in (part for whole in batches for part in slices(whole, column)):
        bpe = bpe or WordBpe(vocabulary.value)
        ids, first, decoded = bpe.encode([t or "" for t in batch.column(column).to_pylist()])
        packed = ids.astype("<u4").tobytes()
        borders = (4 * first).tolist()
        columns = [c for name, c in zip(batch.schema.names, batch.columns) if name != column]
        columns += [pa.array([packed[a:b] for a, b in zip(borders, borders[1:])], pa.binary()), pa.array(decoded, pa.string())]
        names = [name for name in batch.schema.names if name != column] + ["token_ids", "decoded_text"]
        yield pa.RecordBatch.from_arrays(columns, names)
