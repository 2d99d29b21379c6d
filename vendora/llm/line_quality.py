"""Document quality from a linear-chain conditional random field over its lines.

Every line is labelled good or bad from its own features, those of the lines
beside it and the labels beside it. Forward-backward gives each line's
probability of being good; their mean, weighted by line length, is the
document's quality. Only shapes of text count: no word, language, source or id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendora.llm.words import Words, slices, split, word_hashes

NEWLINE = np.arange(256) == 0x0A
#: Bytes counted in each line.
CLASSES = [
    np.isin(np.arange(256), np.frombuffer(chars, np.uint8))
    for chars in (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b"!?", b".,;:'\"()-")
]
OWN = len(CLASSES) + 4
FEATURES = 3 * OWN + 1


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte lengths of all non-empty lines, and where each text's lines begin."""
    lines = split(texts, NEWLINE)
    size = np.maximum(lines.ends - lines.starts, 1)
    own = np.zeros((len(size), OWN), np.float32)
    total = np.zeros(len(lines.data) + 1, np.int32)
    for k, members in enumerate(CLASSES):
        np.cumsum(members[lines.data], out=total[1:])
        own[:, k] = np.sqrt((total[lines.ends] - total[lines.starts]) / size)
    words = split(texts)
    first, last = np.searchsorted(words.starts, lines.starts), np.searchsorted(words.starts, lines.ends)
    own[:, -4:-1] = _word_features(words, first, last, size)
    own[:, -1] = 1
    text = lines.text_of_word()
    beside = np.zeros((len(size), FEATURES), np.float32)
    beside[:, :OWN] = own
    same = (text[1:] == text[:-1])[:, None]
    beside[1:, OWN : 2 * OWN] = own[:-1] * same
    beside[:-1, 2 * OWN : 3 * OWN] = own[1:] * same
    beside[:, -1] = np.log1p(np.diff(lines.first)[text])
    return beside, size, lines.first


def _word_features(words: Words, first: np.ndarray, last: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Share of words that repeat the word before them, mean word length, and line length."""
    hashes = word_hashes(words)
    again = np.concatenate([[0, 0], np.cumsum(hashes[1:] == hashes[:-1])])[: len(hashes) + 1]
    inside = np.maximum(last - 1, first)
    repeats = again[np.minimum(inside + 1, len(hashes))] - again[np.minimum(first + 1, len(hashes))]
    count = np.maximum(last - first, 1)
    return np.stack([repeats / count, np.log(size / count), np.log(size) / 5], 1)


@dataclass
class LineChain:
    """Weights for the label good against bad, and log potentials of [label before, label]."""

    weights: np.ndarray
    moves: np.ndarray
    prior: float
    scale: tuple[float, float] = (1.0, 0.0)

    def good(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Each line's probability of being good."""
        emission = np.zeros((len(features), 2))
        emission[:, 1] = features @ self.weights
        return marginals(emission, self.moves, first)[0]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Quality of each text between 0 and 1; a text without a line gets the share of good training texts."""
        features, size, first = line_features(texts)
        return self.scale_up(mean_good(self.good(features, first), size, first, self.prior))

    def scale_up(self, mean: np.ndarray) -> np.ndarray:
        odds = np.log(np.clip(mean, 1e-9, 1 - 1e-9) / np.clip(1 - mean, 1e-9, 1))
        return 1 / (1 + np.exp(-(self.scale[0] * odds + self.scale[1])))


def mean_good(good: np.ndarray, size: np.ndarray, first: np.ndarray, empty: float) -> np.ndarray:
    """Mean over each text's lines, weighted by their length."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    total = np.bincount(text, size, len(first) - 1)
    return np.where(total > 0, np.bincount(text, good * size, len(first) - 1) / np.maximum(total, 1), empty)


def marginals(emission: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of good per line, and expected counts of each move, by forward-backward.

    All texts advance together, one line at a time, longest first.
    """
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, length = first[:-1][order], length[order]
    steps = int(length[0]) if len(length) else 0
    active = np.searchsorted(-length, -np.arange(1, steps + 1), "right")
    local = np.exp(emission - emission.max(1, keepdims=True))
    move = np.exp(moves)
    ahead, back = np.ones_like(local), np.ones_like(local)
    for t in range(steps):
        at = begin[: active[t]] + t
        now = local[at] if t == 0 else local[at] * (ahead[at - 1] @ move)
        ahead[at] = now / now.sum(1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        at = begin[: active[t + 1]] + t
        now = (back[at + 1] * local[at + 1]) @ move.T
        back[at] = now / now.sum(1, keepdims=True)
    both = ahead * back
    inner = np.ones(len(emission), bool)
    inner[first[:-1][first[:-1] < len(emission)]] = False
    at = np.flatnonzero(inner)
    joint = ahead[at - 1][:, :, None] * move * (local[at] * back[at])[:, None, :]
    counts = (joint / joint.sum((1, 2), keepdims=True)).sum(0) if len(at) else np.zeros((2, 2))
    return both[:, 1] / both.sum(1), counts


def fit(features: np.ndarray, size: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int = 200) -> LineChain:
    """Fit the chain on texts whose lines all carry their text's label, then scale its means to the labels.

    Each text weighs the same however many lines it has. Without texts of both
    labels every score is the share of good ones.
    """
    prior = float(labels.mean()) if len(labels) else 0.5
    model = LineChain(np.zeros(FEATURES), np.zeros((2, 2)), prior)
    if len(set(labels.tolist())) < 2:
        return LineChain(model.weights, model.moves, prior, (0.0, float(np.log((prior + 1e-3) / (1 - prior + 1e-3)))))
    text = np.repeat(np.arange(len(labels)), np.diff(first))
    truth = labels[text].astype(float)
    pairs = np.diag(np.bincount(truth.astype(int)[1:][text[1:] == text[:-1]], minlength=2)).astype(float)
    spread = np.sqrt((features**2).mean(0)) + 1e-3
    wide = features / spread
    theta, speed, power = np.zeros(FEATURES + 4), np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)
    for k in range(1, rounds + 1):  # Adam on the regularised conditional likelihood
        emission = np.zeros((len(wide), 2))
        emission[:, 1] = wide @ theta[:-4]
        good, counts = marginals(emission, theta[-4:].reshape(2, 2), first)
        slope = np.concatenate([(truth - good) @ wide, (pairs - counts).ravel()]) / len(text) - 1e-3 * theta
        speed, power = 0.9 * speed + 0.1 * slope, 0.99 * power + 0.01 * slope**2
        theta = theta + 0.1 * (speed / (1 - 0.9**k)) / (np.sqrt(power / (1 - 0.99**k)) + 1e-8)
    model = LineChain(theta[:-4] / spread, theta[-4:].reshape(2, 2), prior)
    mean = mean_good(model.good(features, first), size, first, prior)
    model.scale = _scale(np.log(np.clip(mean, 1e-9, 1 - 1e-9) / np.clip(1 - mean, 1e-9, 1)), labels)
    return model


def _scale(odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic scaling of the log odds, by Newton steps."""
    x, ab = np.stack([odds, np.ones_like(odds)], 1), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ ab, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-1
        ab = ab + np.linalg.solve(hessian, x.T @ (labels - p) - 1e-1 * (ab - [1.0, 0.0]))
    return max(float(ab[0]), 1e-3), float(ab[1])


def train(docs: DataFrame, labels: DataFrame, learn_from: Column, most_texts: int = 4000) -> LineChain:
    """Fit the line model on labelled texts.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows without either are
    left out, and so are documents labelled both ways. Only rows for which
    ``learn_from`` holds are used, at most ``most_texts`` of them chosen by a
    hash of their id, which bounds what is gathered for fitting. Their texts are
    learned from as a whole. Without labels every score is 0.5.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & learn_from)
    chosen = usable.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
    chosen = chosen.where("quality = most").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts)
    # At most most_texts rows of two numbers.
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = texts.select("quality", "text").mapInArrow(_training_rows, "quality int, features binary, size binary").collect()
    rows = sorted((r for r in rows if r.size), key=lambda r: (r.features, r.quality))
    features = np.frombuffer(b"".join(r.features for r in rows), np.float32).reshape(-1, FEATURES)
    size = np.frombuffer(b"".join(r.size for r in rows), np.int64)
    first = np.concatenate([[0], np.cumsum([len(r.size) // 8 for r in rows])]).astype(np.int64)
    return fit(features.astype(float), size, first, np.array([r.quality for r in rows], np.int64))


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, "text")):
        features, size, first = line_features(batch.column("text"))
        spans = list(zip(first[:-1], first[1:]))
        columns = [
            batch.column("quality").cast(pa.int32()),
            pa.array([features[a:b].tobytes() for a, b in spans], pa.binary()),
            pa.array([size[a:b].astype(np.int64).tobytes() for a, b in spans], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["quality", "features", "size"])


def with_quality(docs: DataFrame, model: LineChain, text_column: str = "text") -> DataFrame:
    """Add ``quality_score``, 0 to 1, to every row; NULL texts count as empty. Other columns are kept."""
    kept = docs.drop("quality_score")
    return kept.mapInArrow(
        partial(_score_batches, model=model, column=text_column), kept.withColumn("quality_score", F.lit(0.0)).schema
    )


def _score_batches(batches: Iterator[pa.RecordBatch], model: LineChain, column: str) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in slices(whole, column)):
        scores = pa.array(model.scores(batch.column(column)), pa.float64())
        yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "quality_score"])
