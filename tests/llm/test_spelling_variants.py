"""Spelling variants against every pair compared, on small words made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from vendora.llm import spelling_variants as sv


def _near(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter turns one word into the other."""
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def _brute_force(counts, ratio):
    near = {w: [x for x in counts if _near(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= ratio * counts[w] else None for w, b in best.items()}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        yield word, form[word], root, counts[word], len(near[word]), counts.get(form[word])


@pytest.mark.parametrize("block", [sv.BLOCK, 6])
@pytest.mark.parametrize("least_length", [1, 4])
def test_equals_every_pair_compared(spark, monkeypatch, block, least_length):
    """With small blocks, words that share a half are spread over many tiles."""
    monkeypatch.setattr(sv, "BLOCK", block)
    rng = random.Random(7)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))) for _ in range(250)}
    words |= {"ab" * 40, "ab" * 39 + "a", "ab" * 39 + "ac"}
    counts = {w: rng.choice([1, 2, 3, 30, 300, 3000]) for w in sorted(words)}
    rows = spark.createDataFrame([(w, n, "x", 1) for w, n in counts.items()] + [(None, 5, "x", 1), ("", 5, "x", 1)], "word string, n int, best string, pair int")
    occurrences = rows.withColumn("n", F.explode(F.sequence(F.lit(1), "n")))
    got = sv.group_variants(occurrences, least_length=least_length, least_count=2, ratio=3).collect()
    kept = {w: n for w, n in counts.items() if n >= 2 and len(w) >= least_length}
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, _brute_force(kept, 3)))


def test_words_are_runs_of_letters(spark):
    text = spark.createDataFrame([("Äpfel-ÄPFELCHEN x1 Überholung\nabcdefgш",), ("",), (None,)], "text string")
    words = [r[0] for r in text.select(sv.long_words(F.col("text"), 7)).collect()]
    assert words == [["Äpfelchen", "Überholung", "abcdefg"], [], None]


def test_no_words(spark):
    none = spark.createDataFrame([], "word string")
    assert sv.group_variants(none).columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sv.group_variants(none).count() == 0
