"""The conversation trie against plain Python, on chat turns made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from vendora.llm import conversation_trie as trie


def _brute_force(turns):
    members, children = defaultdict(list), defaultdict(set)
    for c, path in turns.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
            if d:
                children[path[: d - 1]].add(path[:d])

    def below(node):
        return [node] + [x for child in children[node] for x in below(child)]

    for node, ids in members.items():
        tree = below(node)
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in tree if x)
        parent = min(members[node[:-1]]) if node else None
        yield min(ids), len(node), parent, len(ids), len(children[node]), sum(not children[x] for x in tree), saved


@pytest.fixture
def turns():
    rng = random.Random(11)
    made = {c: tuple((rng.choice("ua"), rng.choice(["hi", "é" * 7, ""])) for _ in range(rng.randint(0, 5))) for c in range(-40, 260)}
    long = tuple(("u", f"turn {k}") for k in range(120))
    # One long conversation stored after every few of its turns, and many equal ones.
    return made | {1000 + k: long[: 3 * k] for k in range(41)} | {2000 + k: long[:7] for k in range(90)}


@pytest.mark.parametrize("stretch", [trie.STRETCH, 40])
def test_equals_plain_tree(spark, monkeypatch, turns, stretch):
    """With short stretches, most nodes lie on an edge."""
    monkeypatch.setattr(trie, "STRETCH", stretch)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000" if stretch > 40 else "5")
    try:
        table = spark.createDataFrame([(c, list(t), 1, 2) for c, t in turns.items()], "conv_id long, turns array<struct<role:string,text:string>>, path int, key int")
        nodes, members = trie.prefix_trie(table)
        assert sorted(map(str, map(tuple, nodes.collect()))) == sorted(map(str, _brute_force(turns)))
        ends = defaultdict(list)
        for c, path in sorted(turns.items()):
            ends[path].append(c)
        digests = {(min(m for m, p in turns.items() if p[: len(path)] == path), len(path)): ids for path, ids in ends.items()}
        expected = {node: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() for node, ids in digests.items()}
        assert {(r.conv_id, r.depth): r.ends_sha256 for r in trie.member_digests(members).collect()} == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "a", "last"), (1, None, None, "first"), (1, 0, "u", None), (None, 0, "u", "lost"), (2, 0, "u", "x"), (2, 0, "u", "x")]
    got = trie.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got} == {1: [("", "first"), ("u", ""), ("a", "last")], 2: [("u", "x")] * 2}


def test_no_conversations_and_no_turns(spark):
    kind = "conv_id long, turns array<struct<role:string,text:string>>"
    nodes, members = trie.prefix_trie(spark.createDataFrame([], kind))
    assert nodes.count() == 0 and members.count() == 0
    nodes, members = trie.prefix_trie(spark.createDataFrame([(7, None), (5, [])], kind))
    assert [tuple(r) for r in nodes.collect()] == [(5, 0, None, 2, 0, 1, 0)]
    assert [tuple(r) for r in members.collect()] == [(5, 0, [5, 7])]
