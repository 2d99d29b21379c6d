"""The trie of conversations by their common first turns, built by truncation peeling.

Conversations are sorted by their turns, so those with a common beginning stand
together. A task takes a stretch of them and works from the deepest turn up:
conversations that end at a depth join the nodes that survive from below, equal
ones merge, and all lose their last turn. Nodes that only this stretch can hold
are finished then. The few on its edges are merged in a second, small pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendora.llm.words import mix

#: Turns in one stretch, about.
STRETCH = 500_000
#: Nodes on the edges of stretches that are sent to every executor; more of them are joined by a shuffle.
MOST_SENT = 200_000

#: In place of a conv_id that is not known yet.
UNKNOWN = np.iinfo(np.int64).min

_PARTS = (
    "depth long, key long, parent long, conv_id long, n_convs long, n_children long, n_leaves long, saved long, "
    "size long, on_edge boolean, parent_conv_id long, members array<long>"
)


def gather_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) from a table with conv_id, turn, role and text: one row per conversation.

    ``turns`` lists (role, text) by turn, NULL turns first; NULL roles and
    texts become empty. Turns of equal number are put in order by role and
    text. Rows without a conv_id are left out.
    """
    turn = F.struct("turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    gathered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def prefix_trie(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find every distinct beginning of the conversations, with what sharing it would save.

    ``conversations`` has a whole-number conv_id, none NULL, and ``turns``, an
    array of (role, text); an empty or NULL array is a conversation without a
    turn. Equal turns have the same role and text. An empty table gives no nodes.

    Returns two tables. Nodes: ``conv_id``, the smallest of the conversations
    that begin so, and ``depth``, the number of turns, which together name the
    node; ``parent_conv_id``, the same of the beginning without the last turn
    (NULL for the root); ``n_convs``; ``n_children``; ``n_leaves``, nodes below
    it (or itself) without a child; and ``saved``, the characters of repeated
    turns at and below it. Members: for each node (conv_id, depth) that is a
    whole conversation, ``members``, the ids of those conversations in
    ascending order, in several rows if there are very many.
    """
    turns = F.coalesce("turns", F.expr("array()"))
    digests = F.flatten(F.transform(turns, lambda t: F.array(F.xxhash64(t.role, t.text), F.xxhash64(t.text, t.role))))
    paths = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), digests.alias("path"), F.transform(turns, lambda t: F.length(t.text)).alias("sizes")
    ).checkpoint()
    peeled = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(_peel_stretches, _PARTS)
    peeled = peeled.checkpoint()
    whole, members = peeled.where("members is null and not on_edge"), peeled.where("members is not null")
    edge = peeled.where("members is null and on_edge").coalesce(1).mapInArrow(_merge_edges, _PARTS).checkpoint()
    named = edge.select(F.col("key").alias("edge_key"), F.col("conv_id").alias("edge_conv_id"))
    if named.count() <= MOST_SENT:
        named = F.broadcast(named)
    below_edge = whole.where("parent_conv_id is null").join(named, F.col("parent") == F.col("edge_key"))
    names = "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"
    nodes = whole.where("parent_conv_id is not null").select(*names)
    nodes = nodes.union(below_edge.withColumn("parent_conv_id", F.col("edge_conv_id")).select(*names)).union(edge.select(*names))
    on_edge = members.where("conv_id is null").join(named, F.col("key") == F.col("edge_key"))
    members = members.where("conv_id is not null").select("conv_id", "depth", "members")
    return nodes, members.union(on_edge.select("edge_conv_id", "depth", "members"))


def member_digests(members: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256): the SHA-256 of each node's member ids in decimal, joined by commas.

    Rows of one node are read one after the other, so no node is held as a whole.
    """
    return members.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "members").mapInArrow(
        _digest, "conv_id long, depth long, ends_sha256 string"
    )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest, done = None, None, []
    for batch in batches:
        for conv_id, depth, members in zip(*(c.to_pylist() for c in batch.columns)):
            text = ",".join(map(str, members)).encode()
            if (conv_id, depth) == node:
                digest.update(b"," + text)
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (conv_id, depth), hashlib.sha256(text)
        yield _digest_rows(done)
        done = []
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


@dataclass
class Nodes:
    """Nodes, or what several tasks know of them, as equally long arrays.

    The counts of a part cover the conversations that end there and the
    finished nodes below it. Keys are hashes of all turns down to the node.
    """

    depth: np.ndarray
    key: np.ndarray
    parent: np.ndarray
    conv_id: np.ndarray
    n_convs: np.ndarray
    n_children: np.ndarray
    n_leaves: np.ndarray
    saved: np.ndarray
    size: np.ndarray  # code points of the last turn's text
    on_edge: np.ndarray

    def take(self, rows) -> Nodes:
        return Nodes(*[getattr(self, f.name)[rows] for f in fields(self)])


def peel(parts: Nodes) -> tuple[Nodes, np.ndarray]:
    """Merge the parts from the deepest turn up; also each node's parent's conv_id, UNKNOWN as long as that is open.

    Nodes on an edge keep the form of parts, without those on an edge below them.
    """
    parts = parts.take(np.lexsort((parts.key, -parts.depth)))
    levels = np.append(np.flatnonzero(np.diff(parts.depth, prepend=parts.depth[:1] + 1)), len(parts.depth))
    below, found, parents = None, [], []
    for low, high in zip(levels, levels[1:]):
        level = parts.take(slice(low, high))
        key, first = np.unique(level.key, return_index=True)
        node = level.take(first)
        node.conv_id = np.minimum.reduceat(level.conv_id, first)
        node.on_edge = np.logical_or.reduceat(level.on_edge, first)
        for name in ("n_convs", "n_children", "n_leaves", "saved"):
            setattr(node, name, np.add.reduceat(getattr(level, name), first))
        if below is not None:
            up = np.searchsorted(key, below.parent)
            parents.append(np.where(node.on_edge[up], UNKNOWN, node.conv_id[up]))
            whole, up = below.take(~below.on_edge), up[~below.on_edge]
            np.add.at(node.n_children, up, 1)
            for name in ("n_convs", "n_leaves", "saved"):
                np.add.at(getattr(node, name), up, getattr(whole, name))
        node.n_leaves[~node.on_edge & (node.n_children == 0)] = 1
        node.saved += np.where(node.on_edge, 0, (node.n_convs - 1) * node.size)
        found.append(node)
        below = node
    parents.append(np.full(len(below.key), UNKNOWN))
    return Nodes(*[np.concatenate([getattr(n, f.name) for n in found]) for f in fields(Nodes)]), np.concatenate(parents)


def _peel_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, turns = [], 0
    for batch in batches:
        held.append(batch)
        turns += len(batch) + len(batch.column("sizes").flatten())
        if turns >= STRETCH:
            yield from _peel_rows(pa.Table.from_batches(held).combine_chunks())
            held, turns = [], 0
    if held:
        yield from _peel_rows(pa.Table.from_batches(held).combine_chunks())


def _peel_rows(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Nodes and members of a sorted stretch of conversations."""
    if not rows.num_rows:
        return
    ids = rows["conv_id"].to_numpy()
    sizes, path = rows["sizes"].combine_chunks(), rows["path"].combine_chunks()
    length = np.diff(sizes.offsets.to_numpy())
    size, turn = sizes.flatten().to_numpy(), path.flatten().to_numpy().view(np.uint64).reshape(-1, 2)
    # A row per conversation and depth, from no turn to all of them.
    first = np.concatenate([[0], np.cumsum(length + 1)])
    row = np.repeat(np.arange(len(ids)), length + 1)
    depth = np.arange(first[-1]) - first[row]
    key, parent, last = np.zeros(first[-1], np.uint64), np.zeros(first[-1], np.uint64), np.zeros(first[-1], np.int64)
    last[depth > 0] = size
    for d in range(1, int(length.max(initial=0)) + 1):
        deep = np.flatnonzero(length >= d)
        at = first[deep] + d
        parent[at] = key[at - 1]
        now = turn[at - deep - 1]
        key[at] = mix(mix(parent[at] + now[:, 0]) * np.uint64(0x9E3779B97F4A7C15) + now[:, 1])
    ends = depth == length[row]
    on_path = np.isin(key, key[np.r_[first[0] : first[1], first[-2] : first[-1]]])
    none = np.zeros(first[-1], np.int64)
    parts = Nodes(depth, key.view(np.int64), parent.view(np.int64), ids[row], ends.astype(np.int64), none, none, none, last, on_path)
    nodes, parents = peel(parts)
    yield _to_rows(nodes, parents)
    # Conversations that are equal as a whole stand together, by id.
    end = first[1:] - 1
    start = np.flatnonzero(np.diff(key[end], prepend=~key[end[:1]]) != 0)
    order = np.argsort(nodes.key)
    node = order[np.searchsorted(nodes.key[order], parts.key[end[start]])]
    listed = nodes.take(node)
    members = pa.ListArray.from_arrays(np.append(start, len(ids)).astype(np.int32), pa.array(ids))
    yield _to_rows(listed, np.full(len(node), UNKNOWN), members, listed.on_edge)


def _to_rows(nodes: Nodes, parents: np.ndarray, members: pa.Array | None = None, unnamed: np.ndarray | None = None) -> pa.RecordBatch:
    columns = {f.name: pa.array(getattr(nodes, f.name), mask=unnamed if f.name == "conv_id" else None) for f in fields(nodes)}
    columns["parent_conv_id"] = pa.array(parents, mask=parents == UNKNOWN)
    columns["members"] = members if members is not None else pa.nulls(len(parents), pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the nodes on the edges of all stretches."""
    parts = [Nodes(*[b.column(f.name).to_numpy(zero_copy_only=False) for f in fields(Nodes)]) for b in batches if len(b)]
    if parts:
        parts = Nodes(*[np.concatenate([getattr(p, f.name) for p in parts]) for f in fields(Nodes)])
        parts.on_edge = np.zeros(len(parts.key), bool)
        yield _to_rows(*peel(parts))
