"""Build the trie of conversations that start alike, to see what a shared prefix saves.

Each conversation becomes its path: a chained digest for every prefix. Equal conversations are
counted once, and the paths are sorted over the cluster, which puts all members of a node next to
each other. Each task takes its paths in shards of bounded size. In a shard, the distinct prefix
digests get slots from a minimal perfect hash, counts are scattered into flat arrays by slot, and
totals of subtrees are added up through the parents' slots, deepest nodes first.

A node is complete in its shard unless it is on the first or the last path. These few nodes, at
most two paths per shard, are merged and added up in the same way at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postfold.workspace import Workspace

#: Prefixes that make a shard.
SHARD_PREFIXES = 500_000
#: Bits of the ids whose copies of one conversation are listed together: 4096 ids at most.
ID_BITS = 12
ROOT = bytes(16)
NODE = (
    "node binary, conv_id long, depth long, parent binary, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, size long, ends_sha256 string, whole boolean"
)


class PerfectHash:
    """Numbers different 64-bit keys from 0 without a gap.

    A key that is alone on its place of a level is numbered there; the others go to the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels = []
        numbered = 0
        while len(keys):
            place = self._place(keys, len(keys), len(self.levels))
            alone = np.bincount(place, minlength=len(keys)) == 1
            self.levels.append(np.where(alone, np.cumsum(alone) - 1 + numbered, -1))
            numbered += int(alone.sum())
            keys = keys[~alone[place]]

    @staticmethod
    def _place(keys: np.ndarray, size: int, level: int) -> np.ndarray:
        mixed = (keys ^ (keys >> np.uint64(31)) ^ np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15 + 2 * level)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; of a key that was not given at the start, any number or -1."""
        found = np.full(len(keys), -1)
        waiting = np.arange(len(keys))
        for k, level in enumerate(self.levels):
            found[waiting] = level[self._place(keys[waiting], len(level), k)]
            waiting = waiting[found[waiting] < 0]
        return found


class Nodes:
    """Slots for the distinct ones of ``digests`` (rows of two 64-bit numbers), checked for collisions."""

    def __init__(self, digests: np.ndarray):
        self.factor = np.uint64(1)
        while True:
            keys = self._keys(digests)
            distinct, first = np.unique(keys, return_index=True)
            self.hash = PerfectHash(distinct)
            slots = self.hash(keys)
            self.digests = np.empty((len(distinct), 2), np.uint64)
            self.digests[slots[first]] = digests[first]
            if (self.digests[slots] == digests).all():
                self.slots = slots
                return
            self.factor += np.uint64(2)  # two digests share a key: take other keys

    def _keys(self, digests: np.ndarray) -> np.ndarray:
        return digests[:, 0] ^ (digests[:, 1] * self.factor)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slots of ``digests``, -1 for those that are no node here."""
        slots = self.hash(self._keys(digests))
        return np.where((self.digests[slots] == digests).all(axis=1), slots, -1)


def as_numbers(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, np.uint64).reshape(-1, 2)


def as_binary(digests: np.ndarray, there: np.ndarray | None = None) -> pa.Array:
    """Digests as Arrow values, null where ``there`` is false."""
    data = np.ascontiguousarray(digests).tobytes()
    return pa.array([data[at : at + 16] for at in range(0, len(data), 16)], pa.binary(), mask=None if there is None else ~there)


def add_up(values: list[np.ndarray], parent: np.ndarray, depth: np.ndarray, taken: np.ndarray) -> None:
    """Add the ``values`` of the ``taken`` slots to their parents', from the deepest level to the first."""
    slots = np.flatnonzero(taken & (depth > 0))
    slots = slots[np.argsort(-depth[slots], kind="stable")]
    for level in np.split(slots, np.flatnonzero(np.diff(depth[slots])) + 1):
        for value in values:
            np.add.at(value, parent[level], value[level])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id, path (16 bytes for each prefix but the empty one) and sizes (bytes of each text) of every conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    # texts stay behind: only their digests and sizes are shuffled
    rows = turns.select("conv_id", F.struct("turn", said.alias("said"), F.octet_length(text).cast("bigint").alias("size")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for turns in batch["said"].to_pylist():
                last, path = ROOT, []
                for turn in turns:
                    last = xxhash.xxh3_128_digest(last + turn)
                    path.append(last)
                paths.append(b"".join(path))
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(paths, pa.binary()), batch["sizes"]], names=["conv_id", "path", "sizes"])

    return ordered.select("conv_id", F.col("turns.said").alias("said"), F.col("turns.size").alias("sizes")).mapInArrow(follow, "conv_id long, path binary, sizes array<long>")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per different beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A conversation belongs to every node whose turns (role and text) it starts with, also to the
    root, which has none. Turns are taken in order of ``turn``, null first; null roles and texts
    are empty. Ids in ``conversations`` (conv_id) that have no turns belong to the root alone.
    Repeated turns follow each other, and rows without conv_id are left out.

    Returns conv_id (the smallest member), depth, parent_conv_id (null at the root), n_convs,
    n_children, n_leaves (childless nodes in the subtree), saved_tokens (over the subtree, bytes
    of each node's last text times its members but one) and ends_sha256 (of the sorted ids of the
    conversations that end here). Without conversations there are no nodes.
    """
    work = Workspace.new(turns.sparkSession, "prefix_trie")
    named = conversations.where("conv_id is not null") if conversations is not None else None
    paths = conversation_paths(turns.where("conv_id is not null"), named)
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")), ",")
    equal = paths.groupBy("path", F.shiftright("conv_id", ID_BITS).alias("range")).agg(
        F.count("*").alias("copies"), F.min("conv_id").alias("conv_id"), ids.alias("ids"), F.first("sizes").alias("sizes")
    )
    shards = equal.repartitionByRange("path").sortWithinPartitions("path", "range").mapInArrow(shard_nodes, NODE)
    nodes = work.stage(shards, "nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.max(c).alias(c) for c in ("depth", "parent", "parent_conv_id", "size", "ends_sha256", "whole")]
    shared = nodes.where("not whole").groupBy("node").agg(F.min("conv_id").alias("conv_id"), *sums, *same)
    columns = [c.split()[0] for c in NODE.split(", ")]
    top = work.stage(shared.select(*columns).repartition(1).mapInArrow(top_nodes, NODE), "top")  # two paths per shard

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    whole, above = nodes.where("whole"), top.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    below_top = whole.where("parent is not null").join(above, "parent").withColumn("parent_conv_id", F.col("above"))
    found = whole.where("parent is null").select(*columns).unionByName(below_top.select(*columns)).unionByName(top.select(*columns))
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))


def shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of sorted paths. Those on a shard's first or last path are not ``whole``."""
    shard, prefixes = [], 0
    for found in different_paths(batches):
        shard.append(found)
        prefixes += len(found[1]) + 1
        if prefixes >= SHARD_PREFIXES:
            yield count_nodes(shard)
            shard, prefixes = [], 0
    if shard:
        yield count_nodes(shard)


def different_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, list[int], int, int, str]]:
    """Each path once: path, sizes, copies, smallest id, and the digest of all ids."""
    columns = ("path", "sizes", "copies", "conv_id", "ids")
    rows = chain.from_iterable(zip(*(batch[c].to_pylist() for c in columns), strict=True) for batch in batches)
    for path, equal in groupby(rows, key=lambda row: row[0]):
        ends, copies, smallest = hashlib.sha256(), 0, None
        for _, sizes, n, conv_id, ids in equal:  # in order of their ids
            ends.update(b"," * (copies > 0) + ids.encode())
            copies, smallest = copies + n, conv_id if smallest is None else smallest
        yield path, sizes, copies, smallest, ends.hexdigest()


def count_nodes(shard: list[tuple[bytes, list[int], int, int, str]]) -> pa.RecordBatch:
    paths, sizes, copies, ids, ends = zip(*shard, strict=True)
    lengths = np.array([len(own) + 1 for own in sizes])
    last = np.cumsum(lengths) - 1
    first = last - lengths + 1
    nodes = Nodes(as_numbers(b"".join(ROOT + path for path in paths)))
    slots, n = nodes.slots, len(nodes.digests)

    n_convs, depth, parent, size = np.zeros((4, n), np.int64)
    np.add.at(n_convs, slots, np.repeat(copies, lengths))
    conv_id = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(conv_id, slots, np.repeat(np.array(ids, np.int64), lengths))
    depth[slots] = np.arange(len(slots)) - np.repeat(first, lengths)
    size[slots] = np.fromiter(chain.from_iterable((0, *own) for own in sizes), np.int64, len(slots))
    below = np.setdiff1d(np.arange(len(slots)), first)
    parent[slots[below]] = slots[below - 1]
    whole = np.ones(n, bool)
    whole[slots[: lengths[0]]] = whole[slots[first[-1] :]] = False
    ends_here = np.full(n, None, object)
    ends_here[slots[last]] = ends

    n_children = np.bincount(parent[whole], minlength=n)
    n_leaves = np.where(whole & (n_children == 0), 1, 0)
    saved = np.where(whole, (n_convs - 1) * size, 0)
    add_up([n_leaves, saved], parent, depth, whole)
    known = whole & whole[parent]
    columns = [
        as_binary(nodes.digests), conv_id, depth, as_binary(nodes.digests[parent], (depth > 0) & ~known), pa.array(conv_id[parent], mask=~known),
        n_convs, n_children, n_leaves, saved, size, pa.array(ends_here, pa.string()), whole,
    ]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=[c.split()[0] for c in NODE.split(", ")])


def top_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the merged nodes at the top, which hold what their complete children add up to."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    digests = as_numbers(b"".join(table["node"].to_pylist()))
    nodes = Nodes(digests)
    row = np.empty(len(digests), np.int64)  # by slot
    row[nodes.slots] = np.arange(len(digests))
    depth, conv_id, n_convs, n_children, n_leaves, saved, size = (table[c].to_numpy().copy() for c in ("depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "size"))
    parent = row[nodes.find(as_numbers(b"".join(p or ROOT for p in table["parent"].to_pylist())))]
    np.add.at(n_children, parent[depth > 0], 1)
    n_leaves += n_children == 0
    saved += (n_convs - 1) * size
    add_up([n_leaves, saved], parent, depth, np.ones(len(depth), bool))
    done = {"parent_conv_id": pa.array(conv_id[parent], mask=depth == 0), "n_children": n_children, "n_leaves": n_leaves, "saved_tokens": saved}
    yield pa.RecordBatch.from_arrays([pa.array(done[c]) if c in done else table[c].combine_chunks() for c in table.schema.names], names=table.schema.names)
