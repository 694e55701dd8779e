"""Approximate nearest neighbours by inner product, with a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is filed under one of its leaves. A
query walks the tree best bin first: a priority queue holds the branches not yet taken, each with
a bound on how close to the query the centre of any leaf below it can be, and the most promising
one is always opened next. How many vectors a query must see is calibrated on the sample by
widening the search until the wanted recall is reached.

Leaves that are neighbours in the tree share a bin, and a large leaf is cut into several. Queries
travel to the bins in blocks; there, each is compared with the leaves it chose.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postfold.workspace import Workspace

#: Vectors the tree is fitted on; all others are only filed under its leaves.
SAMPLE_VECTORS = 20_000
BRANCHES, LEAF_VECTORS, ROUNDS = 8, 50, 8
#: Recall to reach on the sample, and the queries it is measured with.
RECALL, TRIAL_QUERIES = 0.97, 200
#: A bin holds up to about twice so many vectors, and there are at least so many bins.
BIN_VECTORS, BINS = 25_000, 16
#: Queries that travel, and are compared, together.
BLOCK_QUERIES = 500


class KMeansTree:
    """Inner nodes hold the centres of their branches and how far leaves' centres lie from these; a branch is another node or a leaf's number."""

    def __init__(self, sample: np.ndarray, seed: int = 7):
        self.random, self.leaves = np.random.default_rng(seed), 0
        self.root, _ = self._grow(sample)

    def _grow(self, vectors: np.ndarray) -> tuple:
        """A node for ``vectors``, and the centres of its leaves."""
        distinct = np.unique(vectors, axis=0) if len(vectors) > LEAF_VECTORS else vectors
        if len(vectors) <= LEAF_VECTORS or len(distinct) <= BRANCHES:
            return self._leaf(vectors)
        centres = self.random.choice(distinct, BRANCHES, replace=False)
        for _ in range(ROUNDS):
            nearest = _nearest(vectors, centres)
            centres = np.stack([vectors[nearest == k].mean(axis=0) for k in range(len(centres)) if (nearest == k).any()])
        nearest = _nearest(vectors, centres)
        filled = np.unique(nearest)
        if len(filled) == 1:
            return self._leaf(vectors)
        centres = np.stack([vectors[nearest == k].mean(axis=0) for k in filled])
        branches, below = zip(*(self._grow(vectors[nearest == k]) for k in filled), strict=True)
        reach = np.array([np.sqrt(((own - centre) ** 2).sum(axis=1)).max() for own, centre in zip(below, centres, strict=True)])
        return (centres, reach, branches), np.concatenate(below)

    def _leaf(self, vectors: np.ndarray) -> tuple:
        self.leaves += 1
        return self.leaves - 1, vectors.mean(axis=0, keepdims=True)

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector."""
        leaves = np.zeros(len(vectors), np.int64)

        def sink(node, rows: np.ndarray) -> None:
            if isinstance(node, int):
                leaves[rows] = node
            elif len(rows):
                nearest = _nearest(vectors[rows], node[0])
                for k, branch in enumerate(node[2]):
                    sink(branch, rows[nearest == k])

        sink(self.root, np.arange(len(vectors)))
        return leaves

    def best_first(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, the most promising first."""
        queue, tick, length = [(0.0, 0, self.root)], 0, float(np.sqrt(query @ query))
        while queue:
            _, _, node = heapq.heappop(queue)
            if isinstance(node, int):
                yield node
                continue
            for near, branch in zip((node[0] @ query + length * node[1]).tolist(), node[2], strict=True):
                tick += 1
                heapq.heappush(queue, (-near, tick, branch))

    def visited(self, query: np.ndarray, sizes: np.ndarray, least: float) -> list[int]:
        """The leaves to search until their ``sizes`` add up to ``least``."""
        seen, leaves = 0, []
        for leaf in self.best_first(query):
            if sizes[leaf]:
                leaves.append(leaf)
                seen += sizes[leaf]
                if seen >= least:
                    break
        return leaves


def bins_of(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first bin of every leaf and how many bins share it, given the vectors in each leaf."""
    size = min(BIN_VECTORS, int(counts.sum()) // BINS + 1)
    return (np.cumsum(counts) - counts) // size, np.maximum(-(-counts // size), 1)


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)


def calibrate(tree: KMeansTree, sample: np.ndarray, k: int, recall: float = RECALL) -> float:
    """The share of all different vectors that a query must see to find ``recall`` of its ``k`` nearest in the sample.

    Equal vectors count once, as queries and as vectors seen, so that a large group of copies,
    which are easy to find, does not narrow the search for all others.
    """
    filed = tree.file(sample)
    different = np.sort(np.unique(sample, axis=0, return_index=True)[1])
    sizes = np.bincount(filed[different], minlength=tree.leaves)
    picked = different[:: max(1, len(different) // TRIAL_QUERIES)]
    trials, k = sample[picked], min(k, len(sample) - 1)
    if not k:
        return 1.0
    near = trials @ sample.T
    near[np.arange(len(picked)), picked] = -np.inf  # a query is no neighbour of its own
    nearest_k = np.argpartition(-near, k - 1, axis=1)[:, :k]
    rank_of_leaf = np.zeros((len(trials), tree.leaves))  # different vectors seen once a leaf has been searched
    for row, query in enumerate(trials):
        order = list(tree.best_first(query))
        rank_of_leaf[row, order] = np.cumsum(sizes[order])
    needed = np.sort(np.take_along_axis(rank_of_leaf, filed[nearest_k], axis=1), axis=None)
    return float(needed[int(np.ceil(recall * len(needed))) - 1]) / len(different)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries`` (both vec_id, embedding), by inner product.

    Returns query_id, rank (from 1), vec_id and score. A query's own id is no candidate; ties
    go to the smaller id. Rows take no part when the vector is null, empty, all zeros, of
    another length than most, or holds a null or non-finite number, or when the id is null.
    """
    spark = vectors.sparkSession
    empty = "query_id long, rank int, vec_id long, score double"
    vectors, queries = usable(vectors), usable(queries)
    length = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], empty)
    vectors, queries = (x.where(F.size("embedding") == length["n"]) for x in (vectors, queries))
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("embedding").toArrow()
    sample = rows["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, length["n"])
    tree = KMeansTree(sample)
    share = calibrate(tree, sample, k)
    shared = spark.sparkContext.broadcast(tree)  # bounded by the sample

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch["embedding"].flatten().to_numpy().reshape(-1, length["n"])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.file(flat))], names=[*batch.schema.names, "leaf"])

    work = Workspace.new(spark, "nearest")
    filed = work.stage(vectors.mapInArrow(file, "vec_id long, embedding array<double>, leaf long"), "vectors")
    counts, different = np.zeros((2, tree.leaves), np.int64)
    copies = filed.groupBy("leaf", F.xxhash64("embedding").alias("vector")).count()
    for row in copies.groupBy("leaf").agg(F.sum("count").alias("n"), F.count("*").alias("different")).collect():  # at most a row per leaf
        counts[row["leaf"]], different[row["leaf"]] = row["n"], row["different"]
    # twice the neighbours at least, so that few candidates are searched whole
    least = max(share * different.sum(), 2 * k + 1)
    first, shares = bins_of(counts)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, BLOCK_QUERIES) for whole in batches for at in range(0, len(whole), BLOCK_QUERIES)):
            asking = batch["embedding"].flatten().to_numpy().reshape(-1, length["n"])
            chosen = np.zeros((len(asking), tree.leaves), bool)
            for row, query in enumerate(asking):
                chosen[row, shared.value.visited(query, different, least)] = True
            rows = []
            for bin_ in range(int((first + shares).max())):
                asked = np.flatnonzero(chosen[:, (first <= bin_) & (bin_ < first + shares)].any(axis=1))
                if len(asked):
                    ids = batch["vec_id"].to_numpy()[asked]
                    rows.append((bin_, ids.tobytes(), asking[asked].tobytes(), np.packbits(chosen[asked], axis=1).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), *[pa.binary()] * 3), strict=True)], names=["bin", "ids", "queries", "chosen"])

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0))]
        if len(asked) and len(held):
            held = held.sort_by("vec_id")
            ids, leaf = held["vec_id"].to_numpy(), held["leaf"].to_numpy()
            matrix = held["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, length["n"])
            parts = [(int(own), *distinct_rows(matrix, np.flatnonzero(leaf == own))) for own in np.unique(leaf)]
            for block in asked.to_pylist():
                queries = np.frombuffer(block["queries"]).reshape(-1, length["n"])
                chosen = np.unpackbits(np.frombuffer(block["chosen"], np.uint8).reshape(len(queries), -1), axis=1)
                found += best_of_bin(np.frombuffer(block["ids"], np.int64), queries, chosen, ids, matrix, parts, k)
        ids, others, scores = zip(*found, strict=True) if len(found) > 1 else ([], [], [])
        return pa.table([pa.array(np.concatenate(c) if len(c) else [], t) for c, t in ((ids[1:], pa.int64()), (others[1:], pa.int64()), (scores[1:], pa.float64()))], names=["query_id", "vec_id", "score"])

    places = spark.createDataFrame(list(enumerate(zip(first.tolist(), shares.tolist(), strict=True))), "leaf long, place struct<first:long,shares:long>")
    held = filed.join(F.broadcast(places), "leaf").withColumn("bin", F.col("place.first") + F.pmod(F.xxhash64("vec_id"), F.col("place.shares"))).drop("place")
    asked = queries.mapInArrow(walk, "bin long, ids binary, queries binary, chosen binary")
    found = asked.groupBy("bin").cogroup(held.groupBy("bin")).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def distinct_rows(matrix: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``rows``, their different vectors, and which of these each row has: equal vectors must tie exactly."""
    distinct, place = np.unique(matrix[rows], axis=0, return_inverse=True)
    return rows, distinct, place.ravel()


def best_of_bin(query_ids, queries, chosen, ids, matrix, parts, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query its id repeated, and ids and scores of its ``k`` nearest in the leaves it chose; ``ids`` are sorted."""
    scores = np.full((len(queries), len(ids)), -np.inf)
    for leaf, rows, distinct, place in parts:
        asking = np.flatnonzero(chosen[:, leaf])
        scores[np.ix_(asking, rows)] = (queries[asking] @ distinct.T)[:, place]
    scores[query_ids[:, None] == ids] = -np.inf
    if k < len(ids):
        least = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
    else:
        least = np.full(len(queries), -np.inf)
    for row, query in enumerate(queries):
        able = np.flatnonzero((scores[row] >= least[row]) & (scores[row] > -np.inf))
        best = able[np.argsort(-scores[row, able], kind="stable")[:k]]  # stable: ties stay in order of id
        # a matrix product rounds by its shape, so what is returned is summed pair by pair, alike in every task
        yield np.full(len(best), query_ids[row]), ids[best], (query * matrix[best]).sum(axis=1)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding as doubles, for rows that have a direction."""
    embedding = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", embedding.alias("embedding")).where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def neighbour_report(spark, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth row of the ``embeddings`` table."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
