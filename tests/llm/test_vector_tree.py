"""Nearest vectors against a search of all pairs."""

import os

import numpy as np

from postfold.llm import vector_tree


def plain_nearest(vectors, queries, k=20):
    """{query: [(id, score)]} with ties going to the smaller id."""
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in ids], float)
    found = {}
    for q in queries:
        scores = (matrix * np.array(vectors[q], float)).sum(axis=1)
        found[q] = [(int(ids[i]), scores[i]) for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
    return found


def by_query(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def test_recall(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    vectors = {r["vec_id"]: r["embedding"] for r in vector_tree.usable(spark.read.parquet(f"{base}/embeddings.parquet")).collect()}
    want = plain_nearest(vectors, [i for i in vectors if i % 20 == 0])
    got = by_query(vector_tree.neighbour_report(spark, base).collect())
    assert got.keys() == want.keys()
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * sum(map(len, want.values()))
    for q, found in got.items():
        assert np.allclose([s for _, s in found], [np.dot(np.array(vectors[q], float), np.array(vectors[i], float)) for i, _ in found])


def test_equal_vectors_tie(spark, monkeypatch):
    monkeypatch.setattr(vector_tree, "BIN_VECTORS", 37)
    rng = np.random.default_rng(2)
    common = rng.normal(size=48)
    vectors = {i: (common if i % 3 else rng.normal(size=48)).tolist() for i in range(400)}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    got = by_query(vector_tree.nearest(frame, frame.where("vec_id in (1, 200)")).collect())
    assert {q: [i for i, _ in found] for q, found in got.items()} == {q: [i for i, _ in found] for q, found in plain_nearest(vectors, [1, 200]).items()}


def test_recall_beside_many_copies(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16))
    common = centres[0] + rng.normal(size=16)
    vectors = {i: (common if i % 3 == 0 else centres[i % 40] + rng.normal(size=16)).tolist() for i in range(9000)}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>").repartition(4)
    asked = [i for i in vectors if i % 3 and i % 20 == 1]
    # copies of the common vector tie, so neighbours are judged by their scores
    want = {q: found[-1][1] for q, found in plain_nearest(vectors, asked).items()}
    got = by_query(vector_tree.nearest(frame, frame.where("vec_id % 3 <> 0 and vec_id % 20 = 1")).collect())
    hits = sum(score >= want[q] - 1e-9 for q in asked for _, score in got[q])
    assert hits >= 0.95 * 20 * len(asked)


def test_walk_takes_leaves_by_their_centres():
    """The queue's bounds must never hide a leaf behind a branch that looks worse."""
    rng = np.random.default_rng(8)
    sample = rng.normal(size=(4000, 12))
    tree = vector_tree.KMeansTree(sample)
    centres = {}

    def collect(node):
        for centre, branch in zip(node[0], node[2], strict=True):
            if isinstance(branch, int):
                centres[branch] = centre
            else:
                collect(branch)

    collect(tree.root)
    assert sorted(centres) == list(range(tree.leaves))
    for query in rng.normal(size=(20, 12)):
        near = [centres[leaf] @ query for leaf in tree.best_first(query)]
        assert len(near) == tree.leaves
        assert (np.diff(near) < 1e-9).all()


def test_odd_rows(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (2, [0.5, 0.5]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [1.0, None]), (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (9, [1.0, 2.0, 3.0]), (None, [1.0, 1.0])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, leaf string")
    assert by_query(vector_tree.nearest(frame, frame.where("vec_id = 1")).collect()) == {1: [(2, 0.5), (2, 0.5)]}
    assert vector_tree.nearest(frame.limit(0), frame).count() == 0
    assert vector_tree.nearest(frame.where("vec_id = 5"), frame).count() == 0
