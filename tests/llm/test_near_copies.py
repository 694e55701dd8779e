"""Near-copy groups against a comparison of all pairs. Texts are made up for the tests."""

import os
import random
import re

import numpy as np
import pytest

from postfold.llm import near_copies


def plain_groups(texts):
    sets = {}
    for doc, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    holders = {}
    for doc, own in sets.items():
        for s in own:
            holders.setdefault(s, []).append(doc)
    group = {doc: doc for doc in texts}

    def find(doc):
        while group[doc] != doc:
            doc = group[doc]
        return doc

    for doc, own in sets.items():
        for other in {o for s in own for o in holders[s] if o < doc}:
            common = len(own & sets[other])
            if 100 * common >= 75 * (len(own) + len(sets[other]) - common):
                low, high = sorted((find(doc), find(other)))
                group[high] = low
    return {doc: (len(sets[doc]), find(doc)) for doc in texts}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_groups_equal_all_pairs(spark, data_root, name):
    docs = spark.read.parquet(os.path.join(data_root, name, "documents.parquet")).select("doc_id", "text")
    want = plain_groups({r["doc_id"]: r["text"] for r in docs.collect()})
    assert {r[0]: tuple(r[1:]) for r in near_copies.near_copies(docs).collect()} == want
    assert sum(doc != group for doc, (_, group) in want.items()) > 20


def test_groups_of_edited_copies(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TILE", 20)
    rng = random.Random(5)
    words = [f"w{k}" for k in range(3000)]
    passage = rng.choices(words, k=60)
    texts = {}
    for base in range(12):
        size = rng.choice([3, 7, 12, 40, 150, 400])
        original = rng.choices(words, k=size) + passage * (base % 3 == 0)
        for _ in range(15):
            copy = [rng.choice(words) if rng.random() < 0.03 else w for w in original]
            texts[len(texts)] = " ".join(copy)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r[0]: tuple(r[1:]) for r in near_copies.near_copies(frame).collect()} == plain_groups(texts)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (None, "a b c", "x"), (None, "a b c", "x"), (5, "A b C", None), (6, "a b\tc", "x"), (7, "a b", "x"), (9, "q r s t u v", "x"), (9, "q r s t u v", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    got = sorted(map(tuple, near_copies.near_copies(docs).where("doc_id is not null").collect()))
    assert got == [(1, 0, 1), (2, 0, 2), (3, 0, 3), (5, 1, 5), (6, 1, 5), (7, 1, 7), (9, 2, 9), (9, 2, 9)]
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 0, 1, 2, 3, 5, 7, 9]
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_sketch_distance_never_exceeds_difference():
    rng = np.random.default_rng(3)
    for n in (1, 5, 130, 1000):
        common = rng.integers(0, 2**63, n, np.uint64)
        sets = [np.unique(np.concatenate([common, rng.integers(0, 2**63, n // 4, np.uint64)])) for _ in range(2)]
        sketches = [near_copies.parity_sketch(s) for s in sets]
        both = near_copies.folded(sketches, min(map(len, sketches)))
        assert np.bitwise_count(both[0] ^ both[1]).sum() <= len(np.setxor1d(*sets))
