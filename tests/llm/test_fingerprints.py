"""Fingerprints against sets of shingles held in plain Python. All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from postfold.llm import fingerprints

RNG = random.Random(11)
WORDS = [f"w{k}" for k in range(5000)]


def prose(n):
    return " ".join(RNG.choices(WORDS, k=n))


def shingles(text):
    words = text.lower().split()
    return {tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))} if words else set()


def test_containment_between_unequal_texts(spark):
    long = prose(20_000)
    parts = [" ".join(long.split()[at : at + 800]) for at in range(0, 16_000, 4000)]
    pairs = [(part + " " + prose(800 * k), long) for k, part in enumerate(parts)]
    frame = spark.createDataFrame(pairs, "part string, whole string")
    got = frame.select(fingerprints.containment(*(fingerprints.fingerprint(F.col(c)) for c in ("part", "whole")))).collect()
    for (part, whole), (estimate,) in zip(pairs, got, strict=True):
        truth = len(shingles(part) & shingles(whole)) / len(shingles(part))
        assert estimate == pytest.approx(truth, abs=0.08)


def test_a_quarter_of_the_shingles_is_kept(spark):
    text = prose(40_000)
    [(kept,)] = spark.createDataFrame([(text,)], "text string").select(F.size(fingerprints.fingerprint(F.col("text")))).collect()
    assert kept == pytest.approx(len(shingles(text)) / 4, rel=0.05)


def test_merging_parts(spark):
    """Texts cut at a boundary of five words share their shingles with the whole when the cut is covered twice."""
    texts = [prose(n) for n in (6, 12, 40, 700)]
    rows = [(t, " ".join(t.split()[: len(t.split()) // 2 + 4]), " ".join(t.split()[len(t.split()) // 2 :])) for t in texts]
    whole, left, right = (fingerprints.fingerprint(F.col(c)) for c in ("whole", "left", "right"))
    frame = spark.createDataFrame(rows, "whole string, left string, right string")
    assert all(a == b for a, b in frame.select(whole, fingerprints.merged(left, right)).collect())


def test_odd_texts(spark):
    texts = [None, "", " \n\t", "one", "One  two", "one two", "a b c d e f", "A b\tc d e f ", "x " * 5000]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").select(fingerprints.fingerprint(F.col("text"))).collect()]
    assert found[:3] == [[], [], []]
    assert [len(f) for f in found[3:6]] == [1, 1, 1] and found[4] == found[5] != found[3]
    assert found[6] == found[7] and len(found[8]) == 1
    empty, some = F.array().cast("array<bigint>"), F.array(F.lit(1), F.lit(2)).cast("array<bigint>")
    row = spark.range(1).select(fingerprints.likeness(empty, empty), fingerprints.likeness(empty, some), fingerprints.likeness(some, some), fingerprints.as_text(some)).first()
    assert tuple(row) == (1.0, 0.0, 1.0, "1.2")
