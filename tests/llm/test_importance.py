"""The weighted draw against a plain version. Short texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

from postfold.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def features(text):
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def bucket(feature):
    return zlib.crc32(feature.encode()) % 10_000


def plain_draw(docs, target):
    """{(id, n_features, weight, score, rank)} for unique ids."""
    rest, wanted = (Counter(bucket(f) for text in texts for f in features(text)[1]) for texts in (docs.values(), target))
    s, t = rest.total(), wanted.total()
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((rest[b] + 1) * (t + 10_000)))) for b in range(10_000)]
    scored, able = {}, []
    for doc, text in docs.items():
        words, found = features(text)
        weight = sum(gains[bucket(f)] for f in found) // len(found) if found else 0
        chance = (int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        scored[doc] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance))))
        if words >= 20:
            able.append((-scored[doc][2], doc))
    ranks = {doc: k + 1 for k, (_, doc) in enumerate(sorted(able)[: 25 * len(able) // 100])}
    return {(doc, *row, ranks.get(doc)) for doc, row in scored.items()}


def test_draw_equals_plain_version(spark, data_root):
    base = os.path.join(data_root, "odd")
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    target = [r["text"] for r in spark.read.parquet(f"{base}/benchmark.parquet").collect()]
    assert {tuple(r) for r in importance.resampling_report(spark, base).collect()} == plain_draw(docs, target)


def test_likely_documents_are_drawn(spark):
    rng = random.Random(4)
    docs = {k: " ".join(rng.choices(["goal", "match", "team", "player"] if k % 4 == 0 else ["stock", "bond", "yield", "price"], k=60)) for k in range(400)}
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    target = spark.createDataFrame([(docs[0],), (docs[4],)], "text string")
    drawn = [r["doc_id"] for r in importance.resample(frame, target).where("rank is not null").collect()]
    assert len(drawn) == 100
    assert sum(doc % 4 == 0 for doc in drawn) > 75  # a quarter would be by chance


def test_long_texts_are_cut_without_losing_pairs(monkeypatch):
    monkeypatch.setattr(importance, "BLOCK_WORDS", 7)
    rng = random.Random(6)
    texts = [" ".join(rng.choices("abcdef", k=n)) for n in (0, 1, 6, 7, 8, 50)] + [None]
    counts, found, n = importance.np.zeros(len(texts), int), Counter(), Counter()
    for rows, lengths, own in importance.blocks(texts, counts):
        found.update(own)
        for row, length in zip(rows.tolist(), lengths.tolist(), strict=True):
            n[row] += length
    assert found == Counter(f.encode() for text in texts for f in features(text)[1])
    assert [(n[k], counts[k]) for k in range(len(texts))] == [(len(features(t)[1]), features(t)[0]) for t in texts]


def test_equal_hashes_stay_apart(monkeypatch):
    monkeypatch.setattr(importance.xxhash, "xxh64_intdigest", lambda feature: len(feature))
    table = importance.FeatureTable([b"ab", b"cd", b"ab", b"c", b"cd", b"ef"])
    assert len(set(table.slots.tolist())) == 4
    assert table.counts[table.slots].tolist() == [2, 2, 2, 1, 2, 1]


def test_odd_rows(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(None, text, 1), (1, None, 1), (2, "", 1), (3, text, 1), (3, text, 1), (4, text, 2)], "doc_id long, text string, score long")
    nothing = spark.createDataFrame([], "text string")
    rows = importance.resample(docs, nothing, percent=100).collect()
    assert sorted(r["rank"] or 0 for r in rows) == [0, 0, 1, 2, 3, 4]
    assert all((r["n_features"], r["rank"]) == (0, None) for r in rows if r["doc_id"] in (1, 2))
    assert importance.resample(docs.limit(0), docs).count() == 0
