"""The backoff model against a plain-Python version. Short texts are made up for the tests."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from postfold.llm import katz_model


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def plain_scores(texts, training, order):
    """Base and backoff scores with dictionaries of all sequences. A text's first token follows "start"."""
    counts = [Counter() for _ in range(order + 1)]  # by length
    for text in training:
        own = tokens(text)
        for n in range(1, order + 1):
            counts[n].update(sequence(own, at, n) for at in range(len(own)))
    total, factors = sum(counts[1].values()), [katz_model.discounts(Counter(c.values())) for c in counts]
    follow = [defaultdict(list) for _ in range(order + 1)]
    for n in range(1, order + 1):
        for seq in counts[n]:
            follow[n][seq[:-1]].append(seq)

    @cache
    def chance(seq):
        n, history = len(seq), seq[:-1]
        if n == 0:
            return 1.0
        before = sum(counts[n][s] for s in follow[n][history]) + 0.5
        own = counts[n][seq]
        if own:
            return factors[n][min(own, 6)] * own / before
        kept = sum(chance(s) for s in follow[n][history])
        lower = sum(chance(s[1:]) for s in follow[n][history]) if n > 1 else 0
        return (1 - kept) / (1 - lower) * (chance(seq[1:]) if n > 1 else 1)

    for history in list(follow[order])[:50]:  # exactly normalised
        assert sum(chance((*history, w)) for (w,) in counts[1]) + chance((*history, "never seen")) == pytest.approx(1)
    for text in texts:
        own = tokens(text)
        base = sum(math.log10((counts[1][(w,)] + 0.5) / (total + 0.5 * (len(counts[1]) + 1))) for w in own)
        yield len(own), sum(counts[1][(w,)] > 0 for w in own), total, base, sum(math.log10(chance(sequence(own, at, order))) for at in range(len(own)))


def sequence(own, at, n):
    """The token at ``at`` behind the n - 1 before it."""
    return tuple(own[k] if k >= 0 else "start" for k in range(at - n + 1, at + 1))


@pytest.mark.parametrize(("order", "tokens_at_once"), [(1, 10**6), (2, 10**6), (2, 70), (3, 10**6), (3, 90)])
def test_scores_equal_plain_model(spark, monkeypatch, order, tokens_at_once):
    """Also with many blocks and shards, where frequent histories are spread."""
    monkeypatch.setattr(katz_model, "BLOCK_TOKENS", tokens_at_once)
    monkeypatch.setattr(katz_model, "SHARD_TOKENS", tokens_at_once)
    rng = random.Random(order)
    vocabulary = [f"w{k}" for k in range(40)]
    training = [" ".join(rng.choices(vocabulary, weights=[k**2 for k in range(1, 41)], k=30)) for _ in range(60)]
    texts = [*training[:5], "W1 w2\tw3", "w1 never w2 seen w40 w39 w40", None, "", " \n", "w40 " * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r[0]: tuple(r[1:]) for r in katz_model.score_texts(docs, spark.createDataFrame([(t,) for t in training], "text string"), order).collect()}
    for doc, want in enumerate(plain_scores(texts, training, order)):
        assert got[doc] == pytest.approx(want, rel=1e-5)


def test_held_out_texts(spark, data_root):
    rows = katz_model.model_report(spark, os.path.join(data_root, "sf0.01")).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 1) for r in rows)
    held = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in held) > 0.9 * sum(r["base_score"] for r in held)
    assert sum(r["score"] > r["base_score"] for r in held) > 0.9 * len(held)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b", 1), (2, None, 1), (3, "a b", 2), (3, "a b", 2)], "doc_id long, text string, key long")
    rows = katz_model.score_texts(docs, docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in rows) == [(0, 3), (2, 1), (3, 3), (3, 3)]
    assert all(r["n_known"] == 0 and r["train_tokens"] == 0 and r["score"] == 0 for r in katz_model.score_texts(docs, docs.limit(0)).collect())
    assert katz_model.score_texts(docs.limit(0), docs).count() == 0
