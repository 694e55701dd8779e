"""Draw documents that resemble a target collection, by importance resampling.

Every text is taken as a bag of single words and word pairs, hashed into a fixed number of
buckets. A bucket's gain tells how much likelier the target is to use it than the documents are.
A document's weight is the mean gain of its features, and a random number of its own (Gumbel
noise) turns the highest weights into a weighted draw without replacement.

In a task, the features of a block of texts are interned in an open-addressed table held in NumPy
arrays: each different feature has one slot with its bucket and count, every occurrence knows its
slot, and the gains are gathered through these slot numbers.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postfold.llm.decontamination import split_words
from postfold.workspace import Workspace

BUCKETS = 10_000
#: Shorter documents are never drawn.
LEAST_WORDS = 20
#: Words of which the features are interned together.
BLOCK_WORDS = 100_000


class FeatureTable:
    """The different features of a block: linear probing by xxHash64, and equal only if the bytes are."""

    def __init__(self, features: Sequence[bytes], buckets: int = BUCKETS):
        keys = np.fromiter(map(xxhash.xxh64_intdigest, features), np.uint64, len(features))
        held = np.fromiter(features, object, len(features))
        size = 1 << (2 * len(features)).bit_length()
        owner = np.full(size, -1)  # the first occurrence of the feature in each slot
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)  # by occurrence
        waiting = np.arange(len(features))
        while len(waiting):
            slot = self.slots[waiting]
            free = owner[slot] < 0
            owner[slot[free]] = waiting[free]  # of several that want a slot, one stays
            there = owner[slot]
            same = keys[there] == keys[waiting]
            same[same] = (held[there[same]] == held[waiting[same]]).astype(bool)
            waiting = waiting[~same]
            self.slots[waiting] = (self.slots[waiting] + 1) & (size - 1)
        used = np.flatnonzero(owner >= 0)
        self.counts = np.bincount(self.slots, minlength=size)
        self.buckets = np.zeros(size, np.int64)
        self.buckets[used] = np.fromiter(map(zlib.crc32, held[owner[used]]), np.int64, len(used)) % buckets

    def bucket_counts(self, buckets: int = BUCKETS) -> np.ndarray:
        return np.bincount(self.buckets, self.counts, buckets).astype(np.int64)

    def gains(self, by_bucket: np.ndarray) -> np.ndarray:
        """The gain of every occurrence."""
        return by_bucket[self.buckets][self.slots]


def blocks(texts: Sequence[str | None], counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """The features of ``texts`` in blocks of bounded size: rows of ``texts``, how many features each has here, and these.

    Writes each text's number of words to ``counts``. A long text is dealt to several blocks.
    """
    rows, lengths, features = [], [], []
    for row, text in enumerate(texts):
        words = split_words(text)
        counts[row] = len(words)
        for at in range(0, len(words), BLOCK_WORDS):
            own = words[at : at + BLOCK_WORDS]
            pairs = [b"%b %b" % pair for pair in zip(own, words[at + 1 : at + BLOCK_WORDS + 1], strict=False)]
            features += own
            features += pairs
            rows.append(row)
            lengths.append(len(own) + len(pairs))
            if len(features) >= 2 * BLOCK_WORDS:
                yield np.array(rows), np.array(lengths), features
                rows, lengths, features = [], [], []
    if features:
        yield np.array(rows), np.array(lengths), features


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the ``text`` column fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, features in blocks(batch["text"].to_pylist(), np.zeros(len(batch), np.int64)):
                total += FeatureTable(features, buckets).bucket_counts(buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()  # a row per bucket
    found = np.zeros(buckets, np.int64)
    found[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return found


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of both collections' bucket shares, with one occurrence added everywhere."""
    rest, wanted, buckets = int(documents.sum()), int(target.sum()), len(documents)
    ratios = ((t + 1) * (rest + buckets) / ((s + 1) * (wanted + buckets)) for s, t in zip(documents.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight (the floored mean gain; 0 without features) of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)  # one number per bucket

    def mean_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n, total = np.zeros((3, len(batch)), np.int64)
            for rows, lengths, features in blocks(batch["text"].to_pylist(), words):
                own = FeatureTable(features, len(gains)).gains(shared.value)
                np.add.at(total, rows, np.add.reduceat(own, np.cumsum(lengths) - lengths))
                np.add.at(n, rows, lengths)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, (words, n, total // np.maximum(n, 1)))], names=["doc_id", "n_words", "n_features", "weight"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(mean_gains, f"doc_id {id_type}, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on the id and the seed alone."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("bigint") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, least_words: int = LEAST_WORDS) -> DataFrame:
    """Draw ``percent`` of the ``docs`` (doc_id, text) with ``least_words`` or more, in favour of those like ``target`` (text).

    Returns every row's doc_id, n_features, weight, score and rank: 1, 2, 3... for those drawn,
    by falling score and then by id; null for all others. Null and empty texts have no features.
    Repeated rows are documents of their own with equal scores. Without a target text, or
    without documents, all works the same with counts of 0.
    """
    work = Workspace.new(docs.sparkSession, "importance")
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = weigh(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    scored = work.stage(scored, "scored")
    able = scored.where(F.col("n_words") >= least_words)
    # scores are whole thousandths of logarithms, so there are some ten thousand different ones at most
    times = able.groupBy("score").agg(F.count("*").alias("times"))
    falling = Window.orderBy(F.desc("score"))
    higher = times.select("score", (F.sum("times").over(falling) - F.col("times")).alias("higher"))
    place = F.row_number().over(Window.partitionBy("score").orderBy("doc_id")) + F.col("higher")
    drawn = able.count() * percent // 100
    ranked = able.join(higher, "score").withColumn("place", place).withColumn("rank", F.when(F.col("place") <= drawn, F.col("place")))
    return ranked.unionByName(scored.where(F.col("n_words") < least_words), allowMissingColumns=True).select("doc_id", "n_features", "weight", "score", F.col("rank").cast("bigint").alias("rank"))


def resampling_report(spark, base_dir: str) -> DataFrame:
    """The quarter of the ``documents`` table drawn to resemble the ``benchmark`` table, and the scores of all documents."""
    docs, benchmark = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, benchmark)
