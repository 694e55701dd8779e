"""Group documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

Two sets that similar differ in at most a seventh of their joint size. The shingles of a set
are dealt to blocks by hash and XORed together there, so two sets have at most as many
differing blocks as they have differing shingles, and similar sets must agree on a block:
joining on the blocks of each size band finds them. Small sets have a block per shingle, and of
these the rarest are compared, so that a line in very many texts joins none of them. A parity sketch, in which each shingle
flips one bit, then discards most other pairs: its Hamming distance is never larger than the
true difference. What remains is verified on the sets themselves.

Equal sets are one node from the start. In a group of documents with the same block, first
only the pairs with its smallest and largest id are tested, which connects large groups of
copies; after that, only pairs that are not yet connected are left to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postfold.workspace import Workspace

SHINGLE_WORDS = 5
#: Sets smaller than this have a block for each shingle, of which a quarter must be compared.
SMALL_SET = 128
#: Blocks compared per size band. Similar sets agree on each with a chance of over two in five,
#: so all of them differ less than once in 10^11 pairs.
BLOCKS = 48
#: The most frequent shingles of small sets, which are compared last.
COMMON_SHINGLES = 1 << 16
#: Large groups are compared in tiles of so many documents, and so many rows are compared in one call.
TILE, CALL_ROWS = 2000, 20_000
#: The partners of one document are verified in so many groups.
SHARES = 256
#: Least width of a sketch, so that small sets of any size can be told apart.
LEAST_BITS = 256
REMEMBERED = 400_000
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, computed once per distinct word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes; a text with fewer than five words has one."""
    words = text.encode().lower().split() if text else []
    if 0 < len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    last = len(codes) - SHINGLE_WORDS + 1
    mixed = codes[: max(last, 0)].copy()
    for k in range(1, SHINGLE_WORDS if last > 0 else 0):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX + codes[k : last + k]
    return np.unique((mixed ^ (mixed >> np.uint64(32))) * MIX)


def block_keys(found: np.ndarray) -> np.ndarray:
    """Keys of which sets with a similarity of 0.75 share one, unless both are small."""
    n, keys = len(found), [found[:0]]
    top = n.bit_length() - 1
    for band in (top, top + 1):
        if band > top and 4 * n < 3 << band:  # no similar set is that large
            continue
        if 1 << band < SMALL_SET:
            continue
        # both sizes are below 2 << band, so the difference is below 4/7 of 1 << band
        block = (found >> np.uint64(20)) % np.uint64(3 << band >> 2)
        order = np.argsort(block, kind="stable")
        block, first = np.unique(block[order], return_index=True)
        value = np.bitwise_xor.reduceat(found[order], first)[:BLOCKS]
        keys.append((value ^ (block[:BLOCKS] << np.uint64(8)) ^ np.uint64(band)) * MIX)
    return np.unique(np.concatenate(keys))


def rarest_first(found: np.ndarray, common: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """As many shingles of a small set as must be compared: of two similar sets, each has one of the other's.

    That holds for any order that all sets share. Here the ``common`` shingles (sorted) come last, by ``rank``.
    """
    at = np.minimum(np.searchsorted(common, found), max(len(common) - 1, 0))
    last = np.where(common[at] == found, rank[at], -1) if len(common) else np.zeros(len(found), np.int64)
    return found[np.lexsort((found, last))[: len(found) // 4 + 1]]


def parity_sketch(found: np.ndarray) -> bytes:
    """One bit per place, flipped by every shingle that falls on it; at least twice as many places as shingles."""
    width = max(LEAST_BITS, 2 << (len(found) - 1).bit_length())
    return np.packbits((np.bincount((found & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1).astype(np.uint8)).tobytes()


def folded(sketches: list[bytes], width: int) -> np.ndarray:
    """Sketches as rows of ``width`` bytes; a wider one is folded by XORing its parts."""
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint8).reshape(-1, width), axis=0) for s in sketches])


def may_be_similar(distance: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether sets of ``sizes`` elements in all can have a Jaccard similarity of 0.75 with such a sketch distance."""
    return 7 * distance.astype(np.int64) <= sizes


def describe(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, a digest of the set, its block keys, the set itself if small, and its parity sketch."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, digests, keys, small, sketches = [], [], [], [], []
            for text in batch["text"]:
                found = shingles(text.as_py(), hashes)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                keys.append(block_keys(found).view(np.int64) if len(found) else [])
                small.append(found.view(np.int64) if len(found) < SMALL_SET else [])
                sketches.append(parity_sketch(found) if len(found) else b"")
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(small, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "digest", "keys", "small", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, digest binary, keys array<long>, small array<long>, sketch binary")


def class_keys(classes: DataFrame) -> DataFrame:
    """key and node of every set, of which two sets with a similarity of 0.75 share one."""
    small = classes.where(F.size("small") > 0)
    times = small.select(F.explode("small").alias("shingle")).groupBy("shingle").count().where("count > 1")
    often = times.orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES).toArrow()  # only the order of comparison depends on it
    common = often["shingle"].to_numpy().view(np.uint64)
    by_value = np.argsort(common)
    shared = classes.sparkSession.sparkContext.broadcast((common[by_value], (len(common) - np.arange(len(common)))[by_value]))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = [rarest_first(np.array(found, np.int64).view(np.uint64), *shared.value).view(np.int64) for found in batch["small"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(chosen, pa.list_(pa.int64()))], names=["node", "keys"])

    keys = classes.select("node", "keys").unionByName(small.select("node", "small").mapInArrow(choose, "node long, keys array<long>"))
    return keys.select(F.explode("keys").alias("key"), "node")


def near_copies(docs: DataFrame) -> DataFrame:
    """The group of every document: doc_id, n_shingles, component_id (the smallest id in its group).

    ``docs`` has doc_id and text. A null or blank text has no shingles and is alone, and so is
    a document without id. Repeated rows give a row each.
    """
    work = Workspace.new(docs.sparkSession, "near_copies")
    described = work.stage(describe(docs), "described")
    classes = described.where("doc_id is not null and n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("keys").alias("keys"), F.first("small").alias("small"), F.first("sketch").alias("sketch")
    )
    classes = work.stage(classes, "classes")
    keys = class_keys(classes)
    groups = keys.groupBy("key").agg(F.count("*").alias("members"), F.min("node").alias("low"), F.max("node").alias("high")).where("members > 1")
    shared = work.stage(keys.join(groups, "key"), "shared")

    sketches = classes.select("node", "n", "sketch")
    ends = shared.select(F.explode(F.array("low", "high")).alias("a"), F.col("node").alias("b")).where("a <> b")
    pairs = ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = work.stage(verified(work, docs, close_pairs(pairs, sketches), "first"), "first_links")
    joined = components(work, links, "first")

    named = shared.select("key", "node", "members").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = named.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least <> most").select("key")
    apart = work.stage(named.join(split, "key"), "apart")
    rest = work.stage(distant_pairs(apart, sketches).join(links, ["a", "b"], "left_anti"), "rest")
    if not rest.isEmpty():
        more = work.stage(verified(work, docs, rest, "second"), "second_links")
        joined = components(work, links.unionByName(more), "second")

    of_class = classes.select("digest", "node").join(joined, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    return described.select("doc_id", "n_shingles", "digest").join(of_class, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )


def close_pairs(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose sketches leave a similarity of 0.75 possible."""

    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for n, m, left, right in zip(batch["n"], batch["m"], batch["left"], batch["right"], strict=True):
                both = folded([left, right], min(len(left), len(right)))
                keep.append(may_be_similar(np.bitwise_count(both[0] ^ both[1]).sum(), n + m))
            yield batch.loc[np.array(keep, bool), ["a", "b"]]

    left = sketches.select(F.col("node").alias("a"), "n", F.col("sketch").alias("left"))
    right = sketches.select(F.col("node").alias("b"), F.col("n").alias("m"), F.col("sketch").alias("right"))
    return pairs.join(left, "a").join(right, "b").where("4 * least(n, m) >= 3 * greatest(n, m)").mapInPandas(test, "a long, b long")


def distant_pairs(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs (a < b) with the same key that are in different components and may be similar.

    A large group is cut into tiles, and each pair of tiles is compared on its own; small
    groups are compared many at a time.
    """
    tiles = F.ceil(F.col("members") / TILE)
    tile = F.pmod(F.xxhash64("node"), tiles)
    dealt = members.withColumns({"tile": tile, "other": F.explode(F.sequence(F.lit(0).cast("bigint"), tiles - 1))})
    dealt = dealt.select(F.xxhash64("key", F.least("tile", "other"), F.greatest("tile", "other")).alias("group"), "node", "component")
    calls = members.count() // CALL_ROWS + 1

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["group", "node"])
        group, node, component, n = (rows[c].to_numpy() for c in ("group", "node", "component", "n"))
        width, sketch, found = rows["sketch"].str.len().to_numpy(), rows["sketch"].to_numpy(), []
        bits = {w: (np.cumsum(width >= w) - 1, folded(sketch[width >= w].tolist(), w)) for w in np.unique(width)}
        first, step = np.arange(len(rows)), 1
        while len(first := first[first < len(rows) - step]) and len(first := first[group[first] == group[first + step]]):
            other = first + step
            apart = (component[first] != component[other]) & (4 * np.minimum(n[first], n[other]) >= 3 * np.maximum(n[first], n[other]))
            left, right = first[apart], other[apart]
            common = np.minimum(width[left], width[right])
            for w in np.unique(common):
                at, table = bits[w]
                a, b = left[common == w], right[common == w]
                near = may_be_similar(np.bitwise_count(table[at[a]] ^ table[at[b]]).sum(axis=1), n[a] + n[b])
                found.append(np.stack([node[a[near]], node[b[near]]], axis=1))
            step += 1
        return pd.DataFrame(np.concatenate(found) if found else np.zeros((0, 2), np.int64), columns=["a", "b"]).drop_duplicates()

    call = F.pmod("group", F.lit(calls)).alias("call")
    return dealt.join(sketches, "node").groupBy(call).applyInPandas(compare, "a long, b long").where("a <> b").distinct()


def verified(work: Workspace, docs: DataFrame, pairs: DataFrame, name: str) -> DataFrame:
    """The ``pairs`` of documents whose sets have a Jaccard similarity of 0.75 or more."""
    pairs = work.stage(pairs, f"{name}_pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [shingles(text.as_py(), hashes).view(np.int64) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(pa.int64()))], names=["node", "found"])

    texts = docs.select("doc_id", "text").where("text is not null").join(wanted, "doc_id", "left_semi")
    sets = work.stage(texts.mapInArrow(collect, "node long, found array<long>"), f"{name}_sets").dropDuplicates(["node"])
    both = with_set(with_set(pairs, sets, "a", "b", "left"), sets, "b", "a", "right")
    common = F.size(F.array_intersect("left", "right"))
    return both.select("a", "b", common.alias("common"), (F.size("left") + F.size("right")).alias("sizes")).where("100 * common >= 75 * (sizes - common)").select("a", "b")


def with_set(pairs: DataFrame, sets: DataFrame, node: str, partner: str, name: str) -> DataFrame:
    """``pairs`` with the set of their ``node`` added.

    A document with very many partners has them dealt to SHARES groups, each with its own copy
    of the set, so that no task gets them all; one with a single partner has a single copy.
    """
    dealt = pairs.withColumn("share", F.pmod(F.xxhash64(partner), F.lit(SHARES)))
    copies = dealt.select(node, "share").distinct().join(sets.select(F.col("node").alias(node), F.col("found").alias(name)), node)
    return dealt.join(copies, [node, "share"]).drop("share")


def components(work: Workspace, links: DataFrame, name: str) -> DataFrame:
    """The smallest node that each linked node (a, b) reaches: node, component."""
    ways = work.stage(links.union(links.select("b", "a")).toDF("node", "next"), f"{name}_ways")
    nodes = work.stage(ways.groupBy("node").agg(F.least("node", F.min("next")).alias("component")), f"{name}_step0")
    total, step = None, 0
    while (now := nodes.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]) != total:
        total, step = now, step + 1
        near = ways.join(nodes.withColumnRenamed("node", "next"), "next").groupBy("node").agg(F.min("component").alias("near"))
        far = nodes.select(F.col("node").alias("component"), F.col("component").alias("far"))
        nodes = work.stage(nodes.join(near, "node").join(far, "component").select("node", F.least("near", "far").alias("component")), f"{name}_step{step}")
    return nodes


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id; rows without id all stay.

    Rows that share an id are taken as copies of one document, and one of them stays.
    """
    groups = near_copies(docs).where("doc_id is not null")
    spare = groups.where("doc_id <> component_id").select("doc_id").distinct()
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    left = docs.join(spare, "doc_id", "left_anti")
    once = left.join(repeated, "doc_id", "left_anti")
    return once.unionByName(left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns)


def copy_report(spark, base_dir: str) -> DataFrame:
    """The group of near copies of every document in the ``documents`` table."""
    return near_copies(spark.read.parquet(f"{base_dir}/documents.parquet"))
