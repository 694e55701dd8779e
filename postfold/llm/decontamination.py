"""Find benchmark passages in training documents and remove the documents they spoil.

Each batch of documents is a shard with a suffix array over its words, kept only where the
next words all occur in the benchmark. Every benchmark suffix is looked up in it by binary
search; each hit is extended word by word into the longest verbatim match, which is returned
with its place. The benchmark is taken in blocks of bounded size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postfold.llm.columns import free_name

#: Words in a row that count as a copy; an item with fewer is matched as a whole.
WINDOW_WORDS = 13
#: Characters of benchmark text that are broadcast at once.
BLOCK_CHARS = 4_000_000
#: ASCII letters lower-cased, digits kept, other ASCII turned into spaces; bytes of other characters stay.
WORD_BYTES = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
MATCHES = "array<struct<start:int,words:int,item:string>>"


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and non-ASCII characters."""
    return text.encode().translate(WORD_BYTES).split() if text else []


class Suffixes:
    """The suffixes of a block of benchmark items, grouped by how many words a copy must have.

    The items' words stand one after another as numbers, with a -1 behind each item.
    """

    def __init__(self, items: list[tuple[str, str]]):
        self.codes: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        numbered = [np.array([*(self.codes.setdefault(w, len(self.codes) + 1) for w in split_words(text)), -1], np.int32) for _, text in items]
        self.words = np.concatenate([*numbered, np.array([-1], np.int32)])
        lengths = np.array([len(own) - 1 for own in numbered], np.int64)
        begins = np.cumsum(lengths + 1) - lengths - 1
        self.by_width = {}
        for width in np.unique(np.minimum(lengths, WINDOW_WORDS)).tolist():
            if width:
                own = np.flatnonzero(np.minimum(lengths, WINDOW_WORDS) == width)
                counts = lengths[own] - width + 1
                places = np.arange(counts.sum()) + np.repeat(begins[own] - np.cumsum(counts) + counts, counts)
                keys = _keys(np.lib.stride_tricks.sliding_window_view(self.words, width)[places])
                order = np.argsort(keys, kind="stable")
                distinct, first = np.unique(keys[order], return_index=True)
                self.by_width[width] = distinct, np.append(first, len(order)), places[order], np.repeat(own, counts)[order]

    def matches(self, texts: list[str | None]) -> tuple[list[int], dict[int, list[tuple[int, int, str]]]]:
        """Word counts of the texts, and (start, words, item) of the longest matches by text.

        The matches of an item cover every window that the text has from it. Where several places
        of the item fit, the longest match counts.
        """
        split = [split_words(text) for text in texts]
        counts = [len(words) for words in split]
        begins = np.cumsum([0, *(n + 1 for n in counts)])
        codes = np.fromiter(map(self.codes.get, chain.from_iterable((*words, b" ") for words in split), repeat(0)), np.int32, begins[-1])
        ends = np.where(codes == 0, np.arange(len(codes)), len(codes))
        known = np.minimum.accumulate(ends[::-1])[::-1] - np.arange(len(codes))  # words from here on that the benchmark has
        found = defaultdict(list)
        for width, (keys, first_place, places, items) in self.by_width.items():
            array = np.flatnonzero(known >= width)
            if not len(array):
                continue
            suffixes = _keys(np.lib.stride_tricks.sliding_window_view(codes, width)[array])
            order = np.argsort(suffixes, kind="stable")
            array, suffixes = array[order], suffixes[order]
            first, last = np.searchsorted(suffixes, keys), np.searchsorted(suffixes, keys, "right")
            hits = defaultdict(list)  # by text and item: where a window begins, and in which places the item has it
            for hit in np.flatnonzero(last > first):
                there = slice(first_place[hit], first_place[hit + 1])
                own, start = np.unique(items[there], return_index=True)  # places are in order of items
                by_item = list(zip(own.tolist(), np.split(places[there], start[1:]), strict=True))
                for at in array[first[hit] : last[hit]].tolist():
                    text = int(np.searchsorted(begins, at, "right")) - 1
                    for item, where in by_item:
                        hits[text, item].append((at, where))
            for (text, item), windows in hits.items():
                covered = 0
                for at, where in sorted(windows, key=lambda window: window[0]):
                    if at + width > covered:
                        length = max(self._common(codes, at, int(known[at]), place) for place in where.tolist())
                        covered = at + length
                        found[text].append((at - int(begins[text]), length, self.names[item]))
        return counts, found

    def _common(self, codes: np.ndarray, at: int, most: int, place: int) -> int:
        """How many words the text at ``at`` shares with the benchmark at ``place``."""
        own = self.words[place : place + most]
        apart = codes[at : at + len(own)] != own
        return int(np.argmax(apart)) if apart.any() else len(own)


def _keys(windows: np.ndarray) -> np.ndarray:
    """Rows of word codes as byte strings that sort alike."""
    return np.ascontiguousarray(windows, ">i4").view(f"S{4 * windows.shape[1]}").ravel()


def find_matches(docs: DataFrame, benchmark: DataFrame, n_words: str = "n_words", matches: str = "matches") -> DataFrame:
    """``docs`` with each text's word count and its verbatim matches with ``benchmark`` (item_id, text).

    A match is (start, words, item), in words from 0. A null text has no words, an item without
    words or id is skipped, and an empty benchmark matches nothing. Columns of ``docs`` with the added names
    are replaced; the others are kept.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").dropna().distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    out = docs.drop(n_words, matches).withColumns({n_words: F.lit(0).cast("bigint"), matches: F.array().cast(MATCHES)})
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k)
        shared = spark.sparkContext.broadcast([tuple(row) for row in block.collect()])

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            suffixes = Suffixes(shared.value)
            for batch in batches:
                counts, found = suffixes.matches(batch["text"].to_pylist())
                before = batch[matches].to_pylist() if blocks > 1 else repeat([], len(counts))
                rows = [[*old, *({"start": s, "words": n, "item": i} for s, n, i in found.get(at, ()))] for at, old in enumerate(before)]
                columns = dict(zip(batch.schema.names, batch.columns, strict=True))
                columns[n_words] = pa.array(counts, pa.int64())
                columns[matches] = pa.array(rows, pa.list_(pa.struct({"start": pa.int32(), "words": pa.int32(), "item": pa.string()})))
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

        out = out.mapInArrow(search, out.schema)
    return out


def words_hit(matches: Column) -> Column:
    """How many words lie inside any match."""

    def step(state: Column, match: Column) -> Column:
        end = match["start"] + match["words"]
        new = F.greatest(end - F.greatest(match["start"], state["end"]), F.lit(0))
        return F.struct(F.greatest(end, state["end"]).alias("end"), (state["hit"] + new).alias("hit"))

    none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit"))
    return F.aggregate(F.array_sort(matches), none, step, lambda state: state["hit"]).cast("bigint")


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words are copied from the benchmark."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The ``docs`` of which less than a twentieth is copied from ``benchmark``."""
    words, matches = free_name(docs, "benchmark_words"), free_name(docs, "benchmark_matches")
    marked = find_matches(docs, benchmark, words, matches)
    return marked.where(~is_contaminated(words_hit(F.col(matches)), F.col(words))).select(*docs.columns)


def contamination_report(spark, base_dir: str) -> DataFrame:
    """Per document, how much of it the ``benchmark`` table has and from which items."""
    docs, benchmark = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    items = F.array_sort(F.array_distinct("matches.item"))
    return (
        find_matches(docs.select("doc_id", "text"), benchmark)
        .select("doc_id", "n_words", words_hit(F.col("matches")).alias("n_hit"), items.alias("items"), "matches")
        .select(
            "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
            is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"), F.coalesce(F.array_max("matches.words"), F.lit(0)).alias("longest_match"),
        )
    )
