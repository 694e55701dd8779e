"""Score texts with a Katz backoff model learned from the corpus.

A word is predicted from the words before it. Sequences that were seen have a probability of their
own, lowered by Good-Turing discounts; for all others the model backs off to a shorter history,
with a weight that makes the probabilities after every history add up to one. Words that never
occurred share the mass that the discounts leave over.

Texts are read once, into blocks of numbered words. For each length of sequence, a block asks for
the counts of its different sequences. The requests are dealt to shards by history, each shard
adds up what all blocks learned, and answers with counts in the order of the request. No sequence
is dropped or merged with others, and a sequence that stands everywhere is asked for once a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postfold.workspace import Workspace

#: Words that predict the next one, and that one.
ORDER = 2
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Kept back from every history, so that something is left for what is unseen.
RESERVE = 0.5
END = b" "  # no word is a space
#: Tokens of a block, and those of which one shard holds the counts.
BLOCK_TOKENS, SHARD_TOKENS = 1_000_000, 3_000_000
#: A history with more tokens than so many average shards hold is spread over all shards.
LARGE_SHARE = 2

BLOCK = "block long, doc_id array<long>, scored binary, learned binary, lengths binary, codes binary, words binary"
REQUEST = "shard long, block long, keys binary, changes binary, histories binary, learned binary, codes binary, lower binary"
ANSWER = (
    "shard long, block long, counts binary, few binary, lower binary, "
    "times array<long>, frequent array<long>, spread array<struct<history:long,few:array<long>,lower:double>>"
)
SCORES = "doc_id long, n_tokens long, n_known long, base double, score double"


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes: the first byte of each, then the second of each, since neighbours are alike in some."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(raw.T).view(kind).ravel()


def mixed(keys: np.ndarray) -> np.ndarray:
    """64-bit numbers spread evenly."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def discounts(times: dict[int, int]) -> np.ndarray:
    """Katz's discount by count, from how many types occur so many times; 1 above DISCOUNTED.

    Where the counts are too few for Good-Turing's estimate, half an occurrence is taken off.
    """
    found = np.ones(DISCOUNTED + 2)
    shared = (DISCOUNTED + 1) * times.get(DISCOUNTED + 1, 0) / max(times.get(1, 0), 1)
    for r in range(1, DISCOUNTED + 1):
        turing = (r + 1) * times.get(r + 1, 0) / (r * max(times.get(r, 0), 1))
        factor = (turing - shared) / (1 - shared) if shared < 1 else 0
        found[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return found


class Numbers(dict):
    """Numbers words in the order of their first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def read_blocks(texts: DataFrame) -> DataFrame:
    """``texts`` (doc_id, text, learned, scored) as blocks of numbered tokens; each text's words and then an end."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        rows, codes, numbers, tokens = [], [], Numbers(), 0
        for batch in batches:
            for doc_id, text, learned, scored in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "learned", "scored")), strict=True):
                words = (*text.encode().lower().split(), END) if text else (END,)
                codes.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                rows.append((doc_id, scored, learned, len(words)))
                tokens += len(words)
                if tokens >= BLOCK_TOKENS:
                    yield whole(block, rows, codes, numbers)
                    block, rows, codes, numbers, tokens = block + 1, [], [], Numbers(), 0
        if rows:
            yield whole(block, rows, codes, numbers)

    def whole(block: int, rows: list[tuple], codes: list[np.ndarray], numbers: Numbers) -> pa.RecordBatch:
        ids, scored, learned, lengths = zip(*rows, strict=True)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
        packed = map(pack, (np.array(scored, bool), np.array(learned, bool), np.array(lengths, np.int64), np.concatenate(codes), hashes))
        return as_batch(BLOCK, [[block], pa.array([ids], pa.list_(pa.int64())), *([p] for p in packed)])

    return texts.select("doc_id", "text", "learned", "scored").mapInArrow(read, BLOCK)


def as_batch(schema: str, columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=[c.split()[0] for c in schema.split(", ")])


@dataclass
class Level:
    """What every task knows about the sequences of one length."""

    shards: int
    spread: np.ndarray  # mixed keys of the histories that are spread over all shards, sorted
    factors: np.ndarray | None = None  # discounts by count, once all is counted
    few: np.ndarray | None = None  # by spread history, how many words follow once, twice...
    lower: np.ndarray | None = None  # by spread history, what the shorter history gives the words that follow

    def limits(self) -> np.ndarray:
        """The smallest key of every shard."""
        return np.array([(k << 64) // self.shards for k in range(self.shards)], np.uint64)


class Sequences:
    """The different sequences of a block, sorted by key. Those with one history are neighbours, unless it is spread."""

    def __init__(self, history: np.ndarray, word: np.ndarray, level: Level):
        own = mixed(history * np.uint64(0xD6E8FEB86659FD93) + word)
        history = mixed(history)
        near = history & np.uint64(0xFFFFFF << 40) | own >> np.uint64(24)
        self.keys = np.where(np.isin(history, level.spread), own, near)
        self.distinct, self.first, self.place = np.unique(self.keys, return_index=True, return_inverse=True)
        self.history = history[self.first]
        self.bounds = np.append(np.searchsorted(self.distinct, level.limits()), len(self.distinct))

    def requests(self, learned: np.ndarray, lower: np.ndarray) -> Iterator[tuple]:
        """For each shard: keys, histories, occurrences to learn, and the probabilities after the shorter history."""
        times = np.bincount(self.place, learned, len(self.distinct)).astype(np.int32)
        lower = lower[self.first].astype(np.float32)
        for shard in np.flatnonzero(np.diff(self.bounds)).tolist():
            part = slice(*self.bounds[shard : shard + 2])
            history = self.history[part]
            changes = np.append(True, history[1:] != history[:-1])
            values, codes = np.unique(lower[part], return_inverse=True)  # many words have the same
            steps = np.diff(self.distinct[part], prepend=np.uint64(0))
            short = history[changes] ^ self.distinct[part][changes]  # most begin like their keys
            yield shard, *map(pack, (steps, changes, short, times[part], codes.astype(np.uint32), values))

    def chances(self, answers: list[dict], level: Level, before: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and probability of every token, given the count of its history and the probability after the shorter one."""
        counts, freed, taken = np.zeros(len(self.distinct), np.int64), np.zeros(len(self.distinct)), np.zeros(len(self.distinct))
        given_up = (1 - level.factors[1:-1]) * np.arange(1, DISCOUNTED + 1)
        for row in answers:
            start, end = self.bounds[row["shard"] : row["shard"] + 2]
            counts[start:end] = unpack(row["counts"], np.int32)
            unseen = start + np.flatnonzero(counts[start:end] == 0)
            _, asked = np.unique(self.history[unseen], return_inverse=True)
            freed[unseen] = (unpack(row["few"], np.int32).reshape(-1, DISCOUNTED) @ given_up)[asked]
            taken[unseen] = unpack(row["lower"], np.float64)[asked]
        if len(level.spread):
            at = np.minimum(np.searchsorted(level.spread, self.history), len(level.spread) - 1)
            everywhere = level.spread[at] == self.history
            freed[everywhere], taken[everywhere] = (level.few @ given_up)[at[everywhere]], level.lower[at[everywhere]]
        count = counts[self.place]
        seen = level.factors[np.minimum(count, DISCOUNTED + 1)] * count
        weight = (RESERVE + freed[self.place]) / np.maximum(1 - taken[self.place], 1e-12)
        return count, np.where(count > 0, seen, weight * lower) / (before + RESERVE)


class Block:
    """The tokens of some texts, and what is known of them so far."""

    def __init__(self, row: dict, tokens: int, texts: int):
        self.lengths = unpack(row["lengths"], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.word = unpack(row["words"], np.uint64)[unpack(row["codes"], np.int32)]
        self.learned = np.repeat(unpack(row["learned"], bool), self.lengths)
        self.texts, self.level = texts, 0
        self.history, self.before = np.zeros(len(self.word), np.uint64), np.full(len(self.word), tokens)
        self.chance, self.count, self.single = np.ones(len(self.word)), None, None

    def take(self, answers: list[dict], level: Level) -> None:
        """Go on to sequences that are one word longer."""
        found = Sequences(self.history, self.word, level)
        self.count, self.chance = found.chances(answers, level, self.before, self.chance)
        self.single = self.count if self.single is None else self.single
        self.history, self.before = self._moved(found.keys, START), self._moved(self.count, self.texts)

    def _moved(self, values: np.ndarray, first: int) -> np.ndarray:
        """The value of the token before; ``first`` at the beginning of a text."""
        moved = np.roll(values, 1)
        moved[self.starts] = first
        return moved


START = 1  # the history of a text's first token


def answer(table: pa.Table, level: Level, frequent: float) -> pa.Table:
    """Counts for every request to a shard, and a last row with what the shard knows of all sequences."""
    rows = table.to_pylist()
    keys = [np.cumsum(unpack(row["keys"], np.uint64), dtype=np.uint64) for row in rows]
    changes = [unpack(row["changes"], bool) for row in rows]
    history = np.concatenate([(unpack(row["histories"], np.uint64) ^ own[new])[np.cumsum(new) - 1] for row, own, new in zip(rows, keys, changes, strict=True)])
    learned = np.concatenate([unpack(row["learned"], np.int32) for row in rows])
    lower = np.concatenate([unpack(row["lower"], np.float32)[unpack(row["codes"], np.uint32)] for row in rows])
    distinct, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    counts = np.bincount(place, learned).astype(np.int64)
    seen = counts > 0
    known, of = np.unique(history[first][seen], return_inverse=True)
    few = np.stack([np.bincount(of[counts[seen] == r], minlength=len(known)) for r in range(1, DISCOUNTED + 1)], axis=1)
    below = np.bincount(of, lower[first][seen], len(known))

    found, end = [], 0
    for row, own in zip(rows, keys, strict=True):
        part, end = slice(end, end + len(own)), end + len(own)
        count = counts[place[part]]
        asked = np.unique(history[part][count == 0])
        at = np.minimum(np.searchsorted(known, asked), max(len(known) - 1, 0))
        there = known[at] == asked if len(known) else np.zeros(len(asked), bool)
        own_few, own_below = np.zeros((len(asked), DISCOUNTED), np.int32), np.zeros(len(asked))
        own_few[there], own_below[there] = few[at[there]], below[at[there]]
        found.append({"shard": row["shard"], "block": row["block"], "counts": pack(count.astype(np.int32)), "few": pack(own_few.ravel()), "lower": pack(own_below)})
    spread = np.flatnonzero(np.isin(known, level.spread))
    found.append({
        "shard": rows[0]["shard"],
        "times": [*(int((counts == r).sum()) for r in range(1, DISCOUNTED + 2)), int(seen.sum())],
        "frequent": distinct[counts > frequent].view(np.int64).tolist(),
        "spread": [{"history": int(known[k : k + 1].view(np.int64)[0]), "few": few[k].tolist(), "lower": float(below[k])} for k in spread],
    })
    return pa.Table.from_pylist(found, ANSWER_TYPE)


SPREAD_TYPE = pa.struct({"history": pa.int64(), "few": pa.list_(pa.int64()), "lower": pa.float64()})
ANSWER_TYPE = pa.schema({
    "shard": pa.int64(), "block": pa.int64(), "counts": pa.binary(), "few": pa.binary(), "lower": pa.binary(),
    "times": pa.list_(pa.int64()), "frequent": pa.list_(pa.int64()), "spread": pa.list_(SPREAD_TYPE),
})


@dataclass
class Model:
    """The answers for all blocks so far, by length of sequence."""

    tokens: int
    texts: int
    levels: list[Level] = field(default_factory=list)
    types: int = 0

    def block(self, row: dict, answers: list[dict]) -> Block:
        """A block that has taken the answers of all levels."""
        found = Block(row, self.tokens, self.texts)
        for k, level in enumerate(self.levels):
            found.take([r for r in answers if r["level"] == k], level)
        return found


def learn(work: Workspace, blocks: DataFrame, order: int) -> tuple[Model, DataFrame]:
    """The model of the learned texts, and the answers that tell each block its counts."""
    spark = work.spark

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for learned, lengths in zip(batch["learned"].to_pylist(), batch["lengths"].to_pylist(), strict=True):
                chosen, tokens = unpack(learned, bool), unpack(lengths, np.int64)
                yield as_batch("texts, tokens, all", [[int(chosen.sum())], [int(tokens[chosen].sum())], [int(tokens.sum())]])

    sizes = blocks.select("learned", "lengths").mapInArrow(measure, "texts long, tokens long, all long")
    texts, tokens, everything = (n or 0 for n in sizes.agg(F.sum("texts"), F.sum("tokens"), F.sum("all")).first())
    model, shards = Model(tokens, texts), everything // SHARD_TOKENS + 1
    answers = spark.createDataFrame([], f"level int, {ANSWER}")
    spread = np.zeros(1, np.uint64)  # the empty history
    for k in range(order):
        level = Level(shards, spread)

        def wanted(row: dict, known: list[dict]) -> list[dict]:
            block = model.block(row, known)
            found = Sequences(block.history, block.word, level).requests(block.learned, block.chance if k else np.zeros(len(block.word)))
            return [dict(zip(REQUEST_TYPE.names, (shard, row["block"], *packed), strict=True)) for shard, *packed in found]

        def ask_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in chain.from_iterable(batch.to_pylist() for batch in batches):
                yield pa.RecordBatch.from_pylist(wanted(row, []), REQUEST_TYPE)

        def ask(row: pa.Table, known: pa.Table) -> pa.Table:
            return pa.Table.from_pylist(wanted(row.to_pylist()[0], known.to_pylist()) if len(row) else [], REQUEST_TYPE)

        if k:
            requests = blocks.groupBy("block").cogroup(answers.where("block is not null").groupBy("block")).applyInArrow(ask, REQUEST)
        else:  # nothing is known yet, so the blocks can stay where they are
            requests = blocks.mapInArrow(ask_first, REQUEST)
        frequent = LARGE_SHARE * tokens / shards
        given = work.stage(requests.groupBy("shard").applyInArrow(lambda table: answer(table, level, frequent), ANSWER), f"level{k + 1}")
        totals = given.where("block is null")
        times = totals.agg(*[F.sum(F.col("times")[r]) for r in range(DISCOUNTED + 2)]).first()
        level.factors = discounts({r + 1: n or 0 for r, n in enumerate(times[:-1])})
        model.types = model.types or times[-1] or 0
        few = [F.sum(F.col("few")[r]).alias(f"few{r}") for r in range(DISCOUNTED)]
        sums = {r["history"]: r for r in totals.select(F.inline("spread")).groupBy("history").agg(*few, F.sum("lower").alias("lower")).collect()}  # a row per spread history
        level.few, level.lower = np.zeros((len(spread), DISCOUNTED)), np.zeros(len(spread))
        for at, history in enumerate(spread.view(np.int64).tolist()):
            if history in sums:
                level.few[at], level.lower[at] = [sums[history][f"few{r}"] for r in range(DISCOUNTED)], sums[history]["lower"]
        model.levels.append(level)
        # so many sequences at most as there are shards
        often = [r[0] for r in totals.select(F.explode("frequent")).collect()]
        spread = np.sort(mixed(np.append(np.array(often, np.int64).view(np.uint64), np.uint64(START))))
        answers = answers.unionByName(given.withColumn("level", F.lit(k)))
    return model, answers


REQUEST_TYPE = pa.schema({"shard": pa.int64(), "block": pa.int64(), **{c: pa.binary() for c in ("keys", "changes", "histories", "learned", "codes", "lower")}})


def score_marked(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """Scores of the ``scored`` rows of ``texts`` (doc_id, text, learned, scored) by a model of the ``learned`` ones."""
    work = Workspace.new(texts.sparkSession, "katz")
    blocks = work.stage(read_blocks(texts), "blocks")
    model, answers = learn(work, blocks, order)

    def score(row: pa.Table, known: pa.Table) -> pa.Table:
        if not len(row):
            return pa.table({c.split()[0]: [] for c in SCORES.split(", ")}, SCORE_TYPE)
        block = model.block(row.to_pylist()[0], known.to_pylist())
        chosen = unpack(row["scored"][0].as_py(), bool)
        sums = (np.add.reduceat(x, block.starts)[chosen] for x in ((block.single > 0).astype(np.int64), np.log10(block.single + 0.5), np.log10(block.chance)))
        ids = row["doc_id"].combine_chunks().flatten().filter(pa.array(chosen))
        return pa.table([ids, block.lengths[chosen], *sums], schema=SCORE_TYPE)

    sums = blocks.groupBy("block").cogroup(answers.where("block is not null").groupBy("block")).applyInArrow(score, SCORES)
    all_words = float(np.log10(model.tokens + 0.5 * (model.types + 1)))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), (F.col("base") - F.col("n_tokens") * all_words).alias("base_score"), "score")


SCORE_TYPE = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(), "base": pa.float64(), "score": pa.float64()})


def score_texts(docs: DataFrame, training: DataFrame, order: int = ORDER) -> DataFrame:
    """log10 probabilities of every text of ``docs`` (doc_id, text) by models of ``training`` (text).

    Returns doc_id, n_tokens, n_known (tokens that occur in training), train_tokens,
    base_score (single words, half an occurrence added to each) and score (the backoff
    model of ``order`` words). A null or blank text is just an end. Repeated rows give a row each;
    without training texts everything is unseen.
    """
    asked = docs.select("doc_id", "text", F.lit(False).alias("learned"), F.lit(True).alias("scored"))
    return score_marked(asked.unionByName(training.select(F.lit(None).cast("long").alias("doc_id"), "text", F.lit(True).alias("learned"), F.lit(False).alias("scored"))), order)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def model_report(spark, base_dir: str) -> DataFrame:
    """Scores of all documents by a model that has not seen the fifth of them held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    apart = held_out(F.col("doc_id"))
    scored = score_marked(docs.select("doc_id", "text", (~apart).alias("learned"), F.lit(True).alias("scored")))
    return scored.select("doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
