"""Find and mask personal identifiers in texts.

E-mail addresses, IP addresses, payment cards and phone numbers have fixed patterns. Other
identifiers (account, passport or customer numbers) have none that is known beforehand; they
are found by bootstrapping. The fixed patterns' finds are seeds; the words before them are
taken as lexical patterns; patterns and the strings they introduce form a graph whose scores
are worked out in a few rounds of joins, and patterns that keep introducing identifiers then
reveal numbers of unknown form. These are seeds for further patterns in turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postfold.llm.columns import free_name
from postfold.workspace import Workspace

KINDS = ("email", "ip", "card", "phone", "id")
LOCAL_REVERSED = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What may be an identifier of unknown form: letters, digits and joining signs with four digits at least.
CANDIDATE = re.compile(r"(?<![\w@+./-])(?=(?:[A-Za-z./-]*[0-9]){4})[A-Za-z0-9]+(?:[./-][A-Za-z0-9]+)*(?![\w@])")
#: The words before an identifier that make its lexical pattern.
CONTEXT = re.compile(r"(\w+)\W+(\w+)\W*$")
CONTEXT_CHARS = 60

#: Rounds of scoring, and what a pattern needs to be trusted: its score, and different strings known to be identifiers.
ROUNDS, LEAST_SCORE, LEAST_SUPPORT = 3, 0.6, 5

SPANS = "array<struct<rank:int,start:int,end:int>>"
FOUND = f"spans {SPANS}, mentions array<struct<start:int,end:int,pattern:string,instance:string,seed:boolean>>"
MENTION = pa.struct({"start": pa.int32(), "end": pa.int32(), "pattern": pa.string(), "instance": pa.string(), "seed": pa.bool_()})


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost e-mail addresses. Each @ is looked at once, with the name before and the domain after it."""
    at, free = text.find("@"), 0
    backwards = text[::-1] if at >= 0 else ""
    while at >= 0:
        name = LOCAL_REVERSED.match(backwards, len(text) - at, len(text) - free)
        domain = name and DOMAIN.match(text, at + 1)
        if domain:
            yield at - len(name[0]), domain.end()
            free = domain.end()
        at = text.find("@", max(free, at + 1))


def is_card(digits: str) -> bool:
    """16 to 19 digits with a valid Luhn sum."""
    if not 16 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind's rank, start, end) of the identifiers with fixed patterns."""
    spans = [(0, *span) for span in emails(text)]
    spans += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
    spans += [(2, *m.span()) for m in CARD.finditer(text) if len(m[0]) >= 16 and is_card(m[0].replace(" ", "").replace("-", ""))]
    if "+" in text:
        spans += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def mentions(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, str, str, bool]]:
    """(start, end, pattern, instance, seed) of known identifiers and of what else may be one."""
    found = [(start, end, True) for _, start, end in spans]
    taken = sorted((start, end) for _, start, end in spans)
    for m in CANDIDATE.finditer(text):
        if not any(start < m.end() and m.start() < end for start, end in taken):
            found.append((*m.span(), False))
    rows = []
    for start, end, seed in found:
        before = CONTEXT.search(text[max(0, start - CONTEXT_CHARS) : start])
        if before:
            rows.append((start, end, f"{before[1]} {before[2]}".lower(), text[start:end], seed))
    return rows


def find_identifiers(docs: DataFrame) -> DataFrame:
    """The identifiers of every text: doc_id, text_hash, ``base`` (fixed patterns) and ``spans`` (all).

    Both are arrays of (rank, start, end): the rank of the kind in KINDS, code points from 0,
    end exclusive. ``docs`` has doc_id and text; a null or empty text has none, repeated rows
    give one row each and other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            spans = [sorted(known_spans(text)) if text else [] for text in texts]
            named = [[{"rank": r, "start": s, "end": e} for r, s, e in own] for own in spans]
            seen = [[dict(zip(("start", "end", "pattern", "instance", "seed"), m, strict=True)) for m in mentions(text, own)] if text else [] for text, own in zip(texts, spans, strict=True)]
            columns = [batch["doc_id"], batch["text_hash"], pa.array(named, pa.list_(pa.struct({"rank": pa.int32(), "start": pa.int32(), "end": pa.int32()}))), pa.array(seen, pa.list_(MENTION))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "spans", "mentions"])

    work = Workspace.new(docs.sparkSession, "identifiers")
    texts = docs.select("doc_id", text_hash().alias("text_hash"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    # written once, so that the row numbers stay the same for the join below
    found = work.stage(texts.mapInArrow(extract, f"doc_id {id_type}, text_hash long, {FOUND}").withColumn("row", F.monotonically_increasing_id()), "found")
    seen = found.where(F.size("mentions") > 0).select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    trusted = trusted_patterns(work, seen)
    revealed = seen.where("not seed").join(trusted, "pattern").groupBy("row").agg(F.collect_set(F.struct(F.lit(len(KINDS) - 1).alias("rank"), "start", "end")).alias("more"))
    return found.join(revealed, "row", "left").select("doc_id", "text_hash", F.col("spans").alias("base"), F.array_sort(F.concat("spans", F.coalesce("more", F.array().cast(SPANS)))).alias("spans"))


def trusted_patterns(work: Workspace, seen: DataFrame) -> DataFrame:
    """The patterns that mostly introduce identifiers.

    Strings found by the fixed patterns support the first patterns. Strings that these reveal
    support further ones, until no more patterns become trusted.
    """
    edges = seen.groupBy("pattern", "instance").agg(F.max("seed").alias("seed"))
    # a pattern with fewer different strings can never have enough support
    able = edges.groupBy("pattern").count().where(F.col("count") >= LEAST_SUPPORT).select("pattern")
    edges = work.stage(edges.join(able, "pattern", "left_semi"), "edges")
    # given: the score of a string that supports its patterns, else null
    supported = edges.select("pattern", "instance", F.when(F.col("seed"), 1.0).alias("given"))
    trusted = work.stage(scored_patterns(work, supported, "hop0"), "trusted0")
    reached, hop = 0, 0
    while (now := trusted.count()) > reached:
        reached, hop = now, hop + 1
        revealed = work.stage(revealed_strings(edges, trusted), f"revealed{hop}")
        if revealed.isEmpty():
            break
        supported = edges.join(revealed, "instance", "left").select("pattern", "instance", F.when(F.col("seed"), 1.0).otherwise(F.col("confidence")).alias("given"))
        trusted = work.stage(trusted.union(scored_patterns(work, supported, f"hop{hop}")).distinct(), f"trusted{hop}")
    return trusted


def scored_patterns(work: Workspace, supported: DataFrame, name: str) -> DataFrame:
    """The patterns with enough support and a high score.

    A pattern scores the mean of the different strings it introduces, and a string without a
    given score the mean of its patterns, round after round.
    """
    rooted = supported.groupBy("pattern").agg(F.count("given").alias("support")).where(F.col("support") >= LEAST_SUPPORT).select("pattern")
    edges = work.stage(supported.join(rooted, "pattern", "left_semi"), name)
    scored = edges.select("pattern", "instance", F.coalesce("given", F.lit(0.0)).alias("score"))
    for _ in range(ROUNDS if not edges.where("given is null").isEmpty() else 1):
        patterns = scored.groupBy("pattern").agg(F.avg("score").alias("pattern_score"))
        strings = edges.where("given is null").join(patterns, "pattern").groupBy("instance").agg(F.avg("pattern_score").alias("mean"))
        scored = edges.join(strings, "instance", "left").select("pattern", "instance", F.coalesce("given", "mean", F.lit(0.0)).alias("score"))
    return patterns.where(F.col("pattern_score") >= LEAST_SCORE).select("pattern")


def revealed_strings(edges: DataFrame, trusted: DataFrame) -> DataFrame:
    """Strings of unknown form that ``trusted`` patterns introduce, and whose other patterns fit: instance, confidence.

    A year or a round number may follow a trusted pattern too, but most of its patterns
    introduce all sorts of numbers, which keeps its confidence low.
    """
    introduced = edges.where("not seed").join(trusted, "pattern", "left_semi").select("instance").distinct().withColumn("introduced", F.lit(True))
    marked = edges.join(introduced, "instance", "left").withColumn("introduced", F.coalesce("introduced", F.lit(False)))
    shares = marked.groupBy("pattern").agg(F.avg((F.col("seed") | F.col("introduced")).cast("double")).alias("share"))
    strings = marked.where("introduced and not seed").join(shares, "pattern").groupBy("instance").agg(F.avg("share").alias("confidence"))
    return strings.where(F.col("confidence") >= LEAST_SCORE)


def text_hash():
    return F.xxhash64("text")


def mask_identifiers(docs: DataFrame) -> DataFrame:
    """``docs`` with every identifier in ``text`` replaced by its kind, such as ``[EMAIL]``; all rows and columns stay.

    Fixed patterns are found again where the text is; only what other patterns revealed is joined.
    """
    more, doc, digest = (free_name(docs, name) for name in ("revealed_spans", "revealed_doc", "revealed_text"))
    revealed = F.filter("spans", lambda s: s["rank"] == len(KINDS) - 1)
    spans = find_identifiers(docs).withColumn("spans", revealed).where(F.size("spans") > 0).groupBy("doc_id", "text_hash").agg(F.first("spans").alias(more))
    spans = spans.withColumnsRenamed({"doc_id": doc, "text_hash": digest})
    columns = docs.columns
    joined = docs.join(spans, docs["doc_id"].eqNullSafe(spans[doc]) & (F.xxhash64(docs["text"]) == spans[digest]), "left")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch["text"].to_pylist(), batch[more].to_pylist(), strict=True)
            masked = pa.array([text and masked_text(text, [*known_spans(text), *((s["rank"], s["start"], s["end"]) for s in own or ())]) for text, own in texts], pa.string())
            yield pa.RecordBatch.from_arrays([masked if c == "text" else batch[c] for c in columns], names=columns)

    return joined.select(*[docs[c] for c in columns], more).mapInArrow(mask, docs.schema)


def masked_text(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with its spans (rank, start, end) replaced by their kinds; one that begins inside another adds nothing."""
    pieces, at = [], 0
    for start, end, rank in sorted((start, end, rank) for rank, start, end in spans):
        if start >= at:
            pieces += text[at:start], f"[{KINDS[rank].upper()}]"
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def span_list(spans):
    """Spans as ``kind:start:end``, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def identifier_report(spark, base_dir: str) -> DataFrame:
    """Identifiers per document of the ``documents`` table: counts by kind, a digest of the fixed patterns' spans, and all spans."""
    found = find_identifiers(spark.read.parquet(f"{base_dir}/documents.parquet"))
    ranks = F.col("base.rank")
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, k))).cast("bigint").alias(f"n_{kind}") for k, kind in enumerate(KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
