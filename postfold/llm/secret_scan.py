"""Find secrets in texts: key assignments, access keys, long hex strings and random-looking tokens.

The first three kinds are fixed patterns. The fourth slides a window along every long token
and computes the Shannon entropy of each window from that of the one before: only the counts
of the character that enters and the one that leaves are looked at. Known harmless shapes are
suppressed by an allow-list. The whole scan is one projection of column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postfold.llm.fingerprints import once

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Long tokens of base64, URL-safe base64 or hex characters that hold a digit.
TOKEN = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}+"
#: Tokens that look random but are no secrets: UUIDs, timestamps, placeholders.
HARMLESS = r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$|^[0-9TZ_-]+$|(?i:example|sample|dummy|placeholder|changeme)"
#: Width of the window, and the least entropy in bits per character for a secret by character class.
WINDOW = 20
HEX_BITS, LOWER_BITS, UPPER_BITS, BASE64_BITS = 3.0, 3.5, 3.4, 3.8
#: Letters of both cases, as in base64.
MIXED = "[a-z].*[A-Z]|[A-Z].*[a-z]"

#: Matches whose positions are gathered together.
BLOCK_PARTS = 128

SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"
KINDS = ("assign", "access", "hex", "entropy")


def scan_secrets(docs: DataFrame, harmless: str = HARMLESS) -> DataFrame:
    """The secrets of every text: doc_id, ``base`` (fixed patterns) and ``spans`` (all).

    Both are arrays of (start, rank, end, kind) in order; positions are code points from 0 and
    ``end`` is exclusive. ``docs`` has doc_id and text; other columns are ignored and a null
    or empty text has no secrets. A random-looking token that touches a span of the fixed
    patterns is already covered and not reported again.
    """
    text = F.coalesce("text", F.lit(""))
    fixed = {
        "assign": _when(text.rlike(ASSIGN), found(text, ASSIGN, 0, lambda s: F.length(F.regexp_extract(s, ASSIGN, 2)) >= 8)),
        "access": _when(text.contains("AKIA"), found(text, ACCESS, 1)),
        "hex": _when(text.rlike(HEX), found(text, HEX, 2)),
    }
    extra = _when(text.rlike(TOKEN), found(text, TOKEN, 3, lambda s: ~s.rlike(harmless) & holds_random(s, harmless)))
    apart = F.filter("extra", lambda e: ~(touches("assign", e) | touches("access", e) | touches("hex", e)))
    base = F.sort_array(F.concat(*fixed))
    return (
        docs.select("doc_id", *[spans.alias(kind) for kind, spans in fixed.items()], extra.alias("extra"))
        .select("doc_id", base.alias("base"), F.when(F.size("extra") == 0, F.col("extra")).otherwise(apart).alias("extra"))
        .select("doc_id", "base", F.when(F.size("extra") == 0, F.col("base")).otherwise(F.sort_array(F.concat("base", "extra"))).alias("spans"))
    )


def touches(spans: str, other: Column) -> Column:
    """Whether one of the sorted, separate ``spans`` overlaps ``other``: the last that begins before its end is the one to ask."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(25))])
    before = F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(spans, n + step - 1)["start"] < other["end"], n + step).otherwise(n))
    return F.coalesce(F.get(spans, before - 1)["end"] > other["start"], F.lit(False))


def _when(possible: Column, spans: Column) -> Column:
    return F.when(possible, spans).otherwise(F.array().cast(SPAN))


def found(text: Column, pattern: str, rank: int, keep: Callable[[Column], Column] | None = None) -> Column:
    """The leftmost non-overlapping matches of ``pattern`` that pass ``keep``, with their positions.

    Positions follow from the lengths of the matches and of the pieces of text between them.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))

    def chars(total: Column, part: Column) -> Column:
        return total + F.length(part["gap"]) + F.coalesce(F.length(part["hit"]), F.lit(0))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(KINDS[rank]).alias("kind")))
        good = part["hit"].isNotNull() if keep is None else part["hit"].isNotNull() & keep(part["hit"])
        return F.struct(end.alias("at"), F.when(good, F.concat(state["spans"], span)).otherwise(state["spans"]).cast(SPAN).alias("spans"))

    def in_block(block: Column, at: Column) -> Column:
        start = F.struct(at.alias("at"), F.array().cast(SPAN).alias("spans"))
        return F.aggregate(block, start, step, lambda state: state["spans"])

    def in_blocks(blocks: Column) -> Column:
        """Every step copies the spans so far, so they are gathered in blocks, whose lengths are added up first."""
        lengths = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), chars))
        return once(lengths, lambda n: F.flatten(F.transform(blocks, lambda block, k: in_block(block, F.aggregate(F.slice(n, F.lit(1), k), F.lit(0), lambda a, b: a + b)))))

    def cut(parts: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / BLOCK_PARTS).cast("int")), lambda k: F.slice(parts, k * BLOCK_PARTS + 1, F.lit(BLOCK_PARTS)))

    return once(once(parts, cut), in_blocks)


def holds_random(token: Column, harmless: str) -> Column:
    """Whether the token looks random, or one of its parts if it may be a path or a name in one case.

    Words joined by signs have a high entropy together, so only what lies between the signs counts.
    """
    parts = F.filter(F.split(token, "[/_-]"), lambda p: (F.length(p) >= WINDOW) & ~p.rlike(harmless))
    return F.exists(F.when(token.rlike(MIXED), F.array(token)).otherwise(parts), looks_random)


def looks_random(token: Column) -> Column:
    """Whether a window of the token has the entropy of random characters of its class; letters of one case need a digit."""
    least = F.when(token.rlike("^[0-9a-fA-F]+$"), HEX_BITS).when(token.rlike(MIXED), BASE64_BITS)
    least = least.when(token.rlike("[0-9]"), F.when(token.rlike("[a-z]"), LOWER_BITS).otherwise(UPPER_BITS))
    return F.when(least.isNotNull(), peak_entropy(token) >= least).otherwise(False)


def peak_entropy(token: Column, width: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``width`` characters in a row.

    With n copies of each character the entropy is log2(width) - sum(n log2 n) / width, so a
    step of the window changes two terms of the sum.
    """

    def term(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def slide(chars: Column) -> Column:
        def step(state: Column, at: Column) -> Column:
            since = F.greatest(at - width + 1, F.lit(1))
            shared = F.slice(chars, since, at - since)
            entering = _count(shared, F.get(chars, at - 1))
            leaving = _count(shared, F.get(chars, at - width - 1))
            total = state["sum"] + term(entering + 1) - term(entering) - F.when(at > width, term(leaving + 1) - term(leaving)).otherwise(0.0)
            bits = F.when(at >= width, F.log2(F.lit(float(width))) - total / width).otherwise(0.0)
            return F.struct(total.alias("sum"), F.greatest(state["bits"], bits).alias("bits"))

        start = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("bits"))
        return F.aggregate(F.sequence(F.lit(1), F.size(chars)), start, step, lambda state: state["bits"])

    # the one-element array lets the characters be split once and used in every step
    return F.get(F.transform(F.array(F.split(token, "")), slide), 0)


def _count(chars: Column, char: Column) -> Column:
    return F.size(F.filter(chars, lambda c: c == char))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark, base_dir: str) -> DataFrame:
    """Secrets per document of the ``documents`` table: counts by kind, a digest of the fixed patterns' spans, and all spans."""
    scanned = scan_secrets(spark.read.parquet(f"{base_dir}/documents.parquet"))
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS[:3]]
    return scanned.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
