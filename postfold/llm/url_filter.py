"""Judge page URLs against a list of allow and block rules.

A rule names a host and a path prefix and covers the host, its subdomains and every path
below the prefix. Each URL is turned into the canonical strings a rule covering it could
have. A blocked Bloom filter of the listed strings lets only possible hits through to an
exact hash join, which removes the filter's false positives, so the verdict is exact while
almost no URL takes part in the join with a long list.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter never has more 64-bit blocks than this, so broadcasting it takes a few MB
#: however long the list is; a list too long for it only lets more candidates reach the join.
MAX_BLOCKS = 1 << 17
#: Listed strings per block at which about one candidate in a hundred is a false positive.
KEYS_PER_BLOCK = 6
BITS_PER_KEY = 4


def url_host(url: Column) -> Column:
    """The part between ``://`` and the path, query or fragment, with A-Z lower-cased."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The verdict on every row of ``pages`` (page_id, url) by ``rules`` (host, path, verdict).

    Returns page_id, host, path, rule (host and path of the longest rule that fits, else null)
    and verdict (the rule's, else ``default``), one row per input row; other columns are
    ignored. A null URL or one without ``://`` has an empty host and path. Rules with a null
    part are skipped; of equally long rules the longer host wins, and ``block`` beats
    ``allow`` for the same host and path. An empty rule list gives ``default`` everywhere.
    """
    judged = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path")).fillna("", ["host", "path"])
    listed = (
        rules.select("host", "path", "verdict")
        .dropna()
        .groupBy(F.concat("host", "path").alias("rule"))
        .agg(F.max("verdict").alias("verdict"), F.max(F.length("host")).alias("host_chars"), F.max(F.length("path")).alias("path_chars"))
    )
    # the distinct prefix lengths number at most as many as the longest listed path has characters
    sizes = listed.groupBy("path_chars").agg(F.count("*").alias("n")).collect()
    if not sizes:
        return judged.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    blocks = min(MAX_BLOCKS, max(1, sum(r["n"] for r in sizes) // KEYS_PER_BLOCK))

    urls = judged.select("host", "path").distinct()
    candidates = urls.select("host", "path", F.explode(_covering("host", "path", sorted(r["path_chars"] for r in sizes))).alias("rule"))
    hits = (
        possible_hits(candidates, listed, "rule", blocks)
        .join(listed, "rule")
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "host_chars")).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return judged.join(hits, ["host", "path"], "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def _covering(host: str, path: str, lengths: list[int]) -> Column:
    """Every string that a rule covering the URL can have: a parent domain and a path prefix."""
    labels = F.split(host, "[.]")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.transform(
        F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length(path)),
        lambda n: F.substring(F.col(path), F.lit(1), n),
    )
    return F.flatten(F.transform(domains, lambda d: F.transform(prefixes, lambda p: F.concat(d, p))))


def possible_hits(candidates: DataFrame, listed: DataFrame, key: str, blocks: int) -> DataFrame:
    """The ``candidates`` whose ``key`` may be listed: none that is listed is missing.

    Each key has one 64-bit block and sets a few bits in it. The filter is a table of its
    blocks, at most ``blocks`` rows, so it is joined by broadcast.
    """
    bloom = listed.select(_block(key, blocks).alias("block"), _mask(key).alias("mask")).groupBy("block").agg(F.bit_or("mask").alias("bits"))
    return (
        candidates.withColumn("block", _block(key, blocks))
        .join(F.broadcast(bloom), "block")
        .where(F.col("bits").bitwiseAND(_mask(key)) == _mask(key))
        .drop("block", "bits")
    )


def _block(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _mask(key: str) -> Column:
    """The bits of a key in its block, from a second hash."""
    bits = F.xxhash64(F.lit("bits"), key)
    mask = F.lit(0).cast("bigint")
    for k in range(BITS_PER_KEY):
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftright(bits, 6 * k).bitwiseAND(F.lit(63)).cast("int")))
    return mask
