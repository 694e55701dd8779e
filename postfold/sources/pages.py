"""Captured pages: admission and extraction of tables, counts and folder links.

A capture is one fetch of a page (``capture_id``); a page is a URL, plus a cycle for
listings. Only status-200 captures with a body are usable, and per page the latest usable
capture wins. Failed fetches are recorded as rejects.

Extraction parses HTML with Python, in Arrow batches on the executors (``mapInArrow``), and
emits compact rows. Jobs parse before they shuffle: the page bodies never cross an
exchange, only the extracted cells do, and the winning capture of each page is chosen from
a narrow projection of ``(url, cycle, capture_id, fetched_at)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postfold import rejects
from postfold.functions import cells as C
from postfold.sources import html_parse

PAGE_KEY = ["source", "url", "cycle"]


def captures(listing_pages: DataFrame | None = None, folder_pages: DataFrame | None = None) -> DataFrame:
    """Listing and folder captures in one shape: source, url, cycle, capture_id, status, fetched_at, html."""
    parts = []
    if listing_pages is not None:
        parts.append(listing_pages.select(
            F.lit("listing").alias("source"), "url", "cycle", "capture_id", "status", "fetched_at", "html"
        ))
    if folder_pages is not None:
        parts.append(folder_pages.select(
            F.lit("folder").alias("source"), "url", F.lit(None).cast("int").alias("cycle"),
            "capture_id", "status", "fetched_at", "html",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _usable() -> Column:
    return (F.col("status") == 200) & F.col("html").isNotNull()


def usable(caps: DataFrame) -> DataFrame:
    """Captures that can be read: status 200 with a body."""
    return caps.where(_usable())


def _latest_first() -> Window:
    return Window.partitionBy(*PAGE_KEY).orderBy(F.col("fetched_at").desc(), F.col("capture_id").desc())


#: Captures to leave out are sent to every task up to this many, and joined by a shuffle beyond it.
BROADCAST_CAPTURES = 1_000_000


def scan_captures(caps: DataFrame) -> DataFrame:
    """One row per page: its usable capture with the latest fetched_at, then greatest capture_id.

    The winners are found from narrow columns. Most captures are the only one of their page, so
    the few others are left out where the bodies are read, and only those of replayed winners
    are shuffled.
    """
    narrow = usable(caps).groupBy(*PAGE_KEY, "capture_id", "fetched_at").agg(F.count("*").alias("_copies"))
    ranked = narrow.withColumn("_rn", F.row_number().over(_latest_first()))
    capture = ["source", "capture_id"]
    spare = ranked.where((F.col("_rn") > 1) | (F.col("_copies") > 1)).select(*capture, (F.col("_rn") == 1).alias("_wins"))
    few = spare.count() <= BROADCAST_CAPTURES
    spare = F.broadcast(spare) if few else spare
    pages = usable(caps).select(*PAGE_KEY, "capture_id", "fetched_at", "html")
    replayed = pages.join(spare.where("_wins"), capture, "left_semi").dropDuplicates(capture)
    return pages.join(spare, capture, "left_anti").unionByName(replayed)


def winning_captures(caps: DataFrame) -> DataFrame:
    """The winning ``capture_id`` of each page, chosen without reading the bodies."""
    narrow = usable(caps).select(*PAGE_KEY, "capture_id", "fetched_at")
    ranked = narrow.withColumn("_rn", F.row_number().over(_latest_first()))
    return ranked.where(F.col("_rn") == 1).select("capture_id")


def failed_fetches(caps: DataFrame) -> DataFrame:
    """Rejects: every capture that is not usable, once per capture_id."""
    failed = caps.where(~_usable() | F.col("status").isNull()).select(
        "source", "url", "cycle", "capture_id", "status", F.col("html").isNull().alias("_no_body")
    ).dropDuplicates(["source", "capture_id"])
    reason = F.when(F.col("status") != 200, F.concat(F.lit("http status "), F.col("status").cast("string"))).otherwise(
        F.lit("empty body")
    )
    return rejects.from_rows(failed, F.col("url"), F.col("cycle"), None, "status", F.col("status"), reason)


def request_key_of(url: Column) -> Column:
    """The upper-case listing key in a listing URL: the text after 'explorer/postcode/'."""
    return F.upper(F.regexp_extract(url, r"explorer/postcode/(.*)$", 1))


# Parsers run over Arrow batches, a few pages at a time.

#: Pages that a parser holds as Python values, with all it found in them.
PAGES_AT_ONCE = 50


def _few_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of few pages, so that a task's memory doesn't grow with the pages in a batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


_TABLE_ROWS = pa.schema([
    ("capture_id", pa.int64()), ("url", pa.string()), ("cycle", pa.int32()), ("row_pos", pa.int32()),
    ("headers", pa.list_(pa.string())), ("cells", pa.list_(pa.string())), ("error", pa.string()),
])
_TABLE_ROWS_DDL = (
    "capture_id bigint, url string, cycle int, row_pos int, headers array<string>, cells array<string>, error string"
)


def _parse_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _few_pages(batches):
        cols = batch.to_pydict()
        out: dict[str, list] = {f.name: [] for f in _TABLE_ROWS}

        def emit(cid, url, cycle, pos, headers, cells, error):
            for key, value in zip(out, (cid, url, cycle, pos, headers, cells, error)):
                out[key].append(value)

        for cid, url, cycle, html in zip(cols["capture_id"], cols["url"], cols["cycle"], cols["html"]):
            try:
                table = html_parse.first_table(html)
            except Exception as exc:  # a page the parser cannot read is a reject, not a failed job
                emit(cid, url, cycle, None, None, None, f"unreadable page: {type(exc).__name__}")
                continue
            if table is None:
                emit(cid, url, cycle, None, None, None, "no table")
                continue
            if not table:
                continue
            headers = table[0]
            for pos, row in enumerate(table[1:], start=1):
                emit(cid, url, cycle, pos, headers, row, None)
        yield pa.RecordBatch.from_pydict(out, schema=_TABLE_ROWS)


def parse_tables(caps: DataFrame) -> DataFrame:
    """Every row of each capture's first table; one ``error`` row for a page without a table."""
    return caps.select("capture_id", "url", "cycle", "html").mapInArrow(_parse_tables, _TABLE_ROWS_DDL)


def listing_rows(parsed: DataFrame) -> DataFrame:
    """Parsed table rows in the listing shape: url, cycle, request_key, row_pos, headers, cells."""
    return parsed.where(F.col("error").isNull()).select(
        "url", "cycle", request_key_of(F.col("url")).alias("request_key"), "row_pos", "headers", "cells"
    )


def table_rejects(parsed: DataFrame) -> DataFrame:
    bad = parsed.where(F.col("error").isNotNull()).dropDuplicates(["capture_id"])
    return rejects.from_rows(bad, F.col("url"), F.col("cycle"), None, "html", None, F.col("error"))


_HEADINGS = pa.schema([("capture_id", pa.int64()), ("url", pa.string()), ("cycle", pa.int32()), ("heading", pa.string())])


def _parse_headings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _few_pages(batches):
        cols = batch.to_pydict()
        headings = []
        for html in cols["html"]:
            try:
                headings.append(html_parse.header_heading(html))
            except Exception:  # unreadable pages give no heading, hence a reject downstream
                headings.append(None)
        yield pa.RecordBatch.from_pydict(
            {"capture_id": cols["capture_id"], "url": cols["url"], "cycle": cols["cycle"], "heading": headings},
            schema=_HEADINGS,
        )


def parse_headings(caps: DataFrame) -> DataFrame:
    """The count heading of each capture (null when its header block or heading is missing)."""
    return caps.select("capture_id", "url", "cycle", "html").mapInArrow(
        _parse_headings, "capture_id bigint, url string, cycle int, heading string"
    )


def expected_counts(headings: DataFrame) -> DataFrame:
    """request_key and advertised count from parsed headings, plus the heading for rejects."""
    return headings.select(
        request_key_of(F.col("url")).alias("request_key"),
        C.advertised_count(F.col("heading")).alias("expected_count"),
        "url",
        "heading",
    )


def count_rejects(counts: DataFrame) -> DataFrame:
    bad = counts.where(F.col("expected_count").isNull())
    return rejects.from_rows(bad, F.col("url"), F.lit(1), None, "expected_count", F.col("heading"), "unreadable company count")


_LINKS = pa.schema([
    ("capture_id", pa.int64()), ("src", pa.string()), ("link_pos", pa.int32()), ("href", pa.string()), ("text", pa.string()),
])


def _parse_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _few_pages(batches):
        cols = batch.to_pydict()
        out: dict[str, list] = {f.name: [] for f in _LINKS}
        for cid, url, html in zip(cols["capture_id"], cols["url"], cols["html"]):
            try:
                links = html_parse.folder_links(html)
            except Exception as exc:  # kept as a row without a place, for the rejects
                for key, value in zip(out, (cid, url, None, None, f"{type(exc).__name__}: {exc}")):
                    out[key].append(value)
                continue
            for pos, (href, text) in enumerate(links, start=1):
                for key, value in zip(out, (cid, url, pos, href, text)):
                    out[key].append(value)
        yield pa.RecordBatch.from_pydict(out, schema=_LINKS)


def folder_rejects(parsed: DataFrame) -> DataFrame:
    """Rejects: folder pages that could not be parsed."""
    bad = parsed.where(F.col("link_pos").isNull())
    return rejects.from_rows(bad, F.col("src"), None, None, "html", None, F.concat(F.lit("unreadable folder page: "), "text"))


def parse_folder_links(caps: DataFrame) -> DataFrame:
    """Every anchor of the first 'folders' block of each capture: capture_id, src, link_pos, href, text.

    A page that cannot be parsed gives one row with a null link_pos and the error as text.
    """
    return caps.select("capture_id", "url", "html").mapInArrow(
        _parse_links, "capture_id bigint, src string, link_pos int, href string, text string"
    )


def keep_winners(parsed: DataFrame, winners: DataFrame, key: list[str]) -> DataFrame:
    """Parsed output of the winning captures only, replayed copies collapsed on ``key``."""
    return parsed.join(winners, "capture_id", "left_semi").dropDuplicates(key)
