"""The feed against its captures, and unknown headers against stored values, compared with plain versions."""

import os
import re
from collections import defaultdict

import pytest

from postfold.operators import crosscheck, feed
from postfold.operators.store import conform_company_table
from postfold.plans import capture_jobs
from postfold.schema import LISTING_COLUMNS
from postfold.sources import html_parse

ABBREVIATIONS = [("acc.", "accounts"), ("liab.", "liabilities"), ("%", "perc"), (".", "")]


def record(headers, cells):
    """A row's cells by stored column, the first of equal columns counting."""
    found = {}
    for header, cell in list(zip(headers, cells + [None] * len(headers), strict=False))[1:-1]:
        name = header.lower()
        for short, full in ABBREVIATIONS:
            name = name.replace(short, full)
        found.setdefault("_".join(name.split()), " ".join((cell or "").split()) or None)
    return tuple(found.get(c) for c in LISTING_COLUMNS)


def count(text):
    digits = re.sub("[^0-9]", "", ((text or "").strip().split(" ") or [""])[0])
    return int(digits) if digits else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_vs_captures(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    read = {name: spark.read.parquet(f"{base}/{name}.parquet").collect() for name in ("snapshot_pages", "snapshot_rows", "feed_captures")}
    sides = [({(r.request_key, r.cycle): (count(r.header_text), set()) for r in read["snapshot_pages"]}), {}]
    headers = {(r.request_key, r.cycle): r.headers for r in read["snapshot_pages"]}
    for r in read["snapshot_rows"]:
        if (r.request_key, r.cycle) in headers:
            sides[0][r.request_key, r.cycle][1].add(record(headers[r.request_key, r.cycle], list(r.cells)))
    for r in sorted((r for r in read["feed_captures"] if r.status == 200 and r.html is not None), key=lambda r: (r.fetched_at, r.capture_id)):
        table = html_parse.first_table(r.html) or [[]]
        key = r.url.split("explorer/postcode/")[1].upper(), r.cycle
        sides[1][key] = count(html_parse.header_heading(r.html)), {record(table[0], row) for row in table[1:]}
    want = set()
    for key in sides[0].keys() | sides[1].keys():
        (fc, fr), (cc, cr) = (side.get(key, (None, None)) for side in sides)
        both = fr is not None and cr is not None
        want.add((*key, fr if fr is None else len(fr), cr if cr is None else len(cr), len(fr - cr) if both else None, len(cr - fr) if both else None, fc, cc))
    got = capture_jobs.feed_vs_captures(spark, base).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_match_unknown_headers(spark):
    """Made-up companies: a header counts by its values, whatever its name; ties go to the first stored column."""
    headers = ["", "Company", "Worth", "Telephone", "Kind", "Empty", "Worth", ""]
    cells = defaultdict(lambda: "–", {1: "£1k", 2: "£2,000", 3: "£5"})
    pages = spark.createDataFrame([("K", 1, headers), ("K", 2, headers)], "request_key string, cycle int, headers array<string>")
    rows = [("K", c, i, ["", f"C{i}  1 Row", cells[i], "0123", "Ltd", "", "£9", ""]) for c in (1, 2) for i in range(1, 6)] + [("K", 1, 9, ["", "C1"])]
    rows = spark.createDataFrame(rows, "request_key string, cycle int, row_pos int, cells array<string>")
    stored = [("C1", 1000, "Ltd", "Ltd"), ("C2", 2000, "Ltd", "Ltd"), ("C3", 6, None, None), ("C4", 6, "Plc", "Ltd")]
    companies = spark.createDataFrame(stored, "company string, net_assets bigint, type string, size string")
    got = crosscheck.match_unknown_headers(pages, feed.trim_edge_columns(rows, pages), conform_company_table(companies))
    assert {tuple(r) for r in got.collect()} == {
        ("Worth", "net_assets", 3, 2), ("Telephone", None, 4, 0), ("Kind", "size", 4, 3), ("Empty", None, 0, 0),
    }
