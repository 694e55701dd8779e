"""Jobs over captured HTML against plain-Python versions computed from the same tables."""

import json
import os
import re
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from postfold.plans import capture_jobs, directory_jobs
from postfold.sources import html_parse

ROOT = "https://directory.example/explorer/"
PREFIX = "https://directory.example/"


def _admitted(base, table):
    rows = pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist()
    best = {}
    for r in rows:
        if r["status"] != 200 or r["html"] is None:
            continue
        key = (r["url"], r.get("cycle"))
        rank = (r["fetched_at"], r["capture_id"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return {k: v[1] for k, v in best.items()}


class _TableReader(HTMLParser):
    """An independent reader of the first table, event-driven rather than tokenised."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth, self.started, self.done = 0, False, False
        self.rows, self.row, self.cell = [], None, None

    def _end_cell(self):
        if self.cell is not None:
            if self.row is None:
                self.row = []
            self.row.append("  ".join(t.strip() for t in self.cell if t.strip()))
            self.cell = None

    def _end_row(self):
        self._end_cell()
        if self.row is not None:
            self.rows.append(self.row)
            self.row = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            self.started = True
            self.depth += 1
        elif self.started and self.depth == 1 and tag == "tr":
            self._end_row()
            self.row = []
        elif self.started and self.depth == 1 and tag in ("td", "th"):
            self._end_cell()
            self.cell = []

    def handle_endtag(self, tag):
        if self.done or not self.started:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._end_row()
                self.done = True
        elif self.depth == 1 and tag in ("td", "th"):
            self._end_cell()
        elif self.depth == 1 and tag == "tr":
            self._end_row()

    def handle_data(self, data):
        if self.cell is not None and not self.done:
            self.cell.append(data)


def _table(html):
    reader = _TableReader()
    reader.feed(html)
    reader.close()
    reader._end_row()
    return reader.rows if reader.started else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extract_listing_rows(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    want = set()
    for (url, cycle), r in _admitted(base, "listing_pages").items():
        table = _table(r["html"])
        if not table:
            continue
        key = url.split("explorer/postcode/", 1)[1].upper() if "explorer/postcode/" in url else ""
        for pos, cells in enumerate(table[1:], start=1):
            want.add((url, cycle, key, pos, tuple(table[0]), tuple(cells)))
    got = {
        (r.url, r.cycle, r.request_key, r.row_pos, tuple(r.headers), tuple(r.cells))
        for r in capture_jobs.extract_listing_rows(spark, base).collect()
    }
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extract_expected_counts(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    want = {}
    for (url, cycle), r in _admitted(base, "listing_pages").items():
        if cycle != 1:
            continue
        heading = html_parse.header_heading(r["html"])
        digits = None
        if heading is not None:
            first = re.sub(r"^\s+|\s+$", "", heading).split(" ")[0]
            digits = re.sub("[^0-9]", "", first) or None
        want[url.split("explorer/postcode/", 1)[1].upper()] = int(digits) if digits else None
    got = {r.request_key: r.expected_count for r in capture_jobs.extract_expected_counts(spark, base).collect()}
    assert got == want


def _edges(base):
    edges = {}
    for (url, _), r in _admitted(base, "folder_pages").items():
        out = []
        for href, _text in html_parse.folder_links(r["html"]):
            if href is None:
                out.append(ROOT)
            elif href.startswith(PREFIX):
                out.append(href)
            else:
                out.append(PREFIX + href)
        edges[url] = out
    return edges


def _walk(edges, url, depth, path):
    if depth == 0:
        return [(path, url)]
    found = []
    for pos, dst in enumerate(edges.get(url, []), start=1):
        found += _walk(edges, dst, depth - 1, path + [pos])
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_walk_and_directory(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    leaves = _walk(_edges(base), ROOT, 4, [])
    got = sorted((tuple(r.path), r.url) for r in directory_jobs.walk_folders(spark, base).collect())
    assert got == sorted((tuple(p), u) for p, u in leaves)

    want = {}
    for path, url in sorted(leaves):
        if "postcode/" not in url:
            continue
        parts = re.match(r".*?postcode/([^/]*)", url).group(1).split("-")
        if len(parts) == 2:
            want.setdefault(parts[0], []).append(parts[1])
    built = {r.outward: list(r.inwards) for r in directory_jobs.build_postcode_directory(spark, base).collect()}
    assert built == want


def _links(base):
    """(src, link_pos, absolute url) of every folder link, from plain Python."""
    out = []
    for (url, _), r in _admitted(base, "folder_pages").items():
        for pos, (href, _text) in enumerate(html_parse.folder_links(r["html"]), start=1):
            absolute = ROOT if href is None else href if href.startswith(PREFIX) else PREFIX + href
            out.append((url, pos, absolute))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_folder_link_jobs(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    links = _links(base)
    assert sorted(tuple(r) for r in directory_jobs.absolutize_links(spark, base).collect()) == sorted(links)

    fetched = {url for url, _ in _admitted(base, "folder_pages")}
    dangling = {}
    for src, _pos, url in links:
        if "postcode/" not in url and url not in fetched:
            dangling[(src, url)] = dangling.get((src, url), 0) + 1
    got = {(r.src, r.url): r.links for r in directory_jobs.dangling_folder_links(spark, base).collect()}
    assert got == dangling


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reachability_and_distinct_walk(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    edges = _edges(base)
    fetched = {url for url, _ in _admitted(base, "folder_pages")}
    depth = {ROOT: 0}
    frontier = [ROOT]
    while frontier:
        nxt = []
        for url in frontier:
            for dst in edges.get(url, []):
                if dst not in depth:
                    depth[dst] = depth[url] + 1
                    nxt.append(dst)
        frontier = nxt
    got = {r.url: (r.min_depth, r.fetched) for r in directory_jobs.folder_reachability(spark, base).collect()}
    assert got == {u: (d, u in fetched) for u, d in depth.items()}

    smallest = {}
    for path, url in _walk(edges, ROOT, 4, []):
        if url not in smallest or path < smallest[url]:
            smallest[url] = path
    distinct = {r.url: list(r.path) for r in directory_jobs.walk_folders_distinct(spark, base).collect()}
    assert set(distinct) == set(smallest)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_directory_drift(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    walked = set()
    for _path, url in _walk(_edges(base), ROOT, 4, []):
        m = re.match(r".*?postcode/([^/]*)", url)
        if m and len(m.group(1).split("-")) == 2:
            walked.add(m.group(1).upper())
    exported = set()
    for r in pq.read_table(os.path.join(base, "directory_exports.parquet")).to_pylist():
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        for outward, inwards in body.items():
            for inward in inwards:
                exported.add(f"{outward}-{inward}".upper())
    want = {(p, True, False) for p in walked - exported} | {(p, False, True) for p in exported - walked}
    got = {(r.postcode, r.in_walk, r.in_export) for r in directory_jobs.directory_drift(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_directory_json_export_round_trip(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    text = directory_jobs.write_directory_json(spark, base).first().json
    built = {r.outward: list(r.inwards) for r in directory_jobs.build_postcode_directory(spark, base).collect()}
    parsed = json.loads(text, object_pairs_hook=lambda pairs: pairs)
    assert [k for k, _ in parsed] == sorted(built, key=lambda k: k.encode())
    assert dict(parsed) == built
    assert text.startswith("{\n    \"") and text.endswith("\n}")
