"""Streams fed in pieces, out of order and replayed, then restarted from their checkpoints."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from postfold.operators import store
from postfold.plans import capture_jobs, feed_jobs, load_jobs
from postfold.sources import pages as P
from postfold.sources.tables import read_table
from postfold.streaming import jobs as S
from postfold.workspace import Workspace, finished_versions

FEED = ["snapshot_pages", "snapshot_rows"]
CAPTURES = ["listing_pages", "folder_pages"]


def _pieces(src_dir, dst_dir, table, parts, seed, replay):
    """Cut a table into shuffled files, with some rows repeated whole; returns the file paths."""
    rows = pq.read_table(os.path.join(src_dir, f"{table}.parquet")).to_pylist()
    rng = random.Random(seed)
    rows = rows + [rows[i] for i in rng.sample(range(len(rows)), min(replay, len(rows)))]
    rng.shuffle(rows)
    schema = pq.read_schema(os.path.join(src_dir, f"{table}.parquet"))
    folder = os.path.join(dst_dir, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = max(1, len(rows) // parts + 1)
    chunks = [rows[i:i + size] for i in range(0, len(rows), size)]
    return folder, [(os.path.join(folder, f"part-{k:03d}.parquet"), pa.Table.from_pylist(c, schema)) for k, c in enumerate(chunks)]


def _write(files):
    for path, table in files:
        pq.write_table(table, path)


def _same(a, b, cols):
    return sorted(tuple(r) for r in a.select(*cols).collect()) == sorted(tuple(r) for r in b.select(*cols).collect())


@pytest.fixture()
def streamed_feed(spark, odd):
    root = Workspace.new(spark, "stream-input").path
    os.makedirs(root, exist_ok=True)
    first, later = [], []
    for i, t in enumerate(FEED):
        _, files = _pieces(odd, root, t, 4, seed=11 + i, replay=25)
        first += files[:2]
        later += files[2:]
    return root, first, later


def test_stream_dedup_restart(spark, odd, streamed_feed):
    root, first, later = streamed_feed
    state = Workspace.new(spark, "dedup-state").path
    _write(first)
    S.stream_snapshot_dedup(spark, root, state)
    _write(later)
    final = S.stream_snapshot_dedup(spark, root, state)
    assert _same(final, feed_jobs.dedup_first_seen(spark, odd), ["request_key", "company_raw", "cycle", "row_pos"])


def test_a_run_reads_only_areas_that_received_something(spark, tmp_path, monkeypatch):
    """Made-up listings of two areas and one with an odd key; later rows come for one area alone."""
    def land(keys, cycle):
        pages = spark.createDataFrame([(k, cycle, ["", "Company", ""]) for k in keys], "request_key string, cycle int, headers array<string>")
        rows = spark.createDataFrame([(k, cycle, 1, ["", f"{k} {cycle}", ""]) for k in keys], "request_key string, cycle int, row_pos int, cells array<string>")
        for table, found in (("snapshot_pages", pages), ("snapshot_rows", rows)):
            found.coalesce(1).write.mode("append").parquet(str(tmp_path / f"{table}.parquet"))

    seen = []
    trim = S.feed.trim_edge_columns
    monkeypatch.setattr(S.feed, "trim_edge_columns", lambda rows, pages: seen.append(rows) or trim(rows, pages))
    state = str(tmp_path / "state")
    land(["AB1", "EC4Z-7QJ", "?"], 1)
    S.stream_snapshot_dedup(spark, str(tmp_path), state)
    land(["AB1"], 2)
    final = S.stream_snapshot_dedup(spark, str(tmp_path), state)
    assert {(r.request_key, r.company_raw) for r in final.collect()} == {("AB1", "AB1 1"), ("AB1", "AB1 2"), ("EC4Z-7QJ", "EC4Z-7QJ 1"), ("?", "? 1")}
    plan = seen[1]._jdf.queryExecution().executedPlan().toString()
    assert "area" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def test_stream_coverage_restart(spark, odd, streamed_feed):
    root, first, later = streamed_feed
    state = Workspace.new(spark, "coverage-state").path
    _write(first)
    S.stream_coverage(spark, root, state)
    _write(later)
    final = S.stream_coverage(spark, root, state)
    cols = ["request_key", "cycles", "extracted", "expected_count", "coverage_pct"]
    assert _same(final, feed_jobs.coverage_report(spark, odd), cols)


def test_stream_capture_admission_restart(spark, odd):
    root = Workspace.new(spark, "capture-input").path
    first, later = [], []
    for i, t in enumerate(CAPTURES):
        _, files = _pieces(odd, root, t, 3, seed=5 + i, replay=4)
        first += files[:1]
        later += files[1:]
    state = Workspace.new(spark, "capture-state").path
    _write(first)
    S.stream_capture_admission(spark, root, state)
    _write(later)
    final = S.stream_capture_admission(spark, root, state)
    cols = ["source", "url", "cycle", "capture_id", "fetched_at"]
    assert _same(final, capture_jobs.scan_captures(spark, odd), cols)
    rejected = S.stream_rejects(spark, state)
    batch_rejects = P.failed_fetches(P.captures(read_table(spark, odd, "listing_pages"), read_table(spark, odd, "folder_pages")))
    assert rejected.count() == batch_rejects.count()


def test_stream_company_load_restart(spark, odd, streamed_feed):
    root, first, later = streamed_feed
    os.makedirs(root, exist_ok=True)
    # the company table at the start sits beside the streamed feed
    pq.write_table(pq.read_table(os.path.join(odd, "stored_companies.parquet")), os.path.join(root, "stored_companies.parquet"))
    state = Workspace.new(spark, "load-state").path
    _write(first)
    S.stream_company_load(spark, root, state)
    _write(later)
    # a version without its success marker is what a stopped run leaves behind
    for table in ("listings", "companies"):
        os.makedirs(os.path.join(state, table, "2-stopped"))
    final = S.stream_company_load(spark, root, state)

    assert len(os.listdir(os.path.join(state, "landed"))) == 2  # one micro-batch a run, however many files
    on_disk = finished_versions(spark, f"{state}/companies")
    assert sorted(on_disk) == [1, 2]
    assert _same(final, store.read_company_table(spark, on_disk[2]), ["company", "postcode"])
    assert _same(S.stream_company_load(spark, root, state), final, ["company", "postcode"])  # nothing new, nothing changed
    cols = ["company", "status", "net_assets", "address", "postcode", "incorporation"]
    assert final.count() == final.select("company").distinct().count()
    assert _same(final, load_jobs.ingest_companies(spark, odd), cols)
