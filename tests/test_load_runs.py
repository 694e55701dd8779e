"""Loads that hand a directory file on, stop at any point, and account for every postcode."""

import json
import os

import pytest

from postfold.operators import store
from postfold.plans import load_jobs
from postfold.sources import directory_json
from postfold.sources.tables import read_table
from postfold.workspace import Workspace, folders_in, publish_text


@pytest.fixture
def place(spark):
    return Workspace.new(spark, "load-runs").table


def companies(table):
    return sorted(map(str, table.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_accounts_for_every_postcode(spark, data_root, place, folder):
    base = os.path.join(data_root, folder)
    rows = load_jobs.load_run_report(spark, base, place("table"), place("failures")).collect()
    stored = read_table(spark, base, "stored_companies")
    table = store.read_company_table(spark, place("table"))
    pending = store.pending_postcodes(directory_json.read_directory_json(read_table(spark, base, "directory_exports")), stored).collect()
    assert sorted(r.request_key for r in rows) == sorted({r.postcode.upper() for r in pending})
    assert sum(r.added for r in rows) == table.count() - stored.count() > 0
    for r in rows:
        assert 0 <= r.added <= r.extracted
        want = "no_count" if r.expected_count is None else "empty" if r.expected_count == 0 else "no_rows" if r.extracted == 0 else "short" if r.extracted < r.expected_count else "complete"
        assert r.outcome in ((want, "not_captured") if want == "no_count" else (want,))
    failures = spark.read.parquet(place("failures"))
    keys = {r.request_key for r in rows}
    assert sum(r.rejected_cells for r in rows) == sum(r.source in keys for r in failures.where("row_pos is not null and field <> 'company'").collect())


def test_crawl_hands_its_directory_on(spark, sf001, place):
    """A run stopped after each step, and one that gets the same directory from elsewhere, end with the same table."""
    whole = companies(load_jobs.crawl_to_company_table(spark, sf001, place("a"), place("a.json"), place("a-failures")))
    assert len(whole) > read_table(spark, sf001, "stored_companies").count()
    assert json.loads(spark.read.text(place("a.json"), wholetext=True).first()[0])
    assert spark.read.parquet(place("a-failures")).count() > 0
    assert companies(load_jobs.crawl_to_company_table(spark, sf001, place("a"), place("a.json"))) == whole

    publish_text(spark.read.text(place("a.json"), wholetext=True), place("b.json"))  # stopped before the load
    assert companies(load_jobs.crawl_to_company_table(spark, sf001, place("b"), place("b.json"))) == whole


def test_crawl_stopped_while_adding(spark, sf001, place, monkeypatch):
    whole = companies(load_jobs.crawl_to_company_table(spark, sf001, place("a"), place("a.json")))

    def half(rows, path):
        store_append(rows.where("crc32(cast(company as binary)) % 2 = 0"), path)
        raise KeyboardInterrupt

    load_jobs.seed_company_table(spark, sf001, place("b"))
    store_append = store.append_companies
    monkeypatch.setattr(store, "append_companies", half)
    with pytest.raises(KeyboardInterrupt):
        load_jobs.crawl_to_company_table(spark, sf001, place("b"), place("a.json"))
    monkeypatch.setattr(store, "append_companies", store_append)
    assert companies(load_jobs.crawl_to_company_table(spark, sf001, place("b"), place("a.json"))) == whole


def test_finished_batches_leave_nothing_and_keep_their_key(spark, place, monkeypatch):
    """Two firms of one name stay apart when a stopped load with a longer key is finished. Made-up companies."""
    rows = [("K", 1, 1, "A", "x street"), ("K", 1, 2, "A", "y street"), ("K", 1, 3, "B", "x street")]
    batch = spark.createDataFrame(rows, "request_key string, cycle int, row_pos int, company string, address string")
    store.ingest_companies(spark, batch.where("address = 'x street' and company = 'A'"), place("t"), ["company", "address"])
    assert folders_in(spark, place("t") + "_staging") == []
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store, "append_companies", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        store.ingest_companies(spark, batch, place("t"), ["company", "address"])
    store.finish_batches(spark, place("t"))
    store.finish_batches(spark, place("t"))
    assert sorted((r.company, r.address) for r in store.read_company_table(spark, place("t")).collect()) == [("A", "x street"), ("A", "y street"), ("B", "x street")]


def test_new_table_holds_the_stored_companies(spark, sf001, place):
    load_jobs.conform_company_table(spark, sf001, place("t"))
    stored = read_table(spark, sf001, "stored_companies").count()
    assert store.read_company_table(spark, place("t")).count() == stored
    assert load_jobs.load_by_postcode(spark, sf001, place("t")).count() > stored
