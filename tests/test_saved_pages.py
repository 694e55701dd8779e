"""Pages saved as HTML files, and the update of the company table from a capture run."""

import os

import pytest
from pyspark.sql import functions as F

from postfold.operators import store
from postfold.plans import load_jobs
from postfold.sources import saved_pages
from postfold.sources.pages import request_key_of
from postfold.sources.tables import read_table
from postfold.workspace import Workspace


@pytest.fixture
def place(spark):
    return Workspace.new(spark, "saved-pages").table


@pytest.mark.parametrize("body,name", [
    (b'<meta charset="Windows-1252">', "windows-1252"),
    (b"<META name=x content='text/html; charset=ISO-8859-1'>", "windows-1252"),
    (b"<!-- <meta charset=koi8-r> --><meta charset=iso-8859-2 />", "iso-8859-2"),
    (b"<script>'<meta charset=koi8-r>'</script><meta charset=utf-16>", "utf-8"),
    (b"\xef\xbb\xbf<meta charset=koi8-r>", "utf-8"),
    (b"<meta name=viewport><p>charset=koi8-r", "utf-8"),
    (b"", "utf-8"),
])
def test_character_set(body, name):
    assert saved_pages.character_set(body) == name


def page(charset, rows):
    """A made-up listing page."""
    cells = "".join(f"<tr><td></td><td><b>{name}</b><i>1 Café Row AB1 2CD</i></td><td>{assets}</td><td></td></tr>" for name, assets in rows)
    html = f'<meta charset="{charset}"><div class="explorer-header"><h2>{len(rows)} Companies</h2></div><table><tr><th></th><th>Company</th><th>Net Assets</th><th></th></tr>{cells}</table>'
    return html.encode(charset if charset != "nonsense" else "ascii", "xmlcharrefreplace")


def save(root, listing, body, cycle=1):
    folder = os.path.join(root, f"url=https%3A%2F%2Fdirectory.example%2Fexplorer%2Fpostcode%2F{listing}", f"cycle={cycle}")
    os.makedirs(folder)
    with open(os.path.join(folder, "saved page.html"), "wb") as file:
        file.write(body)


def test_character_sets_give_the_same_rows(spark, sf001, tmp_path, place):
    rows = [("ÉTOILE ŁÓDŹ LTD", "£1.5k"), ("Plain+Co", "–")]
    tables = []
    for charset in ("utf-8", "windows-1252", "utf-8-sig"):
        root = str(tmp_path / charset)
        save(root, "ab1-2cd", page(charset, rows))
        save(root, "ab1", page(charset, [("ÜBER AB1", "£2")]))
        table = load_jobs.load_saved_pages(spark, sf001, root, place(charset))
        tables.append(sorted(map(str, table.collect())))
        assert sorted(map(str, load_jobs.load_saved_pages(spark, sf001, root, place(charset)).collect())) == tables[-1]
    assert tables[0] == tables[1] == tables[2]
    added = {r.company: (r.net_assets, r.address, r.postcode) for r in table.where("address = '1 Café Row AB1 2CD'").collect()}
    assert added == {
        "ÉTOILE ŁÓDŹ LTD": (1500, "1 Café Row AB1 2CD", "AB1-2CD"), "Plain+Co": (None, "1 Café Row AB1 2CD", "AB1-2CD"),
        "ÜBER AB1": (2, "1 Café Row AB1 2CD", None),
    }


def test_unreadable_files_are_rejected(spark, sf001, tmp_path, place):
    root = str(tmp_path)
    save(root, "ab1-2ab", b'<meta charset="utf-8"><p>\xe9')
    save(root, "ab1-2ac", page("nonsense", [("A", "£1")]))
    save(root, "ab1-2ad", b"")
    (tmp_path / "loose.html").write_bytes(page("utf-8", [("B", "£1")]))
    stored = read_table(spark, sf001, "stored_companies").count()
    assert load_jobs.load_saved_pages(spark, sf001, root, place("t"), place("bad")).count() == stored
    reasons = {(r.source.rsplit("/", 1)[1], r.reason) for r in spark.read.parquet(place("bad")).where("field = 'file'").collect()}
    assert reasons == {
        ("ab1-2ab", "not in its character set utf-8"), ("ab1-2ac", "unknown character set nonsense"), ("loose.html", "folders name no url and cycle"),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_update_takes_the_newest_page(spark, data_root, place, folder, monkeypatch):
    base = os.path.join(data_root, folder)
    publish = load_jobs.publish_table
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):  # stopped before the new table is in place
        patch.setattr(load_jobs, "publish_table", lambda rows, path: (publish(rows.limit(5), path + ".half"), (_ for _ in ()).throw(KeyboardInterrupt)))
        load_jobs.update_from_capture_run(spark, base, place("t"))
    got = load_jobs.update_from_capture_run(spark, base, place("t")).collect()

    caps = read_table(spark, base, "run_captures").where("source = 'listing'")
    rows, _ = load_jobs.listing_batch(caps, Workspace.new(spark, "plain"))
    times = {}
    for r in caps.where("status = 200 and html is not null").select(request_key_of(F.col("url")).alias("k"), "cycle", F.unix_micros("fetched_at").alias("at")).collect():
        times[r.k, r.cycle] = max(r["at"], times.get((r.k, r.cycle), r["at"]))
    want = {r.company: r for r in read_table(spark, base, "stored_companies").collect()}
    columns = list(next(iter(want.values())).asDict())
    for r in sorted(rows.collect(), key=lambda r: (times[r.request_key, r.cycle], [-ord(c) for c in r.request_key], -r.cycle, -r.row_pos)):
        if r.company is not None:
            values = r.asDict() | ({"postcode": r.request_key} if "-" in r.request_key else {})
            want[r.company] = tuple(values[c] for c in columns)
    assert sorted(map(repr, (tuple(r) for r in got))) == sorted(map(repr, (tuple(r) for r in want.values())))

    again = load_jobs.update_from_capture_run(spark, base, place("twice"), previous_path=place("t"))
    assert sorted(map(str, again.collect())) == sorted(map(str, got))
    assert store.read_company_table(spark, place("t")).count() == len(got)


def test_no_files(spark, sf001, tmp_path, place):
    stored = read_table(spark, sf001, "stored_companies").count()
    assert load_jobs.load_saved_pages(spark, sf001, str(tmp_path), place("t")).count() == stored
