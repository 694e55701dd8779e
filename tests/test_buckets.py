"""The company table in hash buckets: updates write the buckets they change and no other."""

import os

import pytest

from postfold.operators import buckets, store
from postfold.plans import load_jobs
from postfold.workspace import Workspace, touch


@pytest.fixture
def place(spark):
    return Workspace.new(spark, "buckets").table


def companies(spark, rows):
    """Made-up companies with a status each."""
    return store.conform_company_table(spark.createDataFrame(rows, "company string, status string"))


def content(table):
    return sorted((r.company, r.status) for r in table.select("company", "status").collect())


def files(path):
    """Every data file of the table with its time of writing."""
    return {os.path.join(folder, n): os.stat(os.path.join(folder, n)).st_mtime_ns for folder, _, names in os.walk(path) for n in names if n.endswith(".parquet")}


def test_a_small_update_leaves_other_buckets_alone(spark, place):
    path, want = place("t"), {f"C{i}": "Active" for i in range(60)}
    buckets.create_buckets(companies(spark, list(want.items())), path, 8)
    before, folders = files(path), buckets.bucket_folders(spark, path)
    assert len(folders) == 8

    update = {"C7": "Dissolved", "C8": "Active", "Ünew = 1/2": None}
    written = buckets.update_buckets(companies(spark, list(update.items())), path)
    want |= update
    assert content(buckets.read_buckets(spark, path).fillna("-")) == sorted((c, s or "-") for c, s in want.items())
    now = buckets.bucket_folders(spark, path)
    assert 1 <= len(written) <= 2 and {b for b in now if now[b] != folders.get(b)} == set(written)
    after = files(path)
    assert before.items() <= after.items()

    assert buckets.update_buckets(companies(spark, list(update.items())), path) == []  # nothing new, nothing written
    assert files(path) == after


def test_an_unfinished_update_is_not_seen(spark, place):
    path = place("t")
    buckets.create_buckets(companies(spark, [("A", "1"), ("B", "2")]), path, 2)
    touch(spark, f"{path}/buckets-2/2-stopped/bucket=0/part-0.parquet")  # what a stopped update leaves behind
    assert content(buckets.read_buckets(spark, path)) == [("A", "1"), ("B", "2")]
    buckets.update_buckets(companies(spark, [("A", "3")]), path)
    buckets.create_buckets(companies(spark, [("Z", "9")]), path)  # the table is there already
    assert content(buckets.read_buckets(spark, path)) == [("A", "3"), ("B", "2")]


def test_a_table_that_starts_empty(spark, place):
    path, none = place("t"), companies(spark, [])
    buckets.create_buckets(none, path, 4)
    assert buckets.update_buckets(none, path) == [] and buckets.read_buckets(spark, path).count() == 0
    buckets.update_buckets(companies(spark, [("A", "1")]), path)
    assert content(buckets.read_buckets(spark, path)) == [("A", "1")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_same_table_as_the_full_rewrite(spark, data_root, place, folder):
    base = os.path.join(data_root, folder)
    whole = load_jobs.update_from_capture_run(spark, base)
    got = load_jobs.update_bucketed_table(spark, base, place("t"))
    assert got.columns == whole.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, whole.collect()))
    written = files(place("t"))
    load_jobs.update_bucketed_table(spark, base, place("t"))
    assert files(place("t")) == written
