import os

import pytest

from pyspark.sql import functions as F

from postfold.operators import store
from postfold.plans import load_jobs
from postfold.schema import COMPANY_COLUMNS
from postfold.sources.tables import read_table
from postfold.workspace import Workspace


def _batch(spark, rows):
    return spark.createDataFrame(rows, "request_key string, cycle int, row_pos int, company string, status string")


def test_ingest_stored_row_wins_and_lowest_key_added(spark):
    path = Workspace.new(spark, "ingest-test").table("companies")
    store.create_company_table(spark, path)
    store.conform_company_table(spark.createDataFrame([("A", "1")], "company string, status string")).write.mode(
        "append"
    ).parquet(path)
    batch = _batch(spark, [("K1", 1, 1, "A", "2"), ("K2", 1, 1, "B", "4"), ("K1", 2, 5, "B", "3"), ("K1", 1, 3, None, "9")])
    assert store.ingest_companies(spark, batch, path) == 1
    table = store.read_company_table(spark, path)
    assert sorted((r.company, r.status) for r in table.collect()) == [("A", "1"), ("B", "3")]
    assert table.columns == COMPANY_COLUMNS
    assert store.ingest_companies(spark, batch, path) == 0
    assert store.read_company_table(spark, path).count() == 2
    assert store.null_key_rejects(batch).count() == 1


def test_conform_is_idempotent(spark, sf001):
    stored = read_table(spark, sf001, "stored_companies")
    once = store.conform_company_table(stored.withColumn("extra", F.lit(1)))
    twice = store.conform_company_table(once)
    assert once.columns == COMPANY_COLUMNS
    assert once.exceptAll(twice).count() == 0 and once.count() == stored.count()


def test_load_by_postcode_resumes_without_duplicates(spark, sf001):
    path = Workspace.new(spark, "load-test").table("companies")
    first = load_jobs.load_by_postcode(spark, sf001, path)
    n1 = first.count()
    stored = read_table(spark, sf001, "stored_companies").count()
    assert n1 > stored
    assert first.select("company").distinct().count() == n1
    again = load_jobs.load_by_postcode(spark, sf001, path)
    assert again.count() == n1
    added = first.join(read_table(spark, sf001, "stored_companies").select("company"), "company", "left_anti")
    assert added.where(~F.col("postcode").contains("-")).count() == 0


def test_load_by_outward_second_run_adds_nothing(spark, sf001):
    path = Workspace.new(spark, "outward-test").table("companies")
    n1 = load_jobs.load_by_outward(spark, sf001, path).count()
    assert load_jobs.load_by_outward(spark, sf001, path).count() == n1


@pytest.mark.parametrize("stage", ["empty seed", "half a seed", "staging", "half an append"])
def test_stopped_load_restarts_to_same_table(spark, sf001, monkeypatch, stage):
    """Wherever a load stops, running it again gives the table of a load that was never stopped."""
    whole = Workspace.new(spark, "whole").table("companies")
    load_jobs.load_by_postcode(spark, sf001, whole)
    stopped = Workspace.new(spark, "stopped").table("companies")
    stored = store.conform_company_table(read_table(spark, sf001, "stored_companies"))
    if stage == "empty seed":
        os.makedirs(f"{stopped}/_temporary/0")
    elif stage == "half a seed":
        stored.where("crc32(company) % 2 = 0").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(stopped)
    else:
        load_jobs.seed_company_table(spark, sf001, stopped)

        def stop(rows, path):
            if stage == "half an append":
                rows.where("crc32(company) % 2 = 0").write.mode("append").parquet(path)
            raise InterruptedError

        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            patched.setattr(store, "append_companies", stop)
            load_jobs.load_by_postcode(spark, sf001, stopped)
    resumed = load_jobs.load_by_postcode(spark, sf001, stopped)
    a = store.read_company_table(spark, whole)
    assert resumed.exceptAll(a).count() == 0 and a.exceptAll(resumed).count() == 0


def test_command_line_runs_a_job(spark, data_root):
    from postfold.__main__ import jobs, main

    assert {"coverage_report", "load_by_postcode", "stream_coverage", "scan_captures"} <= set(jobs())
    out = Workspace.new(spark, "cli").table("out")
    main(["outward_company_summary", os.path.join(data_root, "sf0.001"), out])
    assert spark.read.parquet(out).count() > 0
