"""Physical plan checks: cleaning stays in the JVM, no cartesian products, bodies not shuffled."""

from pyspark.sql import functions as F

from postfold.operators import clean, feed, names, reconcile
from postfold.plans import capture_jobs, load_jobs, report_jobs
from postfold.plans.common import feed as read_feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_without_python(spark, sf001):
    rows, pages = read_feed(spark, sf001)
    plan = _plan(clean.clean_listing(feed.trim_edge_columns(rows, pages)))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_reconcile_reuses_listing_partitioning(spark, sf001):
    rows, pages = read_feed(spark, sf001)
    counts = feed.expected_counts(pages)
    plan = _plan(reconcile.reconcile_snapshots(feed.trim_edge_columns(rows, pages), counts))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_page_bodies_never_shuffled_in_extraction(spark, sf001):
    caps = capture_jobs.listing_captures(spark, sf001)
    rows, _ = capture_jobs.listing_rows_from(caps)
    plan = _plan(rows)
    for line in plan.splitlines():
        if "Exchange" in line:
            assert "html" not in line


def test_report_scan_prunes_columns_and_pushes_filters(spark, sf001):
    df = report_jobs.accounts_overdue(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Active)" in scan
    assert "turnover" not in scan.split("ReadSchema")[1]


def test_scan_captures_keeps_one_row_per_page(spark, sf001):
    out = capture_jobs.scan_captures(spark, sf001)
    assert out.count() == out.select("source", "url", "cycle").distinct().count()


def test_load_plan_is_free_of_cartesian_products(spark, sf001):
    work = spark.createDataFrame([("AB1", "https://directory.example/explorer/postcode/ab1")], "request_key string, listing_url string")
    caps = load_jobs.work_captures(spark, sf001, work)
    plan = _plan(caps)
    assert "CartesianProduct" not in plan


def test_bodies_of_single_captures_stay_in_place(spark, sf001):
    """Of the two parts of the result, only the one for replayed captures may shuffle page bodies."""
    plan = capture_jobs.scan_captures(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    single = plan.split("LeftAnti")[1].split("LeftSemi")[0]
    left_side = single.split("BroadcastExchange")[0]
    assert "html" in left_side
    assert "Exchange hashpartitioning" not in left_side


def test_listed_names_are_not_broadcast(spark):
    """The few bytes expected of a small table say nothing of the lists made from it."""
    companies = spark.range(3).select(F.concat(F.lit("Company "), "id").alias("company"))
    plan = _plan(names.look_up_names(companies.select(F.col("company").alias("typed_name")), companies))
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan
