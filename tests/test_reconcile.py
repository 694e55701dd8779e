"""Reconciliation cases: each letter is a raw Company cell, each bracket one cycle."""

import pytest
from pyspark.sql import functions as F

from postfold.operators import feed, reconcile
from postfold.operators.history import failure_kind

HEADERS = ["", "Company", "Net Assets", "Address", ""]


def _feed(spark, listings):
    """listings: {key: (count_text, [[companies of cycle 1], [cycle 2], ...])}."""
    pages, rows = [], []
    for key, (count, cycles) in listings.items():
        for c, names in enumerate(cycles, start=1):
            pages.append((key, c, count if c == 1 else count, HEADERS))
            for pos, name in enumerate(names, start=1):
                rows.append((key, c, pos, [str(pos), f"{name} Ltd  1 {name} Rd, Town, AB1 2CD", "£1k", f"1 {name} Rd, Town, AB1 2CD", ""]))
    p = spark.createDataFrame(pages, "request_key string, cycle int, header_text string, headers array<string>")
    r = spark.createDataFrame(rows, "request_key string, cycle int, row_pos int, cells array<string>")
    return r, p


CASES = {
    "complete": ("2 Companies", [["A", "B"], ["C"]]),
    "overlap": ("3 Companies", [["A", "B"], ["B", "C"], ["D"]]),
    "overshoot": ("3 Companies", [["A", "B"], ["C", "D"], ["E"]]),
    "nocount": ("No Companies", [["A"]]),
    "zero": ("0 Companies", [["A"]]),
}


@pytest.fixture(scope="module")
def results(spark):
    rows, pages = _feed(spark, CASES)
    trimmed = feed.trim_edge_columns(rows, pages)
    counts = feed.expected_counts(pages)
    kept = reconcile.reconcile_snapshots(trimmed, counts).cache()
    report = {r.request_key: r for r in reconcile.coverage_report(pages, rows, counts, kept).collect()}
    names = {}
    for r in kept.collect():
        names.setdefault(r.request_key, []).append((r.cycle, r.row_pos, r.company))
    capped = reconcile.reconcile_snapshots(trimmed, counts, cap=2)
    return names, report, capped, trimmed, pages, counts


def test_rows_kept(results):
    names, _, _, _, _, _ = results
    assert sorted(n for _, _, n in names["complete"]) == ["A Ltd", "B Ltd"]
    assert sorted(names["overlap"]) == [(1, 1, "A Ltd"), (1, 2, "B Ltd"), (2, 2, "C Ltd")]
    assert sorted(n for _, _, n in names["overshoot"]) == ["A Ltd", "B Ltd", "C Ltd", "D Ltd"]
    assert "nocount" not in names and "zero" not in names


def test_coverage(results):
    _, report, _, _, _, _ = results
    assert (report["complete"].cycles, report["complete"].extracted, report["complete"].coverage_pct) == (1, 2, 100.0)
    assert (report["overlap"].cycles, report["overlap"].coverage_pct) == (2, 100.0)
    assert (report["overshoot"].cycles, report["overshoot"].extracted, report["overshoot"].coverage_pct) == (2, 4, 133.33)
    assert report["nocount"].expected_count is None and report["nocount"].coverage_pct is None
    assert report["zero"].expected_count == 0 and report["zero"].extracted == 0


def test_cap(spark):
    rows, pages = _feed(spark, {"cap": ("3 Companies", [["A", "B"], ["B", "A"], ["C"]])})
    counts = feed.expected_counts(pages)
    kept = reconcile.reconcile_snapshots(feed.trim_edge_columns(rows, pages), counts, cap=2)
    report = reconcile.coverage_report(pages, rows, counts, kept, cap=2).first()
    assert sorted(r.company for r in kept.collect()) == ["A Ltd", "B Ltd"]
    assert (report.cycles, report.coverage_pct) == (2, 66.67)  # the second view was read, though it added nothing
    capped = feed.trim_edge_columns(rows, pages, cap=2)
    assert {r.cycle for r in capped.collect()} == {1, 2}
    assert reconcile.reconcile_snapshots(capped, counts, cap=2).exceptAll(kept).isEmpty()


def test_cutoff_prefix_and_monotone(results):
    _, _, _, trimmed, pages, counts = results
    cut = reconcile.snapshot_cutoff(pages, reconcile.dedup_first_seen(trimmed), counts).orderBy("request_key", "cycle")
    got = [(r.request_key, r.cycle, r.new_companies, r.seen_before, r.kept) for r in cut.collect()]
    assert [g for g in got if g[0] == "overlap"] == [
        ("overlap", 1, 2, 0, True), ("overlap", 2, 1, 2, True), ("overlap", 3, 1, 3, False)
    ]


def test_result_does_not_depend_on_partitioning(spark, results):
    _, _, _, trimmed, _, counts = results
    a = sorted(tuple(r) for r in reconcile.dedup_first_seen(trimmed).collect())
    b = sorted(tuple(r) for r in reconcile.dedup_first_seen(trimmed.repartition(7).orderBy(F.rand(3))).collect())
    assert a == b


def test_placeholder_company_rows_dropped(spark):
    rows = spark.createDataFrame(
        [("K", 1, 1, ["1", "–", "", ""]), ("K", 1, 2, ["2", "", "", ""]), ("K", 1, 3, ["3", "A  x", "", ""])],
        "request_key string, cycle int, row_pos int, cells array<string>",
    )
    pages = spark.createDataFrame([("K", 1, "5 Companies", ["", "Company", "Address", ""])],
                                  "request_key string, cycle int, header_text string, headers array<string>")
    got = reconcile.dedup_first_seen(feed.trim_edge_columns(rows, pages)).collect()
    assert [(r.company_raw, r.row_pos) for r in got] == [("A  x", 3)]


def test_table_in_a_script_is_no_table(spark):
    """A challenge page may carry the markup of a table inside a script. Made-up pages."""
    pages = {
        "<script>x = '<table >'</script><p>wait</p>": "challenge",
        "<style>.explorer-header {}</style><SCRIPT src=a>\n<div class=explorer-header></SCRIPT >": "challenge",
        "<!-- <table> --><script>never closed <table>": "challenge",
        "<script>1</script><table><tr><td>A</table>": None,
        "<div class='explorer-header'></div>": None,
    }
    frame = spark.createDataFrame([(html,) for html in pages], "html string")
    kinds = frame.select("html", failure_kind(F.lit("listing"), F.lit(200), F.col("html"))).collect()
    assert dict(map(tuple, kinds)) == pages
