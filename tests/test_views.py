"""Views of listings, and typed names, against plain versions. Names and listings are made up for the tests."""

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from postfold.operators import names, views
from postfold.operators.feed import trim_edge_columns
from postfold.plans import feed_jobs


def plain_plan(shows):
    """(step, cycle, new, covered) for {cycle: companies}."""
    covered, step = set(), 0
    while left := {c: s - covered for c, s in shows.items() if s - covered}:
        cycle = min(left, key=lambda c: (-len(left[c]), c))
        covered |= left[cycle]
        step += 1
        yield step, cycle, len(left[cycle]), len(covered)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_view_plan_equals_plain_version(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    shows = defaultdict(lambda: defaultdict(set))
    for r in feed_jobs.union_snapshots(spark, base).select("request_key", "cycle").distinct().collect():
        shows[r.request_key][r.cycle] = set()
    trimmed, _, _ = feed_jobs._trimmed(spark, base)
    for r in views.shown_companies(trimmed).collect():
        shows[r.request_key][r.cycle].add(r.company_raw)
    got = {(r.request_key, r.step, r.cycle, r.new_companies, r.covered) for r in feed_jobs.sorted_view_plan(spark, base).collect()}
    assert got == {(key, *step) for key, own in shows.items() for step in plain_plan(own)}


def feed_of(spark, listings):
    """Feed tables for {listing: [companies of each view]}."""
    pages = [(key, at + 1, "3 Companies", None, None, ["", "Company", ""]) for key, seen in listings.items() for at in range(len(seen))]
    rows = [(key, at + 1, pos + 1, ["", c, ""]) for key, seen in listings.items() for at, view in enumerate(seen) for pos, c in enumerate(view)]
    return spark.createDataFrame(rows, "request_key string, cycle int, row_pos int, cells array<string>"), spark.createDataFrame(
        pages, "request_key string, cycle int, header_text string, sort_header string, sort_desc boolean, headers array<string>"
    )


def test_examples(spark):
    rows, pages = feed_of(spark, {"plan": ["AB", "BCD", "A"], "size": ["AB", "BC"], "one": ["AB"], "none": [["", "–", None]]})
    trimmed = trim_edge_columns(rows, pages)
    plan = [(r.cycle, r.new_companies, r.covered) for r in views.sorted_view_plan(pages, trimmed).where("request_key = 'plan'").orderBy("step").collect()]
    assert plan == [(2, 3, 3), (1, 1, 4)]
    sizes = {r[0]: tuple(r[2:]) for r in views.listing_size_estimate(pages, trimmed, pages.select("request_key", F.lit(3).alias("expected_count")).distinct()).collect()}
    assert sizes["size"] == (2, 3, 2, 1, 3.25) and sizes["one"] == (1, 2, 2, 0, 2.0) and sizes["none"] == (1, 0, 0, 0, 0.0)


def test_estimate_comes_close(spark):
    """Listings of 300 companies, seen through 12 random views of 25."""
    rng = random.Random(9)
    rows, pages = feed_of(spark, {f"L{k}": [rng.sample([f"C{c}" for c in range(300)], 25) for _ in range(12)] for k in range(30)})
    sizes = views.listing_size_estimate(pages, trim_edge_columns(rows, pages), pages.select("request_key", F.lit(None).cast("long").alias("expected_count")).distinct()).collect()
    assert sum(r.seen for r in sizes) / 30 < 210
    assert sum(r.estimate for r in sizes) / 30 == pytest.approx(300, rel=0.1)


def one_error(a, b):
    if a == b:
        return 0
    close = any(a[:i] + a[i + 1 :] == b for i in range(len(a))) or any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    if len(a) == len(b):
        wrong = [i for i in range(len(a)) if a[i] != b[i]]
        close |= len(wrong) == 1 or (len(wrong) == 2 and wrong[1] == wrong[0] + 1 and a[wrong[0]] == b[wrong[1]] and a[wrong[1]] == b[wrong[0]])
    return 1 if close else None


def test_typed_names_equal_all_pairs(spark):
    rng = random.Random(5)
    typed, stored = ({"".join(rng.choices("aAbé😀 ", k=rng.randrange(6))) for _ in range(400)} for _ in range(2))
    lower = str.maketrans({"A": "a"})
    got = names.look_up_names(spark.createDataFrame([(t,) for t in [*typed, None]], "typed_name string"), spark.createDataFrame([(c,) for c in [*stored, None]], "company string"))
    want = {(t, c, e) for t in typed for c in stored if (e := one_error(t.translate(lower), c.translate(lower))) is not None}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == want
