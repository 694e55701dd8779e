"""What the sorted views of a listing show: which few are enough, how much they miss, and who has left.

The site shows one page of a listing at a time, so a listing is known only through overlapping
views. A view is one (request_key, cycle), and it shows the Company cells of its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postfold.operators.feed import cell_named, distinct_pages
from postfold.operators.reconcile import is_company


def shown_companies(trimmed: DataFrame) -> DataFrame:
    """request_key, cycle and company_raw, once for each company that a view shows."""
    raw = cell_named("Company")
    return trimmed.where(is_company(raw)).select("request_key", "cycle", raw.alias("company_raw")).distinct()


_CHOSEN = pa.schema([("request_key", pa.string()), ("step", pa.int32()), ("cycle", pa.int32()), ("new_companies", pa.int64()), ("covered", pa.int64())])


def _choose_views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Greedy cover: always the view with the most companies still missing, on a tie the lowest cycle."""
    for batch in batches:
        chosen = []
        for key, views in zip(batch["request_key"].to_pylist(), batch["views"].to_pylist(), strict=True):
            numbers: dict[str, int] = {}
            shows = {v["cycle"]: sum(1 << numbers.setdefault(c, len(numbers)) for c in v["companies"]) for v in views}  # a bit per company
            missing, step = (1 << len(numbers)) - 1, 0
            while missing:
                cycle = max(shows, key=lambda c: ((shows[c] & missing).bit_count(), -c))
                new, step = (shows[cycle] & missing).bit_count(), step + 1
                missing &= ~shows[cycle]
                chosen.append((key, step, cycle, new, len(numbers) - missing.bit_count()))
        yield pa.RecordBatch.from_pylist([dict(zip(_CHOSEN.names, row, strict=True)) for row in chosen], _CHOSEN)


def sorted_view_plan(pages: DataFrame, trimmed: DataFrame) -> DataFrame:
    """Few views per listing that together show every company any of its views shows, in the order chosen.

    A listing has few pages of few rows each, so its views are chosen in one pass over one row.
    """
    views = shown_companies(trimmed).groupBy("request_key", "cycle").agg(F.collect_list("company_raw").alias("companies"))
    listings = views.groupBy("request_key").agg(F.collect_list(F.struct("cycle", "companies")).alias("views"))
    chosen = listings.mapInArrow(_choose_views, "request_key string, step int, cycle int, new_companies long, covered long")
    sorts = distinct_pages(pages).select("request_key", "cycle", "sort_header", "sort_desc")
    return chosen.join(sorts, ["request_key", "cycle"]).select("request_key", "step", "cycle", "sort_header", "sort_desc", "new_companies", "covered")


def listing_size_estimate(pages: DataFrame, trimmed: DataFrame, counts: DataFrame) -> DataFrame:
    """How many companies each listing holds, judged by how much its views overlap.

    Companies that only one view shows tell of others that none does: with f1 companies in one
    view and f2 in two, about f1 (f1 - 1) / (2 (f2 + 1)) are missing (Chao's estimate).
    """
    times = shown_companies(trimmed).groupBy("request_key", "company_raw").agg(F.count("*").alias("times"))
    seen = times.groupBy("request_key").agg(F.count("*").alias("seen"), F.count_if(F.col("times") == 1).alias("once"), F.count_if(F.col("times") == 2).alias("twice"))
    views = distinct_pages(pages).groupBy("request_key").agg(F.count("*").alias("views"))
    known = views.join(seen, "request_key", "left").join(counts.select("request_key", "expected_count"), "request_key", "left").fillna(0, ["seen", "once", "twice"])
    missing = (F.col("views") - 1) / F.col("views") * (F.col("once") * (F.col("once") - 1)) / (2 * (F.col("twice") + 1))
    return known.select("request_key", "expected_count", "views", "seen", "once", "twice", (F.col("seen") + missing).alias("estimate"))


def departed_companies(companies: DataFrame, coverage: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Stored companies that the complete listing of their postcode doesn't show, and the listings that do.

    ``coverage`` is the coverage report and ``cleaned`` the cleaned rows of the same feed. Only
    full postcodes count, since a listing of an outward code shows the same companies again.
    """
    full = F.col("request_key").contains("-")
    complete = coverage.where(full & (F.col("extracted") >= F.col("expected_count"))).select(F.col("request_key").alias("postcode"))
    shown = cleaned.where(full & F.col("company").isNotNull()).select("request_key", "company").distinct()
    at_home = shown.select(F.col("request_key").alias("postcode"), "company")
    gone = companies.select("company", "postcode").join(complete, "postcode", "left_semi").join(at_home, ["postcode", "company"], "left_anti")
    found = gone.join(shown, "company", "left").groupBy("company", "postcode")
    return found.agg(F.array_sort(F.collect_set("request_key")).alias("moved_to"))
