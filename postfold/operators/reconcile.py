"""Reconciliation: overlapping sorted views of a listing -> one row per distinct company.

The site shows a listing a page at a time, so the same listing is captured in several
sorted views ("cycles") until the distinct companies seen reach the advertised count. Here
all views of all listings are merged at once with windows and grouped counts; nothing loops
over listings or cycles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postfold.functions import cells as C
from postfold.operators import clean
from postfold.operators.feed import cell_named, distinct_pages, skip_empty_listings

DEFAULT_CAP = 50

_ROW_ORDER_SHIFT = 4294967296  # 2**32
_ROW_POS_OFFSET = 2147483648  # 2**31


def _row_order(cycle: Column, row_pos: Column) -> Column:
    """(cycle, row_pos) packed into one BIGINT that sorts the same way."""
    return cycle.cast("bigint") * F.lit(_ROW_ORDER_SHIFT) + (row_pos.cast("bigint") + F.lit(_ROW_POS_OFFSET))


def _cycle_of(order: Column) -> Column:
    return F.shiftright(order, 32).cast("int")


def _row_pos_of(order: Column) -> Column:
    return (order.bitwiseAND(F.lit(_ROW_ORDER_SHIFT - 1)) - F.lit(_ROW_POS_OFFSET)).cast("int")


def _company_raw() -> Column:
    return cell_named("Company")


def is_company(raw: Column) -> Column:
    return raw.isNotNull() & (raw != F.lit("")) & (raw != F.lit(C.EN_DASH))


def dedup_first_seen(trimmed: DataFrame) -> DataFrame:
    """Per listing and raw Company cell, the (cycle, row_pos) where it was first seen.

    A grouped minimum over a packed BIGINT: a hash aggregate with a map-side partial step,
    so a company repeated across many views is collapsed before any shuffle.
    """
    raw = _company_raw()
    seen = trimmed.where(is_company(raw)).select(
        "request_key", raw.alias("company_raw"), _row_order(F.col("cycle"), F.col("row_pos")).alias("_order")
    )
    first = seen.groupBy("request_key", "company_raw").agg(F.min("_order").alias("_order"))
    return first.select(
        "request_key", "company_raw", _cycle_of(F.col("_order")).alias("cycle"), _row_pos_of(F.col("_order")).alias("row_pos")
    )


def _cutoff(new_per_cycle: DataFrame, listings: DataFrame) -> DataFrame:
    """Adds seen_before and kept to per-(listing, cycle) counts of first-seen companies."""
    earlier = Window.partitionBy("request_key").orderBy("cycle").rowsBetween(Window.unboundedPreceding, -1)
    return (
        new_per_cycle.join(listings, "request_key")
        .withColumn("seen_before", F.coalesce(F.sum("new_companies").over(earlier), F.lit(0)).cast("bigint"))
        .withColumn("kept", F.col("seen_before") < F.col("expected_count"))
    )


def snapshot_cutoff(pages: DataFrame, first_seen: DataFrame, counts: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """Per listing and cycle: companies first seen, the total before, and whether it is read."""
    listings = skip_empty_listings(counts)
    cycles = distinct_pages(pages.where(F.col("cycle") <= cap)).select("request_key", "cycle")
    new = first_seen.groupBy("request_key", "cycle").agg(F.count("*").alias("new_companies"))
    per_cycle = cycles.join(new, ["request_key", "cycle"], "left").select(
        "request_key", "cycle", F.coalesce(F.col("new_companies"), F.lit(0)).cast("bigint").alias("new_companies")
    )
    return _cutoff(per_cycle, listings).select("request_key", "cycle", "new_companies", "seen_before", "kept")


def first_seen_rows(trimmed: DataFrame, counts: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """The trimmed rows reconciliation keeps, before cleaning.

    Only listings with a positive count, only cycles up to ``cap``; per listing and raw
    Company cell the row with the lowest (cycle, row_pos); then only rows of cycles read
    before the companies already seen reached the advertised count. That last test is a
    RANGE window counting the listing's first sightings in earlier cycles, so it needs no
    join and runs on the listing partitioning the trimmed rows already have.
    """
    listings = skip_empty_listings(counts)
    raw = _company_raw()
    candidates = (
        trimmed.where(F.col("cycle") <= cap)
        .join(listings, "request_key", "inner")
        .withColumn("company_raw", raw)
        .where(is_company(F.col("company_raw")))
    )
    first_order = Window.partitionBy("request_key", "company_raw").orderBy("cycle", "row_pos")
    first = candidates.withColumn("_rn", F.row_number().over(first_order)).where(F.col("_rn") == 1).drop("_rn")
    earlier = Window.partitionBy("request_key").orderBy("cycle").rangeBetween(Window.unboundedPreceding, -1)
    seen_before = F.coalesce(F.count(F.lit(1)).over(earlier), F.lit(0))
    kept = first.withColumn("_seen_before", seen_before).where(F.col("_seen_before") < F.col("expected_count"))
    return kept.drop("_seen_before", "expected_count")


def reconcile_snapshots(trimmed: DataFrame, counts: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """One cleaned company row per distinct Company cell of each listing, with ``_rejects``."""
    return clean.clean_listing(first_seen_rows(trimmed, counts, cap).drop("company_raw"))


def coverage_report(
    pages: DataFrame, rows: DataFrame, counts: DataFrame, reconciled: DataFrame, cap: int = DEFAULT_CAP
) -> DataFrame:
    """Per listing: cycles read, companies kept, the advertised count and the coverage.

    A cycle that was read counts even when it added no company. All companies first seen before
    the last cycle read are in ``reconciled``, so these rows tell which cycles were read.
    """
    listings = (
        pages.select("request_key").unionByName(rows.select("request_key")).distinct()
    )
    read = snapshot_cutoff(pages, reconciled, counts, cap).where("kept").groupBy("request_key").agg(
        F.count("*").alias("cycles"), F.sum("new_companies").alias("extracted")
    )
    report = listings.join(counts.select("request_key", "expected_count"), "request_key", "left").join(
        read, "request_key", "left"
    )
    extracted = F.coalesce(F.col("extracted"), F.lit(0)).cast("bigint")
    return report.select(
        "request_key",
        F.coalesce(F.col("cycles"), F.lit(0)).cast("int").alias("cycles"),
        extracted.alias("extracted"),
        F.col("expected_count"),
        C.half_even_percent(extracted, F.col("expected_count")).alias("coverage_pct"),
    )


def sorted_listing_page(
    reconciled: DataFrame, column: str = "net_assets", descending: bool = True, page_size: int = 25
) -> DataFrame:
    """The first page of each listing as the site would show it sorted by ``column``."""
    key = F.col(column).desc_nulls_last() if descending else F.col(column).asc_nulls_last()
    order = Window.partitionBy("request_key").orderBy(key, F.col("company").asc(), "cycle", "row_pos")
    ranked = reconciled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= page_size)
    return ranked.select("request_key", F.col("rank").cast("int"), "company", column, "cycle", "row_pos")


def sort_column_yield(pages: DataFrame, first_seen: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """How many new companies each sort order reveals, per page captured with it."""
    views = distinct_pages(pages.where((F.col("cycle") >= 2) & (F.col("cycle") <= cap))).select(
        "request_key", "cycle", "sort_header", "sort_desc"
    )
    new = first_seen.groupBy("request_key", "cycle").agg(F.count("*").alias("new_companies"))
    per_view = views.join(new, ["request_key", "cycle"], "left")
    return per_view.groupBy("sort_header", "sort_desc").agg(
        F.count("*").alias("pages"),
        F.coalesce(F.sum("new_companies"), F.lit(0)).cast("bigint").alias("new_companies"),
    ).withColumn("avg_new", (F.col("new_companies") / F.col("pages")).cast("double"))
