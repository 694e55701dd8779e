"""The listing feed: pages (one per listing and sorted view) and their data rows.

A page is keyed by ``(request_key, cycle)`` and a row by ``(request_key, cycle, row_pos)``;
rows or pages replayed whole are copies, so they are deduplicated on those keys. Dropping
duplicates is a grouped aggregate with a map-side partial step, so a page replayed many
times is collapsed before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postfold import rejects
from postfold.functions import cells as C
from postfold.schema import DISPLAY_HEADERS, KEY_COLUMNS, LISTING_COLUMNS

PAGE_KEY = ["request_key", "cycle"]

# Headers looked up by exact name.
NAMED_HEADERS = ["Company", "Address", *DISPLAY_HEADERS.values()]


def distinct_pages(pages: DataFrame) -> DataFrame:
    return pages.dropDuplicates(PAGE_KEY)


def distinct_rows(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates(KEY_COLUMNS)


def inner_headers(headers: Column) -> Column:
    """A header array without its first and last position."""
    return F.slice(headers, 2, F.greatest(F.size(headers) - 2, F.lit(0)))


def with_positions(trimmed: DataFrame) -> DataFrame:
    """Adds where each column's cell sits in ``cells`` (1-based; 0 when absent).

    ``_pos`` holds, per listing column, the first header that maps to it; ``_at`` holds, per
    display header, the first header equal to it. Computed once per page layout and then
    read per row as plain struct fields, so the header mapping never runs per cell.
    """
    mapped = trimmed.withColumn("_columns", F.transform(F.col("headers"), C.header_column))
    return mapped.select(
        *[c for c in trimmed.columns],
        F.struct(*[F.array_position(F.col("_columns"), F.lit(c)).cast("int").alias(c) for c in LISTING_COLUMNS]).alias("_pos"),
        F.struct(*[F.array_position(F.col("headers"), F.lit(h)).cast("int").alias(h) for h in NAMED_HEADERS]).alias("_at"),
    )


def listing_pages(pages: DataFrame) -> DataFrame:
    """One row per listing: a map from cycle to its page's inner headers and positions.

    The map has an entry per distinct page of a listing, so where a cycle cap applies, leave
    out the pages beyond it first. Joining rows to it on ``request_key`` alone keeps every
    later per-listing step on the same hash partitioning (a join on (request_key, cycle)
    would re-shuffle).
    """
    page_side = distinct_pages(pages).select(*PAGE_KEY, inner_headers(F.col("headers")).alias("headers"))
    page_side = with_positions(page_side)
    entry = F.struct("cycle", F.struct("headers", "_pos", "_at").alias("page"))
    return page_side.groupBy("request_key").agg(F.map_from_entries(F.collect_list(entry)).alias("_pages"))


def trim_edge_columns(rows: DataFrame, pages: DataFrame, cap: int | None = None) -> DataFrame:
    """Each distinct feed row with its page's headers, the unnamed edge columns removed.

    With ``cap``, only rows and pages of cycles up to it.

    The result also carries ``_pos`` and ``_at`` (see :func:`with_positions`), computed per
    page. After the copies are collapsed (a grouped aggregate that combines map-side), rows
    meet their listing's pages in a join on ``request_key``; the result stays
    hash-partitioned by listing, and the dedup window, the per-cycle counts and the cutoff
    window downstream all reuse that partitioning instead of shuffling the rows again.
    """
    if cap is not None:
        rows, pages = rows.where(F.col("cycle") <= cap), pages.where(F.col("cycle") <= cap)
    joined = distinct_rows(rows).join(listing_pages(pages), "request_key", "inner")
    page = F.try_element_at(F.col("_pages"), F.col("cycle"))
    with_page = joined.select(*KEY_COLUMNS, "cells", page.alias("_page")).where(F.col("_page").isNotNull())
    return with_page.select(
        *KEY_COLUMNS,
        F.col("_page.headers").alias("headers"),
        F.col("cells").alias("_cells"),
        F.col("_page._pos").alias("_pos"),
        F.col("_page._at").alias("_at"),
    )


def trim_captured(rows: DataFrame, cap: int | None = None) -> DataFrame:
    """Rows extracted from captured pages, trimmed as feed rows are; each carries its page's headers."""
    pages = rows.where(F.col("row_pos") == 1).select(*PAGE_KEY, "headers")
    return trim_edge_columns(rows.select(*KEY_COLUMNS, "cells"), pages, cap)


def trimmed_output(trimmed: DataFrame) -> DataFrame:
    """Trimmed rows as tables show them: inner headers and the cells under them, same length.

    Internally the rows keep their full cell array (``_cells``) and look cells up by
    position; the aligned array is only built here, for output.
    """
    aligned = F.transform(F.col("headers"), lambda _h, i: F.get(F.col("_cells"), i + 1))
    return trimmed.select(*KEY_COLUMNS, "headers", aligned.alias("cells"))


def rows_without_page(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Rejects for feed rows whose page never arrived."""
    orphans = distinct_rows(rows).select(*KEY_COLUMNS).join(
        distinct_pages(pages).select(*PAGE_KEY), PAGE_KEY, "left_anti"
    )
    return rejects.from_rows(
        orphans, F.col("request_key"), F.col("cycle"), F.col("row_pos"), "page", None, "row without a page"
    )


def _cell_at(position: Column) -> Column:
    # ``position`` counts inner headers from 1; the full cell array still holds the edge
    # column at index 0, so the inner cell p sits at index p. Absent headers give 0.
    return F.when(position > 0, F.get(F.col("_cells"), position))


def cell_named(name: str) -> Column:
    """The cell under the first header equal to ``name``; needs ``_at`` and ``_cells``."""
    return _cell_at(F.col("_at").getField(name))


def cell_for(column: str) -> Column:
    """The cell under the first header that maps to ``column``; needs ``_pos`` and ``_cells``."""
    return _cell_at(F.col("_pos").getField(column))


def union_snapshots(trimmed: DataFrame) -> DataFrame:
    """All feed rows aligned by header name into the 32 listing columns, raw text kept."""
    return trimmed.select(*KEY_COLUMNS, *[cell_for(c).alias(c) for c in LISTING_COLUMNS])


def expected_counts(pages: DataFrame) -> DataFrame:
    """Per listing, the count advertised on its cycle-1 page (null when unreadable)."""
    first = distinct_pages(pages.where(F.col("cycle") == 1))
    return first.select(
        "request_key",
        C.advertised_count(F.col("header_text")).alias("expected_count"),
        F.col("header_text"),
    )


def count_rejects(counts: DataFrame) -> DataFrame:
    """Rejects for listings whose advertised count cannot be read."""
    bad = counts.where(F.col("expected_count").isNull())
    return rejects.from_rows(
        bad, F.col("request_key"), F.lit(1), None, "expected_count", F.col("header_text"), "unreadable company count"
    )


def skip_empty_listings(counts: DataFrame) -> DataFrame:
    """Listings worth extracting: a positive advertised count."""
    return counts.where(F.col("expected_count") > 0).select("request_key", "expected_count")


def rename_headers(pages: DataFrame) -> DataFrame:
    """Each distinct non-edge header, its stored column (or null) and how many pages use it."""
    per_page = distinct_pages(pages).select(
        *PAGE_KEY, F.explode(F.array_distinct(inner_headers(F.col("headers")))).alias("header")
    )
    return per_page.groupBy("header").agg(F.count("*").alias("pages")).select(
        "header", C.header_column(F.col("header")).alias("column_name"), "pages"
    )


def header_layout_report(pages: DataFrame) -> DataFrame:
    """Each distinct header layout with its use, the mapped headers it lacks and its unknown headers."""
    page_layouts = distinct_pages(pages).select(*PAGE_KEY, "headers")
    layouts = page_layouts.groupBy("headers").agg(
        F.count("*").alias("pages"), F.count_distinct("request_key").alias("listings")
    )
    mapped = rename_headers(pages).where(F.col("column_name").isNotNull()).select("header", "column_name")
    # Every (layout, mapped header) pair, found through the column the header maps to, less
    # the headers the layout holds. The expansion is bounded by the 32 listing columns.
    expanded = layouts.select(
        "headers", F.explode(F.array(*[F.lit(c) for c in LISTING_COLUMNS])).alias("column_name")
    ).join(mapped, "column_name")
    present = layouts.select("headers", F.explode("headers").alias("header"))
    missing = expanded.join(present, ["headers", "header"], "left_anti").groupBy("headers").agg(
        F.array_sort(F.collect_list("header")).alias("missing")
    )
    unmapped = F.array_sort(F.filter(inner_headers(F.col("headers")), lambda h: C.header_column(h).isNull()))
    return layouts.join(missing, "headers", "left").select(
        "headers",
        "pages",
        "listings",
        F.coalesce(F.col("missing"), F.array().cast("array<string>")).alias("missing"),
        unmapped.alias("unmapped"),
    )
