"""Two sources held against each other: the feed against the captures it was cut from, and unknown
headers against the values of stored companies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postfold.functions import cells as C
from postfold.operators.clean import conversion
from postfold.operators.feed import PAGE_KEY, cell_for, distinct_pages, rename_headers, union_snapshots
from postfold.schema import COMPANY_COLUMNS, LISTING_COLUMNS


def _plain(cell: Column) -> Column:
    """A cell with every run of white space as one space, none at its ends, and null for nothing."""
    return F.nullif(F.trim(F.regexp_replace(cell, r"(?U)\s+", " ")), F.lit(""))


def page_records(trimmed: DataFrame) -> DataFrame:
    """The distinct records of each page, as digests of their raw cells by stored column."""
    record = F.to_json(F.struct(*[_plain(F.col(c)).alias(c) for c in LISTING_COLUMNS]))
    return union_snapshots(trimmed).select(*PAGE_KEY, F.unhex(F.sha2(record, 256)).alias("record")).distinct()


def feed_vs_captures(feed_pages: DataFrame, feed_rows: DataFrame, captured_pages: DataFrame, captured_rows: DataFrame) -> DataFrame:
    """Per page, the records that each side holds, those that only one side has, and both advertised counts.

    Pages carry the count's text as ``header_text``; rows are trimmed. The order of rows and columns
    doesn't matter. What a side without the page would say is null.
    """
    sides = {"feed": (feed_pages, feed_rows), "capture": (captured_pages, captured_rows)}
    pages, records = None, None
    for side, (side_pages, side_rows) in sides.items():
        listed = distinct_pages(side_pages).select(
            *PAGE_KEY, F.lit(True).alias(f"has_{side}"), C.advertised_count(F.col("header_text")).alias(f"{side}_count")
        )
        held = page_records(side_rows).withColumn(f"in_{side}", F.lit(1))
        pages = listed if pages is None else pages.join(listed, PAGE_KEY, "full")
        records = held if records is None else records.unionByName(held, allowMissingColumns=True)
    once = records.groupBy(*PAGE_KEY, "record").agg(*[F.count(f"in_{side}").alias(f"in_{side}") for side in sides])
    totals = once.groupBy(*PAGE_KEY).agg(
        F.sum("in_feed").alias("feed_rows"), F.sum("in_capture").alias("capture_rows"),
        F.count_if(F.col("in_capture") == 0).alias("only_feed"), F.count_if(F.col("in_feed") == 0).alias("only_capture"),
    )
    both = F.col("has_feed") & F.col("has_capture")

    def known(present: Column, number: str) -> Column:
        return F.when(present, F.coalesce(number, F.lit(0))).alias(number)

    return pages.join(totals, PAGE_KEY, "left").select(
        *PAGE_KEY, known(F.col("has_feed"), "feed_rows"), known(F.col("has_capture"), "capture_rows"),
        known(both, "only_feed"), known(both, "only_capture"), "feed_count", "capture_count",
    )


#: Stored columns that an unknown header can stand for; the others come from the Company and Address cells.
CANDIDATES = [c for c in COMPANY_COLUMNS if c not in ("company", "address", "postcode")]


def match_unknown_headers(pages: DataFrame, trimmed: DataFrame, companies: DataFrame) -> DataFrame:
    """The stored column behind each header that maps to none, found by its values.

    The cells under such a header are compared with what is stored of the same companies, each cell
    of a company once. A header stands for the column that agrees most often, if more than half of
    the cells agree. One that no stored company shows a value for is compared with nothing.
    """
    unknown = rename_headers(pages).where(F.col("column_name").isNull()).select("header")
    cells = F.transform("headers", lambda h, i: F.struct(
        h.alias("header"), C.null_placeholder(F.get("_cells", i + 1)).alias("cell"), (F.array_position("headers", h) == i + 1).alias("first")
    ))
    wanted = F.filter(cells, lambda c: c.first & c.cell.isNotNull() & C.header_column(c.header).isNull())
    company = C.split_name(C.null_placeholder(cell_for("company"))).alias("company")
    shown = trimmed.select(company, F.inline(wanted)).select("company", "header", "cell").distinct()
    compared = shown.join(companies.select("company", *CANDIDATES), "company")
    agreeing = [F.count_if(conversion(c)(F.col("cell")) == F.col(c)).alias(c) for c in CANDIDATES]
    counts = compared.groupBy("header").agg(F.count("*").alias("compared"), *agreeing)
    most = F.greatest(*CANDIDATES)
    best = F.element_at(F.array(*[F.lit(c) for c in CANDIDATES]), F.array_position(F.array(*CANDIDATES), most).cast("int"))
    found = counts.select("header", F.when(most * 2 > F.col("compared"), best).alias("column_name"), "compared", most.alias("agreeing"))
    return unknown.join(found, "header", "left").fillna(0, ["compared", "agreeing"])
