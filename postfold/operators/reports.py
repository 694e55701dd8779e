"""Reports over the company table and over listings against it.

Grouped reports aggregate with Spark's partial (map-side) aggregation, so the one
registered-office postcode holding a tenth of all companies is summed within each task
before the shuffle and never lands whole on one reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postfold.functions import cells as C
from postfold.operators.store import first_per_company, stored_keys_in


def postcode_area(postcode: Column) -> Column:
    """The leading run of letters A-Z of a postcode ('EC4Z-7QJ' -> 'EC'); null when none."""
    area = F.regexp_extract(postcode, "^([A-Z]+)", 1)
    return F.when(area != "", area)


def outward_of(postcode: Column) -> Column:
    """The postcode text before its first '-', or the whole postcode."""
    return F.substring_index(postcode, "-", 1)


def area_financial_summary(companies: DataFrame) -> DataFrame:
    """Per postcode area and status: companies, reporting, totals and negative net assets."""
    with_area = companies.select(postcode_area(F.col("postcode")).alias("area"), "status", "net_assets", "turnover")
    return with_area.where(F.col("area").isNotNull()).groupBy("area", "status").agg(
        F.count("*").alias("companies"),
        F.count("net_assets").alias("reporting"),
        F.sum("net_assets").cast("bigint").alias("total_net_assets"),
        F.sum("turnover").cast("bigint").alias("total_turnover"),
        F.count(F.when(F.col("net_assets") < 0, 1)).alias("negative"),
    )


def top_companies_by_net_assets(companies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` companies with the largest net assets in each outward code."""
    rows = companies.where(F.col("postcode").isNotNull() & F.col("net_assets").isNotNull()).select(
        outward_of(F.col("postcode")).alias("outward"), "company", "net_assets"
    )
    order = Window.partitionBy("outward").orderBy(F.col("net_assets").desc(), F.col("company").asc())
    ranked = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("outward", F.col("rank").cast("int"), "company", "net_assets")


def incorporation_cohorts(companies: DataFrame) -> DataFrame:
    """Per incorporation year and status: companies, those that filed, and mean net assets."""
    return companies.where(F.col("incorporation").isNotNull()).groupBy(
        F.year("incorporation").alias("year"), "status"
    ).agg(
        F.count("*").alias("companies"),
        F.count("accounts_last_made").alias("filed"),
        F.avg("net_assets").cast("double").alias("avg_net_assets"),
    )


def accounts_overdue(companies: DataFrame, as_of: dt.date = dt.date(2026, 10, 1)) -> DataFrame:
    """Active companies whose accounts were due before ``as_of``, and by how many days."""
    day = F.lit(as_of)
    due = companies.where(
        (F.col("status") == "Active") & F.col("accounts_due_by").isNotNull() & (F.col("accounts_due_by") < day)
    )
    return due.select("company", "postcode", "accounts_due_by", F.datediff(day, "accounts_due_by").cast("int").alias("days_overdue"))


def sic_code_counts(companies: DataFrame) -> DataFrame:
    """Companies per industry code; a row listing several codes counts once for each."""
    codes = companies.where(F.col("sic_code").isNotNull()).select(
        F.filter(F.transform(F.split("sic_code", ","), lambda s: F.trim(s)), lambda s: s != "").alias("_codes")
    )
    exploded = codes.select(
        F.explode(F.array_distinct("_codes")).alias("sic_code"), F.get(F.col("_codes"), 0).alias("_first")
    )
    return exploded.groupBy("sic_code").agg(
        F.count("*").alias("companies"), F.count(F.when(F.col("sic_code") == F.col("_first"), 1)).alias("listed_first")
    )


def registered_office_hotspots(companies: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` postcodes hosting the most companies, with their share of all companies."""
    located = companies.where(F.col("postcode").isNotNull())
    per_postcode = located.groupBy("postcode").agg(F.count("*").alias("companies"))
    total = located.select(F.count("*")).scalar()
    top = per_postcode.orderBy(F.col("companies").desc(), F.col("postcode").asc()).limit(k)
    order = Window.orderBy(F.col("companies").desc(), F.col("postcode").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "postcode",
        "companies",
        (F.col("companies") / total).cast("double").alias("share"),
    )


def stored_postcode_mismatch(companies: DataFrame) -> DataFrame:
    """Companies whose postcode differs from the one written at the end of their address."""
    derived = companies.select("company", "postcode", C.address_postcode(F.col("address")).alias("address_postcode"))
    return derived.where(~F.col("postcode").eqNullSafe(F.col("address_postcode")))


def outward_company_summary(companies: DataFrame) -> DataFrame:
    """Per outward code: companies, total net assets and the earliest incorporation."""
    located = companies.where(F.col("postcode").isNotNull()).select(
        outward_of(F.col("postcode")).alias("outward"), "net_assets", "incorporation"
    )
    return located.groupBy("outward").agg(
        F.count("*").alias("companies"),
        F.sum("net_assets").cast("bigint").alias("total_net_assets"),
        F.min("incorporation").alias("earliest_incorporation"),
    )


def batch_novelty(reconciled: DataFrame, companies: DataFrame) -> DataFrame:
    """Per listing: reconciled rows, rows already stored, and distinct new companies."""
    stored = stored_keys_in(reconciled, companies, ["company"]).select(
        F.col("company").alias("_stored_company")
    ).withColumn("_stored", F.lit(True))
    tagged = reconciled.select("request_key", "company").join(
        stored, F.col("company") == F.col("_stored_company"), "left"
    )
    is_stored = F.coalesce(F.col("_stored"), F.lit(False))
    return tagged.groupBy("request_key").agg(
        F.count("*").alias("batch_rows"),
        F.count(F.when(is_stored, 1)).alias("already_stored"),
        F.count_distinct(F.when(~is_stored, F.col("company"))).alias("new_companies"),
    )


def expected_vs_stored(listings: DataFrame, companies: DataFrame) -> DataFrame:
    """Full-postcode listings: advertised count against the companies stored for that postcode."""
    wanted = listings.where(F.col("request_key").contains("-"))
    # Counted before the join, so a postcode with many companies moves as one partial count per task.
    per_postcode = companies.where(F.col("postcode").isNotNull()).groupBy("postcode").agg(F.count("*").alias("stored"))
    joined = wanted.join(per_postcode, wanted["request_key"] == per_postcode["postcode"], "left")
    stored = F.coalesce(F.col("stored"), F.lit(0)).cast("bigint")
    return joined.select("request_key", "expected_count", stored.alias("stored"), (F.col("expected_count") - stored).alias("gap"))


def sector_completion(directory: DataFrame, companies: DataFrame) -> DataFrame:
    """Per postcode sector of the walked directory: postcodes listed, loaded, pending, and the share loaded."""
    pairs = directory.select("outward", F.explode("inwards").alias("inward"))
    listed = pairs.select(F.upper(F.concat("outward", F.lit("-"), "inward")).alias("postcode")).distinct()
    stored = companies.where(F.col("postcode").isNotNull()).select("postcode").distinct().withColumn("_loaded", F.lit(1))
    sector = F.regexp_extract("postcode", "(?s)^[^-]*-.?", 0)
    per_sector = listed.join(stored, "postcode", "left").groupBy(sector.alias("sector")).agg(
        F.count("*").alias("postcodes"), F.count("_loaded").alias("loaded")
    )
    return per_sector.select(
        "sector",
        "postcodes",
        "loaded",
        (F.col("postcodes") - F.col("loaded")).alias("pending"),
        C.half_even_percent(F.col("loaded"), F.col("postcodes")).alias("pct_loaded"),
    )


def directory_completion(flattened: DataFrame, companies: DataFrame) -> DataFrame:
    """Per upper-case outward code: postcodes listed, loaded, pending, and the share loaded."""
    listed = flattened.select(F.upper("outward").alias("outward"), F.upper("postcode").alias("postcode")).distinct()
    stored = companies.where(F.col("postcode").isNotNull()).select("postcode").distinct().withColumn("_loaded", F.lit(1))
    joined = listed.join(stored, "postcode", "left")
    per_outward = joined.groupBy("outward").agg(
        F.count("*").alias("postcodes"), F.count("_loaded").alias("loaded")
    )
    return per_outward.select(
        "outward",
        "postcodes",
        "loaded",
        (F.col("postcodes") - F.col("loaded")).alias("pending"),
        C.half_even_percent(F.col("loaded"), F.col("postcodes")).alias("pct_loaded"),
    )


def namesake_conflicts(reconciled: DataFrame, companies: DataFrame) -> DataFrame:
    """Company names standing for more than one distinct address across listings and the table.

    The table holds each company once, so a name only in the table has at most one address;
    only names found in the listings can qualify. The table is therefore probed with the
    listings' names instead of being grouped whole.
    """
    batch = reconciled.where(F.col("company").isNotNull())
    stored = companies.join(batch.select("company").distinct(), "company", "left_semi")
    from_batch = batch.select("company", "address", "request_key", F.lit(False).alias("_stored"))
    from_table = stored.select("company", "address", F.lit(None).cast("string").alias("request_key"), F.lit(True).alias("_stored"))
    per_company = from_batch.unionByName(from_table).groupBy("company").agg(
        F.count_distinct("address").alias("addresses"),
        F.count_distinct("request_key").alias("listings"),
        F.max("_stored").alias("stored"),
    )
    return per_company.where(F.col("addresses") > 1)


COMPARED_FIELDS = [
    "status", "net_assets", "turnover", "total_assets", "total_liabilities", "accounts_last_made", "address", "postcode",
]


def company_field_changes(reconciled: DataFrame, companies: DataFrame) -> DataFrame:
    """For companies stored and captured again: each compared field whose value now differs."""
    batch = first_per_company(reconciled.where(F.col("company").isNotNull()), ["company"]).select(
        "company", *[F.col(c).alias(f"b_{c}") for c in COMPARED_FIELDS]
    )
    stored = companies.join(batch.select("company"), "company", "left_semi").select(
        "company", *[F.col(c).alias(f"s_{c}") for c in COMPARED_FIELDS]
    )
    joined = batch.join(stored, "company")
    changes = F.array(*[
        F.when(
            ~F.col(f"s_{c}").eqNullSafe(F.col(f"b_{c}")),
            F.struct(F.lit(c).alias("field"), F.col(f"s_{c}").cast("string").alias("stored_value"),
                     F.col(f"b_{c}").cast("string").alias("batch_value")),
        )
        for c in COMPARED_FIELDS
    ])
    return joined.select("company", F.inline(F.array_compact(changes)))
