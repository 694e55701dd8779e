"""What repeated loads and captures tell over time: changes, renames, refreshes and pages to fetch again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postfold.schema import COMPANY_SCHEMA

FIELDS = [c for c in COMPANY_SCHEMA.fieldNames() if c != "company"]


def utc_day(moment: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("int"))


def newest_rows(loads: DataFrame, *key: str | Column, fields: list[str] = FIELDS) -> DataFrame:
    """Per key, the ``fields`` of its load row captured last (then with the greatest row_id).

    The maximum is found within each task first, so a company loaded often moves as a row per task.
    """
    newest = F.max_by(F.struct(*fields), F.struct("captured_at", "row_id"))
    return loads.where(F.col("company").isNotNull()).groupBy(*key).agg(newest.alias("newest"))


def company_history(loads: DataFrame) -> DataFrame:
    """Each company's field values as periods of capture dates on which none of them changed."""
    daily = newest_rows(loads, "company", utc_day(F.col("captured_at")).alias("day"))
    by_day = Window.partitionBy("company").orderBy("day")
    before = F.lag("newest").over(by_day)
    compared = daily.select("*", F.lag("day").over(by_day).alias("day_before"), before.alias("before"), F.max("day").over(Window.partitionBy("company")).alias("last_day"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"newest.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in FIELDS]))
    first = F.col("day_before").isNull()
    starts = compared.withColumn("changed", F.when(first, F.array().cast("array<string>")).otherwise(differing)).where(first | (F.size("changed") > 0))
    return starts.select(
        "company",
        F.col("day").alias("valid_from"),
        F.coalesce(F.lead("day_before").over(by_day), "last_day").alias("last_seen"),
        F.lead("day").over(by_day).alias("valid_to"),
        "changed",
        "newest.*",
    )


def accounts_deadlines(loads: DataFrame) -> DataFrame:
    """Every accounts deadline a company has shown: when, whether it was met, and the status on that day.

    A deadline still shown after its day was ``missed``; one replaced by a later deadline in time
    was ``met``; of any other the outcome is ``unknown``. A company counts once a day, so the days
    collected for it are few however often it was captured.
    """
    daily = newest_rows(loads, "company", utc_day(F.col("captured_at")).alias("day"), fields=["accounts_due_by", "status"])
    days = F.array_sort(F.collect_list(F.struct("day", "newest.accounts_due_by", "newest.status")))
    deadline = F.explode(F.array_distinct(F.array_compact("days.accounts_due_by")))
    shown = daily.groupBy("company").agg(days.alias("days")).select("company", "days", deadline.alias("accounts_due_by"))

    due = F.col("accounts_due_by")
    showing = F.filter("days", lambda d: d.accounts_due_by == due)
    spans = shown.select("*", F.array_min(showing.day).alias("first_shown"), F.array_max(showing.day).alias("last_shown"))
    met = F.exists("days", lambda d: (d.day > F.col("first_shown")) & (d.day <= due) & (d.accounts_due_by > due))
    return spans.select(
        "company",
        "accounts_due_by",
        "first_shown",
        "last_shown",
        F.try_element_at(F.filter("days", lambda d: d.day <= due), F.lit(-1)).status.alias("status_on_day"),
        F.when(F.col("last_shown") > due, "missed").when(met, "met").otherwise("unknown").alias("outcome"),
    )


def full_number(number: Column) -> Column:
    """A registration number with its lost leading zeros filled up to eight digits again."""
    return F.when(number.rlike(r"^[0-9]{1,7}\z"), F.lpad(number, 8, "0")).otherwise(number)


def companies_by_number(loads: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per registration number: its newest loaded values, else the stored ones, and its other names.

    Of several stored rows of a number that no load holds, the one whose name sorts first counts.
    Rows without a company or number are left out. All names of a number end in one row.
    """
    values = F.struct(*[full_number(F.col(c)).alias(c) if c == "reg_no" else F.col(c) for c in COMPANY_SCHEMA.fieldNames()])
    loaded = loads.select(values.alias("row"), F.struct("captured_at", "row_id").alias("at"))
    rows = loaded.unionByName(companies.select(values.alias("row")), allowMissingColumns=True)
    rows = rows.where(F.col("row.company").isNotNull() & F.col("row.reg_no").isNotNull())
    by_number = rows.groupBy(F.col("row.reg_no").alias("number")).agg(
        F.coalesce(F.max_by("row", "at"), F.min_by("row", "row.company")).alias("row"), F.collect_set("row.company").alias("names")
    )
    others = F.array_sort(F.array_except("names", F.array("row.company")))
    return by_number.select("row.*", others.alias("other_names"))


def renamed_companies(loads: DataFrame, companies: DataFrame) -> DataFrame:
    """Registration numbers that occur with several names: one row per number and name.

    Numbers that lost their leading zeros are filled up to eight digits again.
    """
    number = full_number(F.col("reg_no")).alias("reg_no")
    never = F.lit(None).cast("timestamp")
    seen = loads.select(number, "company", F.lit(False).alias("stored"), "captured_at", "row_id").unionByName(
        companies.select(number, "company", F.lit(True).alias("stored"), never.alias("captured_at"), F.lit(None).cast("long").alias("row_id"))
    )
    newest = F.max(F.when(F.col("captured_at").isNotNull(), F.struct("captured_at", "row_id")))
    names = seen.dropna(subset=["reg_no", "company"]).groupBy("reg_no", "company").agg(
        F.max("stored").alias("stored"), F.min("captured_at").alias("first"), newest.alias("newest")
    )
    # grouped and joined back, so that a number with very many names is not held by one task
    several = names.groupBy("reg_no").agg(F.count("*").alias("names"), F.max("newest").alias("last")).where("names > 1")
    return names.join(several, "reg_no").select(
        "reg_no",
        "company",
        "stored",
        utc_day(F.col("first")).alias("first_seen"),
        utc_day(F.col("newest.captured_at")).alias("last_seen"),
        F.when(F.col("last").isNotNull(), F.col("newest").eqNullSafe(F.col("last"))).alias("latest"),
    )


def refreshed_companies(loads: DataFrame, companies: DataFrame) -> DataFrame:
    """The company table with every loaded company at its newest values and all others as they were."""
    return updated_companies(newest_rows(loads, "company").select("company", "newest.*"), companies)


def updated_companies(newest: DataFrame, companies: DataFrame) -> DataFrame:
    """The company table with the rows of ``newest``, one per company, in place of the stored ones."""
    kept = companies.join(newest.select("company"), "company", "left_anti")
    return kept.unionByName(newest).select(*COMPANY_SCHEMA.fieldNames())


#: Comments, scripts and styles, whose content is no part of the page.
NOT_SHOWN = r"(?is)<!--.*?-->|<(script|style)(?=[\s/>]).*?(</\1(?=[\s/>])|\z)"
TABLE_OR_HEADER = r"""(?i)<table[\s/>]|<[a-z][^>]*\sclass\s*=\s*("([^"]*\s)?explorer-header[\s"]|'([^']*\s)?explorer-header[\s']|explorer-header[\s/>])"""


def failure_kind(source: Column, status: Column, html: Column) -> Column:
    """Why a capture can't be used: ``http``, ``no_body`` or ``challenge``; null when it can."""
    empty_page = (source == "listing") & ~F.regexp_replace(html, NOT_SHOWN, "").rlike(TABLE_OR_HEADER)
    return F.when(~status.eqNullSafe(F.lit(200)), "http").when(html.isNull(), "no_body").when(empty_page, "challenge")


def refetch_plan(captures: DataFrame, as_of: str) -> DataFrame:
    """Pages whose last capture failed: how, since when, and how often since the last usable one.

    ``captures`` has source, url, cycle, capture_id, status, fetched_at and html. Page bodies
    are judged where they are read and never shuffled.
    """
    page = ["source", "url", "cycle"]
    kind = failure_kind(F.col("source"), F.col("status"), F.col("html"))
    judged = captures.select(*page, "capture_id", "fetched_at", "status", kind.alias("kind"))
    at = F.struct("fetched_at", "capture_id")
    once = judged.groupBy(*page, "capture_id").agg(F.max(F.struct("fetched_at", "status", "kind")).alias("fetch")).select(*page, "capture_id", "fetch.*")
    usable = F.max(F.when(F.col("kind").isNull(), at)).over(Window.partitionBy(*page))
    since = once.withColumn("usable", usable).where(F.col("usable").isNull() | (at > F.col("usable")))
    failed = since.groupBy(*page).agg(
        F.max_by(F.struct("kind", "status"), at).alias("last"), F.count("*").alias("failures"), F.min("fetched_at").alias("failed_since"),
        F.max("usable.fetched_at").alias("last_usable_at"),
    )
    age = F.date_diff(F.lit(as_of).cast("date"), utc_day(F.col("failed_since")))
    return failed.select(*page, "last.*", "failures", "failed_since", age.alias("age_days"), "last_usable_at")
