"""The postcode directory: folder links, walks of the folder graph, and the outward -> inward lists.

The site's postcode browser is a tree of folder pages (root, area, district, sector) whose
leaves link to listing pages. Captured folder pages become an edge table
``(src, link_pos, url)``; a walk is a fixed number of joins of a frontier to the edges, with
the link positions kept as a path so that sorting by path gives depth-first document order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postfold import rejects
from postfold.workspace import checkpoint_root

SITE_PREFIX = "https://directory.example/"
BROWSE_ROOT = "https://directory.example/explorer/"
LISTING_BASE = "https://directory.example/explorer/postcode/"


def absolutize_links(links: DataFrame, prefix: str = SITE_PREFIX, root: str = BROWSE_ROOT) -> DataFrame:
    """Folder links made absolute: no href -> root; an href not under ``prefix`` gets it prepended."""
    href = F.col("href")
    url = F.when(href.isNull(), F.lit(root)).when(href.startswith(prefix), href).otherwise(F.concat(F.lit(prefix), href))
    return links.select("src", "link_pos", url.alias("url"))


def _postcode_parts():
    segment = F.regexp_extract(F.col("url"), r"postcode/([^/]*)", 1)
    return F.split(segment, "-", -1)


def parse_postcode_urls(links: DataFrame) -> DataFrame:
    """Links to listing pages split into outward and inward codes (case kept)."""
    parts = _postcode_parts()
    marked = links.where(F.col("url").contains("postcode/")).withColumn("_parts", parts)
    return marked.where(F.size("_parts") == 2).select(
        *[c for c in links.columns], F.col("_parts")[0].alias("outward"), F.col("_parts")[1].alias("inward")
    )


def postcode_url_rejects(links: DataFrame, source_col: str = "src") -> DataFrame:
    """Listing links whose code does not split into exactly outward and inward."""
    marked = links.where(F.col("url").contains("postcode/")).withColumn("_parts", _postcode_parts())
    bad = marked.where(F.size("_parts") != 2)
    return rejects.from_rows(bad, F.col(source_col), None, None, "url", F.col("url"), "postcode link without outward-inward")


def _edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("_src"), F.col("link_pos").alias("_pos"), F.col("url").alias("_dst"))


def _step(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    stepped = frontier.join(edges, frontier["url"] == edges["_src"])
    return stepped.select(F.concat("path", F.array("_pos")).alias("path"), F.col("_dst").alias("url"))


def _first_step(edges: DataFrame, root: str) -> DataFrame:
    return edges.where(F.col("_src") == root).select(F.array("_pos").alias("path"), F.col("_dst").alias("url"))


def _empty_walk(edges: DataFrame) -> DataFrame:
    return edges.sparkSession.createDataFrame([], "path array<int>, url string")


def walk_folders(edges: DataFrame, root: str = BROWSE_ROOT, depth: int = 4) -> DataFrame:
    """URLs exactly ``depth`` links from the root, one row per path (no visited set)."""
    if depth <= 0:
        return _empty_walk(edges)
    e = _edges(edges)
    frontier = _first_step(e, root)
    for _ in range(depth - 1):
        frontier = _step(frontier, e)
    return frontier


def walk_folders_distinct(edges: DataFrame, root: str = BROWSE_ROOT, depth: int = 4) -> DataFrame:
    """As :func:`walk_folders`, keeping only the smallest path to each URL after every step."""
    if depth <= 0:
        return _empty_walk(edges)
    e = _edges(edges)

    def smallest(frontier: DataFrame) -> DataFrame:
        return frontier.groupBy("url").agg(F.min("path").alias("path")).select("path", "url")

    frontier = smallest(_first_step(e, root))
    for _ in range(depth - 1):
        frontier = smallest(_step(frontier, e))
    return frontier


def build_directory(leaves: DataFrame) -> DataFrame:
    """Walked postcode links grouped by outward code, inward codes in path order, duplicates kept."""
    parsed = parse_postcode_urls(leaves)
    grouped = parsed.groupBy("outward").agg(F.array_sort(F.collect_list(F.struct("path", "inward"))).alias("_p"))
    return grouped.select("outward", F.transform("_p", lambda p: p["inward"]).alias("inwards"))


def folder_reachability(edges: DataFrame, fetched_urls: DataFrame, root: str = BROWSE_ROOT) -> DataFrame:
    """Every URL reachable from the root through usable folder pages, with its smallest distance.

    Breadth-first: each round joins the newest URLs to the edges and keeps targets not yet
    reached, until a round adds nothing. Each round checkpoints the URLs it found; what was
    reached is the union of these, so no URL is written twice.
    """
    spark: SparkSession = edges.sparkSession
    checkpoint_root(spark)
    links = edges.select(F.col("src").alias("_src"), F.col("url").alias("_dst")).distinct()
    reached = spark.createDataFrame([(root, 0)], "url string, min_depth int")
    frontier = reached
    depth = 0
    while True:
        depth += 1
        found = frontier.join(links, frontier["url"] == links["_src"]).select(F.col("_dst").alias("url")).distinct()
        new = found.join(reached, "url", "left_anti").withColumn("min_depth", F.lit(depth)).checkpoint()
        if new.isEmpty():
            break
        reached = reached.unionByName(new)
        frontier = new
    fetched = fetched_urls.select("url").distinct().withColumn("fetched", F.lit(True))
    return reached.join(fetched, "url", "left").select(
        "url", "min_depth", F.coalesce(F.col("fetched"), F.lit(False)).alias("fetched")
    )


def dangling_folder_links(links: DataFrame, fetched_urls: DataFrame) -> DataFrame:
    """Folder links to non-listing pages that no usable capture holds, counted per (src, url)."""
    candidates = links.where(~F.col("url").contains("postcode/"))
    dangling = candidates.join(fetched_urls.select("url").distinct(), "url", "left_anti")
    return dangling.groupBy("src", "url").agg(F.count("link_pos").alias("links"))


def flatten_directory(pairs: DataFrame) -> DataFrame:
    """One 'outward-inward' postcode per directory list element, exactly as written."""
    return pairs.select("export_id", "outward", "pos", F.concat("outward", F.lit("-"), "inward").alias("postcode"))


def build_request_keys(pairs: DataFrame, base: str = LISTING_BASE) -> DataFrame:
    """The upper-case request key and lower-case listing URL of each directory postcode."""
    key = F.upper(F.when(F.col("inward") == "", F.col("outward")).otherwise(F.concat("outward", F.lit("-"), "inward")))
    return pairs.select(
        "export_id", "outward", "pos", key.alias("request_key"), F.lower(F.concat(F.lit(base), key)).alias("listing_url")
    )


def outward_codes(pairs: DataFrame) -> DataFrame:
    """Distinct upper-case outward codes that have at least one inward code."""
    return pairs.select(F.upper("outward").alias("outward")).distinct()


def resume_from_code(codes: DataFrame, start: str | None = "SE14") -> DataFrame:
    """Codes at or below ``start`` in binary string order (all codes when ``start`` is None)."""
    return codes if start is None else codes.where(F.col("outward") <= F.lit(start))


def order_outward_codes(codes: DataFrame, start: str | None = "SE14") -> DataFrame:
    """Codes from ``start`` down, descending as strings, numbered from 0 in that order.

    One task numbers them all: there are only as many outward codes as the postal system has,
    a few thousand, however many pages were captured.
    """
    seq = F.row_number().over(Window.orderBy(F.col("outward").desc())) - 1
    return resume_from_code(codes, start).select(seq.alias("seq"), "outward")


def directory_drift(walked_directory: DataFrame, flattened: DataFrame) -> DataFrame:
    """Upper-case postcodes found on exactly one side: the folder walk or the exported files."""
    walk = (
        walked_directory.select("outward", F.explode("inwards").alias("inward"))
        .select(F.upper(F.concat("outward", F.lit("-"), "inward")).alias("postcode"))
        .distinct()
        .withColumn("in_walk", F.lit(True))
    )
    export = flattened.select(F.upper("postcode").alias("postcode")).distinct().withColumn("in_export", F.lit(True))
    both = walk.join(export, "postcode", "full_outer").select(
        "postcode",
        F.coalesce(F.col("in_walk"), F.lit(False)).alias("in_walk"),
        F.coalesce(F.col("in_export"), F.lit(False)).alias("in_export"),
    )
    return both.where(F.col("in_walk") != F.col("in_export"))
