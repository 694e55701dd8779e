"""Jobs that build, read and compare the postcode directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postfold.operators import directory as D
from postfold.operators import store
from postfold.plans.capture_jobs import folder_captures, folder_links_from
from postfold.plans.common import write_rejects
from postfold.sources import directory_json as J
from postfold.sources import pages as P
from postfold.sources.tables import read_table
from postfold.workspace import Workspace

WALK_DEPTH = 4


def absolutize_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folder links made absolute against the site prefix."""
    return D.absolutize_links(folder_links_from(folder_captures(spark, base_dir)))


def parse_postcode_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outward and inward codes of the listing links on folder pages; malformed links rejected."""
    ws = Workspace.new(spark, "parse_postcode_urls")
    links = absolutize_links(spark, base_dir)
    write_rejects(ws, D.postcode_url_rejects(links))
    return D.parse_postcode_urls(links)


def walk_folders(spark: SparkSession, base_dir: str) -> DataFrame:
    """URLs exactly four folder links from the root, one row per path."""
    return D.walk_folders(absolutize_links(spark, base_dir), D.BROWSE_ROOT, WALK_DEPTH)


def walk_folders_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """URLs four links from the root, each once with its smallest path."""
    return D.walk_folders_distinct(absolutize_links(spark, base_dir), D.BROWSE_ROOT, WALK_DEPTH)


def build_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Walked postcode links grouped into outward code and inward-code list."""
    return D.build_directory(walk_folders(spark, base_dir))


def postcode_directory(spark: SparkSession, base_dir: str, ws: Workspace) -> DataFrame:
    """The walked directory, with failed folder pages and malformed links rejected in ``ws``."""
    caps = folder_captures(spark, base_dir)
    edges = ws.stage(D.absolutize_links(folder_links_from(caps, ws)), "edges")
    leaves = D.walk_folders(edges, D.BROWSE_ROOT, WALK_DEPTH)
    write_rejects(ws, P.failed_fetches(caps), D.postcode_url_rejects(leaves, source_col="url"))
    return ws.stage(D.build_directory(leaves), "directory")


def build_postcode_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """The postcode directory from the folder pages: written as a table and exported as JSON."""
    ws = Workspace.new(spark, "build_postcode_directory")
    directory = postcode_directory(spark, base_dir, ws)
    J.write_directory_json(directory, ws.table("directory_json"))
    return directory


def write_directory_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """The built directory exported as one indented JSON object, written and read back."""
    ws = Workspace.new(spark, "write_directory_json")
    folder = ws.table("directory_json")
    J.write_directory_json(postcode_directory(spark, base_dir, ws), folder)
    return J.read_directory_text(spark, folder)


def folder_reachability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every URL reachable from the root through usable folder pages, with its smallest distance."""
    ws = Workspace.new(spark, "folder_reachability")
    caps = folder_captures(spark, base_dir)
    edges = ws.stage(D.absolutize_links(folder_links_from(caps)), "edges")
    fetched = P.usable(caps).select("url")
    return D.folder_reachability(edges, fetched, D.BROWSE_ROOT)


def dangling_folder_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folder links to pages never captured successfully."""
    caps = folder_captures(spark, base_dir)
    links = D.absolutize_links(folder_links_from(caps))
    return D.dangling_folder_links(links, P.usable(caps).select("url"))


def _pairs(spark: SparkSession, base_dir: str, ws: Workspace | None = None) -> DataFrame:
    exports = read_table(spark, base_dir, "directory_exports")
    if ws is not None:
        write_rejects(ws, J.directory_rejects(exports))
    return J.read_directory_json(exports)


def read_directory_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outward and inward code pairs of the directory exports; unparsable files rejected."""
    ws = Workspace.new(spark, "read_directory_json")
    return _pairs(spark, base_dir, ws)


def flatten_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """One 'outward-inward' postcode per directory list element."""
    return D.flatten_directory(_pairs(spark, base_dir))


def build_request_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request key and listing URL of every directory postcode."""
    return D.build_request_keys(_pairs(spark, base_dir))


def outward_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct upper-case outward codes of the directory."""
    return D.outward_codes(_pairs(spark, base_dir))


def resume_from_code(spark: SparkSession, base_dir: str, start: str | None = "SE14") -> DataFrame:
    """Outward codes at or below the start code."""
    return D.resume_from_code(D.outward_codes(_pairs(spark, base_dir)), start)


def order_outward_codes(spark: SparkSession, base_dir: str, start: str | None = "SE14") -> DataFrame:
    """Outward codes from the start code down, numbered in visiting order."""
    return D.order_outward_codes(D.outward_codes(_pairs(spark, base_dir)), start)


def directory_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postcodes found only by the folder walk or only in the exported files."""
    ws = Workspace.new(spark, "directory_drift")
    return D.directory_drift(postcode_directory(spark, base_dir, ws), D.flatten_directory(_pairs(spark, base_dir)))


def loaded_postcodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct postcodes already in the company table."""
    return store.loaded_postcodes(read_table(spark, base_dir, "stored_companies"))


def pending_postcodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directory postcodes not yet stored, duplicates kept."""
    return store.pending_postcodes(_pairs(spark, base_dir), read_table(spark, base_dir, "stored_companies"))


# DuckDB statements of the directory jobs above, over views named after the input tables.

READ_DIRECTORY_JSON_SQL = """
WITH ok AS (SELECT export_id, CAST(body AS JSON) AS j FROM directory_exports
            WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'),
members AS (SELECT export_id, j, unnest(json_keys(j)) AS outward FROM ok),
lists AS (SELECT export_id, outward, CAST(json_extract(j, '$."' || outward || '"') AS VARCHAR[]) AS inwards FROM members)
SELECT export_id, outward, CAST(pos - 1 AS INTEGER) AS pos, inwards[pos] AS inward
FROM lists, LATERAL (SELECT unnest(range(1, len(inwards) + 1)) AS pos)
"""

FLATTEN_DIRECTORY_SQL = f"""
SELECT export_id, outward, pos, outward || '-' || inward AS postcode FROM ({READ_DIRECTORY_JSON_SQL})
"""

BUILD_REQUEST_KEYS_SQL = f"""
WITH p AS ({READ_DIRECTORY_JSON_SQL}),
k AS (SELECT export_id, outward, pos, upper(CASE WHEN inward = '' THEN outward ELSE outward || '-' || inward END) AS request_key FROM p)
SELECT export_id, outward, pos, request_key, lower('https://directory.example/explorer/postcode/' || request_key) AS listing_url FROM k
"""

OUTWARD_CODES_SQL = f"""
SELECT DISTINCT upper(outward) AS outward FROM ({READ_DIRECTORY_JSON_SQL})
"""

RESUME_FROM_CODE_SQL = f"""
SELECT outward FROM ({OUTWARD_CODES_SQL}) WHERE outward <= 'SE14'
"""

ORDER_OUTWARD_CODES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY outward DESC) - 1 AS INTEGER) AS seq, outward FROM ({RESUME_FROM_CODE_SQL})
"""

LOADED_POSTCODES_SQL = """
SELECT DISTINCT postcode FROM stored_companies
"""

PENDING_POSTCODES_SQL = f"""
SELECT export_id, outward, pos, outward || '-' || inward AS postcode FROM ({READ_DIRECTORY_JSON_SQL}) d
WHERE NOT EXISTS (SELECT 1 FROM stored_companies s WHERE s.postcode = upper(d.outward || '-' || d.inward))
"""
