"""Listing pages saved as HTML files, each in the character set that it declares.

A file's folders tell which page it holds, as Spark's ``partitionBy("url", "cycle")`` names them:
``<folder>/url=https%3A%2F%2F...%2Fab12-3xy/cycle=1/<any name>``. Of several files of one page,
the one modified last counts.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postfold import rejects

# A byte order mark overrules what the page declares.
MARKS = {codecs.BOM_UTF8: "utf-8", codecs.BOM_UTF16_LE: "utf-16-le", codecs.BOM_UTF16_BE: "utf-16-be"}
# Browsers read these labels as windows-1252.
WINDOWS_LABELS = {"iso-8859-1", "iso8859-1", "latin1", "latin-1", "l1", "ascii", "us-ascii"}
HIDDEN = re.compile(rb"<!--.*?-->|<(script|style|title)\b.*?</\1\s*>", re.S | re.I)
DECLARED = re.compile(rb"""<meta\s(?:[^>]*[\s;"'])?charset\s*=\s*["']?\s*([^\s"'/>;]+)""", re.I)


def character_set(body: bytes) -> str:
    """The character set of a page: by its byte order mark, else its first meta element that names one, else UTF-8."""
    for mark, name in MARKS.items():
        if body.startswith(mark):
            return name
    found = DECLARED.search(HIDDEN.sub(b"", body))
    label = found[1].decode("ascii", "replace").lower() if found else "utf-8"
    if label.startswith("utf-16"):  # the declaration could not have been read in UTF-16
        return "utf-8"
    return "windows-1252" if label in WINDOWS_LABELS else label


def decode_page(body: bytes) -> tuple[str | None, str | None]:
    """(html, None), or (None, why the file can't be read)."""
    name = character_set(body)
    try:
        return body.decode(name).removeprefix("\ufeff"), None
    except UnicodeDecodeError:
        return None, f"not in its character set {name}"
    except LookupError:
        return None, f"unknown character set {name}"


def _decode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for bodies in batches:
        yield pd.DataFrame([decode_page(bytes(body)) for body in bodies], columns=["html", "error"])


def read_saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder``: path, modified, url and cycle (null if its folders don't tell), html, error."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    decode = F.pandas_udf(_decode, "html string, error string")
    part = {name: F.regexp_extract("path", f"/{name}=([^/]+)/", 1) for name in ("url", "cycle")}
    url = F.try_url_decode(F.replace(part["url"], F.lit("+"), F.lit("%2B")))
    pages = files.select("path", F.col("modificationTime").alias("modified"), F.nullif(url, F.lit("")).alias("url"), part["cycle"].try_cast("int").alias("cycle"), decode("content").alias("page"))
    placeless = F.when(F.col("url").isNull() | F.col("cycle").isNull(), "folders name no url and cycle")
    return pages.select("path", "modified", "url", "cycle", "page.html", F.coalesce("page.error", placeless).alias("error"))


def file_rejects(files: DataFrame) -> DataFrame:
    """Rejects: files that can't be decoded or placed."""
    bad = files.where(F.col("error").isNotNull())
    return rejects.from_rows(bad, F.coalesce("url", "path"), F.col("cycle"), None, "file", F.col("path"), F.col("error"))


def captures(files: DataFrame) -> DataFrame:
    """The readable files as captures of listing pages."""
    return files.where(F.col("error").isNull()).select(
        F.lit("listing").alias("source"), "url", "cycle", F.xxhash64("path").alias("capture_id"), F.lit(200).alias("status"),
        F.col("modified").alias("fetched_at"), "html",
    )
