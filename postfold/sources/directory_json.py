"""Postcode-directory JSON: ``{outward: [inward, ...]}`` objects, read and written by Spark.

Parsing is ``from_json`` into a map, which keeps member order and repeated members, and
``posexplode`` of each list, so it runs in the JVM with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postfold import rejects

DIRECTORY_TYPE = "map<string,array<string>>"


def _is_directory(body: Column) -> Column:
    """Whether all of ``body`` is one JSON object of string lists.

    The JSON parser itself stops at the end of the object and turns numbers into text. Here
    strings, then lists, then members are each reduced to a letter, until only braces are left.
    """
    shape = F.regexp_replace(body, r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', "s")
    shape = F.regexp_replace(shape, r"[ \t\r\n]+", "")
    shape = F.regexp_replace(shape, r"(?<=[\[,])s,(?=s)", "")
    shape = F.regexp_replace(shape, r"s:\[s?\]", "m")
    return F.regexp_replace(shape, "m,(?=m)", "").isin("{}", "{m}")


def _parsed(exports: DataFrame) -> DataFrame:
    directory = F.when(_is_directory(F.col("body")), F.from_json("body", DIRECTORY_TYPE))
    return exports.select("export_id", "file_name", "body", directory.alias("_dir"))


def read_directory_json(exports: DataFrame) -> DataFrame:
    """One row per list element: export_id, outward (as written), pos (0-based), inward (as written)."""
    members = _parsed(exports).select("export_id", F.explode("_dir").alias("outward", "_inwards"))
    return members.select("export_id", "outward", F.posexplode("_inwards").alias("pos", "inward")).select(
        "export_id", "outward", F.col("pos").cast("int"), "inward"
    )


def directory_rejects(exports: DataFrame) -> DataFrame:
    """Export files whose body is not a JSON object of string lists."""
    bad = _parsed(exports).where(F.col("_dir").isNull())
    return rejects.from_rows(bad, F.col("file_name"), None, None, "body", F.col("body"), "unparsable directory file")


def _json_string(col) -> F.Column:
    """A string as a JSON string literal (quoted and escaped)."""
    text = F.to_json(F.array(col))
    return text.substr(F.lit(2), F.length(text) - 2)


def directory_json(directory: DataFrame) -> DataFrame:
    """The directory as one JSON object, members in ascending binary order, four-space indent.

    Each member's text is built on the executors; the final object is one aggregate over
    one short string per outward code, a set bounded by the postcode system itself rather
    than by the number of captures.
    """
    items = F.array_join(F.transform("inwards", lambda x: F.concat(F.lit("        "), _json_string(x))), ",\n")
    body = F.when(F.size("inwards") == 0, F.lit("[]")).otherwise(F.concat(F.lit("[\n"), items, F.lit("\n    ]")))
    member = F.concat(F.lit("    "), _json_string(F.col("outward")), F.lit(": "), body)
    members = directory.select(F.struct("outward", member.alias("text")).alias("m"))
    joined = members.agg(F.array_sort(F.collect_list("m")).alias("ms")).select(
        F.array_join(F.transform("ms", lambda m: m["text"]), ",\n").alias("inner")
    )
    return joined.select(
        F.when(F.col("inner") == "", F.lit("{}")).otherwise(F.concat(F.lit("{\n"), F.col("inner"), F.lit("\n}"))).alias("json")
    )


def write_directory_json(directory: DataFrame, folder: str) -> None:
    """Write the directory's JSON text as one text file in ``folder``."""
    directory_json(directory).coalesce(1).write.mode("errorifexists").text(folder)


def read_directory_text(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON text written by :func:`write_directory_json`, one row, column ``json``.

    The text writer ends the file with a line separator; it is not part of the object.
    """
    text = spark.read.text(folder, wholetext=True).select("value")
    return text.select(F.regexp_replace("value", "\n$", "").alias("json"))


def read_directory_file(spark: SparkSession, path: str) -> DataFrame:
    """One directory file as a table of exports, which :func:`read_directory_json` takes."""
    text = spark.read.text(path, wholetext=True)
    return text.select(F.lit(0).cast("bigint").alias("export_id"), F.lit(path).alias("file_name"), F.col("value").alias("body"))
