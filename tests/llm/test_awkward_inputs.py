"""Columns named like those an operator adds, and texts full of finds. All texts and keys are made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from postfold.llm import decontamination, identifiers, language_id, near_copies, secret_scan
from postfold.workspace import Workspace

WORDS = [f"w{k}" for k in range(400)]


@pytest.mark.parametrize(
    ("operator", "names"),
    [
        (language_id.keep_identified, ["language_found", "language_margin"]),
        (lambda docs: decontamination.drop_contaminated(docs, docs.limit(1).select(F.lit(1).alias("item_id"), F.lit("x y z").alias("text"))), ["benchmark_words", "Benchmark_Matches"]),
        (identifiers.mask_identifiers, ["revealed_spans", "identifier_spans", "spans", "rank"]),
        (near_copies.drop_near_copies, ["component_id", "node", "count"]),
    ],
)
def test_columns_keep_their_values(spark, operator, names):
    texts = ["the cat sat on the mat and looked at the dog", "der Hund lief durch den Wald und bellte laut"]
    docs = spark.createDataFrame([(k, t, lang, *[f"{n}{k}" for n in names]) for k, (t, lang) in enumerate(zip(texts, ("en", "de"), strict=True))], ["doc_id", "text", "lang", *names])
    out = operator(docs)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, docs.collect()))


def test_matches_are_as_long_as_the_copy():
    item = " ".join(WORDS[:13] + WORDS[50:70] + WORDS[:16])
    suffixes = decontamination.Suffixes([("a", item), ("b", "again " * 2000), ("c", "two words")])
    copy = " ".join(["q", *WORDS[:16], "q"])
    _, found = suffixes.matches([copy, "again " * 1500, "some two words, two words", None])
    assert found[0] == [(1, 16, "a")]
    assert found[1] == [(0, 1500, "b")]
    assert found[2] == [(1, 2, "c"), (3, 2, "c")]
    assert not found[3]


def test_many_secrets_in_one_text(spark):
    """Positions stay right when the finds of a text are gathered in several blocks."""
    text = " ".join(f"é token={k:010d} {k:032x}" for k in range(1000))
    got = secret_scan.scan_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).select("base.start", "base.end", "spans").first()
    want = [m.span() for m in re.finditer(r"token=\d{10}|(?<= )[0-9a-f]{32}", text)]
    assert list(zip(got["start"], got["end"], strict=True)) == want
    assert len(got["spans"]) == len(want)


def test_masking_many_identifiers():
    text = "".join(f"write to a{k}@example.org or +44 20 7946 {k:04d}; " for k in range(3000))
    assert identifiers.masked_text(text, identifiers.known_spans(text)) == "write to [EMAIL] or [PHONE]; " * 3000
    assert identifiers.masked_text("abcdef", [(0, 1, 3), (1, 2, 5), (4, 5, 6)]) == "a[EMAIL][ID]"


def test_common_line_joins_nothing(spark):
    """Short texts that share a line, but are different otherwise, have no key in common with most others."""
    line = " ".join(f"line{k}" for k in range(12))
    texts = [(k, " ".join(f"d{k}x{j}" for j in range(14)) + " " + line + " " + " ".join(f"e{k}x{j}" for j in range(14))) for k in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    work = Workspace.new(spark, "common-line")
    classes = work.stage(near_copies.describe(docs).withColumnRenamed("doc_id", "node"), "classes")
    assert near_copies.class_keys(classes).groupBy("key").count().agg(F.max("count")).first()[0] == 1
    assert near_copies.near_copies(docs).where("doc_id <> component_id").count() == 0
