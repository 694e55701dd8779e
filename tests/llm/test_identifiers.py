"""Personal identifiers. All names, numbers and addresses are made up for the tests."""

import os
import re

import pytest

from postfold.llm import identifiers


def plain_spans(text):
    def luhn(digits):
        total = 0
        for k, d in enumerate(reversed(digits)):
            n = int(d) * (1 + k % 2)
            total += n - 9 if n > 9 else n
        return total % 10 == 0

    text, digits = text or "", lambda m: re.sub("[^0-9]", "", m[0])
    spans = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    spans += [(2, *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    spans += [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]
    return sorted(spans)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_fixed_patterns(spark, data_root, name):
    docs = spark.read.parquet(os.path.join(data_root, name, "documents.parquet"))
    texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    found = {r["doc_id"]: [tuple(s) for s in r["base"]] for r in identifiers.find_identifiers(docs).collect()}
    assert found == {doc: plain_spans(text) for doc, text in texts.items()}
    assert any(found.values())


def test_awkward_texts():
    for text in [
        "a@b.com_c@d.com", "a@b@c.de", "@x.y", "a@b", "..a@b.c.d.e@f.gh", "x@y.z@q.rs", "1.2.3.4.5.6.7.8", "0001.2.3.4", "300.1.1.1", "999999999999.1.2.3", "1.2.3", "🙂 me@my-host.org 🙂",
        "4111 1111 1111 1111", "4111-1111-1111-1111 4", "+1 (736) 555-2678", "+12", "+1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6", "1" * 5000 + "@", "",
    ]:
        assert sorted(identifiers.known_spans(text)) == plain_spans(text), text


def test_patterns_reveal_unknown_identifiers(spark):
    known = [(k, f"Payment reference number: 10.0.0.{k} thanks") for k in range(12)]
    other = [(100 + k, f"the year {1900 + k} was fine") for k in range(12)]
    docs = spark.createDataFrame([*known, *other, (200, "reference number AB-778899 and order 12345"), (200, "reference number AB-778899 and order 12345"), (201, None), (None, "")], "doc_id long, text string")
    rows = identifiers.find_identifiers(docs).collect()
    assert len(rows) == docs.count()
    assert {(r["doc_id"], tuple(map(tuple, r["spans"]))) for r in rows if len(r["spans"]) > len(r["base"])} == {(200, ((4, 17, 26),))}


def test_revealed_identifiers_support_further_patterns(spark):
    texts = [f"Payment reference number: 10.0.0.{k} thanks" for k in range(12)]
    texts += [f"reference number AB-77880{k}" for k in range(6)] + [f"her passport no AB-77880{k}" for k in range(6)]
    texts += [f"her passport no CD-11220{k}" for k in range(6)] + [f"old customer code CD-11220{k}" for k in range(6)]
    # years follow a trusted pattern as well, but mostly patterns that introduce anything
    texts += [f"reference number {1990 + k}" for k in range(5)] + [f"{lead} {n}" for lead in ("in about", "more than", "the year") for n in range(1990, 2020)]
    last = ["her passport no XY-556677", "old customer code ZZ-998877", "more than 2001"]
    docs = spark.createDataFrame(list(enumerate(last + texts)), "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in identifiers.mask_identifiers(docs).collect()}
    assert [masked[k] for k in range(3)] == ["her passport no [ID]", "old customer code [ID]", "more than 2001"]


def test_masking_keeps_rows_and_columns(spark):
    rows = [(1, "Write to me@my-host.org or +1 (736) 555-2678.", "x", 1), (1, "Write to me@my-host.org or +1 (736) 555-2678.", "x", 1), (1, "Write to nobody", None, 2), (None, "from 10.0.0.1", "x", 3), (3, None, "x", 4), (4, "", "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, identifier_rank int")
    got = identifiers.mask_identifiers(docs)
    assert got.columns == docs.columns
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(
        map(repr, [(1, "Write to [EMAIL] or [PHONE].", "x", 1), (1, "Write to [EMAIL] or [PHONE].", "x", 1), (1, "Write to nobody", None, 2), (None, "from [IP]", "x", 3), (3, None, "x", 4), (4, "", "x", 5)])
    )
    assert identifiers.mask_identifiers(docs.limit(0)).count() == 0
