"""Text operators against plain-Python versions, on the small tables and on made-up odd rows."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postfold.llm import decontamination, language_id, packing, secret_scan, url_filter

SCHEMA = "doc_id long, text string, lang string, base string, matches int"
# made up for the tests: null, empty, blank, repeated and very long texts, with columns named like results
ODD = [
    (1, None, None, "x", 1),
    (2, "", "en", None, None),
    (3, " \t\n ", "en", "x", 2),
    (3, " \t\n ", "en", "x", 2),
    (None, "Zwölf Boxkämpfer jagen Viktor quer über den großen Sylter Deich 🙂", "de", "x", 3),
    (5, "the quick brown fox " * 20_000, "en", "x", 4),
    (6, "12 34 !!", None, "x", 5),
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def texts(spark, base):
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()}


# ---- secrets


def plain_secrets(text):
    text, spans = text or "", []
    for m in re.finditer(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 8:
            spans.append((m.start(), 0, m.end(), "assign"))
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(spans)


def test_secret_patterns(spark, base):
    found = {r["doc_id"]: [tuple(s) for s in r["base"]] for r in secret_scan.scan_secrets(spark.read.parquet(f"{base}/documents.parquet")).collect()}
    assert found == {doc: plain_secrets(text) for doc, text in texts(spark, base).items()}
    assert any(found.values())


def test_secret_entropy(spark):
    # made-up tokens: one random, one UUID, one placeholder, one long word, and one already covered by an assignment
    token, uuid = "q7Rt9ZxW2mKp4VbN8sLd3Hf", "123e4567-e89b-12d3-a456-426614174000"
    rows = [(1, f"🙂 {token} end"), (2, uuid), (3, f"EXAMPLE{token}"), (4, "a1" * 30), (5, f"token={token}"), (6, None), (7, "")]
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [("entropy", 2, 2 + len(token))], 2: [], 3: [], 4: [("hex", 0, 60)], 5: [("assign", 0, 6 + len(token))], 6: [], 7: []}


def test_secret_entropy_in_one_case(spark):
    # made-up keys: lower case, upper case (base32), and lower case behind a name; then a path, a name in capitals and a dated log
    keys = ["x7k2mq9zt4wv8hn3rj6pb5ycg1sd0flu", "MZXW6YTBOI2GK3TPQ5RVS7LHJD4NUCEA", "key-x7k2mq9zt4wv8hn3rj6pb5ycg1sd0flu"]
    harmless = ["/usr/share/doc/python3/examples/http-server", "QUARTERLY-REPORT-2019-SECOND-EDITION", "backup-log_20240131123456789012"]
    rows = spark.createDataFrame(list(enumerate(keys + harmless)), "doc_id long, text string")
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in secret_scan.scan_secrets(rows).collect()}
    assert got == {k: [("entropy", 0, len(keys[k]))] if k < len(keys) else [] for k in range(6)}


def test_entropy_matches_definition(spark):
    words = ["abcd" * 10, "q7Rt9ZxW2mKp4VbN8sLd3Hf", "a" * 30, "0123456789abcdef0123", "aab" * 9 + "xyzXYZ0123456789"]
    def entropy(s):
        return -sum(n / len(s) * math.log2(n / len(s)) for n in Counter(s).values())
    got = [r[0] for r in spark.createDataFrame([(w,) for w in words], "w string").select(secret_scan.peak_entropy(F.col("w"))).collect()]
    assert got == pytest.approx([max(entropy(w[i : i + 20]) for i in range(len(w) - 19)) for w in words])


def test_secrets_odd_rows(odd_docs):
    assert odd_docs.count() == secret_scan.scan_secrets(odd_docs).count()
    assert secret_scan.scan_secrets(odd_docs.limit(0)).count() == 0


# ---- languages


def test_language_held_out(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    got = language_id.language_report(spark, base).join(docs.select("doc_id", "lang", "text"), "doc_id").collect()
    assert len(got) == docs.count()
    assert all(0 <= r["score"] <= 1 for r in got)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in got)
    judged = [r for r in got if r["held_out"] and r["lang"] and r["lang_pred"] != "und"]
    assert sum(r["lang"] == r["lang_pred"] for r in judged) >= 0.97 * len(judged)
    assert all((r["lang_pred"] == "und") == (not any(map(str.isalpha, r["text"] or ""))) for r in got)


def test_language_odd_rows(odd_docs):
    samples = {"de": "der die das und über große jagen ".encode() * 20, "en": b"the quick brown fox jumps over a lazy dog " * 20}
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(odd_docs, samples).collect()}
    assert got == {1: "und", 2: "und", 3: "und", None: "de", 5: "en", 6: "und"}
    assert {r["lang_pred"] for r in language_id.identify(odd_docs, {}).collect()} == {"und"}
    assert language_id.Classifier(samples)("2² ½") == ("und", 0.0)
    assert language_id.learn_languages(odd_docs.limit(0)) == {}
    assert language_id.keep_identified(odd_docs).columns == odd_docs.columns


# ---- packing


def check_packing(pieces, ids, size):
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    for doc, own in by_doc.items():
        at = 0
        for p in sorted(own, key=lambda p: p["start"]):
            cut = ids[doc][at : at + p["length"]]
            assert (p["start"], p["doc_tokens"]) == (at, len(ids[doc]))
            assert p["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in cut))
            at += p["length"]
        assert at == len(ids[doc])
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at and length > 0
            at += length
        assert at <= size
    assert by_doc.keys() == ids.keys()
    return sum(map(len, ids.values())) / (size * len(by_sequence))


def test_packing_round_trip(spark, base):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = texts(spark, base)
    ids = {doc: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0] for doc, text in docs.items()}
    assert check_packing(packing.packed_documents(spark, base).collect(), ids, 1024) > 0.97


def test_word_ids_equal_whole_text():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    words = packing.word_ids(os.environ["TOKENIZER_DIR"])
    for text in ["", " ", "  ", "a  b   c", "a \n b", "a\n\n  b ", " lead", "x\u00a0 y", "it's 12 €uros", "a <|endoftext|> b", "\t\t a", "end  \n"]:
        assert words.ids(text) == b"".join(i.to_bytes(4, "little") for i in tokenizer.encode(text, add_special_tokens=False).ids), repr(text)


def test_leftovers_share_sequences(spark):
    docs = spark.range(0, 40, 1, 40).selectExpr("id as doc_id", "repeat('word ', 20) as text")
    pieces = packing.pack(docs, os.environ["TOKENIZER_DIR"], size=256).collect()
    tokens = pieces[0]["doc_tokens"]
    assert {r["length"] for r in pieces} == {tokens}
    assert len({r["sequence_id"] for r in pieces}) == math.ceil(40 / (256 // tokens))
    assert len({(r["sequence_id"], r["offset"]) for r in pieces}) == 40


def test_packing_odd_rows(odd_docs):
    pieces = packing.pack(odd_docs.where("doc_id is null or doc_id <> 3"), os.environ["TOKENIZER_DIR"], size=64, most_open=2).collect()
    assert {p["doc_id"] for p in pieces} == {1, 2, None, 5, 6}
    assert sum(p["length"] for p in pieces if p["doc_id"] == 1) == 1
    assert packing.pack(odd_docs, os.environ["TOKENIZER_DIR"]).where("doc_id = 3 and start = 0").count() == 2
    assert packing.pack(odd_docs.limit(0), os.environ["TOKENIZER_DIR"]).count() == 0


# ---- benchmark


def plain_contamination(docs, items):
    windows = defaultdict(set)
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    for item, text in items:
        w = words(text)
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows[tuple(w[i : i + n])].add(str(item))
    sizes = {len(w) for w in windows}
    out = {}
    for doc, text in docs.items():
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if own := windows.get(tuple(w[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= own
        out[doc] = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(w))
    return out


def test_contamination(spark, base):
    items = [tuple(r) for r in spark.read.parquet(f"{base}/benchmark.parquet").select("item_id", "text").collect()]
    got = {r[0]: tuple(r[1:6]) for r in decontamination.contamination_report(spark, base).collect()}
    assert got == plain_contamination(texts(spark, base), items)
    assert any(r[4] for r in got.values())


def test_matches_of_overlapping_items(spark, monkeypatch):
    docs = {1: "x a b c a b c a b z", 2: "A, B! c", 3: None, 4: "", 5: "c b a " * 30, 6: "ü a b"}
    items = [(1, "a b c"), (2, "a b"), (3, ""), (4, None), (None, "z"), (5, "c b a " * 10), (5, "c b a " * 10), (6, "q")]
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    plain = plain_contamination(docs, [i for i in items if None not in i])
    for chars in (16_000_000, 40):  # at once, and in several blocks
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", chars)
        found = decontamination.find_matches(frame, bench).select("doc_id", "n_words", decontamination.words_hit(F.col("matches")), "matches.item").collect()
        assert {r[0]: (r[1], r[2], len(set(r[3]))) for r in found} == {doc: row[:3] for doc, row in plain.items()}


def test_contamination_odd_rows(spark, odd_docs):
    bench = spark.createDataFrame([(1, "quick brown fox")], "item_id long, text string")
    assert sorted(r["doc_id"] or 0 for r in decontamination.drop_contaminated(odd_docs, bench).collect()) == [0, 1, 2, 3, 3, 6]
    assert decontamination.drop_contaminated(odd_docs, bench.limit(0)).count() == len(ODD)
    assert decontamination.drop_contaminated(odd_docs.limit(0), bench).columns == odd_docs.columns


# ---- URLs


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("x.net", "", "block"), (None, "/", "block")]
    hosts = ["com", "EXAMPLE.com", "www.example.com", "a.www.example.com", "notexample.com", "x.net", "y.net", "", "a..com", "org"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en", "/en/", "/en/a?x=/es/", "/es/#b", "?/en/", "/EN/")] + [None, "", "no scheme", "://", "a://b://com/"]
    def plain(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = host.lower()
        fit = [(len(h + p), h + p, v) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fit)[1:] if fit else (None, "allow")))
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls * 2)], "page_id long, url string, rule string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r[0]: tuple(r[1:]) for r in url_filter.judge_urls(pages, listed).collect()}
    assert got == {i: plain(u) for i, u in enumerate(urls * 2)}
    assert {r["verdict"] for r in url_filter.judge_urls(pages, listed.limit(0)).collect()} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), listed).count() == 0


def test_bloom_filter_keeps_listed_keys(spark):
    listed = spark.range(0, 30_000, 3).select(F.concat(F.lit("k"), "id").alias("key"))
    asked = spark.range(30_000).select("id", F.concat(F.lit("k"), "id").alias("key"))
    kept = url_filter.possible_hits(asked, listed, "key", 10_000 // url_filter.KEYS_PER_BLOCK)
    assert kept.where("id % 3 = 0").count() == 10_000
    assert kept.count() < 11_500
