import json

from pyspark.sql import functions as F

from postfold.operators import directory as D
from postfold.operators import store
from postfold.sources import directory_json as J
from postfold.workspace import Workspace

EDGES = [("r", 1, "a"), ("r", 2, "b"), ("r", 3, "c"), ("a", 1, "x"), ("a", 2, "y"), ("b", 1, "x")]


def _edges(spark):
    return spark.createDataFrame(EDGES, "src string, link_pos int, url string")


def _urls(df):
    return [r.url for r in df.orderBy("path").collect()]


def test_walk_depths(spark):
    e = _edges(spark)
    assert _urls(D.walk_folders(e, "r", 2)) == ["x", "y", "x"]
    assert _urls(D.walk_folders(e, "r", 1)) == ["a", "b", "c"]
    assert _urls(D.walk_folders(e, "r", 3)) == []
    assert _urls(D.walk_folders(e, "r", 0)) == []


def test_walk_distinct(spark):
    got = {r.url: list(r.path) for r in D.walk_folders_distinct(_edges(spark), "r", 2).collect()}
    assert got == {"x": [1, 1], "y": [1, 2]}


def test_reachability(spark):
    e = _edges(spark)
    fetched = spark.createDataFrame([("r",), ("a",), ("b",)], "url string")
    got = {r.url: (r.min_depth, r.fetched) for r in D.folder_reachability(e, fetched, "r").collect()}
    assert got == {"r": (0, True), "a": (1, True), "b": (1, True), "c": (1, False), "x": (2, False), "y": (2, False)}


def test_build_directory_keeps_order_and_duplicates(spark):
    leaves = spark.createDataFrame(
        [([1, 1], "h/postcode/al2-3bl"), ([1, 2], "h/postcode/al2-3bj"), ([2, 1], "h/postcode/al2-3bl"),
         ([2, 2], "h/postcodes/al/"), ([3, 1], "h/postcode/al2")],
        "path array<int>, url string",
    )
    got = [(r.outward, list(r.inwards)) for r in D.build_directory(leaves).collect()]
    assert got == [("al2", ["3bl", "3bj", "3bl"])]


def test_parse_postcode_urls(spark):
    links = spark.createDataFrame(
        [("s", i, u) for i, u in enumerate([
            "h/postcode/al2-3bj", "h/postcode/al2-3bj/x", "h/postcode/al2-3bj?p=2", "h/postcodes/al/",
            "h/postcode/al2", "h/postcode/a-b-c",
        ])],
        "src string, link_pos int, url string",
    )
    got = [(r.outward, r.inward) for r in D.parse_postcode_urls(links).orderBy("link_pos").collect()]
    assert got == [("al2", "3bj"), ("al2", "3bj"), ("al2", "3bj?p=2")]
    assert D.postcode_url_rejects(links).count() == 2


def test_absolutize(spark):
    links = spark.createDataFrame(
        [("s", 1, "explorer/x"), ("s", 2, "/explorer/x"), ("s", 3, None), ("s", 4, "https://directory.example/y")],
        "src string, link_pos int, href string",
    )
    got = [r.url for r in D.absolutize_links(links).orderBy("link_pos").collect()]
    assert got == [
        "https://directory.example/explorer/x",
        "https://directory.example//explorer/x",
        "https://directory.example/explorer/",
        "https://directory.example/y",
    ]


def test_order_outward_codes(spark):
    codes = spark.createDataFrame([(c,) for c in ["SE1", "SE2", "SE14", "AL2", "W1"]], "outward string")
    got = [(r.seq, r.outward) for r in D.order_outward_codes(codes, "SE14").orderBy("seq").collect()]
    assert got == [(0, "SE14"), (1, "SE1"), (2, "AL2")]
    assert [r.outward for r in D.order_outward_codes(codes, "SE9").orderBy("seq").collect()] == ["SE2", "SE14", "SE1", "AL2"]


def test_pending_postcodes(spark):
    pairs = spark.createDataFrame([(1, "al2", 0, "3bj"), (1, "al2", 1, "3bl"), (1, "al2", 2, "3bl")],
                                  "export_id long, outward string, pos int, inward string")
    stored = spark.createDataFrame([("A", "AL2-3BJ"), ("B", None)], "company string, postcode string")
    got = sorted(r.postcode for r in store.pending_postcodes(pairs, stored).collect())
    assert got == ["al2-3bl", "al2-3bl"]


def test_directory_json_round_trip(spark):
    exports = spark.createDataFrame(
        [(1, "a.json", '{"b": ["x", "y", "x"], "a": [], "B": [" 3XY "]}'), (2, "bad.json", '{"a": ["1", ')],
        "export_id long, file_name string, body string",
    )
    pairs = J.read_directory_json(exports)
    got = [(r.outward, r.pos, r.inward) for r in pairs.orderBy("outward", "pos").collect()]
    assert got == [("B", 0, " 3XY "), ("b", 0, "x"), ("b", 1, "y"), ("b", 2, "x")]
    assert J.directory_rejects(exports).count() == 1

    directory = spark.createDataFrame(
        [("ec4z", ["7qj"]), ("ab1", ["0ee", "2xj", "0ee"]), ("q\"t", ["é"])], "outward string, inwards array<string>"
    )
    folder = Workspace.new(spark, "json-round-trip").table("out")
    J.write_directory_json(directory, folder)
    text = J.read_directory_text(spark, folder).first().json
    assert json.loads(text) == {"ab1": ["0ee", "2xj", "0ee"], "ec4z": ["7qj"], 'q"t': ["é"]}
    assert text.startswith('{\n    "ab1": [\n        "0ee",')
    back = J.read_directory_json(spark.createDataFrame([(9, "x", text)], "export_id long, file_name string, body string"))
    grouped = back.groupBy("outward").agg(F.array_sort(F.collect_list(F.struct("pos", "inward"))).alias("p"))
    assert {r.outward: [x.inward for x in r.p] for r in grouped.collect()} == json.loads(text)
