"""Input that readers once took the wrong way: odd markup, malformed exports, long decimals, legal forms."""

from pyspark.sql import functions as F

from postfold.functions import cells
from postfold.operators import insights
from postfold.plans import capture_jobs, report_jobs
from postfold.sources import directory_json, html_parse, pages


def test_first_table_skips_comments_and_quoted_signs():
    page = '<!-- <table><tr><td>old</td></tr></table> --><p title="<table>"><table><tr><td title="a > b">x</td><td title=it\'s>y</td></tr></table>'
    assert html_parse.first_table(page) == [["x", "y"]]
    assert html_parse.first_table("<!-- <table></table> --></table>") is None


def test_malformed_exports_are_rejected_whole(spark):
    long = '{"a": ["x"' + ', "y"' * 500
    good = ['{"a": ["x", "y"], "b": [], "a": ["z \\" ]"]}', " {} "]
    bad = ['{"a":["x"]} junk', '{"a":[1,2]}', '{"a":null}', '{"a":["x",]}', '{"a":["x" "y"]}', '["a"]', "", long]
    exports = spark.createDataFrame([(k, f"f{k}", b) for k, b in enumerate(good + bad)], "export_id long, file_name string, body string")
    rows = sorted(tuple(r) for r in directory_json.read_directory_json(exports).collect())
    assert rows == [(0, "a", 0, "x"), (0, "a", 0, 'z " ]'), (0, "a", 1, "y")]
    assert sorted(r["raw_value"] for r in directory_json.directory_rejects(exports).collect()) == sorted(bad)


def test_unreadable_folder_page_is_recorded(spark):
    rows = spark.createDataFrame([(1, "u", None, None, "ValueError: bad"), (2, "v", 1, "h", "t")], "capture_id long, src string, link_pos int, href string, text string")
    assert [(r["source"], r["reason"]) for r in pages.folder_rejects(rows).collect()] == [("u", "unreadable folder page: ValueError: bad")]


def test_money_is_truncated_not_rounded(spark):
    shown = {"£1.99999999999999k": 1999, "£8.2m": 8200000, "-£12.5k": -12500, "£0.9999999m": 999999, "£12.50": 12}
    got = spark.createDataFrame([(c,) for c in shown], "c string").select("c", cells.money(F.col("c"))).collect()
    assert {r[0]: r[1] for r in got} == shown


def test_legal_forms_share_a_key():
    assert len({insights._fold_name(f"Acme {form}") for form in ("Public Limited Company", "P.L.C.", "PLC")}) == 1


def test_sector_completion(spark, sf001):
    links = report_jobs.build_directory(spark, sf001).collect()
    stored = {r["postcode"] for r in spark.read.parquet(f"{sf001}/stored_companies.parquet").select("postcode").collect()}
    want = {}
    for code in {f"{r['outward']}-{inward}".upper() for r in links for inward in r["inwards"]}:
        want.setdefault(code[: code.index("-") + 2], []).append(code in stored)
    got = {r["sector"]: (r["postcodes"], r["loaded"], r["pending"]) for r in report_jobs.sector_completion(spark, sf001).collect()}
    assert got == {s: (len(v), sum(v), len(v) - sum(v)) for s, v in want.items()}
    assert capture_jobs.extract_folder_links(spark, sf001).where("link_pos is null").count() == 0
