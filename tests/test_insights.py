import math
import os

from pyspark.sql import functions as F

from postfold.operators import insights, store
from postfold.operators.reports import outward_of, postcode_area
from postfold.sources.tables import read_table


def _companies(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.1"), "stored_companies")


def test_distinct_estimates_within_five_percent(spark, data_root):
    companies = _companies(spark, data_root)
    est = {r.area: r.est_companies for r in insights.approx_distinct_companies_by_area(companies).collect()}
    exact_rows = (
        companies.where(F.col("reg_no").isNotNull())
        .select(postcode_area(F.col("postcode")).alias("area"), "reg_no")
        .where(F.col("area").isNotNull())
        .groupBy("area").agg(F.count_distinct("reg_no").alias("n"))
        .collect()
    )
    exact = {r.area: r.n for r in exact_rows}
    assert set(est) == set(exact)
    for area, n in exact.items():
        assert abs(est[area] - n) <= 0.05 * n, (area, est[area], n)


def test_quantiles_within_rank_error(spark, data_root):
    companies = _companies(spark, data_root)
    got = {r.outward: r for r in insights.approx_net_assets_quantiles(companies).collect()}
    values = (
        companies.where(F.col("net_assets").isNotNull() & F.col("postcode").isNotNull())
        .select(outward_of(F.col("postcode")).alias("outward"), "net_assets")
        .groupBy("outward").agg(F.sort_array(F.collect_list("net_assets")).alias("v"))
        .collect()
    )
    for r in values:
        v, n = r.v, len(r.v)
        tol = max(1, math.ceil(0.01 * n))
        for q, est in ((0.5, got[r.outward].p50), (0.9, got[r.outward].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(k - target) for k in ranks) <= tol
        assert got[r.outward].n == n


def test_heavy_postcodes(spark, data_root):
    companies = _companies(spark, data_root)
    n = companies.count()
    got = {r.postcode: r.est_companies for r in insights.approx_heavy_postcodes(companies).collect()}
    exact = {r.postcode: r["count"] for r in companies.where(F.col("postcode").isNotNull()).groupBy("postcode").count().collect()}
    assert "EC4Z-7QJ" in got
    for pc, c in exact.items():
        if c > 0.01 * n:
            assert pc in got
        if c < 0.005 * n:
            assert pc not in got
    for pc, est in got.items():
        assert abs(est - exact[pc]) <= 0.001 * n


def test_name_matching_groups_spellings(spark):
    # Made-up company names written in different ways.
    batch = spark.createDataFrame(
        [("Ash & Oak Limited",), ("ÉLAN TRADING LTD",), ("Solo Ltd",)], "company string"
    )
    table = spark.createDataFrame(
        [("ASH AND OAK LTD",), ("Elan  Trading Limited",), ("Other Ltd",)], "company string"
    )
    got = insights.company_name_matching(batch, table).collect()
    keys = {}
    for r in got:
        keys.setdefault(r.match_key, set()).add(r.company)
    assert keys == {
        "ash and oak ltd": {"Ash & Oak Limited", "ASH AND OAK LTD"},
        "elan trading ltd": {"ÉLAN TRADING LTD", "Elan  Trading Limited"},
    }


def test_size_prediction_beats_guessing_on_held_out_rows(spark, data_root):
    companies = _companies(spark, data_root)
    accuracy = insights.size_holdout_accuracy(companies)
    known = companies.where(F.col("size").isNotNull())
    majority = known.groupBy("size").count().orderBy(F.desc("count")).first()["count"] / known.count()
    assert accuracy >= 0.95 * majority
    predicted = insights.predict_company_size(companies)
    assert predicted.count() == companies.where(F.col("size").isNull()).count()
    assert {r.predicted_size for r in predicted.select("predicted_size").distinct().collect()} <= {"Micro", "Small", "Medium", "Large"}


def test_size_that_follows_from_the_totals_is_learnt(spark):
    """Made-up companies: their band depends on total assets alone; some totals are missing."""
    bands, rows = ["Micro", "Small", "Medium", "Large"], []
    for i in range(800):
        band = i % 4
        total = 10 ** (band + 4) * (1 + i % 7)
        rows.append((f"C{i}", None if i % 5 == 0 else bands[band], None if i % 97 == 1 else total, (i * 7919) % 1000))
    companies = store.conform_company_table(spark.createDataFrame(rows, "company string, size string, total_assets long, net_assets long"))
    assert insights.size_holdout_accuracy(companies) >= 0.9
    predicted = {r.company: r.predicted_size for r in insights.predict_company_size(companies).collect()}
    assert len(predicted) == 160
    assert sum(predicted[f"C{i}"] == bands[i % 4] for i in range(0, 800, 5)) >= 0.9 * 160
