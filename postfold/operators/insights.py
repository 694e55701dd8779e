"""Approximate aggregates, name matching and size-band prediction over the company table."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postfold.operators.reports import outward_of, postcode_area

# Relative standard deviation asked of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_companies_by_area(companies: DataFrame) -> DataFrame:
    """Estimated distinct registration numbers per postcode area (HyperLogLog++ sketches).

    Each task builds a sketch per area and only the sketches are shuffled, so the cost of the
    shuffle is the number of areas times the sketch size, whatever the number of rows.
    """
    rows = companies.where(F.col("reg_no").isNotNull()).select(postcode_area(F.col("postcode")).alias("area"), "reg_no")
    return rows.where(F.col("area").isNotNull()).groupBy("area").agg(
        F.approx_count_distinct("reg_no", DISTINCT_RSD).cast("double").alias("est_companies")
    )


def approx_net_assets_quantiles(companies: DataFrame) -> DataFrame:
    """Exact row count and sketched median and 90th percentile of net assets per outward code."""
    rows = companies.where(F.col("net_assets").isNotNull() & F.col("postcode").isNotNull()).select(
        outward_of(F.col("postcode")).alias("outward"), "net_assets"
    )
    quantiles = F.percentile_approx("net_assets", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("outward").agg(F.count("*").alias("n"), quantiles.alias("_q")).select(
        "outward", "n", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90")
    )


def approx_heavy_postcodes(companies: DataFrame, share: float = 0.01) -> DataFrame:
    """Postcodes holding at least ``share`` of all companies, with their counts.

    The counts are exact: a grouped count combines within each task before the shuffle, so
    even the postcode holding a tenth of the rows moves as one partial count per task. The
    total is a scalar subquery.
    """
    total = companies.select(F.count("*")).scalar()
    counts = companies.where(F.col("postcode").isNotNull()).groupBy("postcode").agg(F.count("*").alias("_n"))
    return counts.where(F.col("_n") >= F.lit(share) * total).select(
        "postcode", F.col("_n").cast("double").alias("est_companies")
    )


# Legal-form words written in several ways, and the one form they are matched as; phrases come
# before the words in them.
LEGAL_FORMS = {
    "public limited company": "plc",
    "p.l.c.": "plc",
    "limited": "ltd",
    "ltd.": "ltd",
    "company": "co",
    "co.": "co",
    "&": "and",
}


def _fold_name(name: str | None) -> str | None:
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFKD", name)
    plain = "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()
    words = plain.split()
    text = " ".join(words)
    for written, form in LEGAL_FORMS.items():
        text = f" {text} ".replace(f" {written} ", f" {form} ").strip()
    return " ".join(text.split())


def _name_keys(names: pd.Series) -> pd.Series:
    return names.map(_fold_name)


def name_key(name):
    """A matching key for a company name: accents removed, lower case, legal forms unified."""
    return F.pandas_udf(_name_keys, "string")(name)


def company_name_matching(reconciled: DataFrame, companies: DataFrame) -> DataFrame:
    """Names that stand for one firm written differently, grouped under a shared key.

    One row per (key, name as written) for keys written in more than one way: where the
    name occurs (listings, table) and how many spellings the key has. No pairs are formed,
    so a key written in many ways costs one row per spelling.
    """
    seen = reconciled.select("company", F.lit(True).alias("_listing"), F.lit(False).alias("_table")).unionByName(
        companies.select("company", F.lit(False).alias("_listing"), F.lit(True).alias("_table"))
    ).where(F.col("company").isNotNull())
    names = seen.groupBy("company").agg(
        F.max("_listing").alias("in_listings"), F.max("_table").alias("in_table"), F.count("*").alias("occurrences")
    ).withColumn("match_key", name_key(F.col("company")))
    spellings = names.groupBy("match_key").agg(F.count("*").alias("spellings"))
    return names.join(spellings.where(F.col("spellings") > 1), "match_key").select(
        "match_key", "company", "in_listings", "in_table", "occurrences", "spellings"
    )


SIZE_FEATURES = [
    "net_assets", "turnover", "current_assets", "total_assets", "current_liabilities", "total_liabilities",
]


def size_features(companies: DataFrame) -> DataFrame:
    """Numeric features for size prediction; a missing value is 0 plus a 'missing' flag."""
    cols = [F.col("company"), F.col("size")]
    for c in SIZE_FEATURES:
        cols.append(F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c))
        cols.append(F.col(c).isNull().cast("double").alias(f"{c}_missing"))
    employees = F.regexp_replace(F.col("employees"), "[^0-9]", "").try_cast("double")
    cols.append(F.coalesce(employees, F.lit(-1.0)).alias("employees_n"))
    return companies.select(*cols)


def train_size_model(features: DataFrame, seed: int = 7):
    """A random forest over the financial columns, trained where the size band is known."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import StringIndexer, VectorAssembler

    inputs = [c for c in features.columns if c not in ("company", "size")]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="size", outputCol="label", handleInvalid="skip"),
        VectorAssembler(inputCols=inputs, outputCol="features"),
        RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=40, maxDepth=8, seed=seed),
    ])
    return pipeline.fit(features.where(F.col("size").isNotNull()))


def predict_company_size(companies: DataFrame, seed: int = 7) -> DataFrame:
    """The predicted size band of every company whose size is null."""
    from pyspark.ml.feature import IndexToString

    features = size_features(companies)
    model = train_size_model(features, seed)
    labels = model.stages[0].labels
    assembler, forest = model.stages[1], model.stages[2]
    scored = forest.transform(assembler.transform(features.where(F.col("size").isNull())))
    named = IndexToString(inputCol="prediction", outputCol="predicted_size", labels=labels).transform(scored)
    return named.select("company", "predicted_size")


def size_holdout_accuracy(companies: DataFrame, test_share: float = 0.2, seed: int = 7) -> float:
    """Accuracy on a held-out share of the companies with a known size band."""
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    known = size_features(companies).where(F.col("size").isNotNull())
    train, test = known.randomSplit([1 - test_share, test_share], seed)
    model = train_size_model(train, seed)
    scored = model.transform(test)
    return MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy").evaluate(scored)
