import datetime as dt

import pytest
from pyspark.sql import functions as F

from postfold.functions import cells

MONEY_CASES = [
    ("£1,234", 1234),
    ("-£12.5k", -12500),
    ("-£1.2345k", -1234),
    ("£3,000m", 3000000000),
    ("£3,000.0m", 3000000000),
    ("(£500)", 500),
    ("£8.2m", 8200000),
    ("£2.5M", 2500000),
    ("£1.2bn", None),
    ("£12.50", 12),
    ("Unreported", None),
    ("-", None),
    (None, None),
]

DATE_CASES = [
    ("5 Mar 2020", dt.date(2020, 3, 5)),
    ("05 mar 2020", dt.date(2020, 3, 5)),
    ("5  Mar 2020", dt.date(2020, 3, 5)),
    (" 5 MAR 2020 ", dt.date(2020, 3, 5)),
    ("31 Feb 2020", None),
    ("5 March 2020", None),
    ("5 Sept 2020", None),
    ("5 Mar 20", None),
    ("Overdue", None),
    (None, None),
]

PERCENT_CASES = [
    ("12.5%", 0.125),
    ("-3%", -0.03),
    ("+1,250.75%", 12.5075),
    ("0.0125%", 0.0001),
    ("0.015%", 0.0002),
    ("0.025%", 0.0002),
    ("unknown", None),
    ("-", None),
    (None, None),
]

POSTCODE_CASES = [
    ("1 High St, London, se14 6ab", "SE14-6AB"),
    ("1 High Street", "HIGH-STREET"),
    ("x SE14 6AB ", "SE14-6AB"),
    ("Town, SE14", "TOWN,-SE14"),
    ("London", None),
    ("   ", None),
    (None, None),
]


def _apply(spark, fn, cases, in_type="string"):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], f"i int, x {in_type}")
    rows = df.select("i", fn(F.col("x")).alias("y")).orderBy("i").collect()
    return [r.y for r in rows]


def test_money(spark):
    assert _apply(spark, cells.money, MONEY_CASES) == [c[1] for c in MONEY_CASES]


def test_dates(spark):
    assert _apply(spark, cells.display_date, DATE_CASES) == [c[1] for c in DATE_CASES]


def test_percentages(spark):
    got = _apply(spark, cells.percentage, PERCENT_CASES)
    assert got == [c[1] for c in PERCENT_CASES]


def test_postcode(spark):
    assert _apply(spark, cells.address_postcode, POSTCODE_CASES) == [c[1] for c in POSTCODE_CASES]


def test_placeholders(spark):
    cases = [("–", None), ("", None), ("-", "-"), ("—", "—"), (" – ", " – "), ("x", "x"), (None, None)]
    assert _apply(spark, cells.null_placeholder, cases) == [c[1] for c in cases]


def test_split_company(spark):
    df = spark.createDataFrame(
        [(0, "A Ltd  1 Rd", "z"), (1, "A  B  C", "z"), (2, "A Ltd", "addr"), (3, None, "addr")],
        "i int, c string, a string",
    )
    rows = df.select(
        "i", cells.split_name(F.col("c")).alias("n"), cells.split_address(F.col("c"), F.col("a")).alias("ad")
    ).orderBy("i").collect()
    assert [(r.n, r.ad) for r in rows] == [("A Ltd", "1 Rd"), ("A", "B  C"), ("A Ltd", "addr"), (None, "addr")]


@pytest.mark.parametrize(
    "header,column",
    [
        ("Reg. No.", "reg_no"),
        ("Current Liab. %", "current_liabilities_perc"),
        ("Acc. Year End", "accounts_year_end"),
        ("Long Term Liab. %", "long_term_liabilities_perc"),
        ("SIC Code", "sic_code"),
        ("Company", "company"),
        ("Telephone", None),
        ("", None),
    ],
)
def test_header_column(spark, header, column):
    assert _apply(spark, cells.header_column, [(header, column)]) == [column]


def test_advertised_count(spark):
    cases = [
        ("1,234 Companies", 1234),
        ("1 Company", 1),
        ("0 Companies", 0),
        (" 12  Companies ", 12),
        ("No Companies", None),
        (None, None),
    ]
    assert _apply(spark, cells.advertised_count, cases) == [c[1] for c in cases]


def test_half_even_percent(spark):
    df = spark.createDataFrame([(2, 3), (4, 3), (1, 800), (3, 800), (5, 0), (None, 3)], "a long, b long")
    got = [r.p for r in df.select(cells.half_even_percent(F.col("a"), F.col("b")).alias("p")).collect()]
    assert got == [66.67, 133.33, 0.12, 0.38, None, None]
