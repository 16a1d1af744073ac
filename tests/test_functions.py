import datetime
from decimal import Decimal

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from payledger.functions.parse import amount, canonical_url, dmy_date, dmy_date_error
from payledger.functions.text import WHITESPACE, strip, title_case


def _one(spark, value, expr):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("o")).first().o


def test_whitespace_set_is_pythons():
    assert len(WHITESPACE) == 29 and "\xa0" in WHITESPACE and "　" in WHITESPACE


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet=st.sampled_from(list(" \t\n\xa0 ab.Zअ")), max_size=12))
def test_strip_matches_python(spark, text):
    assert _one(spark, text, strip) == text.strip()


def test_title_case_runs_of_letters(spark):
    cases = {"s.k.verma": "S.K.Verma", "a/c CLOSED": "A/C Closed", "REJECTED": "Rejected",
             "o'neil mc2x": "O'Neil Mc2X", "": "", "बोनीबि लसप": "बोनीबि लसप"}
    rows = spark.createDataFrame([(k,) for k in cases] + [(None,)], "v string")
    got = {r.v: r.o for r in rows.select("v", title_case("v").alias("o")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_title_case_ignores_input_case(spark):
    df = spark.createDataFrame([("sUrTeN dHRUVAN",), ("SURTEN DHRUVAN",)], "v string")
    assert {r.o for r in df.select(title_case("v").alias("o")).collect()} == {"Surten Dhruvan"}


def test_dates_day_month_year(spark):
    rows = spark.createDataFrame([("5/4/2020",), (" 05/04/2020\xa0",), ("30/02/2021",), ("",), ("\xa0",), (None,), ("junk",)], "v string")
    got = [(r.d, r.e) for r in rows.select(dmy_date("v").alias("d"), dmy_date_error("v").alias("e")).collect()]
    d = datetime.date(2020, 4, 5)
    assert got == [(d, False), (d, False), (None, True), (None, False), (None, False), (None, False), (None, True)]


def test_amounts_drop_grouping_commas(spark):
    rows = spark.createDataFrame([("1,140.50",), (" 456 ",), ("",), ("n/a",), (None,)], "v string")
    got = [r.a for r in rows.select(amount("v").alias("a")).collect()]
    assert got == [Decimal("1140.50"), Decimal("456.00"), None, None, None]


def test_canonical_url_drops_digest(spark):
    assert _one(spark, "x.aspx?a=1&Digest=zz/+&b=2", canonical_url) == "x.aspx?a=1&b=2"
    assert _one(spark, "x.aspx?Digest=zz&b=2", canonical_url) == "x.aspx?Digest=zz&b=2"
    assert _one(spark, "x.aspx?a=1&Digest=zz", canonical_url) == "x.aspx?a=1"
