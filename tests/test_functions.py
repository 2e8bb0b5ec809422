"""Column functions: clock text, tolerant equality, date chunks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from waitline.functions.clock import clock_minutes
from waitline.functions.dates import yesterday_at
from waitline.functions.values import tolerant_equal


@pytest.mark.parametrize("text,minutes", [
    ("10:05", 605), ("9:5", 545), ("25:99", 1599), (" 7 : 30 ", 450),
    ("10:05:00", -1), ("", -1), (None, -1), ("-1:59", -1), ("xx", -1),
    ("+1:00", 60),
])
def test_clock_minutes(spark, text, minutes):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(clock_minutes("t")).first()[0] == minutes


@pytest.mark.parametrize("a,b,equal", [
    ("16", "16.0", True), (None, "NaN", True), ("<NA>", None, True),
    ("100000", "100001", True), ("10:05", "10:05", True), ("inf", "inf", True),
    (None, "0", False), (None, "", False), ("0", "1e-12", False),
    ("100000", "100002", False), ("09:05", "9:05", False), ("inf", "1", False),
    ("nan", "NAN", True), ("-inf", "-Infinity", True), ("inf", "-inf", False),
])
def test_tolerant_equal(spark, a, b, equal):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    assert df.select(tolerant_equal(F.col("a"), F.col("b"))).first()[0] is equal


def test_yesterday_at_utc8():
    now = dt.datetime(2026, 4, 30, 15, 59, 59, tzinfo=dt.timezone.utc)
    assert yesterday_at(8, now) == dt.date(2026, 4, 29)
    assert yesterday_at(8, now + dt.timedelta(seconds=1)) == dt.date(
        2026, 4, 30)
