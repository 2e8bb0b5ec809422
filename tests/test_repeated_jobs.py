"""Jobs that run again and again: rounds, later loads and refreshes."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from waitline import schemas
from waitline.functions.clock import clock_minutes
from waitline.functions.dates import local_date
from waitline.sources.sinks import write_observations


def make_root(spark, scratch, days):
    """A made-up data folder with one store and one stored day."""
    tables = {
        "stores": ([(7, "S", "R", "A")], schemas.STORES),
        "open_dates": ([(8, "2025-01-01")], schemas.OPEN_DATES_RAW),
        "responses": ([answer(d, d, 1) for d in days], schemas.RESPONSES)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(
            f"{scratch}/{name}.parquet")
    write_observations(spark.createDataFrame(
        [("R", 7, "S", "10:00", 1, None, None, None, 0,
          dt.date(2026, 3, 30))], schemas.OBSERVATIONS),
        f"{scratch}/observations.parquet")
    return scratch


def answer(start, end, days):
    body = {"times": ["10:00"] * days, "wait_data": [5] * days}
    if days > 1:  # falling clocks mark the days
        body["times"] = [f"{22 - i}:00" for i in range(days)]
    return (7, start, end, dt.datetime(2026, 4, 1), 200, json.dumps(body))


def test_long_clocks_and_other_session_zones(spark):
    texts = ["9" * 18 + ":00", "1:" + "9" * 30, "10:05"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(clock_minutes("t")).collect()] == [
        -1, -1, 605]
    instant = F.timestamp_seconds(F.lit(1774540800))  # 2026-03-26 16:00 UTC
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "Asia/Shanghai", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert spark.range(1).select(local_date(instant)).first()[0] == (
                dt.date(2026, 3, 27))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
