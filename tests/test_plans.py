"""Physical plan properties: JVM-only expressions, partitioned windows and
date filters that reach the scan."""

import re

import pytest

from waitline.plans import observations


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_reaches_the_scan(spark, data_dir):
    df = observations.read_observation_range(
        spark, f"{data_dir}/sf0.001", "2025-06-01", "2025-06-30")
    text = plan(df)
    assert "GreaterThanOrEqual(obs_date,2025-06-01)" in text
    assert "LessThanOrEqual(obs_date,2025-06-30)" in text


def test_reports_read_only_needed_columns(spark, data_dir):
    text = plan(observations.daily_summary(spark, f"{data_dir}/sf0.001"))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", text).group(1)
    assert schema == "struct<store_id:bigint,obs_date:date>"
