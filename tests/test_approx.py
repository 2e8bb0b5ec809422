"""Error bounds of the approximate reports against exact answers."""

import pytest
from pyspark.sql import functions as F

from waitline.plans import observations
from waitline.sources.tables import Tables


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_store_estimate_within_bound(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    est = observations.approx_distinct_stores_per_day(spark, root)
    exact = observations.daily_summary(spark, root).withColumnRenamed(
        "rows", "exact_rows")
    bad = est.join(exact, "obs_date").filter(
        (F.abs(F.col("stores_estimate") - F.col("stores"))
         > 0.05 * F.col("stores") + 1)
        | (F.col("rows") != F.col("exact_rows")))
    assert bad.count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_wait_quantile_ranks_within_one_percent(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    est = observations.approx_wait_quantiles(spark, root).collect()
    waits = Tables(spark, root).observations.filter(
        F.col("wait_data").isNotNull())
    for row in est:
        values = sorted(r[0] for r in waits.filter(
            F.col("region").eqNullSafe(row.region)).select("wait_data")
            .collect())
        n = len(values)
        assert row.n == n
        for q, v in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
            r = -(-int(q * 1000) * n // 1000)
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below < r + 0.01 * n and at_or_below >= r - 0.01 * n
