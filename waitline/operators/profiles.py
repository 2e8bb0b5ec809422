"""Summaries of the stored observations.

All of these are grouped aggregations that Spark computes partially on the
map side before the shuffle, so a region or store that holds a large share
of the rows is combined locally first and never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitline.functions.clock import clock_minutes


def daily_summary(observations: DataFrame) -> DataFrame:
    """Per stored day: distinct stores and rows (copies included)."""
    return (observations.groupBy("obs_date")
            .agg(F.countDistinct("store_id").alias("stores"),
                 F.count(F.lit(1)).alias("rows")))


def store_day_profile(observations: DataFrame) -> DataFrame:
    """Per store-day: samples, peak and mean wait, clock of the peak,
    tickets issued, and the first and last clock."""
    peak_order = F.when(F.col("wait_data").isNotNull(),
                        F.struct(F.col("wait_data"), -F.col("seq")))
    return (observations.groupBy("obs_date", "store_id")
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.max("wait_data").alias("max_wait"),
                 F.avg("wait_data").alias("mean_wait"),
                 F.max_by("time", peak_order).alias("peak_time"),
                 F.sum("new_tickets_data").alias("tickets"),
                 F.min_by("time", "seq").alias("first_time"),
                 F.max_by("time", "seq").alias("last_time")))


def region_daily_rollup(observations: DataFrame) -> DataFrame:
    """Per region and day: stores reporting, rows, mean and maximum wait."""
    return (observations.groupBy("obs_date", "region")
            .agg(F.countDistinct("store_id").alias("stores"),
                 F.count(F.lit(1)).alias("rows"),
                 F.avg("wait_data").alias("mean_wait"),
                 F.max("wait_data").alias("max_wait")))


def iso_weekday(date_col: F.Column) -> F.Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(date_col) + 1).cast("int")


def hourly_wait_profile(observations: DataFrame) -> DataFrame:
    """Per store, ISO weekday and clock hour: mean wait and samples."""
    m = clock_minutes("time")
    rows = (observations.select("store_id", "obs_date", "wait_data",
                                m.alias("m"))
            .filter(F.col("wait_data").isNotNull() & (F.col("m") != -1)))
    return (rows.groupBy("store_id",
                         iso_weekday(F.col("obs_date")).alias("weekday"),
                         F.pmod(F.floor(F.col("m") / 60), F.lit(24))
                         .cast("int").alias("hour"))
            .agg(F.avg("wait_data").alias("mean_wait"),
                 F.count(F.lit(1)).alias("samples")))


def wait_estimate_error(observations: DataFrame) -> DataFrame:
    """Per store: announced against actual wait, as MAE and mean bias."""
    diff = F.col("actual_wait_data") - F.col("wait_data")
    return (observations
            .filter(F.col("wait_data").isNotNull()
                    & F.col("actual_wait_data").isNotNull())
            .groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.avg(F.abs(diff)).alias("mean_abs_error"),
                 F.avg(diff).alias("bias")))


def top_wait_stores(observations: DataFrame, k: int = 10) -> DataFrame:
    """Per region, the ``k`` stores with the highest mean stored wait.

    A store's region is that of its latest row.  The per-store aggregate is
    one row per store, so the ranking window is over stores, not samples,
    and Spark applies the rank limit before the shuffle.
    """
    per_store = (observations.groupBy("store_id")
                 .agg(F.avg("wait_data").alias("mean_wait"),
                      F.max_by("region", F.struct("obs_date", "seq"))
                      .alias("region"))
                 .filter(F.col("mean_wait").isNotNull()))
    w = Window.partitionBy("region").orderBy(F.col("mean_wait").desc(),
                                             F.col("store_id"))
    return (per_store.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("region", F.col("rank").cast("int").alias("rank"),
                    "store_id", "mean_wait"))


def nearest_rank(n: F.Column, num: int, den: int) -> F.Column:
    """``ceil(num/den * n)`` in exact integer arithmetic."""
    return F.floor((n * F.lit(num) + F.lit(den - 1)) / F.lit(den))


def daily_wait_percentiles(observations: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile per region and day.

    Waits are first counted per distinct value (a partial aggregate), and the
    cumulative counts are taken over that small histogram, so no group's raw
    samples are ever sorted in one task.
    """
    keys = ["obs_date", "region"]
    hist = (observations.filter(F.col("wait_data").isNotNull())
            .groupBy(*keys, "wait_data").agg(F.count(F.lit(1)).alias("c")))
    w = Window.partitionBy(*keys).orderBy("wait_data")
    cum = (hist.withColumn("cum", F.sum("c").over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("n", F.sum("c").over(Window.partitionBy(*keys))))
    return (cum.groupBy(*keys)
            .agg(F.first("n").alias("n"),
                 F.min(F.when(F.col("cum") >= nearest_rank(F.col("n"), 1, 2),
                              F.col("wait_data"))).alias("p50"),
                 F.min(F.when(F.col("cum") >= nearest_rank(F.col("n"), 9, 10),
                              F.col("wait_data"))).alias("p90"))
            .select(*keys, F.col("n").cast("bigint").alias("n"), "p50", "p90"))


def approx_distinct_stores_per_day(observations: DataFrame,
                                   rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct stores per day, exact row count."""
    return (observations.groupBy("obs_date")
            .agg(F.approx_count_distinct("store_id", rsd)
                 .alias("stores_estimate"),
                 F.count(F.lit(1)).alias("rows")))


def approx_wait_quantiles(observations: DataFrame,
                          accuracy: int = 10000) -> DataFrame:
    """Sketch-based 50th, 90th and 99th wait percentiles per region.

    ``percentile_approx`` merges fixed-size quantile summaries, so a region
    holding a large share of rows costs no more memory than a small one; the
    rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("wait_data", [0.5, 0.9, 0.99], accuracy)
    return (observations.filter(F.col("wait_data").isNotNull())
            .groupBy("region")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("region", "n", F.col("q")[0].alias("q50"),
                    F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99")))


def metric_null_rates(observations: DataFrame) -> DataFrame:
    """Per store and month: the share of rows missing each metric."""
    def share(c: str) -> F.Column:
        return F.avg(F.col(c).isNull().cast("double"))
    return (observations
            .groupBy("store_id",
                     F.trunc("obs_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 share("wait_data").alias("wait_null"),
                 share("actual_wait_data").alias("actual_wait_null"),
                 share("calls_data").alias("calls_null"),
                 share("new_tickets_data").alias("new_tickets_null")))


def region_store_counts(stores: DataFrame) -> DataFrame:
    """Distinct stores per region of the dimension (NULL is a group)."""
    return (stores.groupBy("region")
            .agg(F.countDistinct("store_id").alias("stores")))


def opening_ramp(observations: DataFrame, open_dates: DataFrame
                 ) -> DataFrame:
    """Mean wait per whole week since opening, over all stores with a known
    opening date.

    A store opened on its known date, or on its first stored day if that is
    earlier.  Each store's mean of a week weighs the same, however often it
    was sampled.  Rows collapse to store-days before anything is joined.
    """
    wait = F.col("wait_data").cast("double")
    days = (observations.groupBy("store_id", "obs_date")
            .agg(F.sum(wait).alias("_sum"),
                 F.count("wait_data").alias("_count")))
    first = Window.partitionBy("store_id")
    opened = F.least("earliest_date", F.min("obs_date").over(first))
    week = F.floor(F.datediff("obs_date", opened) / 7).cast("int")
    per_store = (days.join(open_dates, "store_id")
                 .withColumn("week", week)
                 .groupBy("store_id", "week")
                 .agg((F.sum("_sum") / F.nullif(F.sum("_count"), F.lit(0)))
                      .alias("_mean"))
                 .filter(F.col("_mean").isNotNull()))
    return per_store.groupBy("week").agg(
        F.count(F.lit(1)).alias("stores"), F.avg("_mean").alias("mean_wait"))


def busy_day_index(observations: DataFrame) -> DataFrame:
    """Per day and region, how long queues were compared with usual days.

    Each store-day's mean wait is divided by the store's median on that
    weekday, and the region's index is the median of these ratios, so no
    store weighs more than another and 1 is an ordinary day.  Store-days
    without waits, or whose usual wait is 0, are left out.  A store-day
    belongs to the region of its first row.
    """
    level = (observations.groupBy("obs_date", "store_id")
             .agg(F.avg("wait_data").alias("level"),
                  F.min_by("region", "seq").alias("region"))
             .filter(F.col("level").isNotNull())
             .withColumn("weekday", iso_weekday(F.col("obs_date"))))
    usual = level.groupBy("store_id", "weekday").agg(
        F.median("level").alias("usual")).filter(F.col("usual") != 0)
    return (level.join(usual, ["store_id", "weekday"])
            .groupBy("obs_date", "region")
            .agg(F.count(F.lit(1)).alias("stores"),
                 F.median(F.col("level") / F.col("usual"))
                 .alias("busy_index")))
