"""Runs of long announced waits, for operations alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WAIT_LIMIT = 30  # minutes


def wait_alerts(observations: DataFrame, threshold: int = WAIT_LIMIT
                ) -> DataFrame:
    """Per store-day, each maximal run of samples above ``threshold``.

    Samples follow each other by ``seq``; missing numbers do not end a run,
    while a sample at or below the threshold, or without a wait, does.  Rows
    that repeat a ``seq`` are copies and count once.  A run is known by how
    many rows before it were not high, so one sort per store-day finds all
    runs, and the grouping reuses its partitioning.
    """
    high = F.coalesce(F.col("wait_data") > threshold, F.lit(False))
    so_far = (Window.partitionBy("obs_date", "store_id").orderBy("seq")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = observations.select("obs_date", "store_id", "seq", "time",
                               "wait_data", high.alias("_high"))
    runs = rows.withColumn("_run", F.sum((~F.col("_high")).cast("bigint"))
                           .over(so_far)).filter("_high")
    return (runs.groupBy("obs_date", "store_id", "_run")
            .agg(F.min("seq").alias("first_seq"),
                 F.min_by("time", "seq").alias("start_time"),
                 F.max_by("time", "seq").alias("end_time"),
                 F.countDistinct("seq").alias("samples"),
                 F.max("wait_data").alias("max_wait"))
            .drop("_run"))
