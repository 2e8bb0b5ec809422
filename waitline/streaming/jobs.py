"""Streaming jobs run to completion over a data folder.

Each reads the folder's responses table as a stream with an available-now
trigger, keeps its checkpoint and outputs in fresh folders under the shared
checkpoint folder, and returns the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waitline.session import scratch_path
from waitline.sources.tables import Tables
from waitline.streaming import ingest


def streaming_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Observations of every day the landed one-day responses reach."""
    t = Tables(spark, root)
    target = scratch_path(spark, "observations")
    q = ingest.start_ingest(spark, t.path("responses"), t.stores,
                            t.path("observations"), target,
                            landed=scratch_path(spark, "landed"),
                            checkpoint=scratch_path(spark, "checkpoint"),
                            quarantine=scratch_path(spark, "quarantine"))
    q.awaitTermination()
    from waitline.sources.observations import read_observations
    return read_observations(spark, target)


def streaming_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per day: stores and samples of the latest one-day data fetches."""
    t = Tables(spark, root)
    current = scratch_path(spark, "latest-versions")
    q = ingest.start_daily_summary(spark, t.path("responses"), t.stores,
                                   current,
                                   scratch_path(spark, "checkpoint"))
    q.awaitTermination()
    return ingest.daily_summary_view(spark, current)


def streaming_status_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses per fetch hour and label."""
    t = Tables(spark, root)
    table = scratch_path(spark, "status")
    q = ingest.start_status_monitor(spark, t.path("responses"), table,
                                    scratch_path(spark, "checkpoint"))
    q.awaitTermination()
    return ingest.status_monitor_view(spark, table)
