"""Data-quality reports over stored observations, dimensions and responses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitline.functions.clock import clock_minutes
from waitline.functions.dates import local_date
from waitline.schemas import METRICS, RESPONSE_KEY
from waitline.sources.responses import DATA, FAILED, MALFORMED


def store_days(observations: DataFrame) -> DataFrame:
    """Distinct ``(store_id, obs_date)`` pairs, aggregated map-side."""
    return observations.select("store_id", "obs_date").distinct()


def stored_day_gaps(observations: DataFrame) -> DataFrame:
    """Per store, each run of missing days between its first and last day."""
    w = Window.partitionBy("store_id").orderBy("obs_date")
    days = store_days(observations).withColumn(
        "_prev", F.lag("obs_date").over(w))
    gap = F.datediff("obs_date", "_prev") - 1
    return (days.filter(gap > 0)
            .select("store_id",
                    F.date_add("_prev", 1).alias("gap_start"),
                    F.date_sub("obs_date", 1).alias("gap_end"),
                    gap.cast("int").alias("days")))


def data_freshness(stores: DataFrame, observations: DataFrame,
                   as_of: dt.date) -> DataFrame:
    """Per dimension store: latest stored day and its lag behind ``as_of``."""
    last = observations.groupBy("store_id").agg(
        F.max("obs_date").alias("last_day"))
    ids = stores.select("store_id").distinct()
    return (ids.join(last, "store_id", "left")
            .select("store_id", "last_day",
                    F.datediff(F.lit(as_of), F.col("last_day")).cast("int")
                    .alias("lag_days")))


def _clocked(observations: DataFrame) -> DataFrame:
    """Rows with readable clocks and their minutes, per store-day in order."""
    return (observations.select("obs_date", "store_id", "seq", "time",
                                clock_minutes("time").alias("m"))
            .filter(F.col("m") != -1))


def _with_next(observations: DataFrame) -> DataFrame:
    w = Window.partitionBy("obs_date", "store_id").orderBy("seq")
    clocked = _clocked(observations)
    return (clocked.withColumn("next_m", F.lead("m").over(w))
            .withColumn("next_time", F.lead("time").over(w)))


def intraday_gaps(observations: DataFrame, max_minutes: int = 30
                  ) -> DataFrame:
    """Consecutive readable samples of a store-day more than
    ``max_minutes`` apart.  A clock passing midnight decreases and gives no
    row."""
    pairs = _with_next(observations)
    minutes = F.col("next_m") - F.col("m")
    return (pairs.filter(F.col("next_m").isNotNull()
                         & (minutes > F.lit(max_minutes)))
            .select("obs_date", "store_id", F.col("seq").alias("from_seq"),
                    F.col("time").alias("from_time"),
                    F.col("next_time").alias("to_time"),
                    minutes.cast("int").alias("minutes")))


def sampling_interval(observations: DataFrame) -> DataFrame:
    """Per store, the most frequent positive gap between samples of a day."""
    pairs = _with_next(observations)
    diffs = (pairs.select("store_id",
                          (F.col("next_m") - F.col("m")).alias("d"))
             .filter(F.col("d") > 0))
    hist = diffs.groupBy("store_id", "d").agg(F.count(F.lit(1)).alias("c"))
    return (hist.groupBy("store_id")
            .agg(F.max_by("d", F.struct(F.col("c"), -F.col("d")))
                 .alias("interval"),
                 F.max("c").alias("_top"),
                 F.sum("c").alias("pairs"))
            .select("store_id", F.col("interval").cast("int").alias("interval"),
                    (F.col("_top") / F.col("pairs")).alias("share"),
                    F.col("pairs").cast("bigint").alias("pairs")))


def store_activity(stores: DataFrame, observations: DataFrame,
                   open_dates: DataFrame) -> DataFrame:
    """Per store seen in any table: stored span, days, rows, opening date
    and whether the dimension lists it.  One tagged union, one aggregate."""
    per_day = (observations.groupBy("store_id", "obs_date")
               .agg(F.count(F.lit(1)).alias("rows")))
    obs = per_day.select("store_id", "obs_date", "rows",
                         F.lit(None).cast("date").alias("earliest_date"),
                         F.lit(False).alias("in_dim"))
    dim = stores.select("store_id", F.lit(None).cast("date").alias("obs_date"),
                        F.lit(0).cast("bigint").alias("rows"),
                        F.lit(None).cast("date").alias("earliest_date"),
                        F.lit(True).alias("in_dim"))
    opened = open_dates.select("store_id",
                               F.lit(None).cast("date").alias("obs_date"),
                               F.lit(0).cast("bigint").alias("rows"),
                               "earliest_date", F.lit(False).alias("in_dim"))
    return (obs.unionByName(dim).unionByName(opened)
            .groupBy("store_id")
            .agg(F.min("obs_date").alias("first_day"),
                 F.max("obs_date").alias("last_day"),
                 F.count("obs_date").alias("stored_days"),
                 F.sum("rows").cast("bigint").alias("rows"),
                 F.min("earliest_date").alias("earliest_date"),
                 F.max("in_dim").alias("in_dimension")))


def duplicate_keys_report(observations: DataFrame) -> DataFrame:
    """Stored ``(obs_date, store_id, time)`` keys occurring more than once:
    how many rows and how many distinct metric tuples."""
    return (observations.groupBy("obs_date", "store_id", "time")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.struct(*METRICS)).alias("variants"),
                 F.min("seq").alias("first_seq"))
            .filter(F.col("rows") > 1))


def store_name_history(observations: DataFrame) -> DataFrame:
    """Each (store, name, region) stored, with first/last day and days."""
    per_day = observations.select("store_id", "store_name", "region",
                                  "obs_date").distinct()
    return (per_day.groupBy("store_id", "store_name", "region")
            .agg(F.min("obs_date").alias("first_day"),
                 F.max("obs_date").alias("last_day"),
                 F.count(F.lit(1)).alias("days")))


def orphan_observations(observations: DataFrame, stores: DataFrame
                        ) -> DataFrame:
    """Stored store-days of ids missing from the dimension."""
    per_day = observations.groupBy("obs_date", "store_id").agg(
        F.count(F.lit(1)).alias("rows"))
    return per_day.join(stores.select("store_id"), "store_id", "left_anti") \
        .select("obs_date", "store_id", "rows")


def dimension_conflicts(stores: DataFrame) -> DataFrame:
    """Dimension rows whose store id is listed more than once."""
    counts = stores.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("listings")).filter(F.col("listings") > 1)
    return stores.join(counts, "store_id", "inner").select(
        "store_id", "store_name", "region", "address", "listings")


def open_date_consistency(observations: DataFrame, open_dates: DataFrame
                          ) -> DataFrame:
    """Stores whose known opening date is missing or after their first
    stored day."""
    first = observations.groupBy("store_id").agg(
        F.min("obs_date").alias("first_day"))
    joined = first.join(open_dates, "store_id", "left")
    issue = (F.when(F.col("earliest_date").isNull(), F.lit("missing"))
             .when(F.col("earliest_date") > F.col("first_day"),
                   F.lit("late")))
    return (joined.withColumn("issue", issue)
            .filter(F.col("issue").isNotNull())
            .select("store_id", "first_day", "earliest_date", "issue",
                    F.when(F.col("issue") == "late",
                           F.datediff("earliest_date", "first_day"))
                    .cast("int").alias("days_late")))


# Reports over landed responses.  ``labelled`` is the output of
# ``sources.responses.labelled`` over every landed row.

def response_status_summary(labelled: DataFrame) -> DataFrame:
    """Per fetch day (UTC+8) and label: responses, stores and samples."""
    return (labelled.groupBy(local_date("fetched_at").alias("fetch_day"),
                             "label")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.countDistinct("store_id").alias("stores"),
                 F.sum("n_times").cast("bigint").alias("samples")))


def landing_delay(labelled: DataFrame) -> DataFrame:
    """Per store and delay in days between chunk end and landing."""
    delay = F.datediff(local_date("fetched_at"), F.col("chunk_end"))
    return (labelled.groupBy("store_id", delay.cast("int")
                             .alias("delay_days"))
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count_if(F.col("label") == F.lit(FAILED))
                 .alias("failed")))


def unmatched_responses(labelled: DataFrame, stores: DataFrame) -> DataFrame:
    """Usable responses of ids the dimension lacks."""
    data = labelled.filter(F.col("label") == F.lit(DATA))
    per_store = (data.groupBy("store_id")
                 .agg(F.count(F.lit(1)).alias("responses"),
                      F.sum("n_times").cast("bigint").alias("samples"),
                      F.min("chunk_start").alias("first_chunk"),
                      F.max("chunk_end").alias("last_chunk")))
    return per_store.join(stores.select("store_id"), "store_id", "left_anti")


def time_parse_failures(observations: DataFrame, labelled: DataFrame
                        ) -> DataFrame:
    """Unreadable clock texts, counted in stored rows and landed bodies."""
    stored = (observations.select("time")
              .filter(clock_minutes("time") == -1)
              .groupBy("time").agg(F.count(F.lit(1)).alias("count"))
              .select(F.lit("stored").alias("source"), "time", "count"))
    landed_times = (labelled.filter(F.col("label").isin(DATA, MALFORMED))
                    .select(F.explode("times").alias("time")))
    landed = (landed_times.filter(clock_minutes("time") == -1)
              .groupBy("time").agg(F.count(F.lit(1)).alias("count"))
              .select(F.lit("landed").alias("source"), "time", "count"))
    return stored.unionByName(landed)


def refetch_changes(responses: DataFrame) -> DataFrame:
    """Requests landed more than once, and whether their answers differ.

    Bodies are compared through their SHA-256 digests, computed before the
    shuffle, so only 64 characters per row move instead of the body.
    """
    version = F.struct(F.col("status"), F.sha2(F.col("body"), 256))
    return (responses.groupBy(*RESPONSE_KEY)
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.count_distinct(version).alias("versions"),
                 F.min("fetched_at").alias("first_fetch"),
                 F.max("fetched_at").alias("last_fetch"))
            .filter(F.col("fetches") > 1)
            .withColumn("changed", F.col("versions") > 1))


def rollover_diagnostics(dated: DataFrame) -> DataFrame:
    """Per loaded response: requested days against days its clocks reveal,
    rows dated before the chunk, and unreadable clocks."""
    return (dated.groupBy(*RESPONSE_KEY)
            .agg(F.countDistinct("obs_date").cast("int").alias("found_days"),
                 F.count_if(F.col("obs_date") < F.col("chunk_start"))
                 .alias("before_start"),
                 F.count_if(clock_minutes("time") == -1).alias("bad_clocks"))
            .select(*RESPONSE_KEY,
                    (F.datediff("chunk_end", "chunk_start") + 1).cast("int")
                    .alias("requested_days"),
                    "found_days", "before_start", "bad_clocks"))


def store_day_completeness(observations: DataFrame, low: float = 0.8,
                           high: float = 1.2) -> DataFrame:
    """Per stored store-day: samples against the store's usual count on
    that weekday (the exact median over its stored days), flagging days
    that look partial or padded before they are audited or used.

    The median is taken per store and weekday over one row per stored day,
    so each group holds at most one value per week of history.
    """
    per_day = (observations.groupBy("obs_date", "store_id")
               .agg(F.count(F.lit(1)).alias("samples"))
               .withColumn("weekday", (F.weekday("obs_date") + 1)
                           .cast("int")))
    usual = per_day.groupBy("store_id", "weekday").agg(
        F.percentile("samples", 0.5).alias("usual_samples"))
    ratio = F.col("samples") / F.col("usual_samples")
    status = (F.when(ratio < low, F.lit("partial"))
              .when(ratio > high, F.lit("extra"))
              .otherwise(F.lit("normal")))
    return (per_day.join(usual, ["store_id", "weekday"])
            .select("obs_date", "store_id", "weekday", "samples",
                    "usual_samples", ratio.alias("ratio"),
                    status.alias("status")))
