"""Why stored days are missing, and whether backfilled days have right dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitline.operators.quality import stored_day_gaps
from waitline.operators.samples import (dated_samples, explode_samples,
                                        oldest_dates)
from waitline.schemas import METRICS, RESPONSE_KEY
from waitline.sources.responses import DATA, EMPTY

# The first that holds is a gap's cause; the first three have landed data.
CAUSES = ["unloaded", "history", "legacy", "closed", "failed"]
NEVER_FETCHED = "never_fetched"

SAMPLE = ["time", *METRICS]


def _days(rows: DataFrame, first: str, last: str, cause: str) -> DataFrame:
    """``store_id, obs_date, rank`` for each day of an inclusive range."""
    return rows.select("store_id", F.explode(F.sequence(first, last))
                       .alias("obs_date"),
                       F.lit(CAUSES.index(cause)).alias("rank"))


def gap_causes(observations: DataFrame, latest: DataFrame, legacy: DataFrame
               ) -> DataFrame:
    """Why each missing store-day is missing: ``store_id, obs_date, cause``.

    ``latest`` holds labelled latest responses and ``legacy`` the parsed
    legacy rows.  ``unloaded``: a one-day answer has the day; ``history``: a
    longer one does; ``legacy``: a legacy file does; ``closed``: an answer
    covers the day without samples for it; ``failed``: only failed or
    malformed answers cover it; ``never_fetched``: nothing does.
    """
    one_day = F.col("chunk_start") == F.col("chunk_end")
    data = latest.filter(F.col("label") == DATA)
    answered = F.col("label").isin(DATA, EMPTY)
    # A longer answer has samples on every day back to its oldest one.
    causes = [
        _days(data.filter(one_day), "chunk_start", "chunk_end", "unloaded"),
        _days(oldest_dates(data.filter(~one_day)), "oldest", "chunk_end",
              "history"),
        _days(legacy.select("store_id", "obs_date").distinct(), "obs_date",
              "obs_date", "legacy"),
        _days(latest.filter(answered), "chunk_start", "chunk_end", "closed"),
        _days(latest.filter(~answered), "chunk_start", "chunk_end", "failed")]
    known = causes[0]
    for rows in causes[1:]:
        known = known.union(rows)
    best = known.groupBy("store_id", "obs_date").agg(
        F.min("rank").alias("rank"))
    gaps = stored_day_gaps(observations).select("store_id", F.explode(
        F.sequence("gap_start", "gap_end")).alias("obs_date"))
    names = F.array(*map(F.lit, CAUSES))
    return gaps.join(best, ["store_id", "obs_date"], "left").select(
        "store_id", "obs_date",
        F.coalesce(F.get(names, F.col("rank")), F.lit(NEVER_FETCHED))
        .alias("cause"))


def history_date_check(latest: DataFrame) -> DataFrame:
    """Dates given to days of longer responses, against one-day responses.

    ``latest`` holds labelled latest responses.  A day of a longer response
    matches a one-day response of its store if more than half of its samples
    occur there, clock and metrics alike; the best match tells the day's true
    date.  Days that match none are left out.

    Samples are first counted per day, and the join is on store and sample, so
    a sample meets only the days of its store that have the same one.
    """
    one_day = F.col("chunk_start") == F.col("chunk_end")
    day = [*RESPONSE_KEY, "obs_date"]
    sample = F.struct(*SAMPLE).alias("sample")
    dated = dated_samples(latest.filter(~one_day)).select(
        *day, sample).groupBy(*day, "sample").agg(
        F.count(F.lit(1)).alias("n"))
    sizes = dated.groupBy(*day).agg(F.sum("n").alias("samples"))
    known = explode_samples(latest.filter(one_day)).select(
        "store_id", F.col("chunk_start").alias("true_date"), sample).distinct()
    matches = (dated.join(known, ["store_id", "sample"])
               .groupBy(*day, "true_date").agg(F.sum("n").alias("matched"))
               .join(sizes, day)
               .filter(2 * F.col("matched") > F.col("samples")))
    off = F.datediff("obs_date", "true_date")
    best = Window.partitionBy(*day).orderBy(F.desc("matched"), F.abs(off),
                                            "true_date")
    return (matches.withColumn("_rank", F.row_number().over(best))
            .filter(F.col("_rank") == 1)
            .select(*day, "samples", "matched", "true_date",
                    off.alias("days_off")))
