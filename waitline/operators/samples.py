"""From landed response arrays to dated, identified, typed samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitline.functions.barrier import once
from waitline.functions.clock import clock_minutes
from waitline.operators.joins import (DIMENSION_BROADCAST_ROWS,
                                      bounded_broadcast)
from waitline.schemas import COUNT_METRICS, METRICS, RESPONSE_KEY, WAIT_METRICS
from waitline.sources.responses import DATA

_BIGINT_LIMIT = 9.2e18


def explode_samples(labelled_responses: DataFrame) -> DataFrame:
    """One row per element of ``times`` of each ``data`` response.

    ``pos`` counts from 0; each metric takes the element at the same
    position (NULL when the key was absent); surplus metric elements are
    ignored.  ``posexplode`` runs inside the scan's stage and keeps the
    input partitioning.
    """
    data = labelled_responses.filter(F.col("label") == F.lit(DATA))
    exploded = data.select(*RESPONSE_KEY, "fetched_at", *METRICS,
                           F.posexplode("times").alias("pos", "time"))
    return exploded.select(
        *RESPONSE_KEY, "fetched_at", F.col("pos").cast("int").alias("pos"),
        "time", *[F.get(F.col(m), F.col("pos")).alias(m) for m in METRICS])


def _whole(x: F.Column) -> F.Column:
    return (x == F.floor(x)) & (F.abs(x) < F.lit(_BIGINT_LIMIT))


def normalize_metrics(samples: DataFrame, keep: list[str] | None = None
                      ) -> DataFrame:
    """Type samples for storage, rejecting fractional waits.

    ``valid`` is false when a wait is present but not a whole number;
    ``reason`` names the first such column.  Waits become bigint (16.0 is
    16), counts stay double with NaN as NULL.  Invalid rows carry NULL
    values.  Nothing is truncated or rounded.  ``keep`` lists extra input
    columns to carry through.
    """
    bad = {m: F.col(m).isNotNull() & ~_whole(F.col(m)) for m in WAIT_METRICS}
    reason = (F.when(bad["wait_data"], F.lit("wait_data"))
              .when(bad["actual_wait_data"], F.lit("actual_wait_data")))
    valid = ~(bad["wait_data"] | bad["actual_wait_data"])
    typed = [F.when(valid, F.col(m).cast("bigint")).alias(m)
             for m in WAIT_METRICS]
    typed += [F.when(valid & ~F.isnan(F.col(m)), F.col(m)).alias(m)
              for m in COUNT_METRICS]
    base = [c for c in samples.columns if c not in METRICS]
    if keep is not None:
        base = [c for c in base if c in keep or c in (*RESPONSE_KEY, "pos")]
    return samples.select(*base, *typed, valid.alias("valid"),
                          reason.alias("reason"))


def assign_dates(samples: DataFrame, key: list[str] | None = None
                 ) -> DataFrame:
    """Date each sample from clock text alone.

    Per response, in ``pos`` order, a row ends a day when the next row's
    clock is readable and its own is strictly greater.  ``obs_date`` is
    ``chunk_end`` minus the day-ending rows at or after the row, so dates can
    fall before ``chunk_start``.  ``seq`` numbers rows from 0 per response
    and date.  One window per response (bounded by one body's array), all
    frames sharing a single sort.
    """
    key = key or RESPONSE_KEY
    w = Window.partitionBy(*key).orderBy("pos")
    m = clock_minutes("time")
    step1 = samples.withColumn("_m", m).withColumn(
        "_next", F.lead("_m").over(w))
    ends = ((F.col("_next").isNotNull()) & (F.col("_next") != -1)
            & (F.col("_m") > F.col("_next"))).cast("int")
    step2 = step1.withColumn("_ends", ends)
    total = F.sum("_ends").over(
        w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    before = F.coalesce(F.sum("_ends").over(
        w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # The first row of a date is the row after the last day-ending row.
    day_start = F.coalesce(F.max(F.when(F.col("_ends") == 1, F.col("pos") + 1))
                           .over(w.rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0))
    after = total - before
    return (step2
            .withColumn("obs_date", F.date_sub(F.col("chunk_end"),
                                               after.cast("int")))
            .withColumn("seq", (F.col("pos") - day_start).cast("int"))
            .drop("_m", "_next", "_ends"))


def _with_day_ends(labelled_responses: DataFrame) -> DataFrame:
    """``data`` responses with ``_ends``, the positions of the samples that
    end a day (see ``assign_dates``)."""
    data = labelled_responses.filter(F.col("label") == F.lit(DATA))
    n = F.size("times")
    minutes = F.transform("times", lambda t: clock_minutes(t))
    step = data.select(*RESPONSE_KEY, "fetched_at", "times", *METRICS,
                       once(minutes.alias("_m")))

    def ends_day(i):
        nxt = F.get(F.col("_m"), i + 1)
        return (nxt != -1) & (F.get(F.col("_m"), i) > nxt)
    ends = F.when(n >= 2, F.filter(F.sequence(F.lit(0), n - 2), ends_day)) \
        .otherwise(F.array().cast("array<int>"))
    return step.select(*RESPONSE_KEY, "fetched_at", "times", *METRICS,
                       once(ends.alias("_ends")))


def oldest_dates(labelled_responses: DataFrame) -> DataFrame:
    """Per ``data`` response, the date of its first sample, which is its
    ``oldest``; found within the row, without its samples."""
    return _with_day_ends(labelled_responses).select(
        *RESPONSE_KEY, F.date_sub("chunk_end", F.size("_ends"))
        .alias("oldest"))


def dated_samples(labelled_responses: DataFrame) -> DataFrame:
    """``explode_samples`` followed by ``assign_dates``, computed in-row.

    A body's samples all live in one row, so the rollover rule needs no
    shuffle: the positions of day-ending rows are found once per body (one
    pass over its clocks), and each exploded sample takes its date and
    ``seq`` from that list, whose length is the number of day boundaries
    the body reveals.  Gives the same rows as the window formulation.
    """
    exploded = _with_day_ends(labelled_responses).select(*RESPONSE_KEY, "fetched_at", *METRICS, "_ends",
                           F.posexplode("times").alias("pos", "time"))
    pos = F.col("pos")
    before = F.size(F.filter("_ends", lambda p: p < pos))
    after = F.size("_ends") - before
    day_start = F.aggregate("_ends", F.lit(0),
                            lambda acc, p: F.when(p < pos, p + 1)
                            .otherwise(acc))
    return exploded.select(
        *RESPONSE_KEY, "fetched_at", pos.cast("int").alias("pos"), "time",
        *[F.get(F.col(m), pos).alias(m) for m in METRICS],
        F.date_sub(F.col("chunk_end"), after).alias("obs_date"),
        (pos - day_start).cast("int").alias("seq"))


def attach_identity(dated: DataFrame, stores: DataFrame,
                    broadcast_rows: int | None = DIMENSION_BROADCAST_ROWS
                    ) -> DataFrame:
    """Prefix samples with ``region``, ``store_id`` and ``store_name``.

    An inner equi-join on ``store_id``: a store outside the dimension gives
    nothing, a store listed twice gives each sample once per listing.  The
    dimension is broadcast when it has at most ``broadcast_rows`` rows
    (checked with a count), so the samples are never shuffled for it;
    beyond that, or with ``None``, Spark and AQE choose the join.
    """
    dim = stores.select("store_id", "region", "store_name")
    if broadcast_rows is not None:
        dim = bounded_broadcast(dim, broadcast_rows)
    return dated.join(dim, "store_id", "inner")
