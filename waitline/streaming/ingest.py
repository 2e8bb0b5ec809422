"""Streaming daily load, per-day summary and source status monitor.

All three read the responses table as a stream and keep their progress in a
checkpoint folder, so a stopped stream resumes where it stopped.  Writes in
``foreachBatch`` are idempotent: a batch replayed after a failure rewrites
the same days with the same content, and replaces what it had appended to
side tables, where its rows lie in a partition of their own.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waitline import schemas
from waitline.operators import samples
from waitline.operators.joins import bounded_broadcast
from waitline.operators.merge import incoming_order, upsert_observations
from waitline.session import apply_job_conf, cut_lineage
from waitline.sources import responses as rsp
from waitline.sources.observations import read_observations
from waitline.sources.sinks import write_observations
from waitline.sources.tables import path_exists
from waitline.streaming.source import read_stream

ORDER_FIELDS = ["fetched_at", "chunk_start", "pos"]


def _typed(batch: DataFrame, stores: DataFrame) -> DataFrame:
    """One-day data responses of a batch as dated, typed, identified
    samples (``valid`` and ``reason`` kept)."""
    # Rows equal in key and fetch time are copies of one landing.
    copies = [*schemas.RESPONSE_KEY, "fetched_at"]
    labelled = rsp.labelled(rsp.one_day(batch).dropDuplicates(copies))
    dated = samples.dated_samples(labelled)
    return samples.attach_identity(samples.normalize_metrics(dated), stores)


def _append_batch(rows: DataFrame, table: str, checkpoint: str, batch_id: int,
                  by: str | None = None) -> None:
    """Add a batch's rows to ``table``; a replay replaces them.

    Partitions are named for the batch and the stream that it belongs to,
    which its checkpoint folder identifies.
    """
    stream = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:12]
    columns = [by, "batch"] if by else ["batch"]
    (rows.withColumn("batch", F.lit(f"{stream}-{batch_id}"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*columns).parquet(table))


def _start(df: DataFrame, handler, checkpoint: str, available_now: bool,
           processing_time: str | None, name: str) -> StreamingQuery:
    writer = (df.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint).queryName(name))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_ingest(spark: SparkSession, responses_path: str, stores: DataFrame,
                 base_observations: str, target: str, landed: str,
                 checkpoint: str, quarantine: str | None = None,
                 available_now: bool = True,
                 processing_time: str | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Ingest one-day responses as they land.

    Each micro-batch appends its valid samples, with their fetch time and
    position, to the ``landed`` log (partitioned by day) and rewrites every
    day it touches in ``target`` from the base store's rows of that day
    followed by all landed samples of that day, ordered by fetch time, then
    newest chunk, then position and listing; the last row per store and
    clock wins, also on days without stored rows.  The rewrite depends only
    on the set of landed rows, so batch boundaries and replays do not change
    the result.  No watermark: late rows for old days are merged.
    """
    if base_observations.rstrip("/") == target.rstrip("/"):
        raise ValueError(
            "the base store and the target must differ: each batch rebuilds "
            "its days from the base as it was before the stream started")
    stream = read_stream(spark, responses_path,
                         max_files_per_trigger=max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_job_conf(spark)
        typed = _typed(batch, stores).persist()
        try:
            if quarantine is not None:
                bad = typed.filter(~F.col("valid")).select(
                    *schemas.RESPONSE_KEY, "fetched_at", "pos", "reason")
                _append_batch(bad, quarantine, checkpoint, batch_id)
            good = typed.filter("valid").select(
                *schemas.OBSERVATION_COLUMNS, *ORDER_FIELDS)
            days = [r[0] for r in good.select("obs_date").distinct()
                    .collect()]
            if not days:
                return
            # Small days get one file each, so the log does not fill with one
            # per task and day; a large day is split over several tasks.
            _append_batch(good.hint("rebalance", "obs_date"), landed,
                          checkpoint, batch_id, by="obs_date")
        finally:
            typed.unpersist()
        log = (spark.read.parquet(landed)
               .filter(F.col("obs_date").isin(days)))
        base = read_observations(spark, base_observations).filter(
            F.col("obs_date").isin(days))
        merged = upsert_observations(base, log,
                                     order=incoming_order(by_fetch=True),
                                     dedup_new_days=True)
        write_observations(merged, target)

    return _start(stream, handle, checkpoint, available_now, processing_time,
                  "waitline-ingest")


def start_daily_summary(spark: SparkSession, responses_path: str,
                        stores: DataFrame, current: str, checkpoint: str,
                        available_now: bool = True,
                        processing_time: str | None = None,
                        max_files_per_trigger: int | None = None
                        ) -> StreamingQuery:
    """Maintain, per one-day request, its latest fetch's per-day sample
    counts in ``current`` (partitioned by ``chunk_start``).

    A later fetch replaces an earlier one's contribution; a latest fetch that
    is not data contributes nothing.  ``daily_summary_view`` aggregates the
    table into the running per-day counts.
    """
    stream = read_stream(spark, responses_path,
                         max_files_per_trigger=max_files_per_trigger)
    dim = bounded_broadcast(stores.select("store_id").distinct())

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_job_conf(spark)
        key = ["store_id", "chunk_start"]
        labelled = rsp.labelled(rsp.one_day(batch))
        newest = rsp.latest_responses(labelled)
        dated = samples.dated_samples(newest)
        counts = (dated.join(dim, "store_id", "left_semi")
                  .groupBy(*key, "fetched_at", "obs_date")
                  .agg(F.count(F.lit(1)).alias("samples")))
        versions = (newest.select(*key, "fetched_at", "label")
                    .join(counts, [*key, "fetched_at"], "left"))
        starts = [r[0] for r in versions.select("chunk_start").distinct()
                  .collect()]
        if not starts:
            return
        merged = versions
        if path_exists(spark, current):
            old = (spark.read.parquet(current)
                   .filter(F.col("chunk_start").isin(starts)))
            merged = old.unionByName(versions)
        latest = merged.withColumn("_top", F.max("fetched_at").over(
            Window.partitionBy(*key)))
        latest = (latest.filter(F.col("fetched_at") == F.col("_top"))
                  .drop("_top").dropDuplicates([*key, "obs_date"]))
        staged = cut_lineage(latest)
        (staged.hint("rebalance", "chunk_start").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("chunk_start").parquet(current))

    return _start(stream, handle, checkpoint, available_now, processing_time,
                  "waitline-daily-summary")


def daily_summary_view(spark: SparkSession, current: str) -> DataFrame:
    """Per day: distinct stores and samples of the latest data fetches."""
    rows = spark.read.parquet(current).filter(
        (F.col("label") == F.lit(rsp.DATA)) & F.col("obs_date").isNotNull())
    return (rows.groupBy("obs_date")
            .agg(F.countDistinct("store_id").alias("stores"),
                 F.sum("samples").cast("bigint").alias("samples")))


def start_status_monitor(spark: SparkSession, responses_path: str,
                         table: str, checkpoint: str,
                         available_now: bool = True,
                         processing_time: str | None = None,
                         max_files_per_trigger: int | None = None
                         ) -> StreamingQuery:
    """Count landed responses per fetch hour, label and store.

    Each batch adds its own counts to ``table``, partitioned by fetch day, so
    the stream keeps no state and late rows count too.
    ``status_monitor_view`` adds them up per hour and label.
    """
    stream = read_stream(spark, responses_path,
                         max_files_per_trigger=max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = rsp.labelled(batch).groupBy(
            F.date_trunc("hour", "fetched_at").alias("hour_start"), "label",
            "store_id").agg(F.count(F.lit(1)).alias("responses"))
        by_day = counts.withColumn("day", F.to_date("hour_start"))
        _append_batch(by_day.hint("rebalance", "day"), table, checkpoint,
                      batch_id, by="day")

    return _start(stream, handle, checkpoint, available_now, processing_time,
                  "waitline-status-monitor")


def status_monitor_view(spark: SparkSession, table: str) -> DataFrame:
    """Per fetch hour and label: responses and distinct stores."""
    return (spark.read.parquet(table).groupBy("hour_start", "label")
            .agg(F.sum("responses").cast("bigint").alias("responses"),
                 F.countDistinct("store_id").alias("stores")))
