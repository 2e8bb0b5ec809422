"""Replacing stored store-days that differ from their source."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline import schemas
from waitline.operators import audit as ops
from waitline.operators.joins import tasks_for
from waitline.operators.samples import explode_samples, normalize_metrics
from waitline.plans.audit import audit_all
from waitline.session import apply_job_conf, cut_lineage, scratch_path
from waitline.sources import responses as rsp
from waitline.sources.observations import read_observations
from waitline.sources.sinks import write_observations
from waitline.sources.tables import Tables

STORE_DAY = ["obs_date", "store_id"]


@dataclasses.dataclass
class RepairResult:
    repaired: DataFrame     # the new rows of the replaced store-days
    unrepaired: DataFrame   # failed store-days left as they were, with reason


def repair(spark: SparkSession, root: str, target: str) -> RepairResult:
    """Audit every store-day and replace those that differ from the source.

    A store-day with a length or value mismatch is replaced whole by its
    latest one-day response: clocks as sent, in order, under the region and
    name of its first stored row.  It stays as it was if any source sample is
    invalid; ghosts have no source to take.  ``target`` may be the store
    itself: only days with a replaced store-day are rewritten, and a day that
    cannot be read whole stops the job before any write.
    """
    t = Tables(spark, root)
    stored = read_observations(spark, t.path("observations"))
    verdicts = cut_lineage(audit_all(stored, t.responses), "verdicts")
    failed = verdicts.filter(F.col("verdict").isin(ops.LENGTH_MISMATCH,
                                                   ops.VALUE_MISMATCH))
    wanted = failed.select("store_id", F.col("obs_date").alias("chunk_start"))
    latest = rsp.labelled(rsp.latest_responses(rsp.one_day(t.responses).join(
        wanted, ["store_id", "chunk_start"], "left_semi")))
    source = cut_lineage(normalize_metrics(explode_samples(latest))
                         .withColumnRenamed("chunk_start", "obs_date"),
                         "source")
    invalid = source.filter(~F.col("valid")).groupBy(*STORE_DAY).agg(
        F.concat(F.lit("invalid "), F.min("reason")).alias("reason"))
    # Stored and new rows of a store-day meet in one of as many tasks as the
    # new rows need.
    tasks = tasks_for(source.count())
    names = (stored.join(failed, STORE_DAY, "left_semi")
             .select(*STORE_DAY, "seq", "region", "store_name")
             .repartition(tasks, *STORE_DAY).groupBy(*STORE_DAY)
             .agg(F.min_by(F.struct("region", "store_name"), "seq")
                  .alias("_id")))
    new_rows = cut_lineage(
        source.repartition(tasks, *STORE_DAY)
        .join(invalid, STORE_DAY, "left_anti").join(names, STORE_DAY)
        .withColumn("seq", F.col("pos"))
        .select("*", "_id.region", "_id.store_name")
        .select(*schemas.OBSERVATION_COLUMNS), "repaired")
    unrepaired = (verdicts.filter(F.col("verdict") == ops.GHOST)
                  .select(*STORE_DAY, F.lit(ops.GHOST).alias("reason"))
                  .unionByName(invalid))
    # Days are bounded by the calendar; listed, they prune the store's scan.
    days = [r[0] for r in new_rows.select("obs_date").distinct().collect()]
    if days:
        touched = stored.filter(F.col("obs_date").isin(days))
        kept = touched.join(new_rows.select(*STORE_DAY).distinct(),
                            STORE_DAY, "left_anti")
        apply_job_conf(spark)
        write_observations(kept.unionByName(new_rows), target,
                           tasks=tasks_for(touched.count()
                                           + new_rows.count()))
    return RepairResult(new_rows, unrepaired)


def audit_repair(spark: SparkSession, root: str) -> DataFrame:
    """Repair into a fresh store in the shared checkpoint folder; return the
    new rows of the replaced store-days."""
    return repair(spark, root, scratch_path(spark, "observations")).repaired
