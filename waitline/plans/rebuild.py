"""Rebuilding the whole stored history from landed data alone."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline import schemas
from waitline.operators import samples
from waitline.operators.merge import union_batches
from waitline.plans.legacy import numbered_rows
from waitline.session import apply_job_conf, cut_lineage, scratch_path
from waitline.sources import legacy
from waitline.sources import responses as rsp
from waitline.sources.sinks import write_observations
from waitline.sources.tables import Tables

STORE_DAY = ["obs_date", "store_id"]
# Where a store-day's rows come from, the best source first.
SOURCES = ["day", "history", "legacy"]


@dataclasses.dataclass
class RebuildResult:
    observations: DataFrame     # the rebuilt rows with their source
    left_responses: DataFrame   # responses that gave nothing, with a reason
    left_files: DataFrame       # legacy files that gave nothing


def _identities(stores: DataFrame) -> DataFrame:
    """One region and name per store: its first row, NULL last."""
    order = F.struct(F.col("region").isNull(), "region",
                     F.col("store_name").isNull(), "store_name")
    return stores.groupBy("store_id").agg(F.min_by(
        F.struct("region", "store_name"), order).alias("_id"))


def rebuild(spark: SparkSession, root: str, target: str) -> RebuildResult:
    """Write every store-day that landed data can give to ``target``.

    A store-day takes all its rows from one source: the latest one-day
    response, with all its samples in order and no dates worked out; else the
    latest fetched longer response that has samples on it; else the legacy
    files.  A response counts only if all its samples are valid and its store
    is in the dimension.  Stored observations are not read.
    """
    t = Tables(spark, root)
    latest = cut_lineage(rsp.labelled(rsp.latest_responses(t.responses)),
                         "latest")
    typed = cut_lineage(samples.normalize_metrics(
        samples.dated_samples(latest)), "samples")
    key = schemas.RESPONSE_KEY
    invalid = typed.filter(~F.col("valid")).groupBy(*key).agg(
        F.concat(F.lit("invalid "), F.min("reason")).alias("invalid"))
    names = _identities(t.stores)
    judged = cut_lineage(
        latest.select(*key, "fetched_at", "label").join(invalid, key, "left")
        .join(names, "store_id", "left").select(
            *key, "fetched_at", "_id", F.coalesce(
                F.when(F.col("label") != rsp.DATA, F.col("label")),
                F.col("invalid"),
                F.when(F.col("_id").isNull(), F.lit("unknown store")))
            .alias("reason")), "judged")
    usable = judged.filter(F.col("reason").isNull())

    named = typed.drop("fetched_at").join(usable, key).select(
        "*", "_id.region", "_id.store_name")
    one_day = F.col("chunk_start") == F.col("chunk_end")
    days = named.filter(one_day).withColumn(
        "obs_date", F.col("chunk_start")).withColumn("seq", F.col("pos"))
    # Of several longer responses for a store-day, one gives all its rows.
    longer = named.filter(~one_day)
    chosen = longer.groupBy(*STORE_DAY).agg(F.max(F.struct(
        "fetched_at", "chunk_start", "chunk_end")).alias("_best")).select(
        *STORE_DAY, "_best.chunk_start", "_best.chunk_end")
    history = longer.join(chosen, [*STORE_DAY, "chunk_start", "chunk_end"],
                          "left_semi")

    old = numbered_rows(legacy.read_legacy_files(t.legacy_files))
    columns = schemas.OBSERVATION_COLUMNS
    rows = cut_lineage(union_batches(*(
        frame.select(*columns, F.lit(name).alias("source"))
        for name, frame in zip(SOURCES, (days, history, old)))), "candidates")
    rank = F.array_position(F.array(*map(F.lit, SOURCES)), F.col("source"))
    best = rows.groupBy(*STORE_DAY).agg(F.min_by("source", rank)
                                        .alias("source"))
    found = cut_lineage(rows.join(best, [*STORE_DAY, "source"], "left_semi"),
                        "rebuilt")
    apply_job_conf(spark)
    write_observations(found, target)
    left = legacy.legacy_file_inventory(t.legacy_files).filter(
        F.col("status") != legacy.ACCEPTED).select("path", "status")
    return RebuildResult(
        found.select(*columns, "source"),
        judged.filter(F.col("reason").isNotNull()).select(
            *key, "fetched_at", "reason"), left)


def rebuild_observations(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild into a fresh store in the shared checkpoint folder."""
    return rebuild(spark, root, scratch_path(spark, "observations")
                   ).observations
