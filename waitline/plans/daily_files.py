"""Archives that keep one flat Parquet file per day.

Such a file is named ``<prefix>_<YYYY-MM-DD>.parquet``; its day stands only in
the name and the order of samples only in the order of rows.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline.operators.audit import PASS
from waitline.plans.audit import audit_all
from waitline.plans.ingest import loadable_rows
from waitline.session import apply_job_conf, cut_lineage
from waitline.sources.observations import (daily_file_days, daily_file_rows,
                                           number_in_files)
from waitline.sources.sinks import write_observations


@dataclasses.dataclass
class ImportResult:
    observations: DataFrame   # every imported row
    unreadable: DataFrame     # days with an unreadable file; reloaded or not
    quarantine: DataFrame     # rejects of the responses used for reloading


def _read_archive(spark: SparkSession, archive: str
                  ) -> tuple[DataFrame, DataFrame]:
    """Rows of whole readable files, and per day whether its file is one.

    A file damaged in the middle gives only its first rows, so the rows read
    are compared with the number that the file's footer states.  A file
    without any row counts as unreadable.
    """
    rows = cut_lineage(daily_file_rows(spark, archive, skip_corrupt=True),
                       "archive")
    # Needs no column, so Spark takes the number of rows from the footers.
    stated = (spark.read.option("ignoreCorruptFiles", "true")
              .schema(rows.select("store_id").schema).parquet(archive)
              .groupBy(F.col("_metadata.file_path").alias("_file"))
              .agg(F.count(F.lit(1)).alias("_stated")))
    whole = (rows.groupBy("_file", "obs_date")
             .agg(F.count(F.lit(1)).alias("_read"))
             .join(stated, "_file").filter(F.col("_read") == F.col("_stated")))
    days = cut_lineage(daily_file_days(spark, archive).join(
        whole.select("obs_date", F.lit(True).alias("readable")).distinct(),
        "obs_date", "left").select(
            "obs_date", F.coalesce("readable", F.lit(False))
            .alias("readable")), "days")
    good = rows.join(days.filter("readable"), "obs_date", "left_semi")
    return number_in_files(good), days


def audit_archive(spark: SparkSession, archive: str, responses: DataFrame
                  ) -> DataFrame:
    """Per daily file, how many of its store-days agree with their landed
    one-day response; unreadable files are listed and passed over."""
    rows, days = _read_archive(spark, archive)
    counts = audit_all(rows, responses).groupBy("obs_date").agg(
        F.count(F.lit(1)).alias("tested"),
        F.count_if(F.col("verdict") == PASS).alias("passed"))
    tested, passed = (F.coalesce(c, F.lit(0)).cast("bigint")
                      for c in ("tested", "passed"))
    return days.join(counts, "obs_date", "left").select(
        "obs_date", "readable", tested.alias("tested"),
        passed.alias("passed"), (tested - passed).alias("failed"))


def import_archive(spark: SparkSession, archive: str, responses: DataFrame,
                   stores: DataFrame, target: str) -> ImportResult:
    """Write an archive's rows to ``target`` by day; days whose file cannot be
    read are loaded from the landed one-day responses instead, if any."""
    rows, days = _read_archive(spark, archive)
    # Bounded by the calendar; listed, they prune the decoded samples.
    lost = [r[0] for r in days.filter(~F.col("readable")).collect()]
    reloaded, quarantine = loadable_rows(responses, stores, lost)
    reloaded = cut_lineage(reloaded, "reloaded")
    quarantine = cut_lineage(quarantine, "quarantine")
    apply_job_conf(spark)
    write_observations(rows.unionByName(reloaded), target)
    done = reloaded.select("obs_date", F.lit(True).alias("_done")).distinct()
    unreadable = (days.filter(~F.col("readable"))
                  .join(done, "obs_date", "left")
                  .select("obs_date", F.coalesce("_done", F.lit(False))
                          .alias("reloaded")))
    return ImportResult(rows.unionByName(reloaded), unreadable, quarantine)
