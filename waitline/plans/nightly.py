"""The nightly run: refresh the stores, load the day's answers, audit them."""

from __future__ import annotations

import dataclasses
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline.operators.audit import PASS
from waitline.plans import audit, catalog, ingest
from waitline.session import cut_lineage, scratch_path
from waitline.sources.dimensions import load_stores
from waitline.sources.tables import Tables, path_exists

log = logging.getLogger(__name__)


@dataclasses.dataclass
class NightlyResult:
    report: DataFrame            # per touched day: rows loaded and audited
    load: ingest.LoadResult
    refresh_error: str | None    # why the saved stores stayed in use


def run_nightly(spark: SparkSession, root: str, start, end, target: str,
                stores_target: str, open_dates_target: str | None = None,
                quarantine_target: str | None = None,
                allow_partial: bool = False) -> NightlyResult:
    """Refresh the store dimension, load ``start..end`` with it and audit
    every day touched, as stored after the load.

    A refresh that fails or is refused is logged and reported, and the run
    goes on with the saved stores.
    """
    t = Tables(spark, root)
    error = None
    try:
        catalog.refresh_stores(spark, root, stores_target, allow_partial)
    except Exception as problem:  # any failure leaves the saved stores in use
        error = f"{type(problem).__name__}: {problem}"
        log.warning("store refresh failed, saved stores stay in use: %s",
                    error)
    stores = (load_stores(spark, stores_target, csv=True)
              if path_exists(spark, stores_target) else t.stores)
    load = ingest.daily_load(spark, root, start, end, target=target,
                             open_dates_target=open_dates_target,
                             quarantine_target=quarantine_target,
                             stores=stores)
    # The load has decoded every answer of its days.  Samples can be dated
    # outside them, and only the answers of such days are still to decode.
    read = ingest.touched_days(load.answers.select(
        F.col("chunk_start").alias("obs_date")))
    other = [day for day in ingest.touched_days(load.observations)
             if day not in read]
    verdicts = audit.audit_all(
        load.observations, t.responses.filter(F.col("chunk_start").isin(other)),
        load.answers)
    audited = verdicts.groupBy("obs_date").agg(
        F.count(F.lit(1)).alias("tested"),
        F.count_if(F.col("verdict") == PASS).alias("passed"))
    tested, passed = (F.coalesce(c, F.lit(0)).cast("bigint")
                      for c in ("tested", "passed"))
    report = load.summary.join(audited, "obs_date", "left").select(
        "obs_date", "incoming_rows", "stores", "rows",
        tested.alias("tested"), passed.alias("passed"),
        (tested - passed).alias("failed"))
    return NightlyResult(cut_lineage(report, "nightly"), load, error)


def nightly_update(spark: SparkSession, root: str) -> DataFrame:
    """The nightly run over every landed one-day response, into fresh folders
    of the shared checkpoint folder; one row per day that it touched."""
    start, end = ingest.one_day_span(Tables(spark, root).responses)
    return run_nightly(
        spark, root, start, end,
        target=scratch_path(spark, "observations"),
        stores_target=scratch_path(spark, "stores"),
        open_dates_target=scratch_path(spark, "open_dates"),
        quarantine_target=scratch_path(spark, "quarantine")).report
