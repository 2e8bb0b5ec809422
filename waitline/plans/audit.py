"""Audits of the observation store against landed one-day responses."""

from __future__ import annotations

import dataclasses
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline.operators import audit as ops
from waitline.operators.joins import tasks_for
from waitline.session import cut_lineage
from waitline.sources.observations import read_observations
from waitline.sources.tables import Tables

DEFAULT_SEED = "42"


def _stored(t: Tables) -> DataFrame:
    """The store without its unreadable files: an audit goes on past them."""
    return read_observations(t.spark, t.path("observations"),
                             skip_corrupt=True)


@dataclasses.dataclass
class AuditResult:
    seed: str
    verdicts: DataFrame
    report: DataFrame


def run_sampled_audit(spark: SparkSession, root: str, seed: str | None = None,
                      n_days: int = 5, n_stores: int = 10,
                      observations: DataFrame | None = None) -> AuditResult:
    """Re-check a seeded sample of stored store-days.

    The sample is tiny and bounded (``n_days * n_stores`` rows), so it is
    broadcast, and the chosen days become a static partition filter on the
    store.  A seed is generated when none is given and returned with the
    verdicts, so that the same sample can be drawn again.
    """
    seed = seed if seed is not None else secrets.token_hex(8)
    t = Tables(spark, root)
    obs = observations if observations is not None else _stored(t)
    # At most n_days dates: collected, they prune every later scan.
    days = [r[0] for r in ops.sample_days(obs, seed, n_days).collect()]
    on_days = obs.filter(F.col("obs_date").isin(days))
    sample = ops.sample_stores(on_days, ops.sample_days(on_days, seed,
                                                        n_days),
                               seed, n_stores)
    chosen = ops.select_store_days(on_days, sample)
    sources = ops.select_store_days(ops.one_day_sources(
        t.responses.filter(F.col("chunk_start").isin(days))), sample)
    blocks = ops.check_blocks(chosen, sources)
    verdicts = ops.audit_verdicts(blocks,
                                  ops.compare_rows(chosen, sources, blocks))
    return AuditResult(seed, verdicts, ops.audit_report(verdicts))


def sample_store_days(spark: SparkSession, root: str,
                      seed: str = DEFAULT_SEED, n_days: int = 5,
                      n_stores: int = 10) -> DataFrame:
    return ops.sample_store_days(_stored(Tables(spark, root)), seed,
                                 n_days, n_stores)


def check_blocks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ops.check_blocks(_stored(t), ops.one_day_sources(t.responses))


def _sources(t: Tables) -> DataFrame:
    """Decoded latest one-day sources, materialized once: every audit
    branch reads them, and decoding is the costly part."""
    return cut_lineage(ops.one_day_sources(t.responses))


def _blocks(observations: DataFrame, sources: DataFrame
            ) -> tuple[DataFrame, int]:
    """The checked blocks, written once, and how many tasks the stored rows
    that they count need."""
    blocks = cut_lineage(ops.check_blocks(observations, sources), "blocks")
    return blocks, tasks_for(blocks.agg(F.sum("stored_rows")).first()[0])


def compare_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    sources = _sources(t)
    blocks, tasks = _blocks(_stored(t), sources)
    return ops.compare_rows(_stored(t), sources, blocks, tasks).drop("col_idx")


def sampled_audit(spark: SparkSession, root: str, seed: str = DEFAULT_SEED,
                  n_days: int = 5, n_stores: int = 10) -> DataFrame:
    return run_sampled_audit(spark, root, seed, n_days, n_stores).verdicts


def audit_report(spark: SparkSession, root: str, seed: str = DEFAULT_SEED,
                 n_days: int = 5, n_stores: int = 10) -> DataFrame:
    return run_sampled_audit(spark, root, seed, n_days, n_stores).report


def audit_all(observations: DataFrame, responses: DataFrame,
              decoded: DataFrame | None = None) -> DataFrame:
    """One verdict per store-day that has a landed one-day response.  The
    decoded sources are written once, as every branch reads them.

    ``decoded`` holds latest one-day responses that a job has decoded and
    written already; ``responses`` are then those of other days.
    """
    sources = cut_lineage(ops.one_day_sources(responses))
    if decoded is not None:
        sources = sources.unionByName(ops.as_sources(decoded))
    blocks, tasks = _blocks(observations, sources)
    blocks = blocks.join(sources.select("obs_date", "store_id"),
                         ["obs_date", "store_id"], "left_semi")
    return ops.audit_verdicts(blocks, ops.compare_rows(
        observations, sources, blocks, tasks, only_differing=True))


def full_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every stored store-day that has a landed one-day response."""
    t = Tables(spark, root)
    return audit_all(_stored(t), t.responses)
