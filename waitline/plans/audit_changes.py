"""Auditing only what changed since the last audit."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitline.plans.audit import audit_all
from waitline.schemas import OBSERVATION_COLUMNS
from waitline.session import cut_lineage
from waitline.sources.responses import one_day

STORE_DAY = ["obs_date", "store_id"]


@dataclasses.dataclass
class ChangedAudit:
    changes: DataFrame    # audited store-days: what changed, verdicts
    verdicts: DataFrame   # the current verdict of every auditable store-day
    digests: DataFrame    # what the next audit compares with


def _hashes(*columns: str) -> list[F.Column]:
    """Two hashes of a row's values; NULLs are told by their places."""
    nulls = F.concat(*(F.col(c).isNull().cast("int") for c in columns))
    return [F.xxhash64(F.lit(seed), nulls, *columns) for seed in (1, 2)]


def store_day_digests(observations: DataFrame, responses: DataFrame
                      ) -> DataFrame:
    """``obs_date, store_id, stored, source``: digests that change if the
    stored rows do, as a multiset, or the latest one-day answer does.

    Either is NULL where there is none.  Rows are reduced to hashes before
    they are shuffled.
    """
    one, two = _hashes(*OBSERVATION_COLUMNS)
    # Sums ignore the order of rows but not how often each occurs.
    total = [F.sum(h.cast("decimal(20,0)")).cast("string") for h in (one, two)]
    stored = observations.groupBy(*STORE_DAY).agg(F.concat_ws(
        " ", F.count(F.lit(1)).cast("string"), *total).alias("stored"))
    answer = F.concat_ws(" ", *(h.cast("string")
                                for h in _hashes("status", "body")))
    source = one_day(responses).select(
        F.col("chunk_start").alias("obs_date"), "store_id", "fetched_at",
        answer.alias("answer")).groupBy(*STORE_DAY).agg(
        F.max_by("answer", "fetched_at").alias("source"))
    return stored.join(source, STORE_DAY, "full")


def audit_changes(observations: DataFrame, responses: DataFrame,
                  previous: ChangedAudit | None = None) -> ChangedAudit:
    """Audit the store-days whose stored rows or source changed.

    Without a ``previous`` audit everything is new.  ``changed`` says what
    did: ``stored``, ``source`` or ``both``.  The other verdicts are carried
    over, so ``verdicts`` equals a full audit.  Keep ``verdicts`` and
    ``digests``, written tables both, for the next run.
    """
    digests = cut_lineage(store_day_digests(observations, responses),
                          "digests")
    auditable = digests.filter(F.col("stored").isNotNull()
                               & F.col("source").isNotNull())
    if previous is None:
        old = digests.limit(0)
        verdicts = None
    else:
        old, verdicts = previous.digests, previous.verdicts
    old = old.select(*STORE_DAY, F.col("stored").alias("_stored"),
                     F.col("source").alias("_source"))
    rows, answer = (~F.col(c).eqNullSafe(F.col(f"_{c}"))
                    for c in ("stored", "source"))
    changed = cut_lineage(auditable.join(old, STORE_DAY, "left").select(
        *STORE_DAY, F.when(rows & answer, "both").when(rows, "stored")
        .when(answer, "source").alias("changed")).filter(
        F.col("changed").isNotNull()), "changed")
    days = changed.select(*STORE_DAY)
    fresh = cut_lineage(audit_all(
        observations.join(days, STORE_DAY, "left_semi"),
        responses.join(days.withColumnRenamed("obs_date", "chunk_start"),
                       ["chunk_start", "store_id"], "left_semi")), "verdicts")
    if verdicts is None:
        verdicts = fresh.limit(0)
    before = verdicts.select(*STORE_DAY,
                             F.col("verdict").alias("previous_verdict"))
    changes = changed.join(fresh.select(*STORE_DAY, "verdict"), STORE_DAY
                           ).join(before, STORE_DAY, "left").select(
        *STORE_DAY, "changed", "previous_verdict", "verdict")
    kept = verdicts.join(days, STORE_DAY, "left_anti").join(
        auditable.select(*STORE_DAY), STORE_DAY, "left_semi")
    return ChangedAudit(changes, cut_lineage(kept.unionByName(fresh),
                                             "verdicts"), digests)
