"""Reconciling stored store-days against their landed one-day source.

Cheap checks come first: a store-day whose source is missing or unusable is
a ghost, one whose row count differs is a length mismatch, and only the rest
are compared value by value, pairing rows by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitline.functions.values import tolerant_equal, tolerant_equal_numbers
from waitline.schemas import METRICS
from waitline.sources import responses as rsp

GHOST, LENGTH_MISMATCH, SAME_LENGTH = "ghost", "length_mismatch", "same_length"
VALUE_MISMATCH, PASS = "value_mismatch", "pass"
COMPARED = ["time", *METRICS]


def _hash(seed: str, *parts: F.Column) -> F.Column:
    return F.md5(F.concat_ws("|", F.lit(seed), *parts))


def sample_days(observations: DataFrame, seed: str, n_days: int = 5
                ) -> DataFrame:
    """Up to ``n_days`` distinct stored days, ordered by ``md5(seed|date)``
    then date: a top-``n_days`` over distinct days."""
    day_text = F.date_format("obs_date", "yyyy-MM-dd")
    return (observations.select("obs_date").distinct()
            .orderBy(_hash(seed, day_text), "obs_date").limit(n_days))


def sample_stores(observations: DataFrame, days: DataFrame, seed: str,
                  n_stores: int = 10) -> DataFrame:
    """Within each chosen day, up to ``n_stores`` distinct stored stores,
    ordered by ``md5(seed|date|store_id)`` then id.  The per-day rank limit
    is applied by Spark before the shuffle."""
    day_text = F.date_format("obs_date", "yyyy-MM-dd")
    pairs = (observations.join(F.broadcast(days), "obs_date", "left_semi")
             .select("obs_date", "store_id").distinct())
    w = Window.partitionBy("obs_date").orderBy(
        _hash(seed, day_text, F.col("store_id").cast("string")), "store_id")
    return (pairs.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") <= n_stores).select("obs_date", "store_id"))


def sample_store_days(observations: DataFrame, seed: str, n_days: int = 5,
                      n_stores: int = 10) -> DataFrame:
    """Seeded uniform sample without replacement: up to ``n_days`` stored
    days, then up to ``n_stores`` stored stores within each.

    Days are ordered by ``md5(seed|date)`` and stores by
    ``md5(seed|date|store_id)``, ties broken by the key, so the sample is
    reproducible from the seed.  A store renamed within a day appears once.
    """
    return sample_stores(observations,
                         sample_days(observations, seed, n_days), seed,
                         n_stores)


def select_store_days(observations: DataFrame, sample: DataFrame
                      ) -> DataFrame:
    """Stored rows of the sampled store-days.  The sample is bounded by
    ``n_days * n_stores`` rows, so it is broadcast."""
    return observations.join(F.broadcast(sample.select("obs_date",
                                                       "store_id")),
                             ["obs_date", "store_id"], "left_semi")


def one_day_sources(responses: DataFrame) -> DataFrame:
    """The latest one-day response per store and day, decoded and labelled,
    keyed by ``(store_id, obs_date)``."""
    return as_sources(rsp.labelled(rsp.latest_responses(
        rsp.one_day(responses))))


def as_sources(latest_labelled: DataFrame) -> DataFrame:
    """Decoded latest one-day responses, keyed like stored store-days."""
    return latest_labelled.withColumnRenamed("chunk_start", "obs_date").drop(
        "chunk_end")


def check_blocks(observations: DataFrame, sources: DataFrame) -> DataFrame:
    """Per stored store-day: stored rows, source rows and a status of
    ``ghost``, ``length_mismatch`` or ``same_length``."""
    stored = observations.groupBy("obs_date", "store_id").agg(
        F.count(F.lit(1)).alias("stored_rows"))
    src = sources.select("obs_date", "store_id", "label", "n_times")
    joined = stored.join(src, ["obs_date", "store_id"], "left")
    is_data = F.coalesce(F.col("label") == F.lit(rsp.DATA), F.lit(False))
    source_rows = F.when(is_data, F.col("n_times").cast("bigint"))
    status = (F.when(~is_data, F.lit(GHOST))
              .when(F.col("stored_rows") != source_rows,
                    F.lit(LENGTH_MISMATCH))
              .otherwise(F.lit(SAME_LENGTH)))
    return joined.select("obs_date", "store_id", "stored_rows",
                         source_rows.alias("source_rows"),
                         status.alias("status"))


def compare_rows(observations: DataFrame, sources: DataFrame,
                 blocks: DataFrame, tasks: int | None = None,
                 only_differing: bool = False) -> DataFrame:
    """Pair stored rows (in ``seq`` order) with source positions for every
    ``same_length`` block, one row per pair and compared column.

    A source stays one row of arrays, from which each stored row takes its
    position, so stored rows are shuffled and sorted once.  ``tasks`` is the
    number of tasks they are dealt to; by default Spark chooses it.
    ``only_differing`` returns just the values that differ.
    """
    key = ["obs_date", "store_id"]

    def dealt(df: DataFrame) -> DataFrame:
        return df if tasks is None else df.repartition(tasks, *key)
    same = blocks.filter(F.col("status") == F.lit(SAME_LENGTH)).select(*key)
    w = Window.partitionBy(*key).orderBy("seq")
    stored = dealt(observations.select(*key, "seq", *COMPARED)).withColumn(
        "row", (F.row_number().over(w) - 1).cast("int"))
    src = dealt(sources.join(same, key, "left_semi").select(
        *key, *[F.col(c).alias(f"_{c}") for c in ("times", *METRICS)]))
    # A merge join keeps the order of the window and one source at a time.
    paired = stored.join(src.hint("merge"), key).select(
        *key, "row", *COMPARED, F.get("_times", F.col("row")).alias("src_time"),
        *[F.get(f"_{m}", F.col("row")).alias(f"src_{m}") for m in METRICS])

    def equal(c: str) -> F.Column:
        # Clock text goes through the text rule; metrics are numbers on both
        # sides, so the same rule is applied to them directly.  Most clocks
        # are the same text, which needs no further look.
        if c == "time":
            return F.when(F.col("time") == F.col("src_time"), F.lit(True)
                          ).otherwise(tolerant_equal(F.col("time"),
                                                     F.col("src_time")))
        return tolerant_equal_numbers(F.col(c).cast("double"),
                                      F.col(f"src_{c}"))
    if only_differing:
        # Most rows have no difference; their values are not made into text.
        paired = paired.filter(~F.forall(F.array(*map(equal, COMPARED)),
                                         lambda same_value: same_value))
    entries = [F.struct(F.lit(i).alias("col_idx"), F.lit(c).alias("column"),
                        F.col(c).cast("string").alias("stored_value"),
                        F.col(f"src_{c}").cast("string").alias("source_value"),
                        equal(c).alias("equal"))
               for i, c in enumerate(COMPARED)]
    compared = paired.select(*key, "row", F.inline(F.array(*entries)))
    return compared.filter(~F.col("equal")) if only_differing else compared


def audit_verdicts(blocks: DataFrame, comparisons: DataFrame) -> DataFrame:
    """One verdict per store-day: ghost, length_mismatch, value_mismatch
    (with the first differing row, then column, and both values) or pass."""
    first_diff = (comparisons.filter(~F.col("equal"))
                  .groupBy("obs_date", "store_id")
                  .agg(F.min(F.struct("row", "col_idx", "column",
                                      "stored_value", "source_value"))
                       .alias("d")))
    joined = blocks.join(first_diff, ["obs_date", "store_id"], "left")
    verdict = (F.when(F.col("status") == GHOST, F.lit(GHOST))
               .when(F.col("status") == LENGTH_MISMATCH,
                     F.lit(LENGTH_MISMATCH))
               .when(F.col("d").isNotNull(), F.lit(VALUE_MISMATCH))
               .otherwise(F.lit(PASS)))
    mismatch = verdict == F.lit(VALUE_MISMATCH)
    return joined.select(
        "obs_date", "store_id", verdict.alias("verdict"),
        F.when(mismatch, F.col("d.row")).alias("row"),
        F.when(mismatch, F.col("d.column")).alias("column"),
        F.when(mismatch, F.col("d.stored_value")).alias("stored_value"),
        F.when(mismatch, F.col("d.source_value")).alias("source_value"))


def audit_report(verdicts: DataFrame) -> DataFrame:
    """Tested, passed and failed counts; all clear when nothing failed,
    including when nothing was tested."""
    agg = verdicts.agg(F.count(F.lit(1)).alias("tested"),
                       F.count_if(F.col("verdict") == PASS).alias("passed"))
    return agg.select("tested", "passed",
                      (F.col("tested") - F.col("passed")).alias("failed"),
                      (F.col("tested") == F.col("passed")).alias("all_clear"))
