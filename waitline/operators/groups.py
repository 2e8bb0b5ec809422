"""Grouping stores by how their queue runs over the day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitline.functions.clock import clock_minutes
from waitline.session import cut_lineage

HOURS = 24
_SETTLED = 1e-9  # minutes by which a centre may still move


def daily_shapes(observations: DataFrame) -> DataFrame:
    """Per store, its mean wait in each clock hour (0 for an hour without
    samples) as one array; stores without any such sample are left out."""
    minutes = clock_minutes("time")
    hour = F.pmod(F.floor(minutes / 60), F.lit(HOURS)).cast("int")
    per_hour = (observations
                .filter(F.col("wait_data").isNotNull() & (minutes != -1))
                .groupBy("store_id", hour.alias("hour"))
                .agg(F.avg("wait_data").alias("wait")))
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "wait")))
    return (per_hour.groupBy("store_id").agg(by_hour.alias("_waits"))
            .select("store_id", F.transform(
                F.sequence(F.lit(0), F.lit(HOURS - 1)),
                lambda h: F.coalesce(F.try_element_at("_waits", h),
                                     F.lit(0.0))).alias("shape")))


def _with_nearest(shapes: DataFrame, centres: list[list[float]]
                  ) -> DataFrame:
    """Each store's nearest centre and its squared distance to it."""
    def squared(centre: list[float]) -> F.Column:
        parts = F.zip_with("shape", F.array(*map(F.lit, centre)),
                           lambda a, b: (a - b) * (a - b))
        return F.aggregate(parts, F.lit(0.0), lambda total, x: total + x)
    nearest = F.array_min(F.array(*[
        F.struct(squared(c).alias("distance"), F.lit(i).alias("group"))
        for i, c in enumerate(centres)]))
    return shapes.select("store_id", "shape", nearest.alias("_near")).select(
        "store_id", "shape", "_near.distance", "_near.group")


def queue_groups(observations: DataFrame, k: int = 4) -> DataFrame:
    """Put stores into ``k`` groups whose queues run alike over the day.

    Every store ends up nearest to the mean shape of its own group (k-means).
    The first centres are flat days, from quiet to busy.  A centre that no
    store is nearest to moves to the store furthest from its own, so groups
    are fewer than ``k`` only where there are fewer different shapes.  Only
    the ``k`` centres pass through the driver; each pass over the shapes is
    one aggregation.
    """
    shapes = cut_lineage(daily_shapes(observations), "shapes")
    level = F.aggregate("shape", F.lit(0.0), lambda a, x: a + x) / HOURS
    levels = shapes.agg(F.percentile_approx(
        level, [(i + 0.5) / k for i in range(k)])).first()[0]
    if levels is None:
        return shapes.select("store_id", F.lit(0).alias("group"))
    centres = [[x] * HOURS for x in levels]
    while True:
        found = (_with_nearest(shapes, centres).groupBy("group").agg(
            F.array(*[F.avg(F.col("shape")[h]) for h in range(HOURS)])
            .alias("mean"),
            F.max(F.struct("distance", "shape")).alias("furthest")).collect())
        means = {row["group"]: row["mean"] for row in found}
        furthest = max(row["furthest"] for row in found)
        moved = [means.get(i, c) for i, c in enumerate(centres)]
        empty = [i for i in range(k) if i not in means]
        if empty and furthest["distance"] > _SETTLED:
            moved[empty[0]] = furthest["shape"]
        elif all(abs(a - b) <= _SETTLED for old, new in zip(centres, moved)
                 for a, b in zip(old, new)):
            break
        centres = moved
    return _with_nearest(shapes, centres).select("store_id", "group")
