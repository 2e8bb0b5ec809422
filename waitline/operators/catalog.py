"""Comparing store dimension snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSION = ["store_id", "store_name", "region", "address"]
IDENTITY = ["store_name", "region", "address"]


def snapshot_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows only one snapshot holds, as a multiset difference in both
    directions (row order ignored, NULL equal to NULL, text exact).  Empty
    means unchanged."""
    o = old.select(*DIMENSION)
    n = new.select(*DIMENSION)
    return (o.exceptAll(n).select(F.lit("old").alias("side"), *DIMENSION)
            .unionByName(n.exceptAll(o).select(F.lit("new").alias("side"),
                                               *DIMENSION)))


def _sets(df: DataFrame) -> DataFrame:
    """Per store: the sorted distinct identity rows and per-field value sets
    (NULL kept, by wrapping values in structs)."""
    aggs = [F.array_sort(F.collect_set(F.struct(*IDENTITY))).alias("rows")]
    aggs += [F.array_sort(F.collect_set(F.struct(F.col(c).alias("v"))))
             .alias(f"{c}_set") for c in IDENTITY]
    return df.groupBy("store_id").agg(*aggs)


def store_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per store whose rows differ: added, removed or changed, and which
    fields' value sets differ."""
    o = _sets(old).select("store_id", *[F.col(c).alias(f"o_{c}") for c in
                                        ["rows", *[f"{x}_set" for x in IDENTITY]]])
    n = _sets(new).select("store_id", *[F.col(c).alias(f"n_{c}") for c in
                                        ["rows", *[f"{x}_set" for x in IDENTITY]]])
    j = o.join(n, "store_id", "full")
    change = (F.when(F.col("o_rows").isNull(), F.lit("added"))
              .when(F.col("n_rows").isNull(), F.lit("removed"))
              .otherwise(F.lit("changed")))
    fields = F.filter(F.array(*[
        F.when(~F.col(f"o_{c}_set").eqNullSafe(F.col(f"n_{c}_set")), F.lit(c))
        for c in IDENTITY]), lambda x: x.isNotNull())
    return (j.filter(~F.col("o_rows").eqNullSafe(F.col("n_rows")))
            .select("store_id", change.alias("change"),
                    F.when(change == "changed", fields)
                    .otherwise(F.array().cast("array<string>"))
                    .alias("fields")))


def catalog_duplicate_stores(catalog: DataFrame) -> DataFrame:
    """Store ids listed more than once, with their distinct regions."""
    return (catalog.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.array_sort(F.collect_set("region")).alias("regions"))
            .filter(F.col("listings") > 1))
