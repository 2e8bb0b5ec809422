"""Gapless numbering of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task numbers at a time, on average.
BLOCK_ROWS = 10_000


def numbered(rows: DataFrame, group: str, order: list[str], name: str,
             ) -> DataFrame:
    """Add ``name``: 0, 1, 2 and so on within each value of ``group``.

    Rows are dealt to blocks by a hash of ``order``; each block is numbered
    on its own and shifted past those before it, so a group that holds most
    rows still spreads over many tasks.  ``rows`` is read more than once and
    should be a written table.
    """
    blocks = 1 + rows.count() // BLOCK_ROWS
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(*order),
                                             F.lit(blocks)))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    shifts = dealt.groupBy(group, "_block").agg(
        F.count("*").alias("n")).select(
        group, "_block",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_shift"))
    place = F.row_number().over(
        Window.partitionBy(group, "_block").orderBy(*order))
    return dealt.withColumn("_place", place).join(
        shifts, [group, "_block"]).withColumn(
        name, F.col("_shift") + F.col("_place") - 1
    ).drop("_block", "_shift", "_place")
