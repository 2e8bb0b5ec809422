"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitline.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``).

    ``component`` is the smallest node that links reach.  Labels spread along
    links and then jump to their own label's label, so the number of rounds
    follows the logarithm of a component's diameter.
    """
    both = cut_lineage(links.select("a", "b").union(links.select("b", "a"))
                       .distinct(), "links")
    labels = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy(
            F.col("a").alias("node")).agg(F.min("component").alias("near"))
        spread = labels.join(near, "node").select(
            "node", F.col("component").alias("old"),
            F.least("component", "near").alias("label"))
        target = labels.select(F.col("node").alias("label"),
                               F.col("component").alias("far"))
        step = cut_lineage(spread.join(target, "label").select(
            "node", "old", F.least("label", "far").alias("component")),
            "labels")
        labels = step.drop("old")
        if step.where("component != old").isEmpty():
            return labels
