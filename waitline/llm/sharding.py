"""Assignment of records to weighted shards by rendezvous hashing.

Every record draws one number per shard from its key and goes to the shard
with the best weighted draw.  A new shard changes no draw of the others, so it
only takes the records that it wins.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline.llm.numbering import numbered
from waitline.session import cut_lineage
from waitline.sources.tables import read_table


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard that ``key`` falls into: shard ``i`` gets a share of the
    keys in proportion to ``weights[i]``.  A null key counts as empty text."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    key = F.coalesce(key.cast("string"), F.lit(""))

    def draw(shard: int, weight: float) -> Column:
        # A uniform number in (0, 1), as an exponential waiting time.
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11)
        return F.struct((-F.log((bits + 0.5) / 2**53) / weight).alias("wait"),
                        F.lit(shard).alias("shard"))

    draws = [draw(i, float(w)) for i, w in enumerate(weights)]
    return F.array_min(F.array(*draws))["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float],
                  id_col: str = "doc_id", text_col: str = "text"
                  ) -> DataFrame:
    """Per document its size, checksum, shard, and slot within the shard.

    ``grown_shard`` is the shard after one more, as heavy as the mean, joins.
    Slots count from 0 without gaps.  A null text has size 1 and checksum 0;
    rows with equal or null ids share a shard but not a slot.
    """
    key, body = F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))
    grown = [*weights, math.fsum(weights) / len(weights)]
    rows = cut_lineage(docs.select(
        key.alias("doc_id"),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        rendezvous_shard(key, weights).alias("shard"),
        rendezvous_shard(key, grown).alias("grown_shard")), "shards")

    return numbered(rows, "shard", ["doc_id", "size", "text_crc32"], "slot"
                    ).select("doc_id", "size", "text_crc32",
                             F.lit("key").alias("law"), "shard", "slot",
                             "grown_shard")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight equal shards, keyed by their ids."""
    return assign_shards(read_table(spark, root, "documents"), [1.0] * 8)
