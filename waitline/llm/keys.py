"""Keys that identify a text by its content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["_text_key", "_text_key2"]


def keyed(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with a 128-bit content key; a null text counts as empty.

    Equal texts share a key, so results per key hold for rows whose own ids
    are null or repeat.
    """
    text: Column = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumns({
        KEY[0]: F.xxhash64(text),
        KEY[1]: F.xxhash64(F.lit(1), text),
    })


def plainly_named(docs: DataFrame, *names: str) -> tuple[DataFrame, list[str]]:
    """``docs`` with its columns numbered, and the new names of ``names``.

    An operator can then add columns of its own, whatever the caller's are
    called.
    """
    numbered = [f"in{i}" for i in range(len(docs.columns))]
    return docs.toDF(*numbered), [numbered[docs.columns.index(name)]
                                  for name in names]
