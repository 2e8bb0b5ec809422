"""Evaluate expensive expressions once per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(*cols: Column) -> Column:
    """A one-row generator yielding ``cols`` as columns.

    Catalyst inlines projected expressions into the expressions and filters
    that use them; for a JSON parse or a whole-file split referenced many
    times that multiplies the work.  Filters and projections cannot be
    pushed below a generator's outputs, so values produced here are
    computed exactly once per input row.
    """
    return F.inline(F.array(F.struct(*cols)))
