"""Clock text such as ``10:05`` read as minutes after midnight."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two signed ASCII integers around one colon, with optional blanks.
_CLOCK = r"^\s*([+-]?[0-9]+)\s*:\s*([+-]?[0-9]+)\s*$"


def clock_minutes(time: Column | str) -> Column:
    """``hours * 60 + minutes`` for clock text, or -1 when unreadable.

    There is no range check, so ``25:99`` is 1599, while ``10:05:00``, the
    empty string and NULL are -1.  ``-1:59`` computes to -1 and therefore
    reads as unreadable too.
    """
    col = F.col(time) if isinstance(time, str) else time
    # A text that does not match gives empty groups, which cast to NULL.
    hours = F.regexp_extract(col, _CLOCK, 1)
    minutes = F.regexp_extract(col, _CLOCK, 2)
    value = F.try_add(F.try_multiply(hours.try_cast("bigint"), F.lit(60)),
                      minutes.try_cast("bigint"))
    return F.coalesce(value.try_cast("int"), F.lit(-1)).cast("int")
