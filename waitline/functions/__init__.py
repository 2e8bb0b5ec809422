"""Column expressions shared by the operators.  All run inside the JVM."""

from waitline.functions.clock import clock_minutes
from waitline.functions.dates import local_date, yesterday_at
from waitline.functions.values import (is_null_spelling, number_from_text,
                                       tolerant_equal)

__all__ = ["clock_minutes", "local_date", "yesterday_at", "is_null_spelling",
           "number_from_text", "tolerant_equal"]
