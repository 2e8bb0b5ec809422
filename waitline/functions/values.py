"""Tolerant comparison of values given as text.

A stored value and its source value are equal when both are null spellings,
when both read as numbers within a relative tolerance, or when their texts
match exactly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

REL_TOL = 1e-5

_NUMBER = r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))\s*$"
_INF = r"^\s*\+?(?i:inf|infinity)\s*$"
_NEG_INF = r"^\s*-(?i:inf|infinity)\s*$"


def is_null_spelling(text: Column) -> Column:
    """NULL, ``NaN``/``nan`` in any case, or exactly ``<NA>``."""
    return (text.isNull() | (F.lower(text) == F.lit("nan"))
            | (text == F.lit("<NA>")))


def number_from_text(text: Column) -> Column:
    """The double a text spells, or NULL if it is not decimal/exponent/inf."""
    return (F.when(text.rlike(_INF), F.lit(float("inf")))
            .when(text.rlike(_NEG_INF), F.lit(float("-inf")))
            .when(text.rlike(_NUMBER), F.trim(text).try_cast("double")))


def tolerant_equal(left: Column, right: Column,
                   rel_tol: float = REL_TOL) -> Column:
    """Null-aware, number-tolerant equality of two text columns.

    Two nulls are equal and one null is unequal.  Two numbers are equal when
    ``|a-b| <= rel_tol * max(|a|, |b|)``; there is no absolute tolerance and an
    infinity equals only itself.  Anything else compares as exact text.
    """
    l_null, r_null = is_null_spelling(left), is_null_spelling(right)
    a, b = number_from_text(left), number_from_text(right)
    infinite = (F.abs(a) == F.lit(float("inf"))) | (
        F.abs(b) == F.lit(float("inf")))
    close = F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))
    numeric = (F.when(a == b, F.lit(True))
               .when(infinite, F.lit(False))
               .otherwise(close))
    return (F.when(l_null & r_null, F.lit(True))
            .when(l_null | r_null, F.lit(False))
            .when(a.isNotNull() & b.isNotNull(), numeric)
            .otherwise(left == right))


def tolerant_equal_numbers(left: Column, right: Column,
                           rel_tol: float = REL_TOL) -> Column:
    """``tolerant_equal`` for numeric columns, without going through text.

    NULL and NaN are the null spellings of a number; the rest of the rule
    is the same.
    """
    l_null = left.isNull() | F.isnan(left)
    r_null = right.isNull() | F.isnan(right)
    infinite = (F.abs(left) == F.lit(float("inf"))) | (
        F.abs(right) == F.lit(float("inf")))
    close = F.abs(left - right) <= F.lit(rel_tol) * F.greatest(
        F.abs(left), F.abs(right))
    return (F.when(l_null & r_null, F.lit(True))
            .when(l_null | r_null, F.lit(False))
            .when(left == right, F.lit(True))
            .when(infinite, F.lit(False))
            .otherwise(close))


def value_text(col: Column) -> Column:
    """A typed value rendered as text for comparison and reporting."""
    return col.cast("string")
