"""Landed responses of the per-store data endpoint.

A response body is a JSON object of parallel arrays: ``times`` (clock text,
oldest first, with no dates) and four metric arrays.  Bodies are parsed once
into Spark's VARIANT type; a VARIANT tells an absent key (SQL NULL) from a key
whose value is JSON null, which the labels below depend on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitline import schemas
from waitline.functions.barrier import once
from waitline.schemas import METRICS, RESPONSE_KEY

# Labels a response can carry.
DATA, EMPTY, MALFORMED, FAILED = "data", "empty", "malformed", "failed"

_NUMERIC_VARIANT = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


_PURE_NUMERIC = r"^ARRAY<(BIGINT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\)|VOID)>$"
_METRIC_STRUCT = "struct<" + ",".join(
    f"{m}:array<double>" for m in METRICS) + ">"


def _numeric_array(metric: str) -> F.Column:
    """The metric's array with numbers as doubles and anything else NULL.

    Arrays holding only numbers and nulls (one cheap schema pass over the
    parsed body says so) come from a single typed ``from_json`` pass; only
    arrays with strings, booleans or objects take the per-element path.
    """
    pure = F.expr(f"schema_of_variant(variant_get(v, '$.{metric}'))") \
        .rlike(_PURE_NUMERIC)
    per_element = F.expr(
        f"transform(try_variant_get(v, '$.{metric}', 'array<variant>'), "
        f"e -> CASE WHEN schema_of_variant(e) RLIKE '{_NUMERIC_VARIANT}' "
        f"THEN cast(e AS double) END)")
    return F.when(F.coalesce(pure, F.lit(False)),
                  F.col("typed")[metric]).otherwise(per_element)


def _parsed(responses: DataFrame) -> DataFrame:
    """Responses with the parsed body ``v`` and the ``failed`` flag."""
    with_v = responses.select(*schemas.RESPONSES.fieldNames(), once(
        F.expr("try_parse_json(body)").alias("v"),
        F.from_json("body", _METRIC_STRUCT).alias("typed")))
    body, status = F.col("body"), F.col("status")
    is_object = body.rlike(r"^\s*\{") & F.col("v").isNotNull()
    failed = (status.isNull() | (status >= 400) | body.isNull()
              | ~F.coalesce(is_object, F.lit(False)))
    return with_v.withColumn("failed", failed)


def _decoded_with_shape(responses: DataFrame) -> DataFrame:
    """Decoded arrays plus the per-key shape facts that classification uses."""
    parsed = _parsed(responses)
    ok = ~F.col("failed")
    cols = [F.when(ok, F.expr("try_variant_get(v, '$.times', 'array<string>')"))
            .alias("times")]
    for m in METRICS:
        cols.append(F.when(ok, _numeric_array(m)).alias(m))
        # present: the key exists; json_null: its value is JSON null;
        # is_array: its value is an array.
        cols.append(F.when(ok, F.expr(f"variant_get(v, '$.{m}') IS NOT NULL"))
                    .alias(f"_{m}_present"))
        cols.append(F.when(ok, F.expr(
            f"coalesce(is_variant_null(variant_get(v, '$.{m}')), false)"))
            .alias(f"_{m}_null"))
        cols.append(F.when(ok, F.expr(
            f"try_variant_get(v, '$.{m}', 'array<variant>') IS NOT NULL"))
            .alias(f"_{m}_array"))
    return parsed.select(*schemas.RESPONSES.fieldNames(), "failed",
                         once(*cols))


def _null_keys() -> F.Column:
    keys = [F.when(F.col(f"_{m}_null"), F.lit(m)) for m in METRICS]
    return F.when(~F.col("failed"),
                  F.filter(F.array(*keys), lambda k: k.isNotNull()))


def _label() -> F.Column:
    times = F.col("times")
    n = F.size(times)
    bad_metric = F.lit(False)
    for m in METRICS:
        bad = F.col(f"_{m}_present") & (
            F.col(f"_{m}_null") | ~F.col(f"_{m}_array")
            | (F.size(F.col(m)) < n))
        bad_metric = bad_metric | bad
    return (F.when(F.col("failed"), F.lit(FAILED))
            .when(times.isNull() | (n == 0), F.lit(EMPTY))
            .when(bad_metric, F.lit(MALFORMED))
            .otherwise(F.lit(DATA)))


def decode_responses(responses: DataFrame) -> DataFrame:
    """One row per response: ``failed``, ``times``, four metric arrays and
    the metric keys whose value is JSON null.  Failed rows keep their place
    with NULL arrays, so outages stay visible."""
    shaped = _decoded_with_shape(responses)
    return shaped.select(*schemas.RESPONSES.fieldNames()[:5], "failed",
                         "times", *METRICS, _null_keys().alias("null_keys"))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Label every response ``data``, ``empty``, ``malformed`` or ``failed``.

    ``failed``: status NULL or >= 400, or a body that is not a JSON object.
    ``empty``: ``times`` absent, null, not an array or empty.
    ``malformed``: a metric key present but JSON null, not an array, or
    shorter than ``times`` (absent keys and longer arrays are allowed).
    Malformed responses are handled as failed by every job.
    """
    return labelled(responses).select(
        *schemas.RESPONSES.fieldNames()[:5], "label", "n_times")


def labelled(responses: DataFrame) -> DataFrame:
    """Decoded responses with ``label`` and ``n_times``; the body is dropped."""
    shaped = _decoded_with_shape(responses).withColumn("label", _label())
    n_times = F.when(F.col("label").isin(DATA, MALFORMED),
                     F.size("times")).otherwise(F.lit(0)).cast("int")
    return shaped.select(*schemas.RESPONSES.fieldNames()[:5], "failed",
                         "times", *METRICS, "label",
                         n_times.alias("n_times"))


def latest_responses(responses: DataFrame) -> DataFrame:
    """The latest landed fetch per ``(store_id, chunk_start, chunk_end)``.

    A later failed fetch hides an earlier good one.  The rank-1 filter lets
    Spark drop superseded fetches before the shuffle (WindowGroupLimit), and
    the result stays hash-partitioned by the response key, so the per-response
    windows downstream add no exchange.
    """
    w = Window.partitionBy(*RESPONSE_KEY).orderBy(F.col("fetched_at").desc())
    return (responses.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def one_day(responses: DataFrame) -> DataFrame:
    """Responses for a single requested day."""
    return responses.filter(F.col("chunk_start") == F.col("chunk_end"))
