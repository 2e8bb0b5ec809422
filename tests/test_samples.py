"""Decoding, exploding, typing and dating landed responses."""

import datetime as dt
import json

import pytest

from waitline import schemas
from waitline.operators import samples
from waitline.sources import responses as rsp
from waitline.sources.tables import Tables

METRICS = schemas.METRICS


def py_decode(status, body):
    """A plain-Python statement of the decode and label rules."""
    out = {"failed": True, "times": None, "null_keys": None,
           **{m: None for m in METRICS}, "label": "failed", "n_times": 0}
    if status is None or status >= 400 or body is None:
        return out
    try:
        obj = json.loads(body)
    except ValueError:
        return out
    if not isinstance(obj, dict):
        return out
    out["failed"] = False
    t = obj.get("times")
    times = ([x if x is None or isinstance(x, str) else json.dumps(x)
              for x in t] if isinstance(t, list) else None)
    out["times"] = times

    def num(x):
        ok = isinstance(x, (int, float)) and not isinstance(x, bool)
        return float(x) if ok else None
    for m in METRICS:
        v = obj.get(m)
        out[m] = [num(x) for x in v] if isinstance(v, list) else None
    out["null_keys"] = [m for m in METRICS if m in obj and obj[m] is None]
    if not times:
        out["label"] = "empty"
    elif any(m in obj and (not isinstance(obj[m], list)
                           or len(obj[m]) < len(times)) for m in METRICS):
        out["label"] = "malformed"
    else:
        out["label"] = "data"
    if out["label"] in ("data", "malformed"):
        out["n_times"] = len(times)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_and_labels_match_python(spark, data_dir, scale):
    responses = Tables(spark, f"{data_dir}/{scale}").responses
    raw = responses.select("store_id", "chunk_start", "fetched_at", "status",
                           "body").collect()
    got = rsp.labelled(responses).collect()
    decoded = rsp.decode_responses(responses).collect()
    key = lambda r: (r.store_id, r.chunk_start, r.fetched_at)
    want = {}
    for r in raw:
        want.setdefault(key(r), []).append(py_decode(r.status, r.body))
    for g, d in zip(sorted(got, key=key), sorted(decoded, key=key)):
        exp = want[key(g)][0]
        assert g.label == exp["label"], (key(g), exp)
        assert g.n_times == exp["n_times"]
        assert d.failed == exp["failed"]
        assert d.null_keys == exp["null_keys"]
        assert d.times == exp["times"]
        for m in METRICS:
            assert d[m] == exp[m], (key(g), m)


def _responses(spark, rows):
    """Landed responses built for the test (bodies are made up)."""
    return spark.createDataFrame(
        [(7, dt.date.fromisoformat(s), dt.date.fromisoformat(e),
          dt.datetime(2026, 3, 2, 1, 0), st, b) for s, e, st, b in rows],
        schemas.RESPONSES)


def _dates(spark, times, end="2026-03-01"):
    body = json.dumps({"times": times})
    resp = _responses(spark, [(end, end, 200, body)])
    dated = samples.assign_dates(samples.explode_samples(rsp.labelled(resp)))
    return [(r.obs_date.isoformat()[5:], r.seq)
            for r in dated.orderBy("pos").collect()]


def test_assign_dates_examples(spark):
    assert _dates(spark, ["21:00", "10:00", "22:00", "10:30", "11:00"]) == [
        ("02-27", 0), ("02-28", 0), ("02-28", 1), ("03-01", 0), ("03-01", 1)]
    assert _dates(spark, ["10:00", "10:00"]) == [("03-01", 0), ("03-01", 1)]
    assert _dates(spark, ["22:00", "xx", "10:00"]) == [
        ("03-01", 0), ("03-01", 1), ("03-01", 2)]


def test_explode_and_normalize(spark):
    body = json.dumps({"times": ["10:00", "10:05", "10:10"],
                       "wait_data": [16.0, 12.5, None, 99],
                       "actual_wait_data": [1, 2, 3],
                       "calls_data": [1.5, 0, 2]})
    resp = _responses(spark, [("2026-03-01", "2026-03-01", 200, body)])
    typed = samples.normalize_metrics(
        samples.explode_samples(rsp.labelled(resp))).orderBy("pos").collect()
    assert [r.wait_data for r in typed] == [16, None, None]
    assert [r.valid for r in typed] == [True, False, True]
    assert typed[1].reason == "wait_data"
    assert typed[1].actual_wait_data is None
    assert [r.new_tickets_data for r in typed] == [None, None, None]
    assert [r.calls_data for r in typed] == [1.5, None, 2.0]


def test_short_and_null_metrics_are_malformed(spark):
    bodies = [json.dumps({"times": ["10:00", "10:05"], "wait_data": [1]}),
              json.dumps({"times": ["10:00"], "calls_data": None}),
              json.dumps({"times": ["10:00"], "calls_data": 3}),
              json.dumps({"times": []}), '{"times": [', "<html>",
              json.dumps({"times": ["10:00"]})]
    resp = _responses(spark, [("2026-03-01", "2026-03-01", 200, b)
                              for b in bodies])
    labels = [r.label for r in rsp.classify_responses(resp).collect()]
    assert sorted(labels) == sorted(["malformed", "malformed", "malformed",
                                     "empty", "failed", "failed", "data"])


def _obs(spark, day, rows):
    """Stored rows made up for the test."""
    return spark.createDataFrame(
        [("R", 7, "S", t, w, None, None, None, i, day)
         for i, (t, w) in enumerate(rows)], schemas.OBSERVATIONS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_in_row_dates_match_window_dates(spark, data_dir, scale):
    latest = rsp.labelled(rsp.latest_responses(
        Tables(spark, f"{data_dir}/{scale}").responses))
    cols = ["store_id", "chunk_start", "chunk_end", "pos", "time",
            "obs_date", "seq", *METRICS]
    window = samples.assign_dates(samples.explode_samples(latest)).select(
        *cols)
    in_row = samples.dated_samples(latest).select(*cols)
    assert window.exceptAll(in_row).count() == 0
    assert in_row.exceptAll(window).count() == 0
