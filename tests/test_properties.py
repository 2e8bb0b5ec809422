"""Properties that hold for any input."""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from waitline import schemas
from waitline.operators import samples
from waitline.sources import responses as rsp

SETTINGS = settings(max_examples=15, deadline=None)


CLOCKS = st.sampled_from(["10:00", "21:00", "09:30", "xx", "23:59", "00:10",
                          "", "10:05:00", "12:00"])


@SETTINGS
@given(bodies=st.lists(st.lists(CLOCKS, min_size=1, max_size=12),
                       min_size=1, max_size=6),
       parts=st.integers(1, 5))
def test_dates_ignore_input_partitioning(spark, bodies, parts):
    """Bodies are made up for the test."""
    end = dt.date(2026, 3, 1)
    rows = [(i, end, end, dt.datetime(2026, 3, 2), 200,
             json.dumps({"times": b})) for i, b in enumerate(bodies)]
    resp = spark.createDataFrame(rows, schemas.RESPONSES)

    def dated(df):
        out = samples.assign_dates(samples.explode_samples(rsp.labelled(df)))
        return sorted(tuple(r) for r in out.select(
            "store_id", "pos", "obs_date", "seq").collect())
    assert dated(resp) == dated(resp.repartition(parts))
