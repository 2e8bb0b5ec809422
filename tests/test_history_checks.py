"""Causes of gaps and dates of backfilled days, against plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from waitline import schemas
from waitline.operators import history_checks, quality, samples
from waitline.plans import observations
from waitline.sources import responses as rsp
from waitline.sources.tables import Tables

DAY = dt.timedelta(1)


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, f"{data_dir}/sf0.01")


@pytest.fixture(scope="module")
def latest(tables):
    return rsp.labelled(rsp.latest_responses(tables.responses)).cache()


def test_each_cause(spark):
    # Stored days, responses and legacy rows made up for the test.
    def day(n):
        return dt.date(2026, 3, n)

    def answer(first, last, body, status=200):
        return 1, day(first), day(last), dt.datetime(2026, 4, 1), status, body
    stored = spark.createDataFrame(
        [(1, day(1)), (1, day(9))], "store_id long, obs_date date")
    latest = rsp.labelled(spark.createDataFrame([
        answer(2, 2, '{"times": ["10:00"]}'),
        answer(3, 6, '{"times": ["11:00", "10:00"]}'), answer(2, 2, None, 503),
        answer(7, 7, "no answer", 503)], schemas.RESPONSES))
    old = spark.createDataFrame([(1, day(2)), (1, day(4)), (2, day(8))],
                                "store_id long, obs_date date")
    found = history_checks.gap_causes(stored, latest, old).collect()
    assert {r.obs_date.day: r.cause for r in found} == {
        2: "unloaded", 3: "closed", 4: "legacy", 5: "history", 6: "history",
        7: "failed", 8: "never_fetched"}


def test_true_dates_come_from_the_best_match(spark, data_dir, latest):
    exploded = samples.assign_dates(samples.explode_samples(latest)).collect()
    days, known = defaultdict(Counter), defaultdict(set)
    for r in exploded:
        sample = (r.time, r.wait_data, r.actual_wait_data, r.calls_data,
                  r.new_tickets_data)
        if r.chunk_start == r.chunk_end:
            known[r.store_id, r.chunk_start].add(sample)
        else:
            days[r.store_id, r.chunk_start, r.chunk_end, r.obs_date][
                sample] += 1
    want = set()
    for (store, first, last, day), found in days.items():
        total, options = sum(found.values()), []
        for (other, date), there in known.items():
            matched = sum(n for s, n in found.items() if s in there)
            if other == store and 2 * matched > total:
                options.append((-matched, abs((day - date).days), date))
        if options:
            matched, _, date = min(options)
            want.add((store, first, last, day, total, -matched, date,
                      (day - date).days))
    got = observations.history_date_check(spark, f"{data_dir}/sf0.01")
    assert set(map(tuple, got.collect())) == want and want


def test_samples_with_nulls_in_other_places_differ(spark):
    # Responses made up for the test.
    def answer(first, last, wait, calls):
        return (1, dt.date(2026, 3, first), dt.date(2026, 3, last),
                dt.datetime(2026, 3, 9), 200, '{"times": ["10:00", "10:05"], '
                f'"wait_data": {wait}, "calls_data": {calls}}}')
    nulls, fives = "[null, null]", "[5, 5]"
    rows = [answer(1, 7, nulls, fives), answer(5, 5, fives, nulls),
            answer(3, 3, nulls, fives)]
    found = history_checks.history_date_check(rsp.labelled(spark.createDataFrame(
        rows, schemas.RESPONSES))).collect()
    assert [(r.obs_date.day, r.true_date.day, r.days_off, r.matched)
            for r in found] == [(7, 3, 4, 2)]
