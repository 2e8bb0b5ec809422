"""Repairs, nightly runs, file archives and the reports beside them."""

import datetime as dt
import itertools
import math
import os

import pytest
from pyspark.sql import functions as F

from waitline import schemas
from waitline.operators.alerts import wait_alerts
from waitline.operators.groups import daily_shapes, queue_groups
from waitline.operators.profiles import opening_ramp
from waitline.plans import audit, daily_files, nightly, repair
from waitline.sources.observations import read_observations
from waitline.sources.tables import Tables

DAY = dt.date(2026, 3, 2)


def stored(spark, rows):
    """Made-up rows given as (store_id, day, seq, time, wait)."""
    return spark.createDataFrame(
        [("R", store, "S", time, wait, None, None, None, seq, day)
         for store, day, seq, time, wait in rows], schemas.OBSERVATIONS)


def test_alerts_end_at_low_and_missing_waits_only(spark):
    waits = [(0, 31), (0, 31), (2, 40), (3, 30), (4, 50), (5, None), (6, 99)]
    got = wait_alerts(stored(spark, [(1, DAY, seq, f"{10 + seq}:00", wait)
                                     for seq, wait in waits]))
    assert sorted(tuple(r)[2:] for r in got.collect()) == [
        (0, "10:00", "12:00", 2, 40), (4, "14:00", "14:00", 1, 50),
        (6, "16:00", "16:00", 1, 99)]
    assert wait_alerts(stored(spark, [])).isEmpty()


def test_ramp_weighs_stores_alike(spark):
    rows = [(1, DAY, i, "10:00", 10) for i in range(9)]
    rows += [(2, DAY, 0, "10:00", 20), (2, DAY + dt.timedelta(7), 0, "", 4),
             (3, DAY, 0, "10:00", 99), (1, DAY + dt.timedelta(7), 0, "", None)]
    dates = spark.createDataFrame(
        [(1, DAY), (2, DAY + dt.timedelta(30)), (4, DAY)], schemas.OPEN_DATES)
    got = opening_ramp(stored(spark, rows), dates).collect()
    assert sorted(map(tuple, got)) == [(0, 2, 15.0), (1, 1, 4.0)]


def check_groups(observations, k):
    shapes = {r.store_id: r["shape"] for r in
              daily_shapes(observations).collect()}
    group = {r.store_id: r.group for r in
             queue_groups(observations, k).collect()}
    assert set(group) == set(shapes)
    assert len(set(group.values())) == min(
        k, len({tuple(s) for s in shapes.values()}))
    centres = {g: [sum(c) / len(c) for c in zip(*(
        shapes[s] for s in shapes if group[s] == g))]
        for g in group.values()}
    for s, g in group.items():
        own = math.dist(shapes[s], centres[g])
        assert all(own <= 1.01 * math.dist(shapes[s], c) + 1e-9
                   for c in centres.values())


def test_each_store_is_nearest_to_its_group(spark, data_dir):
    for scale in ("sf0.1", "odd"):
        check_groups(Tables(spark, f"{data_dir}/{scale}").observations, 4)
    rows = [(store, DAY, 0, f"{hour}:00", wait) for store, (hour, wait) in
            enumerate(itertools.product((9, 20), (1, 1, 50)))]
    for k in (3, 6):
        check_groups(stored(spark, rows), k)
    assert queue_groups(stored(spark, [])).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repaired_store_days_pass_the_next_audit(spark, data_dir, scratch,
                                                 scale):
    root = f"{data_dir}/{scale}"
    t = Tables(spark, root)
    result = repair.repair(spark, root, f"{scratch}/store")
    key = ["obs_date", "store_id"]
    done = result.repaired.select(*key).distinct()
    new = read_observations(spark, f"{scratch}/store")
    days = [r[0] for r in done.select("obs_date").distinct().collect()]
    assert days
    before = {tuple(r)[:2]: r.verdict for r in audit.audit_all(
        t.observations.filter(F.col("obs_date").isin(days)),
        t.responses).collect()}
    after = {tuple(r)[:2]: r.verdict for r in
             audit.audit_all(new, t.responses).collect()}
    replaced = {tuple(r) for r in done.collect()}
    assert after == {k: "pass" if k in replaced else v
                     for k, v in before.items()}
    left = t.observations.filter(F.col("obs_date").isin(days)).join(
        done, key, "left_anti")
    assert new.join(done, key, "left_anti").exceptAll(left).isEmpty()


def test_nightly_run_survives_a_refused_refresh(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    result = nightly.run_nightly(
        spark, root, "2026-02-01", "2026-02-07", f"{scratch}/store",
        f"{scratch}/stores", quarantine_target=f"{scratch}/quarantine")
    assert "PartialCatalogError" in result.refresh_error
    rows = result.report.collect()
    assert rows and all(r.tested == r.passed + r.failed for r in rows)
    assert sum(r["rows"] for r in rows) == read_observations(
        spark, f"{scratch}/store").count()
    assert os.path.isdir(f"{scratch}/quarantine")


def test_nightly_run_decodes_answers_once(spark, data_dir, scratch,
                                          monkeypatch):
    root, left = f"{data_dir}/odd", []
    audit_all = audit.audit_all

    def audited(observations, responses, *decoded):
        left.extend(r[0] for r in responses.select("chunk_start").collect())
        return audit_all(observations, responses, *decoded)
    monkeypatch.setattr(audit, "audit_all", audited)
    result = nightly.run_nightly(spark, root, "2026-02-01", "2026-02-07",
                                 f"{scratch}/store", f"{scratch}/stores")
    assert not [day for day in left
                if dt.date(2026, 2, 1) <= day <= dt.date(2026, 2, 7)]
    # Verdicts are those of an audit that decodes everything itself.
    whole = audit_all(result.load.observations, Tables(spark, root).responses)
    expected = {r.obs_date: r["count"] for r in
                whole.groupBy("obs_date").count().collect()}
    assert {r.obs_date: r.tested for r in result.report.collect()
            if r.tested} == expected


def test_archive_with_an_unreadable_day(spark, scratch):
    archive, days = f"{scratch}/archive", [DAY, DAY + dt.timedelta(1)]
    os.makedirs(archive)
    rows = stored(spark, [(7, DAY, 0, "10:00", 5), (7, DAY, 1, "9:00", 6)])
    rows.drop("seq", "obs_date").coalesce(1).write.parquet(f"{scratch}/one")
    part, = (f for f in os.listdir(f"{scratch}/one") if f.endswith("parquet"))
    os.rename(f"{scratch}/one/{part}", f"{archive}/queue_{DAY}.parquet")
    with open(f"{archive}/queue_{days[1]}.parquet", "w") as file:
        file.write("made-up damage")
    at = dt.datetime(2026, 4, 1)
    answers = spark.createDataFrame(
        [(7, day, day, at, 200, '{"times": ["10:00"], "wait_data": [8]}')
         for day in days], schemas.RESPONSES)
    stores = spark.createDataFrame([(7, "S", "R", "A")], schemas.STORES)
    report = daily_files.audit_archive(spark, archive, answers).collect()
    assert sorted(map(tuple, report)) == [(DAY, True, 1, 0, 1),
                                          (days[1], False, 0, 0, 0)]
    got = daily_files.import_archive(spark, archive, answers, stores,
                                     f"{scratch}/store")
    assert [tuple(r) for r in got.unreadable.collect()] == [(days[1], True)]
    written = read_observations(spark, f"{scratch}/store").collect()
    assert sorted((r.obs_date, r.seq, r.wait_data) for r in written) == [
        (DAY, 0, 5), (DAY, 1, 6), (days[1], 0, 8)]
