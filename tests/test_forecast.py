"""Held-out accuracy of the wait forecast."""

import datetime as dt

from pyspark.sql import functions as F

from waitline.operators import forecast
from waitline.sources.tables import Tables


def test_forecast_beats_naive_baselines_on_held_out_days(spark, data_dir):
    obs = Tables(spark, f"{data_dir}/sf0.01").observations
    rows = forecast.training_rows(obs)
    cut = rows.agg(F.max("day")).first()[0] - 14
    train = rows.filter(F.col("day") <= cut)
    test = rows.filter(F.col("day") > cut)
    model = forecast.fit(train)
    pred = model.predict(test)
    base = train.groupBy("store_id").agg(
        (F.sum(F.col("wait") * F.col("n")) / F.sum("n")).alias("b"))
    err = pred.join(base, "store_id").agg(
        F.avg(F.abs(F.col("prediction") - F.col("wait"))).alias("model"),
        F.avg(F.abs(F.col("b") - F.col("wait"))).alias("store_mean"),
        F.avg(F.abs(F.col("recent_slot") - F.col("wait"))).alias("recent"),
    ).first()
    assert err.model < err.store_mean
    assert err.model < err.recent


def test_forecast_covers_coming_days_only(spark, data_dir):
    obs = Tables(spark, f"{data_dir}/sf0.01").observations
    last = obs.agg(F.max("obs_date")).first()[0]
    out = forecast.forecast(obs, last, horizon_days=3)
    days = {r[0] for r in out.select("forecast_date").distinct().collect()}
    assert days <= {last + dt.timedelta(days=i) for i in (1, 2, 3)}
    assert out.filter(F.col("predicted_wait") < 0).count() == 0
    assert out.select("store_id", "forecast_date", "slot_start").distinct() \
        .count() == out.count()


def test_held_out_accuracy_per_store(spark, data_dir):
    obs = Tables(spark, f"{data_dir}/sf0.01").observations
    acc = forecast.held_out_accuracy(obs, 7).collect()
    assert acc and all(r.mae >= 0 and r.baseline_mae >= 0 for r in acc)
    rows = forecast.training_rows(obs)
    last = rows.agg(F.max("day")).first()[0]
    held = rows.filter(F.col("day") > last - 7).count()
    assert sum(r.cells for r in acc) == held
    total = sum(r.mae * r.cells for r in acc)
    base = sum(r.baseline_mae * r.cells for r in acc)
    assert total < base


def test_nothing_stored_gives_no_forecast(spark, data_dir):
    from waitline.operators import forecast
    from waitline.sources.tables import Tables
    stored = Tables(spark, f"{data_dir}/sf0.001").observations
    usual = forecast.forecast(stored, stored.agg({"obs_date": "max"}).first()[0])
    for day in (None, stored.first().obs_date):
        empty = forecast.forecast(stored.limit(0), day)
        assert empty.count() == 0
        assert empty.dtypes == usual.dtypes


def test_features_are_trailing_means_and_computed_once(spark):
    first = dt.date(2025, 1, 6)
    obs = spark.createDataFrame(
        [("r", 1, "s", clock, wait + day, first + dt.timedelta(days=day))
         for day in range(9) for clock, wait in (("10:00", 10), ("11:00", 30))],
        "region string, store_id long, store_name string, time string, "
        "wait_data long, obs_date date")
    rows = forecast.training_rows(obs)
    # Read back from where they were written, for a fit reads them repeatedly.
    assert rows.inputFiles()
    last = rows.orderBy(F.desc("day"), "slot").first()
    assert (last.slot, last.wait) == (40, 18)
    assert last.weekday_profile == 11   # a week before
    assert last.recent_slot == 14       # days 1 to 7
    assert last.store_level == 24       # both slots of these days
