"""Forecasting each store's wait by clock slot, weekday and recent history.

Samples are averaged per store, day and 15-minute clock slot.  For a target
day the features are trailing means that use only earlier days:

* ``weekday_profile`` - the slot's mean on the same weekday over 4 weeks,
* ``recent_slot``     - the slot's mean over the last 7 days,
* ``store_level``     - the store's mean over all slots of the last 7 days.

A linear model (Spark MLlib, trained on the cluster) learns how much each
feature counts.  Forecasts for coming days reuse the same features computed
as of the last stored day.  Trailing means are range windows over each
store-slot's daily series, so a window never spans more than one store.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitline.functions.clock import clock_minutes
from waitline.session import cut_lineage

SLOT_MINUTES = 15
FEATURES = ["weekday_profile", "recent_slot", "store_level"]
FORECAST = ("store_id long, forecast_date date, weekday int, slot_start string, "
            "predicted_wait double, " + ", ".join(f"{f} double"
                                                  for f in FEATURES))
_EPOCH = "1970-01-01"


def slot_means(observations: DataFrame) -> DataFrame:
    """Mean wait per store, day and clock slot (readable clocks only)."""
    m = clock_minutes("time")
    slot = F.floor(F.pmod(m, F.lit(24 * 60)) / SLOT_MINUTES).cast("int")
    return (observations
            .filter(F.col("wait_data").isNotNull() & (m != -1))
            .groupBy("store_id", "obs_date", slot.alias("slot"))
            .agg(F.avg("wait_data").alias("wait"),
                 F.count(F.lit(1)).alias("n"))
            .withColumn("day", F.datediff("obs_date", F.lit(_EPOCH)))
            .withColumn("weekday", (F.weekday("obs_date") + 1).cast("int")))


def _trailing(cells: DataFrame) -> DataFrame:
    """Attach the trailing-mean features for each row's own day.

    All windows run over rows arranged by store, so the rows move once.
    """
    weighted = F.col("wait") * F.col("n")

    def mean(days, *keys):
        frame = (Window.partitionBy("store_id", *keys).orderBy("day")
                 .rangeBetween(-days, -1))
        return F.sum(weighted).over(frame) / F.sum("n").over(frame)
    return (cells.repartition("store_id")
            .withColumn("store_level", mean(7))
            .withColumn("recent_slot", mean(7, "slot"))
            .withColumn("weekday_profile", mean(28, "slot", "weekday")))


def _complete(cells: DataFrame) -> DataFrame:
    """Slot means with all their features, written once: a fit reads its rows
    several times."""
    rows = _trailing(cells).dropna(subset=["store_id", "day", *FEATURES])
    return cut_lineage(rows.select("store_id", "day", "slot", "wait", "n",
                                   *FEATURES), "features")


def training_rows(observations: DataFrame) -> DataFrame:
    """Store-day-slot means with their trailing features (complete rows)."""
    return _complete(slot_means(observations))


@dataclasses.dataclass
class WaitModel:
    model: LinearRegressionModel

    def predict(self, rows: DataFrame) -> DataFrame:
        assembled = VectorAssembler(inputCols=FEATURES,
                                    outputCol="features").transform(rows)
        return (self.model.transform(assembled)
                .withColumn("prediction", F.greatest(F.col("prediction"),
                                                     F.lit(0.0)))
                .drop("features"))


def fit(train: DataFrame, reg_param: float = 0.0) -> WaitModel:
    """Fit the blend of the features by least squares, weighting each
    store-day-slot mean by its sample count."""
    assembled = VectorAssembler(inputCols=FEATURES,
                                outputCol="features").transform(train)
    lr = LinearRegression(featuresCol="features", labelCol="wait",
                          weightCol="n", regParam=reg_param,
                          solver="normal")
    return WaitModel(lr.fit(assembled.withColumn("n", F.col("n")
                                                 .cast("double"))))


def features_as_of(observations: DataFrame, as_of: dt.date,
                   horizon_days: int) -> DataFrame:
    """Features for each store, slot and coming day after ``as_of``."""
    return _coming(slot_means(observations.filter(
        F.col("obs_date") <= F.lit(as_of))), as_of, horizon_days)


def _coming(cells: DataFrame, as_of: dt.date, horizon_days: int
            ) -> DataFrame:
    last = F.datediff(F.lit(as_of), F.lit(_EPOCH))
    weighted = F.col("wait") * F.col("n")

    def mean_since(days, *keys):
        recent = cells.filter(F.col("day") > last - days)
        return recent.groupBy("store_id", *keys).agg(
            (F.sum(weighted) / F.sum("n")).alias("v"))
    profile = mean_since(28, "slot", "weekday").withColumnRenamed(
        "v", "weekday_profile")
    slot = mean_since(7, "slot").withColumnRenamed("v", "recent_slot")
    level = mean_since(7).withColumnRenamed("v", "store_level")
    coming = F.sequence(F.lit(as_of + dt.timedelta(days=1)),
                        F.lit(as_of + dt.timedelta(days=horizon_days)))
    grid = (slot.select("store_id", "slot", "recent_slot",
                        F.explode(coming).alias("forecast_date"))
            .withColumn("weekday",
                        (F.weekday("forecast_date") + 1).cast("int")))
    return (grid.join(profile, ["store_id", "slot", "weekday"], "inner")
            .join(level, "store_id", "inner"))


def forecast(observations: DataFrame, as_of: dt.date | None,
             horizon_days: int = 7, model: WaitModel | None = None
             ) -> DataFrame:
    """Predicted wait per store, coming day and clock slot; no rows where no
    waits are stored to learn from (``as_of`` may then be None)."""
    # Written once: the fit and the features of coming days both read them.
    cells = cut_lineage(slot_means(observations.filter(
        F.col("obs_date") <= F.lit(as_of))), "slots")
    if model is None:
        rows = _complete(cells)
        if as_of is None or rows.isEmpty():
            return observations.sparkSession.createDataFrame([], FORECAST)
        model = fit(rows)
    rows = model.predict(_coming(cells, as_of, horizon_days))
    minutes = F.col("slot") * SLOT_MINUTES
    slot_text = F.format_string("%02d:%02d", (minutes / 60).cast("int"),
                                (minutes % 60).cast("int"))
    return rows.select("store_id", "forecast_date", "weekday",
                       slot_text.alias("slot_start"),
                       F.col("prediction").alias("predicted_wait"),
                       *FEATURES)


def held_out_accuracy(observations: DataFrame, holdout_days: int = 7
                      ) -> DataFrame:
    """Per store, one-day-ahead error of a model fitted on all but the last
    ``holdout_days`` stored days, measured on those days.

    ``mae`` and ``bias`` are the model's, ``baseline_mae`` that of the
    recent-slot mean alone, all weighted by samples per cell.
    """
    rows = training_rows(observations)
    cut = rows.agg(F.max("day")).first()[0]
    if cut is None:
        return rows.limit(0).select(
            "store_id", F.lit(0).cast("bigint").alias("cells"),
            *[F.lit(None).cast("double").alias(c)
              for c in ("mae", "bias", "baseline_mae")])
    cut -= holdout_days
    model = fit(rows.filter(F.col("day") <= cut))
    pred = model.predict(rows.filter(F.col("day") > cut))
    n = F.col("n")

    def weighted(x):
        return F.sum(x * n) / F.sum(n)
    err = F.col("prediction") - F.col("wait")
    return (pred.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("cells"),
                 weighted(F.abs(err)).alias("mae"),
                 weighted(err).alias("bias"),
                 weighted(F.abs(F.col("recent_slot") - F.col("wait")))
                 .alias("baseline_mae")))
