"""Reports over the stored observations and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline.functions.dates import as_date, yesterday_at
from waitline.operators import (alerts, groups, history_checks, profiles,
                                quality)
from waitline.session import cut_lineage
from waitline.sources import dimensions
from waitline.sources import responses as rsp
from waitline.sources.legacy import read_legacy_files
from waitline.sources.observations import read_observations
from waitline.sources.tables import Tables


def read_observation_range(spark: SparkSession, root: str, start=None,
                           end=None) -> DataFrame:
    """Stored rows with ``start <= obs_date <= end`` (bounds optional)."""
    return read_observations(spark, Tables(spark, root).path("observations"),
                             start, end)


def read_open_dates(spark: SparkSession, root: str) -> DataFrame:
    """One earliest opening date per store, the minimum of its rows."""
    return dimensions.open_dates(Tables(spark, root).open_dates_raw)


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return profiles.daily_summary(Tables(spark, root).observations)


def store_day_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.store_day_profile(Tables(spark, root).observations)


def region_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    return profiles.region_daily_rollup(Tables(spark, root).observations)


def hourly_wait_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.hourly_wait_profile(Tables(spark, root).observations)


def wait_estimate_error(spark: SparkSession, root: str) -> DataFrame:
    return profiles.wait_estimate_error(Tables(spark, root).observations)


def region_store_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiles.region_store_counts(Tables(spark, root).stores)


def top_wait_stores(spark: SparkSession, root: str, k: int = 10
                    ) -> DataFrame:
    return profiles.top_wait_stores(Tables(spark, root).observations, k)


def daily_wait_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return profiles.daily_wait_percentiles(Tables(spark, root).observations)


def approx_distinct_stores_per_day(spark: SparkSession, root: str
                                   ) -> DataFrame:
    return profiles.approx_distinct_stores_per_day(
        Tables(spark, root).observations)


def approx_wait_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return profiles.approx_wait_quantiles(Tables(spark, root).observations)


def metric_null_rates(spark: SparkSession, root: str) -> DataFrame:
    return profiles.metric_null_rates(Tables(spark, root).observations)


def stored_day_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.stored_day_gaps(Tables(spark, root).observations)


def data_freshness(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Lag of each dimension store behind ``as_of`` (default: yesterday at
    UTC+8)."""
    t = Tables(spark, root)
    day = as_date(as_of) if as_of is not None else yesterday_at(8)
    return quality.data_freshness(t.stores, t.observations, day)


def intraday_gaps(spark: SparkSession, root: str, max_minutes: int = 30
                  ) -> DataFrame:
    return quality.intraday_gaps(Tables(spark, root).observations,
                                 max_minutes)


def sampling_interval(spark: SparkSession, root: str) -> DataFrame:
    return quality.sampling_interval(Tables(spark, root).observations)


def store_activity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.store_activity(t.stores, t.observations,
                                  dimensions.open_dates(t.open_dates_raw))


def duplicate_keys_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_keys_report(Tables(spark, root).observations)


def store_name_history(spark: SparkSession, root: str) -> DataFrame:
    return quality.store_name_history(Tables(spark, root).observations)


def orphan_observations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.orphan_observations(t.observations, t.stores)


def dimension_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.dimension_conflicts(Tables(spark, root).stores)


def open_date_consistency(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.open_date_consistency(
        t.observations, dimensions.open_dates(t.open_dates_raw))


def stored_store_days(spark: SparkSession, root: str,
                      with_identity: bool = False) -> DataFrame:
    """Distinct stores per stored day, by id or by id, name and region."""
    obs = Tables(spark, root).observations
    if with_identity:
        return obs.select("obs_date", "store_id", "store_name",
                          "region").distinct()
    return (obs.select("obs_date", "store_id").distinct()
            .select("obs_date", "store_id",
                    F.lit(None).cast("string").alias("store_name"),
                    F.lit(None).cast("string").alias("region")))


# Reports over the landed responses.

def response_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.response_status_summary(
        rsp.labelled(Tables(spark, root).responses))


def landing_delay(spark: SparkSession, root: str) -> DataFrame:
    return quality.landing_delay(rsp.labelled(Tables(spark, root).responses))


def unmatched_responses(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.unmatched_responses(rsp.labelled(t.responses), t.stores)


def time_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.time_parse_failures(t.observations,
                                       rsp.labelled(t.responses))


def refetch_changes(spark: SparkSession, root: str) -> DataFrame:
    return quality.refetch_changes(Tables(spark, root).responses)


def rollover_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    from waitline.operators.samples import dated_samples
    latest = rsp.labelled(rsp.latest_responses(Tables(spark, root).responses))
    return quality.rollover_diagnostics(dated_samples(latest))


def unloaded_responses(spark: SparkSession, root: str) -> DataFrame:
    """Usable one-day responses of dimension stores with no stored rows on
    that day: the backlog a daily load would fill."""
    t = Tables(spark, root)
    latest = rsp.labelled(rsp.latest_responses(rsp.one_day(t.responses)))
    data = latest.filter(F.col("label") == F.lit(rsp.DATA))
    stored = (t.observations.select("store_id",
                                    F.col("obs_date").alias("chunk_start"))
              .distinct())
    return (data.join(t.stores.select("store_id"), "store_id", "left_semi")
            .join(stored, ["store_id", "chunk_start"], "left_anti")
            .select("store_id", "chunk_start", "fetched_at", "n_times"))


def wait_forecast(spark: SparkSession, root: str, horizon_days: int = 7
                  ) -> DataFrame:
    """Predicted waits per store, clock slot and each of the next
    ``horizon_days`` days after the last stored day."""
    from waitline.operators import forecast
    obs = Tables(spark, root).observations
    last = obs.agg(F.max("obs_date")).first()[0]
    return forecast.forecast(obs, last, horizon_days)



def store_day_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Stored store-days against the store's usual sample count."""
    return quality.store_day_completeness(Tables(spark, root).observations)


def forecast_accuracy(spark: SparkSession, root: str, holdout_days: int = 7
                      ) -> DataFrame:
    """Per store, held-out error of the wait forecast on the last stored
    week, beside the recent-slot baseline."""
    from waitline.operators import forecast
    return forecast.held_out_accuracy(Tables(spark, root).observations,
                                      holdout_days)


def wait_alerts(spark: SparkSession, root: str,
                threshold: int = alerts.WAIT_LIMIT) -> DataFrame:
    return alerts.wait_alerts(Tables(spark, root).observations, threshold)


def opening_ramp(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return profiles.opening_ramp(t.observations,
                                 dimensions.open_dates(t.open_dates_raw))


def store_queue_groups(spark: SparkSession, root: str, k: int = 4
                       ) -> DataFrame:
    return groups.queue_groups(Tables(spark, root).observations, k)


def busy_day_index(spark: SparkSession, root: str) -> DataFrame:
    return profiles.busy_day_index(Tables(spark, root).observations)


def _latest_labelled(t: Tables) -> DataFrame:
    """Latest responses, decoded once for the branches that read them."""
    return cut_lineage(rsp.labelled(rsp.latest_responses(t.responses)),
                       "latest")


def gap_causes(spark: SparkSession, root: str) -> DataFrame:
    """Per missing store-day, why it is missing."""
    t = Tables(spark, root)
    return history_checks.gap_causes(t.observations, _latest_labelled(t),
                                     read_legacy_files(t.legacy_files))


def history_date_check(spark: SparkSession, root: str) -> DataFrame:
    """Backfilled days against the one-day answers that match them."""
    return history_checks.history_date_check(
        _latest_labelled(Tables(spark, root)))
