"""Hourly bus congestion forecast per zone.

Predictors are grouped statistics of the training period (zone x hour of day,
split by weekday/weekend, means and medians), each falling back to coarser
groups where a zone lacks history. Which predictor to use is decided on a
validation window at the end of the training period (the last week before the
cut-off), scored by mean absolute error, with the plain zone x hour-of-day mean
as one of the candidates. The chosen predictor is then refitted on the whole
training period. Test values are never read before prediction.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.timefmt import parse_instant
from zonecast.plans.arrivals import ntz_literal
from zonecast.plans.hourly_stats import hourly_facts_upsert

TRAIN_END = "2026-07-08 00:00:00"
VALIDATION_DAYS = 7
BUS_RANGE = (3.0, 5.0)
BASELINE = "zone_hour_mean"
# Pseudo-count pulling a zone-hour mean toward the additive zone + hour estimate.
SHRINK = 5.0


def _features(df: DataFrame) -> DataFrame:
    dow = F.dayofweek("hour_at")
    return df.withColumn("hour", F.hour("hour_at")).withColumn(
        "day_type", F.when(dow.isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday")))


def bus_observations(facts: DataFrame) -> DataFrame:
    """Current (latest-load) bus values with a zone code, with calendar features."""
    cur = hourly_facts_upsert(facts).where(F.col("admin_dong_code").isNotNull()
                                           & F.col("bus_congestion_avg").isNotNull())
    return _features(cur.select("admin_dong_code", "hour_at", F.col("bus_congestion_avg").alias("y")))


def _median() -> Column:
    """Median from a bounded-size quantile sketch (groups such as 'all zones at
    08:00' grow with the data, so an exact median would hold all their values)."""
    return F.percentile_approx("y", 0.5, 10_000)


def _fit(train: DataFrame) -> dict[str, tuple[list[str], DataFrame]]:
    """Grouped statistics of the training rows, keyed by their grouping columns."""
    def stats(keys: list[str], prefix: str) -> tuple[list[str], DataFrame]:
        return keys, train.groupBy(*keys).agg(F.avg("y").alias(f"{prefix}_mean"), _median().alias(f"{prefix}_median"))
    zh = train.groupBy("admin_dong_code", "hour").agg(F.avg("y").alias("zh_mean"), _median().alias("zh_median"),
                                                      F.count(F.lit(1)).alias("zh_n"))
    overall = train.agg(F.avg("y").alias("_all"))
    zone = (train.groupBy("admin_dong_code").agg(F.avg("y").alias("_z")).withColumn("_k", F.lit(1))
            .join(F.broadcast(overall.withColumn("_k", F.lit(1))), "_k")
            .select("admin_dong_code", F.col("_z").alias("zone_mean"), (F.col("_z") - F.col("_all")).alias("zone_offset")))
    return {
        "zh": (["admin_dong_code", "hour"], zh),
        "zone": (["admin_dong_code"], zone),
        "all": ([], overall.withColumnRenamed("_all", "all_mean")),
        "zhd": stats(["admin_dong_code", "hour", "day_type"], "zhd"),
        "h": stats(["hour"], "h"),
        "hd": stats(["hour", "day_type"], "hd"),
    }


def _candidates() -> dict[str, Column]:
    zh_mean = F.coalesce("zh_mean", "h_mean")
    zh_median = F.coalesce("zh_median", "h_median")
    zhd_mean = F.coalesce("zhd_mean", "zh_mean", "hd_mean", "h_mean")
    zhd_median = F.coalesce("zhd_median", "zh_median", "hd_median", "h_median")
    additive = F.col("h_mean") + F.coalesce("zone_offset", F.lit(0.0))
    n = F.coalesce("zh_n", F.lit(0)).cast("double")
    return {
        BASELINE: zh_mean,
        "zone_plus_hour": additive,
        "shrunk_zone_hour": (n * F.coalesce("zh_mean", additive) + SHRINK * additive) / (n + SHRINK),
        "zone_hour_median": zh_median,
        "zone_hour_daytype_mean": zhd_mean,
        "zone_hour_daytype_median": zhd_median,
        "blend_daytype_mean": (zhd_mean + zh_mean) / 2,
        "blend_daytype_median": (zhd_median + zh_median) / 2,
    }


def _predict(fitted: dict[str, tuple[list[str], DataFrame]], rows: DataFrame) -> DataFrame:
    out = rows
    for keys, table in fitted.values():
        out = out.join(table, keys, "left") if keys else out.crossJoin(F.broadcast(table))  # one row
    lo, hi = BUS_RANGE

    def bounded(c: Column) -> Column:
        """An hour without training rows gets its zone's mean, a new zone the overall one."""
        known = F.coalesce(c, "zone_mean", "all_mean")
        return F.when(known.isNotNull(), F.least(F.greatest(known, F.lit(lo)), F.lit(hi)))

    return out.select(*rows.columns, *[bounded(c).alias(n) for n, c in _candidates().items()])


def choose_predictor(obs: DataFrame, train_end: datetime, validation_days: int = VALIDATION_DAYS) -> str:
    """Name of the candidate with the smallest validation error (baseline on ties)."""
    cut = train_end - timedelta(days=validation_days)
    early = obs.where(F.col("hour_at") < ntz_literal(cut))
    valid = obs.where((F.col("hour_at") >= ntz_literal(cut)) & (F.col("hour_at") < ntz_literal(train_end)))
    scored = _predict(_fit(early), valid)
    names = list(_candidates())
    row = scored.agg(*[F.avg(F.abs(F.col(n) - F.col("y"))).alias(n) for n in names]).first()
    errors = {n: row[n] for n in names if row[n] is not None}
    if not errors:
        return BASELINE
    best = min(errors, key=lambda n: (errors[n], n != BASELINE))
    return best if errors[best] < errors.get(BASELINE, float("inf")) else BASELINE


def bus_congestion_forecast(facts: DataFrame, train_end: str | datetime = TRAIN_END) -> DataFrame:
    """Predicted bus congestion for every test (zone, hour) after ``train_end``."""
    end = parse_instant(train_end)
    obs = bus_observations(facts)
    train = obs.where(F.col("hour_at") < ntz_literal(end))
    test = obs.where(F.col("hour_at") >= ntz_literal(end)).drop("y")
    name = choose_predictor(obs, end)
    scored = _predict(_fit(train), test)
    return scored.select("admin_dong_code", "hour_at", F.col(name).cast("double").alias("predicted"))


def forecast_errors(facts: DataFrame, train_end: str | datetime = TRAIN_END) -> dict[str, float]:
    """Mean absolute error of the forecast and of the baseline over the test rows."""
    end = parse_instant(train_end)
    obs = bus_observations(facts)
    test = obs.where(F.col("hour_at") >= ntz_literal(end))
    pred = bus_congestion_forecast(facts, end)
    base = _predict(_fit(obs.where(F.col("hour_at") < ntz_literal(end))), test.drop("y"))
    j = (test.join(pred, ["admin_dong_code", "hour_at"])
         .join(base.select("admin_dong_code", "hour_at", F.col(BASELINE).alias("_base")), ["admin_dong_code", "hour_at"]))
    r = j.agg(F.avg(F.abs(F.col("predicted") - F.col("y"))).alias("model"),
              F.avg(F.abs(F.col("_base") - F.col("y"))).alias("baseline")).first()
    return {"model": r["model"], "baseline": r["baseline"]}
