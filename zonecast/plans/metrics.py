"""The three hourly metrics and the zone-hour aggregates every profile builds on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.rounding import round_half_even

# (short name, value column, readings-count column) of each hourly metric.
METRICS = [
    ("bus", "bus_congestion_avg", "bus_obs_cnt"),
    ("subway", "subway_wait_avg_s", "subway_obs_cnt"),
    ("parking", "parking_occupancy_avg", "parking_obs_cnt"),
]
PROFILE_PLACES = 3


def zoned(facts: DataFrame) -> DataFrame:
    """Facts with a zone code, plus ``code`` and wall-clock ``hour`` columns.

    A row without ``hour_at`` has no hour slot and is left out.
    """
    return (facts.where(F.col("admin_dong_code").isNotNull() & F.col("hour_at").isNotNull())
            .withColumn("code", F.col("admin_dong_code"))
            .withColumn("hour", F.hour("hour_at").cast("int")))


def zone_hour_aggregates(facts: DataFrame) -> DataFrame:
    """Unrounded mean and non-null count of each metric per (code, hour).

    Every row counts once: repeats and restatements are not collapsed, so each
    value is an unweighted mean of the hourly values. One partial + final hash
    aggregate computes all six figures in a single pass.
    """
    aggs = []
    for name, col, _ in METRICS:
        aggs += [F.avg(col).alias(name), F.count(col).alias(f"{name}_days")]
    return zoned(facts).groupBy("code", "hour").agg(*aggs)


def rounded_means(agg: DataFrame, places: int = PROFILE_PLACES) -> DataFrame:
    return agg.select("code", "hour", *[round_half_even(n, places).alias(n) for n, _, _ in METRICS],
                      *[f"{n}_days" for n, _, _ in METRICS])


def zone_hour_means(facts: DataFrame, places: int = PROFILE_PLACES) -> DataFrame:
    """Zone x hour-of-day day-averages (rounded) and observation counts."""
    return rounded_means(zone_hour_aggregates(facts), places)
