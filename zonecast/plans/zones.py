"""Zone-level views beyond the published profile: splits, rankings, weights,
robust statistics, anomalies, district roll-ups and coverage checks.

Every view that counts rows follows the profile's rule: rows without a zone
code are ignored and every other row counts once, repeats and restatements
included.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.plans.metrics import METRICS, zone_hour_aggregates, zone_hour_means, zoned
from zonecast.plans.profile import ZONE_HOUR_MEANS_SQL, zone_dimension_dedup


def _metric_stack(df: DataFrame, keys: list[str]) -> DataFrame:
    """Unpivot the three metrics into (keys..., metric, value, count)."""
    items = [F.struct(F.lit(n).alias("metric"), F.col(v).alias("value"), F.col(c).alias("cnt"))
             for n, v, c in METRICS]
    return df.select(*keys, F.explode(F.array(*items)).alias("_s")).select(*keys, "_s.*")


def weekday_weekend_profile(facts: DataFrame) -> DataFrame:
    """Unrounded hour-of-day day-averages per zone, split into weekdays and weekends."""
    dow = F.dayofweek("hour_at")  # 1 = Sunday, 7 = Saturday
    z = zoned(facts).withColumn("day_type", F.when(dow.isin(1, 7), "weekend").otherwise("weekday"))
    aggs = []
    for n, v, _ in METRICS:
        aggs += [F.avg(v).alias(n), F.count(v).alias(f"{n}_days")]
    return z.groupBy("code", "day_type", "hour").agg(*aggs).select(
        "code", "day_type", "hour", *[n for n, _, _ in METRICS], *[f"{n}_days" for n, _, _ in METRICS])


def zone_daily_metrics(facts: DataFrame) -> DataFrame:
    """Daily mean of each metric per zone and the number of hourly values behind it."""
    z = zoned(facts).withColumn("day", F.to_date("hour_at"))
    aggs = []
    for n, v, _ in METRICS:
        aggs += [F.avg(v).alias(n), F.count(v).alias(f"{n}_n")]
    return z.groupBy("code", "day").agg(*aggs).select(
        "code", "day", *[n for n, _, _ in METRICS], *[f"{n}_n" for n, _, _ in METRICS])


def zone_hour_obs_mean(facts: DataFrame) -> DataFrame:
    """Mean number of readings behind each hourly value per zone and hour of day."""
    return zoned(facts).groupBy("code", "hour").agg(*[F.avg(c).alias(f"{n}_obs_mean") for n, _, c in METRICS])


def zone_hour_weighted_means(facts: DataFrame) -> DataFrame:
    """Reading-weighted and plain hour-of-day means per zone."""
    aggs = []
    for n, v, c in METRICS:
        ok = F.col(v).isNotNull() & F.col(c).isNotNull() & (F.col(c) > 0)
        num = F.sum(F.when(ok, F.col(v) * F.col(c)))
        den = F.sum(F.when(ok, F.col(c)))
        aggs += [(num / den).alias(f"{n}_weighted"), F.avg(v).alias(f"{n}_plain")]
    return zoned(facts).groupBy("code", "hour").agg(*aggs)


def zone_hour_median_approx(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median (a value present in the data) and exact count per metric."""
    aggs = []
    for n, v, _ in METRICS:
        aggs += [F.percentile_approx(v, 0.5, accuracy).alias(f"{n}_median"), F.count(v).alias(f"{n}_n")]
    return zoned(facts).groupBy("code", "hour").agg(*aggs)


def _peaks(agg: DataFrame) -> DataFrame:
    """Per zone and metric of a zone-hour table: greatest and smallest value with their hours; ties go to the smallest hour."""
    items = [F.struct(F.lit(n).alias("metric"), F.col(n).alias("value")) for n, _, _ in METRICS]
    stacked = (agg.select("code", "hour", F.explode(F.array(*items)).alias("_s"))
               .select("code", "hour", "_s.*").where(F.col("value").isNotNull()))
    peak = F.max(F.struct(F.col("value"), (-F.col("hour")).alias("_nh")))
    low = F.min(F.struct(F.col("value"), F.col("hour")))
    return stacked.groupBy("code", "metric").agg(peak.alias("_p"), low.alias("_l"), F.count(F.lit(1)).alias("hours")) \
        .select("code", "metric", (-F.col("_p._nh")).cast("int").alias("peak_hour"), F.col("_p.value").alias("peak_value"),
                F.col("_l.hour").cast("int").alias("low_hour"), F.col("_l.value").alias("low_value"), "hours")


def zone_peak_hour(facts: DataFrame) -> DataFrame:
    """Per zone and metric: the hours with the greatest and smallest day-average."""
    return _peaks(zone_hour_aggregates(facts))


def zone_peak_hour_rounded(facts: DataFrame) -> DataFrame:
    """Peak and lowest hour as a reader of the published profile sees them: compared after rounding."""
    return _peaks(zone_hour_means(facts))


def profile_period_change(facts: DataFrame, period_1: tuple[date, date] = (date(2026, 6, 15), date(2026, 6, 30)),
                          period_2: tuple[date, date] = (date(2026, 6, 30), date(2026, 7, 15))) -> DataFrame:
    """Hour-of-day means per zone and metric in two half-open periods, and their change.

    The periods may overlap; a row in both counts in both.
    """
    def within(p: tuple[date, date]) -> Column:
        return (F.col("hour_at") >= F.lit(p[0]).cast("timestamp_ntz")) & (F.col("hour_at") < F.lit(p[1]).cast("timestamp_ntz"))

    z = zoned(facts.where(within(period_1) | within(period_2)))
    s = _metric_stack(z.withColumns({"_in_1": within(period_1), "_in_2": within(period_2)}), ["code", "hour", "_in_1", "_in_2"])
    v1, v2 = F.when(F.col("_in_1"), F.col("value")), F.when(F.col("_in_2"), F.col("value"))
    g = s.groupBy("code", "hour", "metric").agg(F.avg(v1).alias("mean_1"), F.avg(v2).alias("mean_2"),
                                                F.count(v1).alias("n_1"), F.count(v2).alias("n_2"))
    return (g.where((F.col("n_1") + F.col("n_2")) > 0)
            .withColumn("delta", F.col("mean_2") - F.col("mean_1")))


def parking_anomalies(facts: DataFrame, min_values: int = 5, z_limit: float = 3.0) -> DataFrame:
    """Hourly parking values more than ``z_limit`` standard deviations from their zone-hour mean."""
    z = zoned(facts).where(F.col("parking_occupancy_avg").isNotNull())
    stats = z.groupBy("code", "hour").agg(F.avg("parking_occupancy_avg").alias("group_mean"),
                                          F.stddev_pop("parking_occupancy_avg").alias("group_std"),
                                          F.count(F.lit(1)).alias("_n"))
    stats = stats.where((F.col("_n") >= min_values) & (F.col("group_std") > 0))
    j = z.join(stats, ["code", "hour"])
    dev = F.col("parking_occupancy_avg") - F.col("group_mean")
    return (j.where(F.abs(dev) > z_limit * F.col("group_std"))
            .select("admin_dong_code", "hour_at", "loaded_at", "parking_occupancy_avg", "group_mean", "group_std",
                    (dev / F.col("group_std")).alias("z")))


def district_hour_profile(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """District x hour-of-day means of the zones' unrounded day-averages."""
    agg = zone_hour_aggregates(facts)
    names = zone_dimension_dedup(dim).select("code", F.col("gu").alias("_gu"))
    j = agg.join(names, "code", "left").withColumn("gu", F.coalesce("_gu", F.lit("")))
    aggs = []
    for n, _, _ in METRICS:
        aggs += [F.avg(n).alias(n), F.count(n).alias(f"{n}_zones")]
    return j.groupBy("gu", "hour").agg(*aggs).select(
        "gu", "hour", *[n for n, _, _ in METRICS], *[f"{n}_zones" for n, _, _ in METRICS])


def zone_name_conflicts(dim: DataFrame) -> DataFrame:
    """Codes with more than one distinct (name, district) pair, and the pair the profile uses."""
    pair = F.struct("admin_dong", "gu")
    g = dim.groupBy(F.col("admin_dong_code").alias("code")).agg(
        F.count_distinct(pair).alias("variants"), F.max(pair).alias("_c"))
    return (g.where(F.col("variants") > 1)
            .select("code", "variants", F.col("_c.admin_dong").alias("chosen_name"), F.col("_c.gu").alias("chosen_gu")))


def zone_coverage_report(facts: DataFrame, dim: DataFrame, boundaries: DataFrame) -> DataFrame:
    """For every code seen anywhere: fact rows, dimension rows, shapes and null shapes."""
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    c = F.col("admin_dong_code")
    parts = [
        facts.where(c.isNotNull()).select(c.alias("code"), one.alias("f"), zero.alias("d"), zero.alias("s"), zero.alias("n")),
        dim.where(c.isNotNull()).select(c.alias("code"), zero.alias("f"), one.alias("d"), zero.alias("s"), zero.alias("n")),
        boundaries.where(c.isNotNull()).select(
            c.alias("code"), zero.alias("f"), zero.alias("d"),
            F.when(F.col("boundary_wkt").isNotNull(), one).otherwise(zero).alias("s"),
            F.when(F.col("boundary_wkt").isNull(), one).otherwise(zero).alias("n")),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.groupBy("code").agg(F.sum("f").alias("fact_rows"), F.sum("d").alias("dim_rows"),
                                 F.sum("s").alias("shapes"), F.sum("n").alias("null_shapes"))


def choropleth_hour_layer(facts: DataFrame, boundaries: DataFrame, hour: int = 8) -> DataFrame:
    """Each zone with a usable shape and its rounded profile values at ``hour``."""
    if not 0 <= int(hour) <= 23:
        raise ValueError("hour must be 0-23")
    shaped = (boundaries.where(F.col("admin_dong_code").isNotNull() & F.col("boundary_wkt").isNotNull())
              .select(F.col("admin_dong_code").alias("code")).distinct())
    at = zone_hour_means(facts.where(F.hour("hour_at") == int(hour))).drop("hour")
    j = shaped.join(at, "code", "left")
    return j.select("code", *[n for n, _, _ in METRICS],
                    *[F.coalesce(f"{n}_days", F.lit(0)).cast("bigint").alias(f"{n}_days") for n, _, _ in METRICS])


def boundary_name_mismatch(dim: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Boundary rows whose name or district differs from the dimension's chosen pair."""
    names = zone_dimension_dedup(dim).select("code", "name", "gu")
    b = boundaries.where(F.col("admin_dong_code").isNotNull()).select(
        F.col("admin_dong_code").alias("code"), "dong", "sigungu")
    j = b.join(names, "code")
    return j.where(~F.col("dong").eqNullSafe(F.col("name")) | ~F.col("sigungu").eqNullSafe(F.col("gu"))) \
        .select("code", "dong", "sigungu", "name", "gu")


def _means_sql(keys: str, extra: str = "", where: str = "") -> str:
    cols = ", ".join(f"avg({v}) as {n}" for n, v, _ in METRICS)
    cnts = ", ".join(f"count({v}) as {n}_days" for n, v, _ in METRICS)
    return (f"select {keys}, {cols}, {cnts} from (select *, admin_dong_code as code, "
            f"cast(hour(hour_at) as integer) as hour{extra} from transit_dong_hourly "
            f"where admin_dong_code is not null {where}) z group by all")


# DuckDB statement of the weekday/weekend split profile.
WEEKDAY_WEEKEND_PROFILE_SQL = _means_sql(
    "code, day_type, hour", ", case when dayofweek(hour_at) in (0, 6) then 'weekend' else 'weekday' end as day_type")

# DuckDB statement of the daily zone means.
ZONE_DAILY_METRICS_SQL = (_means_sql("code, day", ", cast(hour_at as date) as day")
                          .replace("_days", "_n"))

# DuckDB statement of the mean readings per zone-hour.
ZONE_HOUR_OBS_MEAN_SQL = """
select admin_dong_code as code, cast(hour(hour_at) as integer) as hour, avg(bus_obs_cnt) as bus_obs_mean,
       avg(subway_obs_cnt) as subway_obs_mean, avg(parking_obs_cnt) as parking_obs_mean
from transit_dong_hourly where admin_dong_code is not null group by 1, 2
"""

# DuckDB statement of the reading-weighted and plain means per zone-hour.
ZONE_HOUR_WEIGHTED_MEANS_SQL = "select admin_dong_code as code, cast(hour(hour_at) as integer) as hour, " + ", ".join(
    f"sum(case when {v} is not null and {c} > 0 then {v} * {c} end) / "
    f"sum(case when {v} is not null and {c} > 0 then {c} end) as {n}_weighted, avg({v}) as {n}_plain"
    for n, v, c in METRICS) + " from transit_dong_hourly where admin_dong_code is not null group by 1, 2"

# DuckDB statement of the peak and low hour per zone and metric.
ZONE_PEAK_HOUR_SQL = """
with m as (
  select admin_dong_code as code, cast(hour(hour_at) as integer) as hour,
         avg(bus_congestion_avg) as bus, avg(subway_wait_avg_s) as subway, avg(parking_occupancy_avg) as parking
  from transit_dong_hourly where admin_dong_code is not null group by 1, 2),
s as (unpivot m on bus, subway, parking into name metric value value)
select code, metric,
       arg_max(hour, (value, -hour)) as peak_hour, max(value) as peak_value,
       arg_min(hour, (value, hour)) as low_hour, min(value) as low_value, count(*) as hours
from s where value is not null group by 1, 2
"""

# DuckDB statement of the peak and lowest hour among the rounded day-averages.
ZONE_PEAK_HOUR_ROUNDED_SQL = f"""
with m as (select code, hour, bus, subway, parking from ({ZONE_HOUR_MEANS_SQL})),
s as (unpivot m on bus, subway, parking into name metric value value)
select code, metric,
       arg_max(hour, (value, -hour)) as peak_hour, max(value) as peak_value,
       arg_min(hour, (value, hour)) as low_hour, min(value) as low_value, count(*) as hours
from s where value is not null group by 1, 2
"""

# DuckDB statement of the two-period comparison.
PROFILE_PERIOD_CHANGE_SQL = """
with z as (
  select admin_dong_code as code, cast(hour(hour_at) as integer) as hour,
         case when hour_at >= timestamp '2026-06-15' and hour_at < timestamp '2026-06-30' then 1
              when hour_at >= timestamp '2026-06-30' and hour_at < timestamp '2026-07-15' then 2 end as p,
         bus_congestion_avg as bus, subway_wait_avg_s as subway, parking_occupancy_avg as parking
  from transit_dong_hourly where admin_dong_code is not null),
s as (unpivot (select * from z where p is not null) on bus, subway, parking into name metric value value)
select code, hour, metric, avg(case when p = 1 then value end) as mean_1, avg(case when p = 2 then value end) as mean_2,
       count(case when p = 1 then value end) as n_1, count(case when p = 2 then value end) as n_2,
       avg(case when p = 2 then value end) - avg(case when p = 1 then value end) as delta
from s group by 1, 2, 3 having count(value) > 0
"""

# DuckDB statement of the parking anomalies.
PARKING_ANOMALIES_SQL = """
with z as (select *, cast(hour(hour_at) as integer) as hour from transit_dong_hourly
           where admin_dong_code is not null and parking_occupancy_avg is not null),
g as (select admin_dong_code, hour, avg(parking_occupancy_avg) as group_mean,
             stddev_pop(parking_occupancy_avg) as group_std, count(*) as n from z group by 1, 2)
select z.admin_dong_code, z.hour_at, z.loaded_at, z.parking_occupancy_avg, g.group_mean, g.group_std,
       (z.parking_occupancy_avg - g.group_mean) / g.group_std as z
from z join g using (admin_dong_code, hour)
where g.n >= 5 and g.group_std > 0 and abs(z.parking_occupancy_avg - g.group_mean) > 3 * g.group_std
"""

# DuckDB statement of the district profile.
DISTRICT_HOUR_PROFILE_SQL = """
with m as (
  select admin_dong_code as code, cast(hour(hour_at) as integer) as hour,
         avg(bus_congestion_avg) as bus, avg(subway_wait_avg_s) as subway, avg(parking_occupancy_avg) as parking
  from transit_dong_hourly where admin_dong_code is not null group by 1, 2),
d as (select admin_dong_code as code, arg_max(gu, (admin_dong is not null, admin_dong, gu is not null, gu)) as gu
      from admin_dong group by 1)
select coalesce(d.gu, '') as gu, hour, avg(bus) as bus, avg(subway) as subway, avg(parking) as parking,
       count(bus) as bus_zones, count(subway) as subway_zones, count(parking) as parking_zones
from m left join d using (code) group by 1, 2
"""

# DuckDB statement of the zone name conflicts.
ZONE_NAME_CONFLICTS_SQL = """
select admin_dong_code as code, count(distinct (admin_dong, gu)) as variants,
       arg_max(admin_dong, (admin_dong is not null, admin_dong, gu is not null, gu)) as chosen_name,
       arg_max(gu, (admin_dong is not null, admin_dong, gu is not null, gu)) as chosen_gu
from admin_dong group by 1 having count(distinct (admin_dong, gu)) > 1
"""

# DuckDB statement of the zone coverage report.
ZONE_COVERAGE_REPORT_SQL = """
with u as (
  select admin_dong_code as code, 1 as f, 0 as d, 0 as s, 0 as n from transit_dong_hourly
  union all select admin_dong_code, 0, 1, 0, 0 from admin_dong
  union all select admin_dong_code, 0, 0, case when boundary_wkt is not null then 1 else 0 end,
                   case when boundary_wkt is null then 1 else 0 end from admin_dong_boundary)
select code, cast(sum(f) as bigint) as fact_rows, cast(sum(d) as bigint) as dim_rows,
       cast(sum(s) as bigint) as shapes, cast(sum(n) as bigint) as null_shapes
from u where code is not null group by 1
"""

# DuckDB statement of the choropleth layer at 08:00.
CHOROPLETH_HOUR_LAYER_SQL = """
with s as (select distinct admin_dong_code as code from admin_dong_boundary
           where admin_dong_code is not null and boundary_wkt is not null),
m as (select admin_dong_code as code,
             cast(printf('%.3f', avg(bus_congestion_avg)) as double) as bus,
             cast(printf('%.3f', avg(subway_wait_avg_s)) as double) as subway,
             cast(printf('%.3f', avg(parking_occupancy_avg)) as double) as parking,
             count(bus_congestion_avg) as bus_days, count(subway_wait_avg_s) as subway_days,
             count(parking_occupancy_avg) as parking_days
      from transit_dong_hourly where admin_dong_code is not null and hour(hour_at) = 8 group by 1)
select s.code, bus, subway, parking, coalesce(bus_days, 0) as bus_days, coalesce(subway_days, 0) as subway_days,
       coalesce(parking_days, 0) as parking_days
from s left join m using (code)
"""

# DuckDB statement of the boundary name mismatches.
BOUNDARY_NAME_MISMATCH_SQL = """
with d as (select admin_dong_code as code,
                  arg_max(admin_dong, (admin_dong is not null, admin_dong, gu is not null, gu)) as name,
                  arg_max(gu, (admin_dong is not null, admin_dong, gu is not null, gu)) as gu
           from admin_dong group by 1)
select b.admin_dong_code as code, b.dong, b.sigungu, d.name, d.gu
from admin_dong_boundary b join d on b.admin_dong_code = d.code
where b.dong is distinct from d.name or b.sigungu is distinct from d.gu
"""
