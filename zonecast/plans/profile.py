"""Hour-of-day profile of each zone: the dashboard's main product.

Plan: pruned scan -> partial aggregate -> shuffle on (code, hour) -> final
aggregate -> shuffle on code -> 24-slot arrays (at most 24 entries per zone) ->
join with the de-duplicated dimension. Both join sides come out of an aggregate
keyed by code, so the sort-merge join needs no further exchange; adaptive
execution switches to a broadcast when the dimension is measured to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.timefmt import export_stamp
from zonecast.operators.dense import dense_slots
from zonecast.plans.metrics import METRICS, PROFILE_PLACES, zone_hour_means

PROFILE_COLUMNS = ["code", "name", "gu", "m_bus", "m_subway", "m_parking", "obs_bus", "obs_subway", "obs_parking"]


def zone_dimension_dedup(dim: DataFrame) -> DataFrame:
    """One (name, gu) per code: the greatest pair, nulls lowest; rows_seen = rows."""
    best = F.max(F.struct(F.col("admin_dong").alias("name"), F.col("gu").alias("gu")))
    return (dim.groupBy(F.col("admin_dong_code").alias("code"))
            .agg(best.alias("_best"), F.count(F.lit(1)).alias("rows_seen"))
            .select("code", F.col("_best.name").alias("name"), F.col("_best.gu").alias("gu"), "rows_seen"))


def zone_names(dim: DataFrame) -> DataFrame:
    """Dimension lookup side with a match marker."""
    return zone_dimension_dedup(dim).select("code", "name", "gu", F.lit(True).alias("_matched"))


def attach_names(df: DataFrame, dim: DataFrame) -> DataFrame:
    """Left lookup by exact code; an unmatched code gets name = code, gu = ''.

    The marker separates a missing key from a matched row with a null name,
    which stays null.
    """
    j = df.join(zone_names(dim), "code", "left")
    matched = F.col("_matched").isNotNull()
    return (j.withColumn("name", F.when(matched, F.col("name")).otherwise(F.col("code")))
            .withColumn("gu", F.when(matched, F.col("gu")).otherwise(F.lit("")))
            .drop("_matched"))


def zone_hour_profile(facts: DataFrame, dim: DataFrame, places: int = PROFILE_PLACES) -> DataFrame:
    """Per zone: 24-slot day-averages and counts of each metric, with names."""
    means = zone_hour_means(facts, places)
    fields = {}
    for name, _, _ in METRICS:
        fields[f"m_{name}"] = (name, None)
        fields[f"obs_{name}"] = (f"{name}_days", F.lit(0).cast("bigint"))
    dense = dense_slots(means, ["code"], "hour", fields)
    return attach_names(dense, dim).select(*PROFILE_COLUMNS)


def profile_header(facts: DataFrame, generated: str | None = None) -> DataFrame:
    """One row: export stamp, first/last data date and distinct data days.

    Covers every row, including rows without a zone. An empty table gives
    null dates and 0 days (a global aggregate always returns one row).
    """
    day = F.to_date("hour_at")
    return facts.agg(
        F.date_format(F.min(day), "yyyy-MM-dd").alias("range_start"),
        F.date_format(F.max(day), "yyyy-MM-dd").alias("range_end"),
        F.count_distinct(day).alias("days"),
    ).select(export_stamp(generated).alias("generated"), "range_start", "range_end", "days")


def zone_record(profile: DataFrame) -> DataFrame:
    """(code, record) with the nested shape the dashboard reads."""
    rec = F.struct(
        F.col("name"), F.col("gu"),
        F.struct(F.col("m_parking").alias("parking"), F.col("m_bus").alias("bus"),
                 F.col("m_subway").alias("subway")).alias("m"),
        F.struct(F.col("obs_parking").alias("parking"), F.col("obs_bus").alias("bus"),
                 F.col("obs_subway").alias("subway")).alias("obs"),
    )
    return profile.select("code", rec.alias("record"))


def profile_document(facts: DataFrame, dim: DataFrame, generated: str | None = None) -> DataFrame:
    """The whole profile as one row: header fields plus a code-ordered zone map.

    A single document is, by definition, one row; keep it for dashboard-sized
    outputs. The scalable publication path is one JSON line per zone
    (:func:`zonecast.plans.refresh.profile_lines`).
    """
    zones = zone_record(zone_hour_profile(facts, dim))
    doc = zones.agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("code", "record")))).alias("dongs"))
    head = profile_header(facts, generated)
    return (doc.withColumn("_k", F.lit(1)).join(F.broadcast(head.withColumn("_k", F.lit(1))), "_k")
            .select("generated", F.array("range_start", "range_end").alias("range"), "days",
                    F.coalesce("dongs", F.create_map().cast(doc.schema["dongs"].dataType)).alias("dongs")))


# DuckDB statement of the flat zone-hour means, over views named after the tables.
ZONE_HOUR_MEANS_SQL = """
select admin_dong_code as code, cast(hour(hour_at) as integer) as hour,
       cast(printf('%.3f', avg(bus_congestion_avg)) as double) as bus,
       cast(printf('%.3f', avg(subway_wait_avg_s)) as double) as subway,
       cast(printf('%.3f', avg(parking_occupancy_avg)) as double) as parking,
       count(bus_congestion_avg) as bus_days,
       count(subway_wait_avg_s) as subway_days,
       count(parking_occupancy_avg) as parking_days
from transit_dong_hourly
where admin_dong_code is not null
group by 1, 2
"""

# DuckDB statement of the de-duplicated zone dimension.
ZONE_DIMENSION_DEDUP_SQL = """
select admin_dong_code as code,
       arg_max(admin_dong, (admin_dong is not null, admin_dong, gu is not null, gu)) as name,
       arg_max(gu, (admin_dong is not null, admin_dong, gu is not null, gu)) as gu,
       count(*) as rows_seen
from admin_dong
group by 1
"""

# DuckDB statement of the profile header, without the export stamp.
PROFILE_HEADER_SQL = """
select strftime(min(cast(hour_at as date)), '%Y-%m-%d') as range_start,
       strftime(max(cast(hour_at as date)), '%Y-%m-%d') as range_end,
       count(distinct cast(hour_at as date)) as days
from transit_dong_hourly
"""


def profile_cell_coverage(facts: DataFrame) -> DataFrame:
    """Per zone and metric: hour slots of the published profile that hold a value.

    filled_hours = slots with a day-average (the rest show as no data on the
    map); observations = values behind all slots. Built from the zone-hour
    aggregate, so it agrees with the profile by construction.
    """
    agg = zone_hour_means(facts)
    items = [F.struct(F.lit(n).alias("metric"), F.col(f"{n}_days").alias("n")) for n, _, _ in METRICS]
    stacked = agg.select("code", F.explode(F.array(*items)).alias("_s")).select("code", "_s.*")
    return stacked.groupBy("code", "metric").agg(
        F.count(F.when(F.col("n") > 0, 1)).alias("filled_hours"), F.sum("n").alias("observations"))


# DuckDB statement of the profile cell coverage.
PROFILE_CELL_COVERAGE_SQL = """
with m as (select admin_dong_code as code, hour(hour_at) as hour, count(bus_congestion_avg) as bus,
                  count(subway_wait_avg_s) as subway, count(parking_occupancy_avg) as parking
           from transit_dong_hourly where admin_dong_code is not null and hour_at is not null group by 1, 2),
s as (unpivot m on bus, subway, parking into name metric value n)
select code, metric, count(case when n > 0 then 1 end) as filled_hours, cast(sum(n) as bigint) as observations
from s group by 1, 2
"""


# DuckDB statement of the 24-slot zone profile with names.
ZONE_HOUR_PROFILE_SQL = """
with m as (
  select admin_dong_code as code, cast(hour(hour_at) as integer) as hour,
         cast(printf('%.3f', avg(bus_congestion_avg)) as double) as bus,
         cast(printf('%.3f', avg(subway_wait_avg_s)) as double) as subway,
         cast(printf('%.3f', avg(parking_occupancy_avg)) as double) as parking,
         count(bus_congestion_avg) as bus_n, count(subway_wait_avg_s) as subway_n,
         count(parking_occupancy_avg) as parking_n
  from transit_dong_hourly where admin_dong_code is not null and hour_at is not null group by 1, 2),
z as (select code, map(list(hour), list(struct_pack(bus, subway, parking, bus_n, subway_n, parking_n))) as s
      from m group by code),
d as (select admin_dong_code as code,
             arg_max(admin_dong, (admin_dong is not null, admin_dong, gu is not null, gu)) as name,
             arg_max(gu, (admin_dong is not null, admin_dong, gu is not null, gu)) as gu
      from admin_dong group by 1)
select z.code, case when d.code is null then z.code else d.name end as name,
       case when d.code is null then '' else d.gu end as gu,
       [s[h].bus for h in range(24)] as m_bus,
       [s[h].subway for h in range(24)] as m_subway,
       [s[h].parking for h in range(24)] as m_parking,
       [coalesce(s[h].bus_n, 0) for h in range(24)] as obs_bus,
       [coalesce(s[h].subway_n, 0) for h in range(24)] as obs_subway,
       [coalesce(s[h].parking_n, 0) for h in range(24)] as obs_parking
from z left join d using (code)
"""
