"""Where to park instead: the nearest zone with room for every full zone and hour.

Zones stand as points in space, so distances need no care at the poles or the
date line. Space is cut into cubes; a full zone looks for room in its own cube
and the 26 around it, which hold everything within one cube's side. Full zones
that find nothing that near look again with cubes twice as wide. So most of them
meet a few neighbours, never all zones of the hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.plans.boundary import BOUNDARY_BBOX_SQL, boundary_bbox
from zonecast.plans.hourly_stats import HOURLY_FACTS_UPSERT_SQL, hourly_facts_upsert
from zonecast.session import durable

EARTH_KM = 6371.0
#: Side of the first cubes; alternatives this close in distance count as equally far.
FIRST_SIDE_KM, TIE_KM = 1.0, 1e-6
AXES = ("x", "y", "z")


def zone_places(boundaries: DataFrame) -> DataFrame:
    """(code, x, y, z): the midpoint of each zone's bounding box as a point in space, in km from the Earth's centre."""
    box = boundary_bbox(boundaries)
    lon = F.radians((F.col("min_lon") + F.col("max_lon")) / 2)
    lat = F.radians((F.col("min_lat") + F.col("max_lat")) / 2)
    return box.select("code", (F.cos(lat) * F.cos(lon) * EARTH_KM).alias("x"), (F.cos(lat) * F.sin(lon) * EARTH_KM).alias("y"),
                      (F.sin(lat) * EARTH_KM).alias("z"))


def _nearest(full: DataFrame, room: DataFrame, side: float) -> DataFrame:
    """The nearest room of each full zone-hour that has some within ``side`` km."""
    def cube(axis: str):
        return F.floor(F.col(axis) / side)

    asked = full
    for a in AXES:
        asked = asked.withColumn(f"c{a}", F.explode(F.array(*[cube(a) + i for i in (-1, 0, 1)])))
    offered = room.select("hour_at", *[cube(a).alias(f"c{a}") for a in AXES], F.col("code").alias("alt_code"),
                          F.col("occupancy").alias("alt_occupancy"), *[F.col(a).alias(f"r{a}") for a in AXES])
    chord = F.sqrt(sum(((F.col(a) - F.col(f"r{a}")) * (F.col(a) - F.col(f"r{a}")) for a in AXES), F.lit(0.0)))
    met = (asked.join(offered, ["hour_at", *[f"c{a}" for a in AXES]]).withColumn("_chord", chord).where(F.col("_chord") <= side - 2 * TIE_KM)
           .withColumn("distance_km", 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.col("_chord") / (2 * EARTH_KM)))))
    least = F.min("distance_km").over(Window.partitionBy("code", "hour_at"))
    return (met.withColumn("_least", least).where(F.col("distance_km") <= F.col("_least") + TIE_KM).groupBy("code", "hour_at")
            .agg(F.min(F.struct("alt_code", "alt_occupancy", "distance_km")).alias("alt")))


def parking_alternatives(facts: DataFrame, boundaries: DataFrame, full_from: float = 0.9, room_below: float = 0.7) -> DataFrame:
    """One row per zone and hour with occupancy of at least ``full_from``, and the nearest zone then below ``room_below``.

    Only the current row of each zone and hour counts. The alternative is null if
    the full zone has no shape or no zone with a shape had room in that hour.
    """
    value = F.col("parking_occupancy_avg")
    current = (hourly_facts_upsert(facts.where(F.col("admin_dong_code").isNotNull())).where(value.isNotNull() & ~F.isnan(value))
               .where((value >= full_from) | (value < room_below))
               .select(F.col("admin_dong_code").alias("code"), "hour_at", value.alias("occupancy")))
    placed = durable(current.join(zone_places(boundaries), "code", "left"))
    full, room = placed.where(F.col("occupancy") >= full_from), placed.where((F.col("occupancy") < room_below) & F.col("x").isNotNull())
    # Every one of these finds room at last, since its hour has some.
    left = full.where(F.col("x").isNotNull()).join(room.select("hour_at").distinct(), "hour_at", "left_semi")
    found, side = [], FIRST_SIDE_KM
    while not left.isEmpty():
        found.append(durable(_nearest(left, room, side)))
        left = left.join(found[-1], ["code", "hour_at"], "left_anti")
        side *= 2
    alternatives = full.select("code", "hour_at", F.lit(None).cast("struct<alt_code:string,alt_occupancy:double,distance_km:double>").alias("alt")).limit(0)
    for part in found:
        alternatives = alternatives.unionByName(part)
    return (full.join(alternatives, ["code", "hour_at"], "left").select("code", "hour_at", "occupancy", "alt.*"))


# DuckDB statement of the parking alternatives, over all pairs of zones of an hour.
PARKING_ALTERNATIVES_SQL = f"""
with cur as (select admin_dong_code as code, hour_at, parking_occupancy_avg as occupancy
             from ({HOURLY_FACTS_UPSERT_SQL}) where admin_dong_code is not null),
place as (select code, radians((min_lon + max_lon) / 2) as lon, radians((min_lat + max_lat) / 2) as lat from ({BOUNDARY_BBOX_SQL})),
full_ as (select * from cur where occupancy >= 0.9 and not isnan(occupancy)),
room as (select cur.*, lon, lat from cur join place using (code) where occupancy < 0.7),
pairs as (
  select f.code, f.hour_at, r.code as alt_code, r.occupancy as alt_occupancy,
         2 * 6371 * asin(sqrt(power(sin((r.lat - p.lat) / 2), 2) + cos(p.lat) * cos(r.lat) * power(sin((r.lon - p.lon) / 2), 2))) as distance_km
  from full_ f join place p using (code) join room r on r.hour_at = f.hour_at),
near as (select *, min(distance_km) over (partition by code, hour_at) as least from pairs),
best as (select code, hour_at, min(alt_code) as alt_code, arg_min(alt_occupancy, alt_code) as alt_occupancy, arg_min(distance_km, alt_code) as distance_km
         from near where distance_km <= least + 1e-6 group by 1, 2)
select f.code, f.hour_at, f.occupancy, b.alt_code, b.alt_occupancy, b.distance_km from full_ f left join best b using (code, hour_at)
"""
