"""Station network: stations linked by the next-station names in service texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.text import canonical_name
from zonecast.operators.components import connected_components

# Service text shape: '<destination>행 - <next station>방면'.
SERVICE_PATTERN = r"^(.+)행 - (.+)방면$"


def station_links(log: DataFrame) -> DataFrame:
    """Distinct undirected (station, next station) links and all vertices."""
    pairs = log.select("statn_nm", "train_line_nm").distinct()
    rows = pairs.select(canonical_name("statn_nm").alias("station"),
                      F.regexp_extract("train_line_nm", SERVICE_PATTERN, 2).alias("_b"),
                      F.col("train_line_nm").rlike(SERVICE_PATTERN).alias("_ok"))
    rows = rows.withColumn("next", F.when(F.coalesce("_ok", F.lit(False)), canonical_name("_b")))
    return rows.select("station", "next").distinct()


def station_link_components(log: DataFrame) -> DataFrame:
    """Each station or next-station name, its component (smallest name) and component size."""
    links = station_links(log)
    vertices = (links.select(F.col("station").alias("v"))
                .unionByName(links.where(F.col("next").isNotNull()).select(F.col("next").alias("v")))
                .where(F.col("v").isNotNull()).distinct())
    edges = links.where(F.col("next").isNotNull()).select(F.col("station").alias("src"), F.col("next").alias("dst"))
    comp = connected_components(vertices, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("vertex").alias("station"), "component", "size")


# DuckDB statement of the components, by recursive reachability over the links.
STATION_LINK_COMPONENTS_SQL = r"""
with recursive rows as (
  select regexp_replace(nfc_normalize(statn_nm), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') as station,
         case when regexp_matches(train_line_nm, '^(.+)행 - (.+)방면$')
              then regexp_replace(nfc_normalize(regexp_extract(train_line_nm, '^(.+)행 - (.+)방면$', 2)),
                                  '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') end as nxt
  from subway_arrival),
e as (select distinct station as a, nxt as b from rows where nxt is not null
      union select distinct nxt, station from rows where nxt is not null),
v as (select station as v from rows union select nxt from rows where nxt is not null),
reach(v, r) as (select v, v from v union select reach.v, e.b from reach join e on reach.r = e.a),
c as (select v, min(r) as component from reach group by v)
select v as station, component, count(*) over (partition by component) as size from c
"""
