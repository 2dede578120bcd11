"""Zone boundary map layer: WKT shapes to GeoJSON features.

Plan: scan -> drop rows without code or WKT -> grammar check and coordinate
rewrite as JVM column expressions -> range shuffle on (code, WKT) for the
position. A shape that is not supported 2-D WKT fails the job through
``raise_error`` before anything is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions import wkt as W
from zonecast.operators.ordering import with_global_position

COORD_PLACES = 5


def well_formed(wkt: Column | str, gtype: Column) -> Column:
    """Supported 2-D WKT with finite coordinates and closed rings."""
    return F.when(W.is_valid(wkt, gtype), W.all_finite(wkt, gtype) & W.rings_closed(wkt, gtype)).otherwise(F.lit(False))


def usable_shapes(boundaries: DataFrame) -> DataFrame:
    """Rows with a code and a WKT, with a checked ``geometry_type``.

    A shape fails the job if it is not supported 2-D WKT, has a coordinate that
    is not finite, or has a ring that is not closed.
    """
    rows = boundaries.where(F.col("admin_dong_code").isNotNull() & F.col("boundary_wkt").isNotNull())
    gtype = W.geometry_type("boundary_wkt")
    ok = well_formed("boundary_wkt", gtype)
    message = F.concat(F.lit("unsupported or malformed WKT for zone "), F.col("admin_dong_code"),
                       F.lit(": "), F.substring("boundary_wkt", 1, 80))
    return rows.withColumn("geometry_type", F.when(ok, gtype).otherwise(F.raise_error(message)))


def boundary_layer(boundaries: DataFrame, places: int = COORD_PLACES) -> DataFrame:
    """One feature per usable shape, coordinates rounded, positioned by (code, WKT)."""
    shapes = usable_shapes(boundaries)
    positioned = with_global_position(shapes, ["admin_dong_code", "boundary_wkt"], "position")
    return positioned.select(
        "position",
        F.col("admin_dong_code").alias("code"),
        F.col("dong").alias("name"),
        F.col("sigungu").alias("gu"),
        "geometry_type",
        W.coordinates("boundary_wkt", F.col("geometry_type"), places).alias("coordinates"),
    )


def feature_json(layer: DataFrame) -> DataFrame:
    """(position, feature) with each feature as compact GeoJSON text, nulls kept."""
    props = F.to_json(F.struct("code", "name", "gu"), {"ignoreNullFields": "false"})
    # geometry_type is one of six fixed GeoJSON names, so it needs no escaping.
    geom = F.concat(F.lit('{"type":"'), F.col("geometry_type"), F.lit('","coordinates":'),
                    F.col("coordinates"), F.lit("}"))
    text = F.concat(F.lit('{"type":"Feature","properties":'), props, F.lit(',"geometry":'), geom, F.lit("}"))
    return layer.select("position", text.alias("feature"))


def layer_text(boundaries: DataFrame, places: int = COORD_PLACES) -> DataFrame:
    """One row: the number of features and all of them as the text of a JSON array."""
    feats = feature_json(boundary_layer(boundaries, places))
    ordered = F.array_sort(F.collect_list(F.struct("position", "feature")))
    body = F.array_join(F.transform(ordered, lambda x: x["feature"]), ",")
    return feats.agg(F.count("*").alias("items"), F.concat(F.lit("["), F.coalesce(body, F.lit("")), F.lit("]")).alias("features"))


def boundary_document(boundaries: DataFrame, places: int = COORD_PLACES) -> DataFrame:
    """The whole layer as one FeatureCollection row (dashboard-sized outputs)."""
    return layer_text(boundaries, places).select(F.lit("FeatureCollection").alias("type"), "features")


def boundary_bbox(boundaries: DataFrame) -> DataFrame:
    """Per code: extremes of all vertices over its usable shapes, and shape count."""
    shapes = usable_shapes(boundaries)
    # only checked shapes have vertices, so a shape that the map layer refuses fails the job here too
    pts = F.when(F.col("geometry_type").isNotNull(), W.vertices("boundary_wkt", F.col("geometry_type")))
    xs = F.transform(pts, lambda p: p[0])
    ys = F.transform(pts, lambda p: p[1])
    per_shape = shapes.select(F.col("admin_dong_code").alias("code"),
                              F.array_min(xs).alias("x0"), F.array_max(xs).alias("x1"),
                              F.array_min(ys).alias("y0"), F.array_max(ys).alias("y1"))
    return per_shape.groupBy("code").agg(
        F.min("x0").alias("min_lon"), F.max("x1").alias("max_lon"),
        F.min("y0").alias("min_lat"), F.max("y1").alias("max_lat"),
        F.count(F.lit(1)).alias("shapes"))


def boundary_shape_stats(boundaries: DataFrame) -> DataFrame:
    """Polygons, rings and vertices of every usable shape, by layer position."""
    shapes = usable_shapes(boundaries)
    positioned = with_global_position(shapes, ["admin_dong_code", "boundary_wkt"], "position")
    counts = W.shape_counts("boundary_wkt", F.col("geometry_type"))
    return positioned.select("position", F.col("admin_dong_code").alias("code"), "geometry_type",
                             counts["polygons"].alias("polygons"), counts["rings"].alias("rings"),
                             counts["vertices"].alias("vertices"))


def boundary_ingest_validation(boundaries: DataFrame) -> DataFrame:
    """Boundary rows the layer cannot use or must treat specially, with a reason.

    First match wins: null_code, null_wkt, bad_wkt (not supported finite 2-D
    WKT, or a polygon ring that is not closed), repeated_code (the code has more
    than one row with WKT; all such rows are listed).
    """
    code, wkt = F.col("admin_dong_code"), F.col("boundary_wkt")
    gtype = W.geometry_type(wkt)
    good = well_formed(wkt, gtype)
    with_wkt = (boundaries.where(code.isNotNull() & wkt.isNotNull())
                .groupBy(code.alias("_code")).agg(F.count(F.lit(1)).alias("_shapes")))
    j = boundaries.join(with_wkt, code.eqNullSafe(F.col("_code")), "left")
    reason = (F.when(code.isNull(), F.lit("null_code"))
              .when(wkt.isNull(), F.lit("null_wkt"))
              .when(~good, F.lit("bad_wkt"))
              .when(F.col("_shapes") > 1, F.lit("repeated_code")))
    return (j.select("admin_dong_code", "dong", "sigungu", "boundary_wkt", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


# DuckDB statement of the per-code bounding boxes, parsing vertices with regular expressions.
BOUNDARY_BBOX_SQL = r"""
with shapes as (
  select admin_dong_code as code, boundary_wkt as w
  from admin_dong_boundary
  where admin_dong_code is not null and boundary_wkt is not null
), pts as (
  select code, w, unnest(regexp_extract_all(w, '(-?[0-9.]+)\s+(-?[0-9.]+)', 1)) as x,
         unnest(regexp_extract_all(w, '(-?[0-9.]+)\s+(-?[0-9.]+)', 2)) as y
  from shapes
)
select p.code, min(cast(x as double)) as min_lon, max(cast(x as double)) as max_lon,
       min(cast(y as double)) as min_lat, max(cast(y as double)) as max_lat,
       (select count(*) from shapes s where s.code = p.code) as shapes
from pts p
group by p.code
"""


# DuckDB statement of the shape sizes, counting separators of the parenthesised text.
BOUNDARY_SHAPE_STATS_SQL = r"""
with u as (
  select admin_dong_code as code, boundary_wkt as w,
         row_number() over (order by admin_dong_code, boundary_wkt) as position,
         upper(regexp_extract(boundary_wkt, '^\s*([A-Za-z]+)', 1)) as kw,
         regexp_replace(boundary_wkt, '\s+', '', 'g') as c
  from admin_dong_boundary where admin_dong_code is not null and boundary_wkt is not null)
select position, code,
       case kw when 'POLYGON' then 'Polygon' when 'MULTIPOLYGON' then 'MultiPolygon' when 'POINT' then 'Point'
               when 'LINESTRING' then 'LineString' when 'MULTIPOINT' then 'MultiPoint'
               when 'MULTILINESTRING' then 'MultiLineString' end as geometry_type,
       cast(case kw when 'POLYGON' then 1
                    when 'MULTIPOLYGON' then (length(c) - length(replace(c, ')),((', ''))) / 5 + 1
                    else 0 end as integer) as polygons,
       cast(case when kw in ('POLYGON', 'MULTIPOLYGON')
                 then (length(c) - length(replace(c, '),(', ''))) / 3 + 1 else 0 end as integer) as rings,
       cast(len(regexp_extract_all(w, '(-?[0-9.]+)\s+(-?[0-9.]+)')) as integer) as vertices
from u
"""
