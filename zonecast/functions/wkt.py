"""WKT text to GeoJSON coordinates, as column expressions.

Spark has no geometry type here, so a 2-D WKT string is handled as text in the
JVM: a grammar check per geometry type (``rlike``), a rewrite of ``x y`` pairs
and parentheses into JSON brackets, and rounding of each number spliced back
into that text. One column cannot hold two nesting depths, so the published
coordinates are JSON text; ring and polygon counts parse the text with
``from_json`` at the depth of its type.

Supported: Point, LineString, Polygon, MultiPoint, MultiLineString,
MultiPolygon, keyword in any case with any spacing. EMPTY, 3-D/measured shapes,
GeometryCollection and truncated text do not match the grammar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonecast.functions.rounding import round_half_even

# WKT keyword -> GeoJSON type name.
GEOJSON_TYPES = {
    "POINT": "Point",
    "LINESTRING": "LineString",
    "POLYGON": "Polygon",
    "MULTIPOINT": "MultiPoint",
    "MULTILINESTRING": "MultiLineString",
    "MULTIPOLYGON": "MultiPolygon",
}
# Nesting depth of the GeoJSON coordinates of each type.
DEPTH = {"Point": 1, "LineString": 2, "MultiPoint": 2, "Polygon": 3, "MultiLineString": 3, "MultiPolygon": 4}

_NUM = r"[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_PT = rf"{_NUM}\s++{_NUM}"
_SEQ = rf"\(\s*+{_PT}(?:\s*+,\s*+{_PT})*+\s*+\)"
_NEST2 = rf"\(\s*+{_SEQ}(?:\s*+,\s*+{_SEQ})*+\s*+\)"
_NEST3 = rf"\(\s*+{_NEST2}(?:\s*+,\s*+{_NEST2})*+\s*+\)"
_MPT_ITEM = rf"(?:{_PT}|\(\s*+{_PT}\s*+\))"
_BODY = {
    "Point": rf"\(\s*+{_PT}\s*+\)",
    "LineString": _SEQ,
    "MultiPoint": rf"\(\s*+{_MPT_ITEM}(?:\s*+,\s*+{_MPT_ITEM})*+\s*+\)",
    "Polygon": _NEST2,
    "MultiLineString": _NEST2,
    "MultiPolygon": _NEST3,
}


def grammar(geojson_type: str) -> str:
    """Full-text pattern of one WKT geometry type."""
    keyword = [k for k, v in GEOJSON_TYPES.items() if v == geojson_type][0]
    return rf"(?i)^\s*{keyword}\s*+{_BODY[geojson_type]}\s*$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def geometry_type(wkt: Column | str) -> Column:
    """GeoJSON spelling of the WKT keyword, null for an unknown keyword."""
    keyword = F.upper(F.regexp_extract(_c(wkt), r"^\s*([A-Za-z]+)", 1))
    names = F.create_map(*[F.lit(x) for kv in GEOJSON_TYPES.items() for x in kv])
    return F.try_element_at(names, keyword)


def is_valid(wkt: Column | str, gtype: Column) -> Column:
    """True when the text matches the grammar of its declared type."""
    w = _c(wkt)
    cond = F.lit(False)
    for name in GEOJSON_TYPES.values():
        cond = F.when(gtype == name, w.rlike(grammar(name))).otherwise(cond)
    return F.coalesce(cond, F.lit(False))


def _json_text(wkt: Column, gtype: Column) -> Column:
    """Coordinates as JSON text with every number quoted."""
    body = F.regexp_replace(wkt, r"^\s*[A-Za-z]+\s*", "")
    # MultiPoint may wrap each point in parentheses; drop that level.
    body = F.when(gtype == "MultiPoint",
                  F.regexp_replace(body, rf"\(\s*({_NUM}\s+{_NUM})\s*\)", "$1")).otherwise(body)
    pairs = F.regexp_replace(body, rf"({_NUM})\s+({_NUM})", '["$1","$2"]')
    return F.translate(F.regexp_replace(pairs, r"\s+", ""), "()", "[]")


def _typed(text: Column, depth: int) -> Column:
    """Nested string arrays at ``depth`` (1 = one pair) from the quoted text."""
    schema = "array<" * depth + "string" + ">" * depth
    if depth == 1:  # a Point's text is one pair inside one list
        return F.from_json(text, "array<array<string>>")[0]
    return F.from_json(text, schema)


def coordinates(wkt: Column | str, gtype: Column, places: int | None = None) -> Column:
    """GeoJSON coordinates JSON text, numbers rounded to ``places`` if given.

    The bracketed text from the WKT keeps ring and vertex order; each quoted
    number is read as a double, rounded, and spliced back between the
    unchanged brackets and commas, so no JSON is parsed per shape.
    """
    w = _c(wkt)
    text = _json_text(w, gtype)
    quoted = r'"[^"]*"'
    nums = F.regexp_extract_all(text, F.lit(r'"([^"]*)"'), F.lit(1))
    glue = F.split(text, quoted)

    def number(s: Column) -> Column:
        d = s.cast("double")
        return (d if places is None else round_half_even(d, places)).cast("string")

    values = F.transform(nums, number)
    body = F.concat(glue[0], F.array_join(
        F.zip_with(values, F.slice(glue, 2, F.greatest(F.size(glue) - 1, F.lit(1))), lambda v, g: F.concat(v, g)), ""))
    # A Point's text is one pair inside one list: drop the outer brackets.
    return F.when(gtype == "Point", body.substr(F.lit(2), F.length(body) - 2)).otherwise(body)


def vertices(wkt: Column | str, gtype: Column) -> Column:
    """All coordinate pairs of a shape, unrounded, as array<array<double>>."""
    w = _c(wkt)
    pair = rf"({_NUM})\s+({_NUM})"
    xs = F.regexp_extract_all(w, F.lit(pair), F.lit(1))
    ys = F.regexp_extract_all(w, F.lit(pair), F.lit(2))
    return F.zip_with(xs, ys, lambda x, y: F.array(x.cast("double"), y.cast("double")))


def _total(a: Column) -> Column:
    return F.aggregate(a, F.lit(0), lambda acc, x: acc + x)


def shape_counts(wkt: Column | str, gtype: Column) -> Column:
    """struct<polygons:int, rings:int, vertices:int> of a shape.

    Vertices count every pair as written, closing points included. Shapes that
    are not polygons have 0 polygons and 0 rings.
    """
    w = _c(wkt)
    text = _json_text(w, gtype)
    poly = _typed(text, 3)
    multi = _typed(text, 4)
    ring_sizes_poly = F.transform(poly, lambda r: F.size(r))
    rings_multi = F.flatten(multi)
    polygons = F.when(gtype == "Polygon", F.lit(1)).when(gtype == "MultiPolygon", F.size(multi)).otherwise(0)
    rings = F.when(gtype == "Polygon", F.size(poly)).when(gtype == "MultiPolygon", F.size(rings_multi)).otherwise(0)
    verts = (F.when(gtype == "Polygon", _total(ring_sizes_poly))
             .when(gtype == "MultiPolygon", _total(F.transform(rings_multi, lambda r: F.size(r))))
             .otherwise(F.size(vertices(w, gtype))))
    return F.struct(polygons.cast("int").alias("polygons"), rings.cast("int").alias("rings"),
                    verts.cast("int").alias("vertices"))


def rings_closed(wkt: Column | str, gtype: Column) -> Column:
    """True unless a polygon ring's first and last pair differ."""
    w = _c(wkt)
    text = _json_text(w, gtype)

    def ring_ok(r: Column) -> Column:
        first, last = r[0], F.element_at(r, -1)
        return (first[0].cast("double") == last[0].cast("double")) & (first[1].cast("double") == last[1].cast("double"))

    poly_ok = F.forall(_typed(text, 3), ring_ok)
    multi_ok = F.forall(F.flatten(_typed(text, 4)), ring_ok)
    return F.when(gtype == "Polygon", poly_ok).when(gtype == "MultiPolygon", multi_ok).otherwise(F.lit(True))


def all_finite(wkt: Column | str, gtype: Column) -> Column:
    """True when every coordinate is a finite double."""
    pts = F.flatten(vertices(wkt, gtype))
    return F.forall(pts, lambda x: ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
