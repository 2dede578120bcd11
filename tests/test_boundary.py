"""WKT to GeoJSON conversion, validation and shape statistics on hand-built shapes (made up for the tests)."""

import json

import pytest

from tests.rows import shapes
from zonecast.plans import boundary as B

SQUARE = "POLYGON ((126.9599949 37.5810251, 126.97 37.58, 126.97 37.59, 126.9599949 37.5810251))"
HOLE = ("polygon((0 0,10 0,10 10,0 10,0 0),(2 2,3 2,3 3,2 2))")
MULTI = "MultiPolygon (((1 1, 2 1, 2 2, 1 1)), ((5 5, 6 5, 6 6, 5 5), (5.2 5.2, 5.4 5.2, 5.4 5.4, 5.2 5.2)))"


def layer(spark, rows):
    return {r["position"]: r for r in B.boundary_layer(shapes(spark, rows)).collect()}


def test_polygon_coordinates_round_to_five_decimals(spark):
    out = layer(spark, [("1100000001", "가동", "나구", SQUARE)])
    f = out[1]
    assert f["geometry_type"] == "Polygon"
    coords = json.loads(f["coordinates"])
    assert coords[0][0] == [126.95999, 37.58103]
    assert len(coords[0]) == 4


def test_hole_and_multipolygon_keep_depth_and_order(spark):
    out = layer(spark, [("1100000002", "a", "b", MULTI), ("1100000001", "c", "d", HOLE)])
    hole, multi = out[1], out[2]
    assert hole["code"] == "1100000001" and hole["geometry_type"] == "Polygon"
    h = json.loads(hole["coordinates"])
    assert len(h) == 2 and h[1][0] == [2, 2]
    m = json.loads(multi["coordinates"])
    assert multi["geometry_type"] == "MultiPolygon" and len(m) == 2 and len(m[1]) == 2
    assert m[0][0] == [[1, 1], [2, 1], [2, 2], [1, 1]]


def test_other_geometry_types_and_spacing(spark):
    rows = [("1", None, None, "POINT(1.234567 2.5)"), ("2", None, None, "LINESTRING (0 0,1 1)"),
            ("3", None, None, "MULTIPOINT ((1 2), (3 4))"), ("4", None, None, "multipoint (1 2, 3 4)"),
            ("5", None, None, "MULTILINESTRING ((0 0, 1 1), (2 2, 3 3))")]
    out = {r["code"]: r for r in B.boundary_layer(shapes(spark, rows)).collect()}
    assert json.loads(out["1"]["coordinates"]) == [1.23457, 2.5]
    assert out["2"]["geometry_type"] == "LineString"
    assert json.loads(out["3"]["coordinates"]) == json.loads(out["4"]["coordinates"]) == [[1, 2], [3, 4]]
    assert json.loads(out["5"]["coordinates"]) == [[[0, 0], [1, 1]], [[2, 2], [3, 3]]]


def test_rows_without_code_or_wkt_are_dropped_and_positions_follow_code_then_wkt(spark):
    rows = [("1100000003", "x", "y", SQUARE), (None, "x", "y", SQUARE), ("1100000004", "x", "y", None),
            ("1100000001", "b", "y", MULTI), ("1100000001", "a", "y", HOLE)]
    out = layer(spark, rows)
    assert [(p, out[p]["code"], out[p]["geometry_type"]) for p in sorted(out)] == [
        (1, "1100000001", "MultiPolygon"), (2, "1100000001", "Polygon"), (3, "1100000003", "Polygon")]


# Deliberately broken or unsupported WKT, made up for the test.
@pytest.mark.parametrize("bad", ["POLYGON ((1 1, 2 1, 2 2", "GEOMETRYCOLLECTION (POINT (1 1))",
                                 "POLYGON EMPTY", "POLYGON Z ((1 1 1, 2 1 1, 2 2 1, 1 1 1))",
                                 "POLYGON ((1 1 1, 2 1 1, 2 2 1, 1 1 1))"])
def test_unsupported_wkt_fails_the_job(spark, bad):
    with pytest.raises(Exception, match="malformed WKT"):
        B.boundary_layer(shapes(spark, [("1100000001", "a", "b", bad)])).collect()


def test_validation_reasons_first_match_wins(spark):
    rows = [(None, "a", "b", SQUARE), ("2", "a", "b", None), ("3", "a", "b", "POLYGON ((1 1, 2 1, 2 2))"),
            ("4", "a", "b", "POLYGON ((1 1, 2 1, 2 2, 1 2))"), ("5", "a", "b", SQUARE), ("5", "c", "d", HOLE),
            ("6", "a", "b", SQUARE)]
    got = sorted((r["admin_dong_code"] or "", r["reason"]) for r in B.boundary_ingest_validation(shapes(spark, rows)).collect())
    assert got == [("", "null_code"), ("2", "null_wkt"), ("3", "bad_wkt"), ("4", "bad_wkt"),
                   ("5", "repeated_code"), ("5", "repeated_code")]


def test_shape_stats_and_bbox(spark):
    rows = [("1", "a", "b", MULTI), ("1", "a", "b", HOLE), ("2", "a", "b", SQUARE)]
    stats = {r["position"]: r for r in B.boundary_shape_stats(shapes(spark, rows)).collect()}
    assert (stats[1]["polygons"], stats[1]["rings"], stats[1]["vertices"]) == (2, 3, 12)
    assert (stats[2]["polygons"], stats[2]["rings"], stats[2]["vertices"]) == (1, 2, 9)
    box = {r["code"]: r for r in B.boundary_bbox(shapes(spark, rows)).collect()}
    assert (box["1"]["min_lon"], box["1"]["max_lon"], box["1"]["shapes"]) == (0.0, 10.0, 2)
    assert box["2"]["min_lon"] == 126.9599949


def test_document_is_a_feature_collection_in_position_order(spark):
    rows = [("1100000002", "나동", None, SQUARE), ("1100000001", "가동", "구", HOLE)]
    doc = B.boundary_document(shapes(spark, rows)).collect()[0]
    feats = json.loads(doc["features"])
    assert doc["type"] == "FeatureCollection"
    assert [f["properties"]["code"] for f in feats] == ["1100000001", "1100000002"]
    assert feats[1]["properties"] == {"code": "1100000002", "name": "나동", "gu": None}
    assert feats[0]["type"] == "Feature" and feats[0]["geometry"]["type"] == "Polygon"


def _python_coordinates(wkt: str):
    """Independent parse: nested lists from the parenthesised text, numbers rounded."""
    import re

    body = re.sub(r"^\s*[A-Za-z]+\s*", "", wkt)
    text = re.sub(r"(-?[0-9.eE+]+)\s+(-?[0-9.eE+]+)", lambda m: f"[{round(float(m[1]), 5)!r},{round(float(m[2]), 5)!r}]", body)
    return json.loads(text.replace("(", "[").replace(")", "]"))


def test_layer_matches_an_independent_parse_of_the_tables(spark, sf001):
    from zonecast.sources import read_boundaries

    b = read_boundaries(spark, sf001)
    rows = b.where("admin_dong_code is not null and boundary_wkt is not null").collect()
    expected = sorted(((r["admin_dong_code"], r["boundary_wkt"]), _python_coordinates(r["boundary_wkt"])) for r in rows)
    layer = B.boundary_layer(b).orderBy("position").collect()
    assert [r["position"] for r in layer] == list(range(1, len(rows) + 1))
    assert [json.loads(r["coordinates"]) for r in layer] == [e[1] for e in expected]
    assert [r["code"] for r in layer] == [e[0][0] for e in expected]
