"""Borders cut into shared arcs, against a walk over all segments. All shapes here are made up."""

import math

import pytest

from tests.rows import shapes
from zonecast.plans import topology as TP
from zonecast.plans.boundary import boundary_layer


def wkt(*rings):
    return "POLYGON (" + ", ".join("(" + ", ".join(f"{x} {y}" for x, y in [*r, r[0]]) + ")" for r in rings) + ")"


def grid(n):
    """Unit squares with a bent border between neighbours."""
    rows = []
    for x in range(n):
        for y in range(n):
            ring = [(x, y), (x + 0.5, y + 0.1), (x + 1, y), (x + 1.1, y + 0.5), (x + 1, y + 1), (x + 0.5, y + 1.1), (x, y + 1), (x + 0.1, y + 0.5)]
            rows.append((f"z{x}{y}", "a", "b", wkt(ring[(x + y) % 8:] + ring[: (x + y) % 8] if (x + y) % 2 else ring[::-1])))
    return rows


ISLAND = [(0.1, 0.2), (0.3, 0.2), (0.3, 0.4)]
ROWS = [*grid(3), ("lake", "a", "b", wkt([(20, 20), (30, 20), (30, 30), (20, 30)], [(22 + x, 22 + y) for x, y in ISLAND])),
        ("isle", "a", "b", wkt([(22 + x, 22 + y) for x, y in ISLAND[::-1]])), ("alone", "a", "b", wkt([(50, 50), (51, 50), (50, 51)])),
        ("alone", "other shape", "b", wkt([(50, 50), (51, 50), (50, 51)])), ("spike", "a", "b", wkt([(60, 60), (61, 60), (62, 60), (61, 60), (60, 61)])),
        ("flat", "a", "b", wkt([(70, 70), (71, 70)])), ("dot", "a", "b", wkt([(80, 80), (80.000001, 80), (80, 80.000001)])),
        ("pair", "a", "b", "MULTIPOLYGON (((3 0, 4 0, 4 1, 3 1, 3.1 0.5, 3 0)), ((90 90, 91 90, 90 91, 90 90)))"), ("point", "a", "b", "POINT (1 1)")]


def by_walking(rings):
    """{points: positions}: arcs found by walking from segment to segment."""
    users, near = {}, {}
    for r in rings:
        points = [tuple(p) for p in r["points"]]
        for a, b in zip(points, points[1:] + points[:1]):
            if a != b:
                users.setdefault(frozenset((a, b)), set()).add(r["position"])
                near.setdefault(a, set()).add(b)
                near.setdefault(b, set()).add(a)
    ends = {p for p, q in near.items() if len(q) != 2 or len({frozenset(users[frozenset((p, x))]) for x in q}) > 1}
    left, arcs = set(users), {}

    def walk(start, step):
        path = [start, step]
        while path[-1] not in ends and path[-1] != start:
            path.append(next(x for x in near[path[-1]] if x != path[-2]))
        return path

    for start in [*sorted(ends), *sorted(near)]:  # closed lines without ends come last, from their smallest point
        for step in near[start]:
            if frozenset((start, step)) in left:
                path = walk(start, step)
                left -= {frozenset(s) for s in zip(path, path[1:])}
                arcs[tuple(min(path, path[::-1]))] = sorted(users[frozenset(path[:2])])
    return arcs


def test_arcs_match_a_walk_and_give_back_every_ring(spark, tmp_path):
    rows = shapes(spark, ROWS).repartition(4)
    found = TP.publish_topology(spark, rows, str(tmp_path)).collect()
    rings = TP.rings(boundary_layer(rows)).collect()
    arcs = {tuple(map(tuple, r["points"])): r["positions"] for r in found}
    assert len(arcs) == len(found) and arcs == by_walking(rings)
    codes = {r["position"]: r["code"] for r in rings}
    assert all(r["codes"] == sorted({codes[p] for p in r["positions"]}) for r in found)
    shared = [r for r in found if len(r["codes"]) > 1]
    assert len(shared) == 14  # 12 inside the grid, one beside it, and the island's

    def lines(points):
        return sorted(tuple(sorted(map(tuple, s))) for s in zip(points, [*points[1:], points[0]]) if s[0] != s[1])

    back = {(r["position"], r["polygon"], r["ring"]): lines(r["points"]) for r in TP.read_rings(spark, str(tmp_path)).collect()}
    assert back == {(r["position"], r["polygon"], r["ring"]): lines(r["points"]) for r in rings if len(r["points"]) > 1}


def test_a_bad_shape_fails_before_anything_is_written(spark, tmp_path):
    with pytest.raises(Exception, match="malformed WKT"):
        TP.publish_topology(spark, shapes(spark, [*ROWS, ("bad", "a", "b", "POLYGON ((0 0, 1 0, 1 1))")]), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_an_empty_layer_and_a_second_run(spark, tmp_path):
    assert TP.publish_topology(spark, shapes(spark, []), str(tmp_path)).count() == 0
    found = TP.publish_topology(spark, shapes(spark, [("a", "a", "b", wkt([(0, 0), (3, 0), (0, 4)]))]), str(tmp_path)).collect()
    assert len(found) == 1 and found[0]["points"][0] == found[0]["points"][-1] == [0.0, 0.0]
    assert math.dist(*found[0]["points"][:2]) == 4 and TP.read_rings(spark, str(tmp_path)).count() == 1
