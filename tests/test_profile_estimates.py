"""Estimates for zones without data against a direct solution. All zones and values are made up."""

import random

import numpy as np
import pytest

from tests.rows import facts, shapes
from zonecast.plans import profile_estimates as PE
from zonecast.plans.profile_estimates import fill_from_neighbours, zone_profile_estimates


def direct(codes, links, known):
    """Values by a dense linear solve of each connected part that holds a known value."""
    near = {c: sorted(b for a, b in links if a == c) for c in codes}
    reached, todo = set(known), list(known)
    while todo:
        for b in near[todo.pop()]:
            if b not in reached:
                reached.add(b)
                todo.append(b)
    open_ = sorted(reached - set(known))
    place = {c: i for i, c in enumerate(open_)}
    a, right = np.eye(len(open_)), np.zeros(len(open_))
    for c in open_:
        for b in near[c]:
            if b in known:
                right[place[c]] += known[b] / len(near[c])
            else:
                a[place[c], place[b]] -= 1 / len(near[c])
    return dict(zip(open_, np.linalg.solve(a, right), strict=True)) if open_ else {}


def test_estimates_equal_a_direct_solution(spark):
    pick = random.Random(3)
    codes = [f"{i:02}" for i in range(60)]
    links = {(codes[y * 8 + x], codes[y * 8 + x + 1]) for y in range(6) for x in range(7)} | {(codes[y * 8 + x], codes[y * 8 + x + 8]) for y in range(5) for x in range(8)}
    links |= {("50", "51"), ("51", "52"), ("52", "50"), ("53", "54")}  # parts of their own; 55 and later stand alone
    links |= {(b, a) for a, b in links}
    systems = {(0, "bus"): 0.3, (1, "bus"): 0.04, (0, "parking"): 0.9, (2, "subway"): 0.0}
    known = {s: {c: pick.uniform(0, 9) for c in codes if pick.random() < share and c not in ("50", "51", "52")} for s, share in systems.items()}
    known[1, "bus"] |= {"07": 2.5, "54": 1.0}
    rows = [(h, m, c, known[h, m].get(c)) for h, m in systems for c in codes]
    found = fill_from_neighbours(spark.createDataFrame(rows, "hour int, metric string, code string, value double"),
                                 spark.createDataFrame(sorted(links), "code string, near string")).collect()
    expected = {(*s, c): v for s in systems for c, v in direct(codes, links, known[s]).items()}
    assert len(found) == len(expected)
    assert {(r.hour, r.metric, r.code): r.value for r in found} == pytest.approx(expected)
    for r in found:
        values = known[r.hour, r.metric].values()
        assert min(values) <= r.value <= max(values)


@pytest.mark.parametrize("tile_km", [2.0, 5.0])
def test_tiles_that_meet_give_the_same_estimates(spark, monkeypatch, tile_km):
    pick = random.Random(5)
    at = {f"{i:03}": (i % 20, i // 20) for i in range(300)}
    links = {(a, b) for a, (x, y) in at.items() for b, (u, v) in at.items() if a != b and abs(x - u) + abs(y - v) <= 1 and "130" not in (a, b)}
    known = {c: pick.uniform(-5, 9) for c in at if pick.random() < 0.03}
    rounds, stored = [], PE.durable
    monkeypatch.setattr(PE, "durable", lambda df: rounds.append(df) or stored(df))
    found = fill_from_neighbours(spark.createDataFrame([(7, "bus", c, known.get(c)) for c in at], "hour int, metric string, code string, value double"),
                                 spark.createDataFrame(sorted(links), "code string, near string"),
                                 spark.createDataFrame([(c, float(x), float(y), 0.0) for c, (x, y) in at.items()], "code string, x double, y double, z double"),
                                 tile_km).collect()
    assert {r.code: r.value for r in found} == pytest.approx(direct(list(at), links, known))
    assert len(rounds) <= 6  # one for the equations, then one for each width of the tiles


def square(code, x, y):
    lon, lat, d = 127 + x / 88.0, 37.5 + y / 111.2, 0.001
    ring = ", ".join(f"{lon + a} {lat + b}" for a, b in ((-d, -d), (-d, d), (d, d), (d, -d), (-d, -d)))
    return (code, code, "gu", f"POLYGON (({ring}))")


def test_zones_take_the_mean_of_those_around_them(spark):
    map_ = shapes(spark, [square("a", 0, 0), square("b", 1, 0), square("c", 2, 0), square("d", 3, 0), square("far", 30, 0)])
    rows = facts(spark, [{"admin_dong_code": c, "hour_at": "2026-07-01 08:00:00", "bus_congestion_avg": v}
                         for c, v in (("a", 3.0), ("d", 6.0), ("b", None), ("c", float("nan")), ("no shape", 100.0))])
    found = zone_profile_estimates(rows, map_).collect()
    assert len(found) == 5 * 24 * 3
    at_8 = {r.code: (r.value, r.estimated) for r in found if (r.hour, r.metric) == (8, "bus")}
    assert at_8 == {"a": (3.0, False), "b": (pytest.approx(4.0), True), "c": (pytest.approx(5.0), True), "d": (6.0, False), "far": (None, True)}
    assert all(r.value is None and r.estimated for r in found if (r.hour, r.metric) != (8, "bus"))
    assert zone_profile_estimates(rows, map_.limit(0)).count() == 0
