"""Level shifts, code matches and past exports against plain versions. All rows are made up."""

import math
import random
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from tests.frames import mismatches
from tests.rows import dims, facts, shapes
from zonecast.plans import hourly_stats as H
from zonecast.plans.boundary import boundary_bbox
from zonecast.plans.code_matches import zone_code_matches
from zonecast.plans.export_history import profile_export_history
from zonecast.plans.level_shifts import best_cuts, zone_level_shifts
from zonecast.plans.metrics import zone_hour_means

SQUARE = "POLYGON ((0 0, 1 0, 1 1, 0 0))"


def every_split(x, least, price):
    """The best split by trying all of them."""
    n = len(x)
    cut = price * math.log(n) * np.mean(np.diff(x) ** 2) / 2
    options = []
    for k in range(max(1, n // least)):
        for cuts in combinations(range(least, n - least + 1), k):
            parts = np.split(x, cuts)
            if not k or all(len(p) >= least for p in parts):
                options.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + cut * k, k, list(cuts)))
    lowest = min(c for c, *_ in options)
    return min((k, cuts) for c, k, cuts in options if c <= lowest + 1e-9)[1]


def test_cuts_match_all_splits():
    rng = np.random.default_rng(6)
    for n in (2, 5, 6, 7, 12, 14, 15):
        for _ in range(12):
            x = rng.integers(0, 4, n) + 5.0 * (np.arange(n) >= rng.integers(0, n)) + 3.0 * (np.arange(n) >= rng.integers(0, n))
            assert best_cuts(x, 3) == every_split(x, 3, 3.0)
    assert best_cuts(np.ones(40)) == [] and best_cuts(np.zeros(0)) == []


def test_planted_shift_is_found_and_steady_zones_stay_quiet(spark):
    rng, rows = np.random.default_rng(2), []
    for day in range(40):
        for code, level in (("steady", 4.0), ("moved", 3.5 + (day >= 25))):
            for hour in (8, 9):
                rows.append({"admin_dong_code": code, "hour_at": str(datetime(2026, 6, 1, hour) + timedelta(days=day)), "bus_congestion_avg": level + rng.normal(0, 0.05),
                             "parking_occupancy_avg": float("nan") if day % 2 else None})
    found = zone_level_shifts(facts(spark, rows)).collect()
    assert [(r.code, r.metric, r.shift_day, r.days_before, r.days_after) for r in found] == [("moved", "bus", date(2026, 6, 26), 25, 15)]
    assert found[0].mean_before == pytest.approx(3.5, abs=0.05) and found[0].mean_after == pytest.approx(4.5, abs=0.05)


def test_code_matches_equal_all_pairs(spark):
    pick = random.Random(5)
    names = ["".join(pick.choice(["가", "나", "다", "동", "1", "2", " ", "제", "É", "é"]) for _ in range(pick.randrange(9))) for _ in range(160)]
    map_side = [(f"m{i}", names[i], pick.choice(["강구", "강 구", None]), SQUARE) for i in range(80)] + [("both", "가나다", "강구", SQUARE), (None, "가나다", "강구", SQUARE)]
    dim_side = [(f"d{i}", names[80 + i] if i % 3 else names[i].swapcase() + " ", pick.choice(["강구", None])) for i in range(80)] + [("both", "가나다", "강구")]

    def pairs(gu, name):
        import unicodedata
        text = "".join(unicodedata.normalize("NFC", (gu or "") + (name or "")).lower().split())
        return {text[i: i + 2] for i in range(len(text) - 1)}

    expected = {}
    for a in map_side[:80]:
        for b in dim_side[:80]:
            x, y = pairs(a[2], a[1]), pairs(b[2], b[1])
            if x and y and len(x & y) / len(x | y) >= 0.6:
                expected[a[0], b[0]] = len(x & y) / len(x | y)
    found = zone_code_matches(dims(spark, dim_side), shapes(spark, [*map_side, map_side[0]])).collect()
    assert len(found) == len(expected) > 30 and {(r.map_code, r.code): r.similarity for r in found} == pytest.approx(expected)


def test_past_exports_equal_profiles_built_then(spark):
    pick, rows = random.Random(1), []
    for i in range(300):
        rows.append({"admin_dong_code": pick.choice(["1", "2", None]), "hour_at": f"2026-07-0{pick.randrange(1, 5)} 0{pick.randrange(3)}:00:00",
                     "bus_congestion_avg": pick.choice([None, 3.0, 3.5, 4.125, float("nan") if i < 20 else 5.0]), "parking_occupancy_avg": pick.choice([None, 0.0625, 0.5]),
                     "loaded_at": pick.choice(["2026-07-03 00:00:00", "2026-07-04 00:00:00"]) if i % 9 == 0 else f"2026-07-0{pick.randrange(3, 7)} {pick.randrange(24):02d}:30:00"})
    table = facts(spark, [*rows, *rows[:30]])
    history = profile_export_history(table).toPandas()
    for day in range(3, 9):
        t = datetime(2026, 7, day)
        then = zone_hour_means(H.hourly_facts_asof_load(table, t))
        held = history[history.export_at <= t].sort_values("export_at").groupby(["code", "hour"]).tail(1).drop(columns="export_at")
        assert not mismatches(then, held, rounded={"bus": 0.001, "subway": 0.001, "parking": 0.001})
    changed = {(r["admin_dong_code"], int(r["hour_at"][11:13]), (datetime.fromisoformat(r["loaded_at"]) - timedelta(microseconds=1)).date() + timedelta(days=1)) for r in rows if r["admin_dong_code"]}
    assert {(r.code, r.hour, r.export_at.date()) for r in history.itertuples()} == changed


def test_off_hour_rows_count_for_their_clock_hour(spark):
    rows = [{"admin_dong_code": "1", "hour_at": f"2026-07-01 {t}"} for t in ("00:30:00", "00:45:00", "01:10:00")] + [{"hour_at": "2026-07-01 03:05:00"}]
    assert [(r.present, r.expected, r.missing) for r in H.hourly_gap_report(facts(spark, rows)).collect()] == [(2, 4, 2)]


# Deliberately broken or unsupported WKT, made up for the test.
@pytest.mark.parametrize("bad", ["POLYGON ((0 0, 1 0, 1 1))", "POINT Z (1 2 3)", "POLYGON EMPTY"])
def test_boxes_refuse_what_the_map_layer_refuses(spark, bad):
    with pytest.raises(Exception, match="malformed WKT"):
        boundary_bbox(shapes(spark, [("1", "a", "b", SQUARE), ("2", "a", "b", bad)])).collect()
