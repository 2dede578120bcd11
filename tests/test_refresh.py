"""Publication jobs: JSON output, counts, partial refresh and all-or-nothing builds."""

import glob
import json
import os
import tempfile

import pytest

from tests.rows import arrivals, dims, facts, shapes
from zonecast.plans import refresh as R

SQUARE = "POLYGON ((126.9599949 37.5810251, 126.97 37.58, 126.97 37.59, 126.9599949 37.5810251))"


def lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out += [ln for ln in fh.read().split("\n") if ln]
    return out


def product_bytes(folder):
    return sum(os.path.getsize(p) for p in glob.glob(os.path.join(folder, "part-*")))


@pytest.fixture()
def inputs(spark):
    f = facts(spark, [
        {"admin_dong_code": "1100000002", "hour_at": "2026-07-01 08:00:00", "bus_congestion_avg": 4.0},
        {"admin_dong_code": "1100000001", "hour_at": "2026-07-02 09:00:00", "parking_occupancy_avg": 0.0625},
    ])
    d = dims(spark, [("1100000001", "가동", "나구")])
    b = shapes(spark, [("1100000001", "가동", "나구", SQUARE)])
    log = arrivals(spark, [{"event_at": "2026-07-13 18:20:00", "dag_run_id": "r1", "statn_nm": "강남",
                            "subway_id": "1002", "barvl_dt_sec": None},
                           {"event_at": "2026-07-13 18:21:00", "dag_run_id": "r1", "statn_nm": "잠실",
                            "subway_id": "1004", "barvl_dt_sec": 30}])
    return f, d, b, log


def test_full_refresh_writes_three_products_and_reports_them(spark, inputs):
    out = tempfile.mkdtemp(prefix="zonecast-refresh-")
    report = {r["product"]: r for r in R.full_refresh(spark, *inputs, out, generated="2026-07-20 09:00").collect()}
    assert (report["profile"]["items"], report["profile"]["detail"]) == (2, 2)
    assert (report["boundary"]["items"], report["boundary"]["detail"]) == (1, 0)
    assert (report["arrivals"]["items"], report["arrivals"]["detail"]) == (2, 2)
    for product in ("profile", "boundary", "arrivals"):
        assert report[product]["bytes"] == product_bytes(os.path.join(out, product))
    prof = [json.loads(x) for x in lines(os.path.join(out, "profile"))]
    assert prof[0] == {"generated": "2026-07-20 09:00", "range": ["2026-07-01", "2026-07-02"], "days": 2}
    assert [z["code"] for z in prof[1:]] == ["1100000001", "1100000002"]
    assert prof[1]["m"]["parking"][9] == 0.062 and prof[1]["m"]["bus"][9] is None
    assert prof[2]["name"] == "1100000002" and prof[2]["gu"] == ""
    arr_text = lines(os.path.join(out, "arrivals"))
    assert '"eta_s":null' in arr_text[1] and "강남" in arr_text[1]
    arr = [json.loads(x) for x in arr_text]
    assert arr[0]["snapshot_kst"] == "2026-07-13 18:21"
    assert [s["name"] for s in arr[1:]] == ["강남", "잠실"]
    feats = [json.loads(x) for x in lines(os.path.join(out, "boundary"))]
    assert feats[0] == {"type": "FeatureCollection"}
    assert feats[1]["geometry"]["coordinates"][0][0] == [126.95999, 37.58103]


def test_arrivals_only_refresh_leaves_other_products_untouched(spark, inputs):
    out = tempfile.mkdtemp(prefix="zonecast-refresh-")
    R.full_refresh(spark, *inputs, out, generated="2026-07-20 09:00").collect()
    before = {p: [open(x, "rb").read() for x in sorted(glob.glob(os.path.join(out, p, "part-*")))]
              for p in ("profile", "boundary")}
    report = R.arrivals_only_refresh(spark, inputs[3], out, t="2026-07-13 18:20:30").collect()
    assert [(r["product"], r["items"], r["detail"]) for r in report] == [("arrivals", 2, 2)]
    after = {p: [open(x, "rb").read() for x in sorted(glob.glob(os.path.join(out, p, "part-*")))]
             for p in ("profile", "boundary")}
    assert before == after


def test_failed_build_writes_nothing(spark, inputs):
    out = tempfile.mkdtemp(prefix="zonecast-refresh-")
    f, d, _, log = inputs
    bad = shapes(spark, [("1100000001", "가동", "나구", "POLYGON ((1 1, 2 1")])  # truncated WKT, made up
    with pytest.raises(Exception):
        R.full_refresh(spark, f, d, bad, log, out).collect()
    assert os.listdir(out) == []
