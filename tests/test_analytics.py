"""Log and zone analytics without a SQL statement: brute-force checks and acceptance (inputs made up for the tests)."""

import tempfile
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.rows import arrivals, facts, ts
from zonecast.plans import arrival_stats as AS
from zonecast.plans import board_changes as BC
from zonecast.plans import clusters as CL
from zonecast.plans import forecast as FC
from zonecast.plans import hourly_stats as H
from zonecast.plans import network as NW
from zonecast.plans import zones as Z
from zonecast.plans.arrival_ingest import valid_arrival_rows


def test_sessions_split_on_gaps_over_twenty_minutes(spark):
    times = ["10:00", "10:15", "10:36", "10:40", "12:00"]
    log = arrivals(spark, [{"btrain_no": "7", "subway_id": "1002", "updn_line": "상행",
                            "event_at": f"2026-07-13 {t}:00", "statn_nm": s}
                           for t, s in zip(times, ["강남", "잠실", "강남", "사당", "강남"])]
                   + [{"btrain_no": "7", "subway_id": None, "updn_line": None, "event_at": "2026-07-13 10:05:00"},
                      {"btrain_no": None, "event_at": "2026-07-13 10:05:00"}])
    got = sorted((r["subway_id"] or "", str(r["session_start"])[11:16], str(r["session_end"])[11:16],
                  r["sightings"], r["stations"]) for r in AS.train_sessions(log).collect())
    assert got == [("", "10:05", "10:05", 1, 1), ("1002", "10:00", "10:15", 2, 2),
                   ("1002", "10:36", "10:40", 2, 2), ("1002", "12:00", "12:00", 1, 1)]


def test_eta_error_matches_the_first_arrival_within_the_hour(spark):
    base = {"btrain_no": "9", "subway_id": "1002", "statn_nm": "강남"}
    log = arrivals(spark, [
        {**base, "event_at": "2026-07-13 10:00:00", "barvl_dt_sec": 120, "arvl_cd": 99},
        {**base, "event_at": "2026-07-13 10:03:00", "arvl_cd": 1, "barvl_dt_sec": 0},
        {**base, "event_at": "2026-07-13 10:05:00", "arvl_cd": 1, "barvl_dt_sec": 0},
        {**base, "event_at": "2026-07-13 12:00:00", "barvl_dt_sec": 60, "arvl_cd": 99},
        {**base, "event_at": "2026-07-13 13:30:00", "arvl_cd": 1, "barvl_dt_sec": 0},
    ])
    r = AS.eta_error_by_station(log).collect()
    assert len(r) == 1 and r[0]["n"] == 1 and r[0]["mean_error_s"] == 60.0 and r[0]["mean_abs_error_s"] == 60.0


def test_change_feed_between_consecutive_polls(spark):
    def poll(run, at, trains):
        return [{"dag_run_id": run, "event_at": at, "btrain_no": b, "subway_id": "1002", "barvl_dt_sec": e}
                for b, e in trains]
    log = arrivals(spark, poll("r1", "2026-07-13 10:00:00", [("1", 100), ("2", 50)])
                   + poll("r2", "2026-07-13 10:01:00", [("1", 40), ("3", 300)])
                   + poll("r3", "2026-07-13 10:02:00", [("1", 40), ("3", 240)]))
    got = sorted((r["run_id"], r["btrain_no"], r["change"]) for r in BC.board_change_feed(log).collect())
    assert got == [("r2", "1", "eta_changed"), ("r2", "2", "left"), ("r2", "3", "appeared"),
                   ("r3", "3", "eta_changed")]


def test_station_network_links_next_stations(spark):
    log = arrivals(spark, [{"statn_nm": "강남", "train_line_nm": "사당행 - 교대방면"},
                           {"statn_nm": "교대 ", "train_line_nm": "강남행 - 서초방면"},
                           {"statn_nm": "시청", "train_line_nm": "종로행"},
                           {"statn_nm": "시청", "train_line_nm": None}])
    got = {r["station"]: (r["component"], r["size"]) for r in NW.station_link_components(log).collect()}
    assert got == {"강남": ("강남", 3), "교대": ("강남", 3), "서초": ("강남", 3), "시청": ("시청", 1)}


def test_name_variants_map_to_one_station(spark):
    import unicodedata
    raw = unicodedata.normalize("NFD", "잠실")
    log = arrivals(spark, [{"statn_nm": raw}, {"statn_nm": "잠실 "}, {"statn_nm": "잠실"}])
    got = {r["raw_name"]: r["station"] for r in AS.station_name_canonical(log).collect()}
    assert set(got.values()) == {"잠실"} and len(got) == 3


def test_arrival_ingest_drops_invalid_rows_and_repeats(spark):
    log = arrivals(spark, [{"event_at": "2026-07-13 10:00:00", "barvl_dt_sec": 5},
                           {"event_at": "2026-07-13 10:00:00", "barvl_dt_sec": 5},
                           {"event_at": "2026-07-13 10:00:00", "barvl_dt_sec": -1},
                           {"event_at": None, "barvl_dt_sec": 5}])
    assert valid_arrival_rows(log).count() == 1
    from zonecast.plans.arrival_ingest import ingest_arrival_log
    folder = tempfile.mkdtemp(prefix="zonecast-ingest-")
    assert ingest_arrival_log(spark, log, f"{folder}/log", f"{folder}/bad")["appended"] == 1
    assert ingest_arrival_log(spark, log, f"{folder}/log", f"{folder}/bad")["appended"] == 0
    assert spark.read.parquet(f"{folder}/log").count() == 1


def test_hourly_ingest_reasons(spark):
    f = facts(spark, [
        {"admin_dong_code": "1", "hour_at": "2026-07-01 01:30:00"},
        {"admin_dong_code": "1", "hour_at": "2026-07-01 02:00:00", "bus_congestion_avg": 6.0, "bus_obs_cnt": 2},
        {"admin_dong_code": "1", "hour_at": "2026-07-01 03:00:00", "parking_occupancy_avg": -0.1,
         "parking_obs_cnt": 2},
        {"admin_dong_code": "1", "hour_at": "2026-07-01 04:00:00", "parking_occupancy_avg": 1.3},
        {"admin_dong_code": "1", "hour_at": "2026-07-01 05:00:00", "parking_occupancy_avg": 1.3,
         "parking_obs_cnt": 3},
    ])
    got = sorted((str(r["hour_at"])[11:16], r["reason"]) for r in H.hourly_facts_quarantine(f).collect())
    assert got == [("01:30", "not_on_hour"), ("02:00", "bus_range"), ("03:00", "negative"),
                   ("04:00", "count_mismatch")]
    folder = tempfile.mkdtemp(prefix="zonecast-ingest-")
    assert H.ingest_hourly_facts(f, f"{folder}/facts", f"{folder}/bad") == {"facts": 1, "quarantine": 4}


def test_peak_hour_ties_go_to_the_smallest_hour(spark):
    f = facts(spark, [{"admin_dong_code": "1", "hour_at": f"2026-07-01 {h:02d}:00:00", "bus_congestion_avg": v}
                      for h, v in [(3, 4.0), (5, 5.0), (7, 5.0), (9, 3.0), (11, 3.0)]])
    r = [x for x in Z.zone_peak_hour(f).collect() if x["metric"] == "bus"][0]
    assert (r["peak_hour"], r["peak_value"], r["low_hour"], r["low_value"], r["hours"]) == (5, 5.0, 9, 3.0, 5)


def test_approximate_figures_stay_within_tolerance(spark, sf001):
    from zonecast.sources import read_arrival_log, read_hourly_facts

    log = read_arrival_log(spark, sf001)
    exact = {(r["station"], r["day"]): r["trains"] for r in AS.distinct_trains_per_station_day(log).collect()}
    approx = {(r["station"], r["day"]): r["trains_approx"] for r in AS.distinct_trains_approx(log).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())
    d = AS.distinct_rows(log).where(F.col("barvl_dt_sec").isNotNull())
    values = defaultdict(list)
    for r in d.select("station", "subway_id", "barvl_dt_sec").collect():
        values[(r[0], r[1])].append(r[2])
    for r in AS.eta_quantiles_approx(log).collect():
        vals = sorted(values[(r["station"], r["subway_id"])])
        n = len(vals)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
    facts_ = read_hourly_facts(spark, sf001)
    for r in Z.zone_hour_median_approx(facts_).where("parking_n > 0").limit(50).collect():
        assert r["parking_median"] is not None


def test_forecast_beats_the_hour_of_day_average(spark, sf001):
    from zonecast.sources import read_hourly_facts

    f = read_hourly_facts(spark, sf001)
    pred = FC.bus_congestion_forecast(f)
    stats = pred.agg(F.min("predicted"), F.max("predicted"), F.count("*")).first()
    assert 3.0 <= stats[0] and stats[1] <= 5.0
    test_rows = FC.bus_observations(f).where(F.col("hour_at") >= F.lit(ts(FC.TRAIN_END)).cast("timestamp_ntz"))
    assert stats[2] == test_rows.count()
    err = FC.forecast_errors(f)
    assert err["model"] <= err["baseline"]


def test_clusters_assign_every_zone_once(spark, sf001):
    from zonecast.sources import read_hourly_facts

    f = read_hourly_facts(spark, sf001)
    out = CL.zone_profile_clusters(f, k=3).collect()
    zones = {r["admin_dong_code"] for r in f.where("admin_dong_code is not null").select("admin_dong_code").distinct().collect()}
    assert {r["code"] for r in out} == zones and len(out) == len(zones)
    assert {r["cluster"] for r in out} <= {0, 1, 2}
    assert all(r["distance"] >= 0 for r in out)


@pytest.mark.parametrize("shift", [timedelta(hours=0)])
def test_gap_report_counts_missing_hours(spark, shift):
    f = facts(spark, [{"admin_dong_code": "1", "hour_at": "2026-07-01 00:00:00"},
                      {"admin_dong_code": "1", "hour_at": "2026-07-01 00:00:00"},
                      {"admin_dong_code": "2", "hour_at": "2026-07-01 05:00:00"},
                      {"admin_dong_code": None, "hour_at": "2026-07-01 09:00:00"}])
    got = {r["admin_dong_code"]: (r["present"], r["expected"], r["missing"]) for r in H.hourly_gap_report(f).collect()}
    assert got == {"1": (1, 10, 9), "2": (1, 10, 9)}


def test_loads_deduplicate_through_a_join(spark):
    from zonecast.streaming import arrival_streams as AST

    log = arrivals(spark, [{"event_at": f"2026-07-13 10:0{i}:00", "dag_run_id": f"r{i}"} for i in range(4)])
    folder = tempfile.mkdtemp(prefix="zonecast-ingest-") + "/log"
    assert AST.append_new_rows(spark, log, folder) == 4
    assert AST.append_new_rows(spark, log.union(log), folder) == 0
    assert spark.read.parquet(folder).count() == 4
