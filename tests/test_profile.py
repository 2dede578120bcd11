"""Hour-of-day profile, header, dimension lookup and rounding on hand-built rows (inputs made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from tests.rows import dims, facts, ts
from zonecast.functions.rounding import round_half_even
from zonecast.plans import profile as P
from zonecast.plans.metrics import zone_hour_means

Z1, Z2, Z3 = "1100000001", "1100000002", "1100000003"


def by_code(df):
    return {r["code"]: r for r in df.collect()}


def test_mean_of_days_skips_nulls_and_counts_values(spark):
    f = facts(spark, [
        {"admin_dong_code": Z1, "hour_at": "2026-07-01 08:00:00", "bus_congestion_avg": 3.0},
        {"admin_dong_code": Z1, "hour_at": "2026-07-02 08:00:00", "bus_congestion_avg": None},
        {"admin_dong_code": Z1, "hour_at": "2026-07-03 08:00:00", "bus_congestion_avg": 4.0},
    ])
    z = by_code(P.zone_hour_profile(f, dims(spark, [(Z1, "가동", "나구")])))[Z1]
    assert z["m_bus"][8] == 3.5 and z["obs_bus"][8] == 2
    assert all(v is None for i, v in enumerate(z["m_bus"]) if i != 8)
    assert all(v == 0 for i, v in enumerate(z["obs_bus"]) if i != 8)
    assert len(z["m_parking"]) == 24 and z["obs_parking"] == [0] * 24


def test_repeated_zone_hour_counts_twice(spark):
    f = facts(spark, [
        {"admin_dong_code": Z1, "hour_at": "2026-07-01 08:00:00", "parking_occupancy_avg": 0.5},
        {"admin_dong_code": Z1, "hour_at": "2026-07-01 08:00:00", "parking_occupancy_avg": 0.5},
    ])
    row = zone_hour_means(f).collect()[0]
    assert row["parking_days"] == 2 and row["parking"] == 0.5


def test_zone_with_only_null_metrics_is_kept_and_dimension_only_zone_is_absent(spark):
    f = facts(spark, [{"admin_dong_code": Z1, "hour_at": "2026-07-01 05:00:00"}])
    prof = by_code(P.zone_hour_profile(f, dims(spark, [(Z1, "가동", "나구"), (Z2, "다동", "라구")])))
    assert set(prof) == {Z1}
    assert prof[Z1]["m_subway"] == [None] * 24 and prof[Z1]["obs_subway"] == [0] * 24


def test_header_counts_null_zone_rows_and_zones_do_not(spark):
    f = facts(spark, [
        {"admin_dong_code": Z1, "hour_at": "2026-07-02 01:00:00", "bus_congestion_avg": 3.0},
        {"admin_dong_code": None, "hour_at": "2026-06-20 01:00:00", "bus_congestion_avg": 5.0},
    ])
    h = P.profile_header(f, generated="2026-07-20 09:00").collect()[0]
    assert (h["range_start"], h["range_end"], h["days"]) == ("2026-06-20", "2026-07-02", 2)
    assert set(by_code(P.zone_hour_profile(f, dims(spark, [])))) == {Z1}


def test_empty_table_gives_null_range_and_zero_days(spark):
    h = P.profile_header(facts(spark, []).limit(0)).collect()[0]
    assert h["range_start"] is None and h["range_end"] is None and h["days"] == 0
    assert len(h["generated"]) == 16


def test_name_fallback_only_for_missing_codes(spark):
    f = facts(spark, [{"admin_dong_code": c, "hour_at": "2026-07-01 01:00:00", "bus_congestion_avg": 4.0}
                      for c in (Z1, Z2, Z3)])
    d = dims(spark, [(Z2, None, "나구"), (Z3, "가동", "다구"), (Z3, "나동", None), (Z3, "나동", "가구")])
    prof = by_code(P.zone_hour_profile(f, d))
    assert (prof[Z1]["name"], prof[Z1]["gu"]) == (Z1, "")
    assert prof[Z2]["name"] is None and prof[Z2]["gu"] == "나구"
    assert (prof[Z3]["name"], prof[Z3]["gu"]) == ("나동", "가구")
    dedup = by_code(P.zone_dimension_dedup(d))
    assert dedup[Z3]["rows_seen"] == 3


@pytest.mark.parametrize("value,expected", [(0.0625, 0.062), (0.1235, 0.123), (2.6745, 2.675),
                                            (1.0005, 1.0), (1234.5678, 1234.568), (None, None)])
def test_three_decimal_rounding_follows_the_binary_value(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(round_half_even("v", 3).alias("r")).first()["r"] == expected


def test_wall_clock_hours_do_not_depend_on_session_zone(spark):
    f = facts(spark, [{"admin_dong_code": Z1, "hour_at": "2026-07-01 23:00:00", "bus_congestion_avg": 3.0}])
    before = zone_hour_means(f).collect()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        after = zone_hour_means(f).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after and before[0]["hour"] == 23


def test_document_is_keyed_by_code_in_order(spark):
    f = facts(spark, [{"admin_dong_code": c, "hour_at": "2026-07-01 01:00:00", "bus_congestion_avg": 4.0}
                      for c in (Z3, Z1, Z2)])
    df = P.profile_document(f, dims(spark, []), generated="2026-07-20 09:00")
    doc = df.select("*", F.map_keys("dongs").alias("keys")).collect()[0]
    assert doc["keys"] == [Z1, Z2, Z3]
    assert doc["range"] == ["2026-07-01", "2026-07-01"] and doc["days"] == 1
    assert doc["dongs"][Z1]["m"]["bus"][1] == 4.0


def test_result_does_not_depend_on_input_partitioning(spark):
    rows = [{"admin_dong_code": f"11000000{i % 7:02d}", "hour_at": f"2026-07-{1 + i % 9:02d} {i % 24:02d}:00:00",
             "bus_congestion_avg": 3 + (i % 5) / 2, "parking_occupancy_avg": (i % 13) / 16} for i in range(400)]
    f = facts(spark, rows)
    a = sorted(zone_hour_means(f).collect())
    b = sorted(zone_hour_means(f.repartition(11).orderBy(F.rand(3))).collect())
    assert a == b


def test_rows_without_an_hour_are_left_out(spark):
    f = facts(spark, [{"admin_dong_code": Z1, "hour_at": None, "bus_congestion_avg": 3.0},
                      {"admin_dong_code": Z1, "hour_at": "2026-07-01 02:00:00", "bus_congestion_avg": 4.0}])
    z = by_code(P.zone_hour_profile(f, dims(spark, [])))[Z1]
    assert z["m_bus"][2] == 4.0 and sum(z["obs_bus"]) == 1


def test_durations_ignore_daylight_saving_of_the_session_zone(spark):
    from zonecast.functions.timefmt import epoch_micros, from_epoch_micros, seconds_between

    df = spark.createDataFrame([(ts("2026-03-08 01:30:00"), ts("2026-03-08 03:30:00.250000"))],
                               "a timestamp_ntz, b timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = df.select(seconds_between("a", "b").alias("d"), epoch_micros("b").alias("us")).select(
            "d", "us", from_epoch_micros("us").alias("back")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r["d"] == 7200.25 and r["back"] == ts("2026-03-08 03:30:00.250000")
