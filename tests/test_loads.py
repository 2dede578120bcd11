"""Lasting tables of the incremental load, published documents and timelines. All rows are made up."""

import json
import random
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from tests.frames import rows_of
from tests.rows import arrivals, facts, shapes
from zonecast import queries as Q
from zonecast.operators.timeline import sessions, with_next
from zonecast.plans import incremental as IN
from zonecast.plans.arrival_ingest import valid_arrival_rows
from zonecast.plans.hourly_stats import classify_hourly_facts, hourly_facts_upsert
from zonecast.plans.parking import parking_alternatives
from zonecast.plans.refresh import publish_dashboard
from zonecast.sources import read_arrival_log, read_boundaries, read_hourly_facts, read_zone_dimension


def same(a, b):
    a, b = a.toPandas(), b.toPandas()
    assert rows_of(a, list(a.columns)) == rows_of(b, list(a.columns))


def test_repeated_and_split_loads_give_the_same_tables(spark, data_root, tmp_path):
    where = f"{data_root}/sf0.001"
    hourly, log = read_hourly_facts(spark, where), read_arrival_log(spark, where)
    first = Q.incremental_load(spark, where, f"{tmp_path}/once")
    rows = first.collect()
    assert sum(r.rows_in for r in rows) == hourly.count() + log.count()
    assert sum(r.inserted for r in rows if r.target == "arrivals") == valid_arrival_rows(log).count()
    same(Q.incremental_load(spark, where, f"{tmp_path}/once"), first)
    assert len(IN.finished_runs(spark, f"{tmp_path}/once")) == 1

    for part in (1, 0):  # the newer half of the rows comes first
        IN.incremental_load(spark, hourly.where((F.dayofmonth("loaded_at") > 8) == bool(part)),
                            log.where((F.dayofmonth("ingested_at") > 8) == bool(part)), f"{tmp_path}/twice")
    good = classify_hourly_facts(hourly).where(F.col("reason").isNull()).drop("reason")
    table = IN.read_facts(spark, f"{tmp_path}/once")
    same(table, hourly_facts_upsert(good))
    same(IN.read_facts(spark, f"{tmp_path}/twice"), table)
    same(IN.read_arrivals(spark, f"{tmp_path}/twice"), IN.read_arrivals(spark, f"{tmp_path}/once"))
    sizes = {r.target: r.table_rows for r in IN.load_report(spark, f"{tmp_path}/twice").orderBy("table_rows").collect()}
    assert sizes == {"facts": table.count(), "arrivals": IN.read_arrivals(spark, f"{tmp_path}/once").count()}


def test_compaction_keeps_tables_and_reports(spark, data_root, tmp_path):
    where = f"{data_root}/sf0.001"
    hourly, log = read_hourly_facts(spark, where), read_arrival_log(spark, where)
    plain, merged = f"{tmp_path}/plain", f"{tmp_path}/merged"
    for day in (1, 2, 0):
        part = [df.where(F.pmod(F.dayofmonth(c), F.lit(3)) == day) for df, c in ((hourly, "loaded_at"), (log, "ingested_at"))]
        for target in (plain, merged):
            report = IN.incremental_load(spark, *part, target)
        if day != 1:  # the first compaction covers two loads, the second that compaction and one more
            files = {r.target: r for r in IN.compact(spark, merged).collect()}
            assert all(1 == r.files_after < r.files_before for r in files.values())
        same(report, IN.load_report(spark, plain))
    for read in (IN.read_facts, IN.read_arrivals, lambda s, t: IN.read_quarantine(s, t, "facts")):
        same(read(spark, merged), read(spark, plain))
    assert files["arrivals"].table_rows == IN.read_arrivals(spark, plain).count()
    again = {r.target: r for r in IN.compact(spark, merged).collect()}
    assert all(r.files_before == r.files_after == 1 for r in again.values()) and len(list((tmp_path / "merged" / "compacted").iterdir())) == 2
    same(IN.incremental_load(spark, hourly, log, merged), IN.load_report(spark, plain))  # all known already


def test_a_large_file_is_sorted_range_by_range(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(IN, "SORT_BYTES", 1000)
    log = arrivals(spark, [{"event_at": f"2026-07-{1 + n * 7 % 20:02d} 12:00:00", "ingested_at": f"2026-07-{1 + n * 7 % 20:02d} 13:00:00", "btrain_no": str(n)}
                           for n in range(60)]).withColumn("load_day", F.to_date("ingested_at"))
    file = IN.merged(log, 8000, 1, "event_at")
    assert "rangepartitioning(load_day" in (plan := file._jdf.queryExecution().executedPlan().toString()) and ", 8), REPARTITION_BY_NUM" in plan
    file.write.parquet(f"{tmp_path}/t")
    assert len(list((tmp_path / "t").glob("*.parquet"))) == 1
    times = [r.event_at for r in spark.read.parquet(f"{tmp_path}/t").collect()]
    assert times == sorted(times) and len(times) == 60


def test_a_second_call_merges_or_replaces(spark, data_root, tmp_path):
    where = f"{data_root}/sf0.001"
    for job in (Q.hourly_facts_upsert, Q.hourly_facts_ingest):
        once = job(spark, where, target=f"{tmp_path}/{job.__name__}")
        same(job(spark, where, target=f"{tmp_path}/{job.__name__}"), once)
        same(once, job(spark, where))


def test_load_report_counts_insertions_updates_and_rejections(spark, tmp_path):
    def row(day, value, **more):
        return {"admin_dong_code": "1", "hour_at": "2026-07-01 05:00:00", "bus_congestion_avg": value, "bus_obs_cnt": 1,
                "loaded_at": f"2026-07-{day:02d} 09:00:00"} | more
    none = arrivals(spark, [])
    rows = [row(2, 3.5), row(2, 3.5), row(3, 4.0), row(3, 9.0), row(3, 4.0, admin_dong_code=None)]
    report = IN.incremental_load(spark, facts(spark, rows), none, str(tmp_path))
    assert sorted(map(tuple, report.collect())) == [("facts", datetime(2026, 7, 2).date(), 2, 0, 1, 0, 1),
                                                    ("facts", datetime(2026, 7, 3).date(), 3, 1, 1, 1, 2)]
    late = IN.incremental_load(spark, facts(spark, [row(1, 3.1)]), none, str(tmp_path))  # older than the table's row
    assert (datetime(2026, 7, 1).date(), 1, 0, 0, 0, 2) in [tuple(r)[1:] for r in late.collect()]
    assert [(r.reason, r.repeats) for r in IN.read_quarantine(spark, str(tmp_path), "facts").collect()] == [("bus_range", 1)]


def test_a_run_without_report_does_not_count(spark, tmp_path):
    log = arrivals(spark, [{"event_at": "2026-07-13 18:00:00"}])
    IN.new_rows(log, IN.received(spark, str(tmp_path), [], "arrivals"), "arrivals").write.partitionBy("rejected", "load_day").parquet(
        f"{tmp_path}/arrivals/run=0000000001-stopped")
    assert IN.read_arrivals(spark, str(tmp_path)).count() == 0
    assert [r.inserted for r in IN.incremental_load(spark, facts(spark, []), log, str(tmp_path)).collect()] == [1]


def test_unusable_shape_leaves_published_files(spark, data_root, tmp_path):
    where = f"{data_root}/sf0.001"
    (tmp_path / "profile.json").write_text("old")
    bad = shapes(spark, [("1", "a", "b", "POLYGON ((0 0, 1 1, 0 1, 2 2))")])
    with pytest.raises(Exception, match="WKT"):
        publish_dashboard(spark, read_hourly_facts(spark, where), read_zone_dimension(spark, where), bad, read_arrival_log(spark, where), str(tmp_path))
    assert [f.name for f in tmp_path.iterdir()] == ["profile.json"]
    assert (tmp_path / "profile.json").read_text() == "old"


def timeline(spark):
    """Made-up sightings: one key has a third of the rows, one is null, some times are equal or far apart."""
    rng = random.Random(7)
    rows = {(rng.choice(["a", "a", "b", None]), datetime(2026, 7, 1) + timedelta(seconds=rng.choice([60, 600]) * rng.randrange(900)), rng.choice("xyz"))
            for _ in range(900)}
    return rows, spark.createDataFrame(sorted(rows, key=str), "g string, t timestamp_ntz, v string")


def by_key(rows):
    order = sorted(rows, key=lambda r: (r[0] or "", r[1], r[2]))
    return [(k, list(part)) for k, part in groupby(order, key=lambda r: r[0])]


def test_next_rows_match_a_plain_loop(spark):
    rows, df = timeline(spark)
    want = sorted((str(k), a[1:], b[1:]) for k, part in by_key(rows) for a, b in pairwise(part) if b[1] - a[1] <= timedelta(minutes=5))
    got = sorted((str(r.g), (r.t, r.v), tuple(r.next)) for r in with_next(df, ["g"], ["t", "v"], 300).collect())
    assert got == want


def test_sessions_match_a_plain_loop(spark):
    rows, df = timeline(spark)
    want = []
    for k, part in by_key(rows):
        cuts = [0, *(i + 1 for i, (a, b) in enumerate(pairwise(part)) if b[1] - a[1] > timedelta(minutes=20)), len(part)]
        want += [(str(k), part[i][1], part[j - 1][1], j - i, len({r[2] for r in part[i:j]})) for i, j in pairwise(cuts)]
    got = [(str(r.g), r.start, r.end, r.rows, r.distinct) for r in sessions(df, ["g"], "t", 1200, "v").collect()]
    assert sorted(got) == sorted(want)


def test_parking_alternative_may_be_far_away_or_missing(spark):
    def square(code, x):
        return (code, code, "g", f"POLYGON (({x} 0, {x} 1, {x + 1} 1, {x + 1} 0, {x} 0))")

    def at(code, hour, value):
        return {"admin_dong_code": code, "hour_at": f"2026-07-01 {hour:02d}:00:00", "parking_occupancy_avg": value, "parking_obs_cnt": 1}

    places = shapes(spark, [square("a", 0), square("b", 170), square("c", -179), square("d", 2), square("e", -2)])
    rows = [at("a", 1, 0.95), at("b", 1, 0.1), at("a", 2, 0.9), at("b", 2, 0.8), at("b", 3, 1.2), at("a", 3, 0.2), at("c", 3, 0.3),
            at("a", 4, 1.0), at("d", 4, 0.5), at("e", 4, 0.6), at("x", 4, 1.0)]
    found = {(r.code, r.hour_at.hour): (r.alt_code, r.alt_occupancy) for r in parking_alternatives(facts(spark, rows), places).collect()}
    assert found == {("a", 1): ("b", 0.1), ("a", 2): (None, None), ("b", 3): ("c", 0.3), ("a", 4): ("d", 0.5), ("x", 4): (None, None)}
