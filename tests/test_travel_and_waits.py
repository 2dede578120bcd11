"""Travel times, stored wait summaries and silence alarms against plain versions. All rows are made up."""

import math
import random
from datetime import datetime, timedelta

import pytest

from tests.rows import arrivals
from zonecast.plans.travel_times import _fastest_meetings, all_fastest, station_travel_times
from zonecast.plans import wait_summaries as WS
from zonecast.sources.tables import ARRIVAL_LOG
from zonecast.streaming import silence as SL
from zonecast.streaming.io import run_to_completion

START = datetime(2026, 7, 1)


def test_fastest_times_match_every_detour(spark):
    pick = random.Random(4)
    links = {(f"s{i}", f"s{i + 1}"): 60.0 + i for i in range(20)}  # a long line in one direction
    links |= {(f"s{pick.randrange(24)}", f"s{pick.randrange(24)}"): pick.randrange(50, 900) / 7 for _ in range(30)}
    links |= {("x", "y"): 5.0, ("y", "x"): 5.0, ("y", "z"): 5.0}
    links = {k: v for k, v in links.items() if k[0] != k[1]}
    found = all_fastest(spark.createDataFrame([(*k, v) for k, v in links.items()], "from_station string, to_station string, time_s double")).collect()
    best, names = dict(links), sorted({n for k in links for n in k})
    for via in names:
        for a in names:
            for b in names:
                way = best.get((a, via), math.inf) + best.get((via, b), math.inf)
                if a != b and way < best.get((a, b), math.inf):
                    best[a, b] = way
    assert {(r.from_station, r.to_station): r.time_s for r in found} == pytest.approx(best)
    for r in found:
        assert (r.route[0], r.route[-1]) == (r.from_station, r.to_station)
        assert sum(links[k] for k in zip(r.route, r.route[1:])) == pytest.approx(r.time_s)


def test_meetings_never_become_rows(spark):
    names = [f"s{i:02}" for i in range(30)]
    links = spark.createDataFrame([(a, b, 1.0 + abs(i - j) ** 2) for i, a in enumerate(names) for j, b in enumerate(names) if a != b],
                                  "from_station string, to_station string, time_s double")
    found = all_fastest(links, block=10)
    assert {(r.from_station, r.to_station): r.time_s for r in found.collect()} == {
        (a, b): 2.0 * abs(i - j) for i, a in enumerate(names) for j, b in enumerate(names) if a != b}  # one stop at a time
    meetings = _fastest_meetings(*[links.toPandas()] * 2)
    assert len(meetings) == 30 * 29


def test_travel_times_follow_trains(spark):
    def at(station, minute, train, line="1002"):
        return {"statn_nm": station, "event_at": str(START + timedelta(minutes=minute)), "btrain_no": train, "subway_id": line, "updn_line": "상행", "arvl_cd": 1}
    log = arrivals(spark, [at("a", 0, "1"), at("b", 4, "1"), at("c", 10, "1"), at("a", 0, "2", "1004"), at("b", 2, "2", "1004")])
    assert {(r.from_station, r.to_station, r.time_s, tuple(r.route)) for r in station_travel_times(log).collect()} == {
        ("a", "b", 120.0, ("a", "b")), ("b", "c", 360.0, ("b", "c")), ("a", "c", 480.0, ("a", "b", "c"))}
    assert station_travel_times(log.limit(0)).count() == 0


def waits_log(spark, days=6, rows=3000):
    pick = random.Random(9)
    out = []
    for i in range(rows):
        at = START + timedelta(minutes=pick.randrange(days * 1440))
        out.append({"event_at": str(at), "ingested_at": str(at + timedelta(minutes=pick.choice([1, 1, 1, 1600]))), "statn_nm": pick.choice(["강남", "강남 ", "역삼"]),
                    "barvl_dt_sec": None if i % 50 == 0 else int(pick.expovariate(1 / 300)), "btrain_no": str(i)})
    return arrivals(spark, [*out, *out[:40]])


def test_any_period_is_answered_from_summaries(spark, tmp_path):
    log, target = waits_log(spark), str(tmp_path)
    rows = {tuple(r) for r in log.collect()}
    columns = log.columns
    early = log.where("ingested_at < timestamp_ntz'2026-07-04 00:00:00'")
    assert WS.add_loads(spark, early, target) == 3 and WS.add_loads(spark, log, target) >= 3
    assert WS.add_loads(spark, log, target) == 0  # nothing new
    for first, last in (("2026-07-01", "2026-07-06"), ("2026-07-03", "2026-07-03"), ("2026-08-01", "2026-08-02")):
        groups = {}
        for r in rows:
            r = dict(zip(columns, r))
            if first <= str(r["event_at"].date()) <= last and r["barvl_dt_sec"] is not None:
                groups.setdefault((r["statn_nm"].strip(), r["event_at"].hour), []).append(r["barvl_dt_sec"])
        found = {(r.station, r.hour): r for r in WS.read_waits(spark, target, first, last).collect()}
        assert set(found) == set(groups)
        for key, values in groups.items():
            assert found[key].n == len(values)
            for value, share in ((found[key].p50, 0.5), (found[key].p90, 0.9)):
                wanted = math.ceil(share * len(values))
                ranks = [i for i, v in enumerate(sorted(values), 1) if v == value]
                assert ranks and min(abs(i - wanted) for i in ranks) <= 0.01 * len(values)


def polls(rng):
    """(station, minute of the poll, minutes until it was loaded) in load order."""
    out = []
    for station in ("a", "b", "c", "d"):
        minute = rng.randrange(50)
        while minute < 2000:
            out.append((station, minute, rng.choice([0, 1, 5, 59, 60, 61, 400])))
            minute += rng.choice([5, 10, 20, 90, 91, 150, 300] if station != "d" else [80])
    out += [("quiet", 10, 0), ("late", 100, 400)]
    return sorted(out, key=lambda r: r[1] + r[2])


@pytest.mark.parametrize("batches", [1, 5])
def test_silences_match_gaps_between_polls(spark, tmp_path, batches):
    rows = polls(random.Random(3))
    counted, expected = {}, set()
    for station, minute, late in rows:
        if late <= 60:
            counted.setdefault(station, set()).add(minute)
    newest = max(m for s in counted.values() for m in s)
    for station, minutes in counted.items():
        times = [*sorted(minutes), None]
        for a, b in zip(times, times[1:]):
            if (newest if b is None else b) - a > 90:
                expected.add((station, a, b))
    alarms = set()
    for k in range(batches + 1):  # the last call brings nothing new
        part = rows[len(rows) * k // batches: len(rows) * (k + 1) // batches]
        if part:
            log = arrivals(spark, [{"statn_nm": s, "event_at": str(START + timedelta(minutes=m)), "ingested_at": str(START + timedelta(minutes=m + late))} for s, m, late in part * 2])
            log.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        run_to_completion(SL.silence_stream(spark.readStream.schema(ARRIVAL_LOG).parquet(f"{tmp_path}/in"), f"{tmp_path}/t", f"{tmp_path}/a", f"{tmp_path}/ck"))
        raised = [tuple(r) for r in SL.read_alarms(spark, f"{tmp_path}/a").collect()]
        assert len(raised) == len(set(raised)) and alarms <= set(raised)  # each once, none lost across restarts
        alarms = set(raised)

    def minute(time):
        return None if time is None else (time - START).total_seconds() / 60

    found = [tuple(r) for r in SL.read_silences(spark, f"{tmp_path}/t").collect()]
    assert {(s, minute(a), minute(c)) for s, a, _, c in found} == expected and len(found) == len(expected)
    assert all(minute(b) == minute(a) + 90 for _, a, b, _ in found) and {r[:3] for r in found} <= alarms
    SL.compact_cover(spark, f"{tmp_path}/t")
    assert sorted(map(str, SL.read_silences(spark, f"{tmp_path}/t").collect())) == sorted(f"Row(station={s!r}, last_poll_at={a!r}, alarm_at={b!r}, resumed_at={c!r})" for s, a, b, c in found)
