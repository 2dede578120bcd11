"""Corrected arrival times. All trains are made up."""

import random
from datetime import datetime, timedelta

import pytest

from tests.rows import arrivals
from zonecast.plans.arrival_correction import SIGHTING, arrival_time_correction, waits

START, END = datetime(2026, 7, 6), datetime(2026, 7, 12)


def trains(days=8, each_day=300):
    """Trains that take half as long again as reported on one line, and come when reported on the other."""
    pick, out = random.Random(5), []
    for i in range(days * each_day):
        at, line, eta = START + timedelta(minutes=pick.randrange(days * 1440 - 90)), pick.choice(["1002", "1004"]), pick.randrange(0, 20) * 60
        wait = max(5, int(eta * (1.5 if line == "1002" else 1.0)) + pick.randrange(-20, 20))
        same = {"statn_nm": pick.choice(["강남", "강남 ", "역삼"]), "subway_id": line, "btrain_no": str(i)}
        out += [same | {"event_at": str(at), "barvl_dt_sec": eta, "arvl_cd": 99},
                same | {"event_at": str(at + timedelta(seconds=wait)), "barvl_dt_sec": 0, "arvl_cd": 1}]
    return out


def odd():
    def row(at, code, **other):
        return {"event_at": f"2026-07-13 {at}", "arvl_cd": code, "subway_id": "1002", "btrain_no": "odd", "barvl_dt_sec": 60} | other
    return [row("08:00:00", 99), row("08:00:00", 99), row("08:00:00", 1), row("09:00:00", 1), row("09:30:00", 3), row("10:30:01", 1),
            row("11:00:00", 99, subway_id=None), row("11:00:00", 99, barvl_dt_sec=None), row("11:00:00", 2), row("12:00:00", 0, barvl_dt_sec=9999)]


def test_a_wait_ends_with_the_next_arrival_within_an_hour(spark):
    found = {(str(r.event_at), r.wait_s) for r in waits(arrivals(spark, odd())).collect()}
    assert found == {("2026-07-13 08:00:00", 3600.0)}


def test_predictions_beat_the_reported_times(spark):
    log = arrivals(spark, trains() + odd())
    found = arrival_time_correction(log).collect()
    assert len({tuple(r[c] for c in SIGHTING) for r in found}) == len(found)
    assert all(r.event_at >= END and 0 <= r.predicted_s <= 3600 for r in found)
    assert sum(r.btrain_no == "odd" for r in found) == 3
    true = {tuple(r[c] for c in SIGHTING): r.wait_s for r in waits(log).collect()}
    ended = [(r, true[key]) for r in found if (key := tuple(r[c] for c in SIGHTING)) in true]
    assert len(ended) > 200
    assert sum(abs(r.predicted_s - w) for r, w in ended) < 0.5 * sum(abs(r.barvl_dt_sec - w) for r, w in ended)


def test_rows_after_the_training_period_teach_nothing(spark):
    rows = trains()
    late = [r | {"arvl_cd": 99} if r["event_at"] >= str(END) and r["arvl_cd"] == 1 else r for r in rows]
    def predicted(some):
        return {tuple(r[c] for c in SIGHTING): r.predicted_s for r in arrival_time_correction(arrivals(spark, some)).collect()}
    before, after = predicted(rows), predicted(late)
    assert before == pytest.approx({k: after[k] for k in before})


def test_too_few_waits_leave_the_reported_time(spark):
    found = arrival_time_correction(arrivals(spark, odd())).collect()
    assert {(r.barvl_dt_sec, r.predicted_s) for r in found} == {(60, 60.0), (9999, 3600.0)}
    assert arrival_time_correction(arrivals(spark, odd()).limit(0)).count() == 0
