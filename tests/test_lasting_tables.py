"""Tables that outlive a run: compaction, late rows and repeated runs. All rows are made up."""

import glob
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from tests.rows import arrivals, facts, shapes
from zonecast import queries as Q
from zonecast.plans.arrival_ingest import ingest_arrival_log
from zonecast.plans.board_changes import board_change_feed
from zonecast.plans.boundary import boundary_layer
from zonecast.plans.forecast import bus_congestion_forecast
from zonecast.sources.tables import ARRIVAL_LOG
from zonecast.streaming import arrival_streams as AST
from zonecast.streaming import hourly_streams as HST
from zonecast.streaming.io import append_batch, compact_changelog, read_changelog, run_to_completion


def hour(spark, n):
    return facts(spark, [{"admin_dong_code": "1", "hour_at": f"2026-07-01 {n:02d}:00:00", "bus_congestion_avg": 3.5}])


def test_compaction_keeps_batches_of_any_id(spark, tmp_path):
    table = f"{tmp_path}/t"
    append_batch(hour(spark, 1), table, 5)
    assert HST.compact_state(spark, table)
    append_batch(hour(spark, 2), table, 3)  # an older id
    append_batch(hour(spark, 3), table, 5)  # the same id again
    assert HST.read_current_state(spark, table).count() == 3
    HST.compact_state(spark, table)
    append_batch(hour(spark, 4), table, 0)
    assert HST.read_current_state(spark, table).count() == 4


def test_compaction_keeps_a_batch_that_lands_meanwhile(spark, tmp_path):
    table, schema = f"{tmp_path}/t", T.StructType([T.StructField("x", T.LongType())])
    append_batch(spark.range(1).toDF("x"), table, 0)

    def reduce(log):
        append_batch(spark.range(1, 2).toDF("x"), table, 0)
        return log.distinct()

    compact_changelog(spark, table, schema, reduce)
    assert sorted(r.x for r in read_changelog(spark, table, schema).collect()) == [0, 1]


def test_rows_days_late_are_counted(spark, tmp_path):
    last = datetime(2026, 7, 10, 12)
    for n, late in enumerate([0, 48, 72]):
        rows = arrivals(spark, [{"event_at": str(last - timedelta(hours=late)), "dag_run_id": f"r{n}", "btrain_no": str(n)}])
        rows.write.mode("append").parquet(f"{tmp_path}/in")
        source = spark.readStream.schema(ARRIVAL_LOG).parquet(f"{tmp_path}/in")
        run_to_completion(AST.window_counts_stream(source, f"{tmp_path}/t", f"{tmp_path}/ck"))
    assert {r.window_start: (r.polls, r.trains) for r in AST.read_window_counts(spark, f"{tmp_path}/t").collect()} == {
        last - timedelta(hours=h): (1, 1) for h in (0, 48, 72)}


def test_ingest_twice_adds_nothing_and_sorts_files_by_run(spark, tmp_path):
    rows = arrivals(spark, [{"event_at": "2026-07-10 12:00:00", "dag_run_id": f"scheduled__2026-07-10T0{n % 7}:00:00+00:00", "btrain_no": str(n),
                             "barvl_dt_sec": n - 5} for n in range(40)]).repartition(4)
    assert ingest_arrival_log(spark, rows, f"{tmp_path}/log", f"{tmp_path}/bad") == {"appended": 35}
    assert ingest_arrival_log(spark, rows, f"{tmp_path}/log", f"{tmp_path}/bad") == {"appended": 0}
    assert spark.read.parquet(f"{tmp_path}/bad").count() == 5
    for file in glob.glob(f"{tmp_path}/log/*/*.parquet"):
        runs = pq.ParquetFile(file).read(["dag_run_id"])["dag_run_id"].to_pylist()
        assert runs == sorted(runs)


@pytest.mark.parametrize("job", ["arrival_log_ingest", "arrival_log_stream_dedup", "station_window_counts_stream", "station_latest_poll_stream",
                                 "late_rows_quarantine_stream", "profile_stream", "hourly_upsert_stream"])
def test_a_second_run_goes_on_from_the_first(spark, tmp_path, job):
    arrivals(spark, [{"event_at": "2026-07-10 12:00:00", "ingested_at": "2026-07-10 15:00:00", "btrain_no": str(n)} for n in range(5)]).write.parquet(
        f"{tmp_path}/in/subway_arrival.parquet")
    hour(spark, 1).write.parquet(f"{tmp_path}/in/transit_dong_hourly.parquet")
    first, second = (sorted(map(str, getattr(Q, job)(spark, f"{tmp_path}/in", target=f"{tmp_path}/out").collect())) for _ in range(2))
    assert first == second and first


@pytest.mark.parametrize("wkt", ["POLYGON ((0 0, 0 1, 1 1, 1 0))", "POLYGON ((0 0, 0 1e999, 1 1, 0 0))"])
def test_open_rings_and_infinite_coordinates_fail_the_layer(spark, wkt):
    with pytest.raises(Exception, match="malformed WKT"):
        boundary_layer(shapes(spark, [("1", "a", "b", wkt)])).collect()


def test_a_poll_without_train_numbers_separates_its_neighbours(spark):
    polls = [("a", "12:00", "7"), ("b", "12:10", None), ("c", "12:20", "7")]
    log = arrivals(spark, [{"dag_run_id": r, "event_at": f"2026-07-10 {t}:00", "btrain_no": b, "barvl_dt_sec": 60} for r, t, b in polls])
    assert sorted((r.run_id, r.change) for r in board_change_feed(log).collect()) == [("b", "left"), ("c", "appeared")]


def test_forecast_of_an_hour_never_seen_is_the_zone_mean(spark):
    rows = [{"admin_dong_code": "1", "hour_at": f"2026-06-{d:02d} 08:00:00", "bus_congestion_avg": 4.8} for d in range(15, 30)]
    rows.append({"admin_dong_code": "1", "hour_at": "2026-07-13 20:00:00", "bus_congestion_avg": 4.0})
    assert [r.predicted for r in bus_congestion_forecast(facts(spark, rows), "2026-07-07 00:00:00").collect()] == [pytest.approx(4.8)]
