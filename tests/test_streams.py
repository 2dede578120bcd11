"""Streaming jobs: the final state equals the batch result for any batch split,
and a restart from the checkpoint neither loses nor repeats output (inputs made up for the tests)."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.frames import mismatches
from tests.rows import arrivals, facts
from zonecast.plans import hourly_stats as H
from zonecast.plans.metrics import zone_hour_means
from zonecast.sources.tables import ARRIVAL_LOG, HOURLY_FACTS
from zonecast.streaming import arrival_streams as AST
from zonecast.streaming import hourly_streams as HST
from zonecast.streaming.io import run_to_completion


def log_rows(spark):
    rows = []
    for i in range(60):
        run = f"run-{i // 6:02d}"
        rows.append({"dag_run_id": run, "event_at": f"2026-07-13 {10 + i // 12:02d}:{(i * 7) % 60:02d}:00",
                     "statn_nm": ["강남", "잠실", "강남 ", "사당"][i % 4], "subway_id": ["1002", None, "1004"][i % 3],
                     "btrain_no": str(100 + i % 5), "barvl_dt_sec": (i * 37) % 400,
                     "ingested_at": f"2026-07-13 {12 + (i % 5) * 3 if i % 10 == 0 else 13:02d}:00:00"})
    rows += rows[:8]  # replayed polls
    return arrivals(spark, rows)


def land_in_files(df, order_col, parts):
    """Write ``df`` as ``parts`` files in ``order_col`` order, one folder per load."""
    folder = tempfile.mkdtemp(prefix="zonecast-landing-")
    ordered = df.withColumn("_r", F.ntile(parts).over(__import__("pyspark").sql.Window.orderBy(order_col)))
    for k in range(1, parts + 1):
        ordered.where(F.col("_r") == k).drop("_r").coalesce(1).write.mode("append").parquet(folder)
    return folder


def stream(spark, folder, schema, files_per_batch=1):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def test_dedup_stream_keeps_each_distinct_row_once_across_restarts(spark):
    log = log_rows(spark)
    folder = land_in_files(log, "ingested_at", 4)
    out = tempfile.mkdtemp(prefix="zonecast-out-")
    table, ckpt = os.path.join(out, "log"), os.path.join(out, "ckpt")
    run_to_completion(AST.dedup_log_stream(stream(spark, folder, ARRIVAL_LOG), table, ckpt))
    log.limit(5).write.mode("append").parquet(folder)  # a late replay of rows already loaded
    run_to_completion(AST.dedup_log_stream(stream(spark, folder, ARRIVAL_LOG), table, ckpt))
    got = AST.read_log_table(spark, table)
    assert got.count() == log.distinct().count()
    assert not mismatches(got, log.distinct().toPandas())


def test_late_rows_are_diverted_and_others_pass(spark):
    log = log_rows(spark)
    folder = land_in_files(log, "ingested_at", 3)
    out = tempfile.mkdtemp(prefix="zonecast-out-")
    for q in AST.quarantine_late_stream(stream(spark, folder, ARRIVAL_LOG), f"{out}/main", f"{out}/late", f"{out}/ck"):
        run_to_completion(q)
    late = spark.read.schema(ARRIVAL_LOG).parquet(f"{out}/late")
    main = spark.read.schema(ARRIVAL_LOG).parquet(f"{out}/main")
    assert late.count() + main.count() == log.count()
    assert not mismatches(late, log.where(AST.is_late()).toPandas())


def test_window_counts_match_batch_counts(spark):
    log = log_rows(spark)
    folder = land_in_files(log, "ingested_at", 4)
    out = tempfile.mkdtemp(prefix="zonecast-out-")
    run_to_completion(AST.window_counts_stream(stream(spark, folder, ARRIVAL_LOG), f"{out}/t", f"{out}/ck"))
    got = AST.read_window_counts(spark, f"{out}/t")
    d = log.distinct().withColumn("station", F.regexp_replace("statn_nm", r"\s+$", ""))
    w = F.window(F.col("event_at").cast("timestamp"), "10 minutes")
    expect = d.groupBy("station", w.alias("w")).agg(F.count_distinct("dag_run_id").alias("polls"),
                                                    F.count(F.lit(1)).alias("trains"))
    expect = expect.select("station", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                           F.col("w.end").cast("timestamp_ntz").alias("window_end"), "polls", "trains")
    assert not mismatches(got, expect.toPandas())


def test_latest_poll_board_ignores_late_rows_of_older_polls(spark):
    log = arrivals(spark, [
        {"dag_run_id": "r2", "event_at": "2026-07-13 18:20:00", "subway_id": "1002", "barvl_dt_sec": 10,
         "ingested_at": "2026-07-13 18:21:00"},
        {"dag_run_id": "r2", "event_at": "2026-07-13 18:20:00", "subway_id": "1004", "barvl_dt_sec": 20,
         "ingested_at": "2026-07-13 18:40:00"},
        {"dag_run_id": "r1", "event_at": "2026-07-13 18:10:00", "subway_id": "1008", "barvl_dt_sec": 30,
         "ingested_at": "2026-07-13 18:50:00"},
    ])
    folder = land_in_files(log, "ingested_at", 3)
    out = tempfile.mkdtemp(prefix="zonecast-out-")
    run_to_completion(AST.latest_poll_stream(stream(spark, folder, ARRIVAL_LOG), f"{out}/t", f"{out}/ck"))
    board = sorted((r["station"], r["position"], r["line"]) for r in AST.read_latest_board(spark, f"{out}/t").collect())
    assert board == [("강남", 1, "2호선"), ("강남", 2, "4호선")]


@pytest.fixture()
def hourly(spark):
    rows = []
    for i in range(80):
        rows.append({"admin_dong_code": None if i % 17 == 0 else f"11000000{i % 3}",
                     "hour_at": f"2026-07-0{1 + i % 4} {i % 24:02d}:00:00",
                     "bus_congestion_avg": 3 + (i % 4) / 2 if i % 5 else None,
                     "parking_occupancy_avg": (i % 9) / 8, "loaded_at": f"2026-07-05 {i % 24:02d}:{i % 60:02d}:00"})
    rows += [dict(rows[3], loaded_at="2026-07-06 00:00:00", bus_congestion_avg=4.5), rows[5]]
    return facts(spark, rows)


def test_profile_stream_matches_batch_means(spark, hourly):
    folder = land_in_files(hourly, "loaded_at", 4)
    out = tempfile.mkdtemp(prefix="zonecast-out-")
    run_to_completion(HST.profile_stream(stream(spark, folder, HOURLY_FACTS), f"{out}/t", f"{out}/ck"))
    got = HST.read_profile(spark, f"{out}/t")
    assert not mismatches(got, zone_hour_means(hourly).toPandas(), rounded={"bus": 0.001, "parking": 0.001})


def test_upsert_stream_matches_batch_upsert_and_survives_replay(spark, hourly):
    folder = land_in_files(hourly, "loaded_at", 4)
    out = tempfile.mkdtemp(prefix="zonecast-out-")
    run_to_completion(HST.upsert_stream(stream(spark, folder, HOURLY_FACTS), f"{out}/t", f"{out}/ck"))
    expected = H.hourly_facts_upsert(hourly).toPandas()
    assert not mismatches(HST.read_current_state(spark, f"{out}/t"), expected)
    # Replaying a batch (as after a crash between write and commit) changes nothing.
    from zonecast.streaming.io import append_batch
    append_batch(H.hourly_facts_upsert(hourly.limit(10)), f"{out}/t", 0)
    assert not mismatches(HST.read_current_state(spark, f"{out}/t"), expected)


def test_merging_in_any_batches_gives_the_same_state(spark, hourly):
    parts = hourly.randomSplit([0.3, 0.3, 0.4], seed=5)
    state = H.hourly_facts_upsert(parts[2])
    for p in (parts[1], parts[0], parts[1]):
        state = H.merge_hourly_facts(state, p)
    assert not mismatches(state, H.hourly_facts_upsert(hourly).toPandas())


def test_upsert_stream_resumes_from_its_checkpoint(spark, hourly):
    folder = tempfile.mkdtemp(prefix="zonecast-landing-")
    first, second = hourly.randomSplit([0.5, 0.5], seed=11)
    first.coalesce(2).write.mode("append").parquet(folder)
    out = tempfile.mkdtemp(prefix="zonecast-out-")
    run_to_completion(HST.upsert_stream(stream(spark, folder, HOURLY_FACTS), f"{out}/t", f"{out}/ck"))
    assert not mismatches(HST.read_current_state(spark, f"{out}/t"), H.hourly_facts_upsert(first).toPandas())
    second.coalesce(2).write.mode("append").parquet(folder)  # later loads land while the job is stopped
    run_to_completion(HST.upsert_stream(stream(spark, folder, HOURLY_FACTS), f"{out}/t", f"{out}/ck"))
    assert not mismatches(HST.read_current_state(spark, f"{out}/t"), H.hourly_facts_upsert(hourly).toPandas())


def test_profile_stream_resumes_without_double_counting(spark, hourly):
    folder = tempfile.mkdtemp(prefix="zonecast-landing-")
    first, second = hourly.randomSplit([0.6, 0.4], seed=3)
    first.write.mode("append").parquet(folder)
    out = tempfile.mkdtemp(prefix="zonecast-out-")
    run_to_completion(HST.profile_stream(stream(spark, folder, HOURLY_FACTS, 2), f"{out}/t", f"{out}/ck"))
    run_to_completion(HST.profile_stream(stream(spark, folder, HOURLY_FACTS, 2), f"{out}/t", f"{out}/ck"))
    second.write.mode("append").parquet(folder)
    run_to_completion(HST.profile_stream(stream(spark, folder, HOURLY_FACTS, 2), f"{out}/t", f"{out}/ck"))
    assert not mismatches(HST.read_profile(spark, f"{out}/t"), zone_hour_means(hourly).toPandas(),
                          rounded={"bus": 0.001, "parking": 0.001})


def test_compacted_change_logs_give_the_same_results(spark, hourly):
    log = log_rows(spark)
    first, second = log.randomSplit([0.5, 0.5], seed=2)
    h1, h2 = hourly.randomSplit([0.5, 0.5], seed=4)
    landing_log, landing_hourly = tempfile.mkdtemp(prefix="zonecast-landing-"), tempfile.mkdtemp(prefix="zonecast-landing-")
    out = tempfile.mkdtemp(prefix="zonecast-out-")
    jobs = [
        (landing_log, ARRIVAL_LOG, AST.window_counts_stream, AST.compact_window_counts, "w"),
        (landing_log, ARRIVAL_LOG, AST.latest_poll_stream, AST.compact_latest_polls, "p"),
        (landing_hourly, HOURLY_FACTS, HST.profile_stream, HST.compact_profile, "m"),
        (landing_hourly, HOURLY_FACTS, HST.upsert_stream, HST.compact_state, "u"),
    ]
    first.write.mode("append").parquet(landing_log)
    h1.write.mode("append").parquet(landing_hourly)
    for folder, schema, start, compact, key in jobs:
        run_to_completion(start(stream(spark, folder, schema), f"{out}/{key}", f"{out}/{key}-ck"))
        assert compact(spark, f"{out}/{key}") is not None
    second.write.mode("append").parquet(landing_log)
    h2.write.mode("append").parquet(landing_hourly)
    for folder, schema, start, _, key in jobs:
        run_to_completion(start(stream(spark, folder, schema), f"{out}/{key}", f"{out}/{key}-ck"))

    ref_w = f"{out}/ref-w"
    run_to_completion(AST.window_counts_stream(stream(spark, landing_log, ARRIVAL_LOG), ref_w, f"{ref_w}-ck"))
    assert not mismatches(AST.read_window_counts(spark, f"{out}/w"), AST.read_window_counts(spark, ref_w).toPandas())
    batch_board = AST.read_latest_board(spark, f"{out}/p")
    ref_p = f"{out}/ref-p"
    run_to_completion(AST.latest_poll_stream(stream(spark, landing_log, ARRIVAL_LOG), ref_p, f"{ref_p}-ck"))
    assert not mismatches(batch_board, AST.read_latest_board(spark, ref_p).toPandas())
    assert not mismatches(HST.read_profile(spark, f"{out}/m"), zone_hour_means(hourly).toPandas(),
                          rounded={"bus": 0.001, "parking": 0.001})
    assert not mismatches(HST.read_current_state(spark, f"{out}/u"), H.hourly_facts_upsert(hourly).toPandas())
