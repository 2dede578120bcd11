"""Physical plans: filters reach the scan, scans read only needed columns,
no Python evaluation, and only bounded sides are broadcast by hand."""

import contextlib
import io
import re
from datetime import date

import pytest

from tests.rows import arrivals, facts
from zonecast import queries as Q
from zonecast.plans import arrival_stats as AS
from zonecast.plans import incremental as IN
from zonecast.streaming import arrival_streams as AST
from zonecast.streaming.arrival_streams import append_new_rows, rows_of_days


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_profile_scan_reads_only_used_columns(spark, sf001):
    text = plan(Q.zone_hour_means(spark, sf001))
    assert "loaded_at" not in text and "bus_obs_cnt" not in text
    assert "IsNotNull(admin_dong_code)" in text


def test_boundary_scan_pushes_null_filters(spark, sf001):
    text = plan(Q.boundary_bbox(spark, sf001))
    assert "IsNotNull(admin_dong_code)" in text and "IsNotNull(boundary_wkt)" in text


@pytest.mark.parametrize("name", ["train_sessions", "headway_by_station_line", "distinct_trains_per_station_day"])
def test_log_is_never_shuffled_on_the_raw_station_name(spark, sf001, name):
    text = plan(getattr(Q, name)(spark, sf001))
    assert "hashpartitioning(statn_nm" not in text and "ExistingRDD" not in text and "Join" not in text


def test_restated_hours_keep_each_row_single(spark, sf001):
    assert "Expand" not in plan(Q.restated_hours_report(spark, sf001))


def test_a_load_reads_only_its_own_days_of_the_log(spark, tmp_path):
    runs = [{"dag_run_id": f"scheduled__2026-07-{d:02d}T01:00:00+00:00", "event_at": f"2026-07-{d:02d} 10:00:00"} for d in (1, 2, 3)]  # made up
    append_new_rows(spark, arrivals(spark, runs), str(tmp_path))
    have = rows_of_days(spark, str(tmp_path), spark.read.parquet(str(tmp_path)).schema, [date(2026, 7, 2)])
    assert "PartitionFilters: [" in plan(have) and "run_day" in plan(have).split("PartitionFilters: [")[1].split("]")[0] and have.count() == 1
    assert append_new_rows(spark, arrivals(spark, runs[1:]), str(tmp_path)) == 0


def moves(df):
    """How often the plan moves rows that carry the whole log row."""
    parts = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", plan(df), re.M)
    return sum("arvl_msg2" in columns for columns in parts)


def made_up_log(spark, days=(1, 2)):
    return arrivals(spark, [{"dag_run_id": f"scheduled__2026-07-{d:02d}T01:00:00+00:00", "event_at": f"2026-07-{d:02d} 10:00:00",
                             "ingested_at": f"2026-07-{d:02d} 10:01:00"} for d in days])


def test_window_counts_move_log_rows_once(spark, tmp_path):
    made_up_log(spark).selectExpr("statn_nm as station", "event_at as window_start", "event_at as window_end", "*", "0L as batch_id").write.parquet(f"{tmp_path}/t")
    counts = AST.read_window_counts(spark, f"{tmp_path}/t")
    assert moves(counts) == 1 and plan(counts).count(") Exchange\n") == 1 and counts.count() == 2


def test_a_first_ingest_moves_log_rows_once(spark, tmp_path):
    assert moves(AST.new_log_rows(spark, made_up_log(spark), f"{tmp_path}/none")) == 1


def test_later_batches_move_known_and_all_rows_once(spark, tmp_path):
    append_new_rows(spark, made_up_log(spark), str(tmp_path))
    later = AST.new_log_rows(spark, made_up_log(spark, (2, 3)), str(tmp_path))
    assert moves(later) <= 2 and later.count() == 1  # known rows may move once more to find those of the same runs


def test_a_load_moves_log_rows_once(spark, tmp_path):
    first = IN.new_rows(made_up_log(spark), IN.received(spark, str(tmp_path), [], "arrivals"), "arrivals")
    assert moves(first) == 1 and first.count() == 2


def test_loads_between_known_days_leave_those_alone(spark, tmp_path):
    IN.incremental_load(spark, facts(spark, []), made_up_log(spark, (2,)), str(tmp_path))
    known = IN.received(spark, str(tmp_path), IN.finished_runs(spark, str(tmp_path)), "arrivals")
    new = IN.new_rows(made_up_log(spark, (1, 3)), known, "arrivals")
    filters = re.search(r"PartitionFilters: \[(.*)\]", plan(new))[1]
    assert "2026-07-01" in filters and "2026-07-03" in filters and " IN " in filters and new.count() == 2


def test_sessions_move_log_rows_once(spark):
    found = plan(AS.train_sessions(made_up_log(spark)))
    assert moves(AS.train_sessions(made_up_log(spark))) == 1 and "hashpartitioning(dag_run_id" not in found
