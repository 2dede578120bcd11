"""Ready-to-run jobs: each reads the input tables under ``location`` and
returns its result as a DataFrame.

``location`` is a folder of ``<table>.parquet`` datasets or a catalog
namespace (see :mod:`zonecast.sources.tables`). Jobs that publish files write
into a fresh folder under the session's checkpoint folder and return their
report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonecast.plans import arrival_correction as AC
from zonecast.plans import arrival_ingest as AI
from zonecast.plans import board_changes as BC
from zonecast.plans import clusters as CL
from zonecast.plans import code_matches as CM
from zonecast.plans import export_history as EH
from zonecast.plans import forecast as FC
from zonecast.plans import incremental as IN
from zonecast.plans import network as NW
from zonecast.plans import arrival_stats as AS
from zonecast.plans import boundary as B
from zonecast.plans import hourly_stats as H
from zonecast.plans import level_shifts as LS
from zonecast.plans import parking as PK
from zonecast.plans import profile as P
from zonecast.plans import profile_estimates as PE
from zonecast.plans import refresh as R
from zonecast.plans import topology as TP
from zonecast.plans import travel_times as TT
from zonecast.plans import wait_summaries as WS
from zonecast.plans import zones as Z
from zonecast.plans.metrics import zone_hour_means as _zone_hour_means
from zonecast.session import scratch_folder
from zonecast.sources import read_arrival_log, read_boundaries, read_hourly_facts, read_zone_dimension
from zonecast.sources.runs import start_run
from zonecast.sources.tables import ARRIVAL_LOG, HOURLY_FACTS, TABLE_NAMES
from zonecast.streaming import arrival_streams as AST
from zonecast.streaming import hourly_streams as HST
from zonecast.streaming import silence as SL
from zonecast.streaming.io import run_to_completion, stream_table


# Profile product
def zone_hour_means(spark: SparkSession, location: str) -> DataFrame:
    """Zone x hour-of-day day-averages (rounded) and observation counts."""
    return _zone_hour_means(read_hourly_facts(spark, location))


def zone_hour_profile(spark: SparkSession, location: str) -> DataFrame:
    """Per zone: 24-slot day-averages and counts of each metric, with names."""
    return P.zone_hour_profile(read_hourly_facts(spark, location), read_zone_dimension(spark, location))


def profile_header(spark: SparkSession, location: str) -> DataFrame:
    """One row: export stamp, first/last data date and distinct data days."""
    return P.profile_header(read_hourly_facts(spark, location))


def profile_document(spark: SparkSession, location: str) -> DataFrame:
    """The whole profile as one row: header fields plus a code-ordered zone map."""
    return P.profile_document(read_hourly_facts(spark, location), read_zone_dimension(spark, location))


def zone_dimension_dedup(spark: SparkSession, location: str) -> DataFrame:
    """One (name, gu) per code: the greatest pair, nulls lowest; rows_seen = rows."""
    return P.zone_dimension_dedup(read_zone_dimension(spark, location))


# Boundary product
def boundary_layer(spark: SparkSession, location: str) -> DataFrame:
    """One feature per usable shape, coordinates rounded, positioned by (code, WKT)."""
    return B.boundary_layer(read_boundaries(spark, location))


def boundary_document(spark: SparkSession, location: str) -> DataFrame:
    """The whole layer as one FeatureCollection row (dashboard-sized outputs)."""
    return B.boundary_document(read_boundaries(spark, location))


def boundary_bbox(spark: SparkSession, location: str) -> DataFrame:
    """Per code: extremes of all vertices over its usable shapes, and shape count."""
    return B.boundary_bbox(read_boundaries(spark, location))


def boundary_shape_stats(spark: SparkSession, location: str) -> DataFrame:
    """Polygons, rings and vertices of every usable shape, by layer position."""
    return B.boundary_shape_stats(read_boundaries(spark, location))


def boundary_ingest_validation(spark: SparkSession, location: str) -> DataFrame:
    """Boundary rows the layer cannot use or must treat specially, with a reason."""
    return B.boundary_ingest_validation(read_boundaries(spark, location))


def boundary_topology(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Publish the map layer with every border line stored once, shared by the zones on both sides; returns the lines."""
    return TP.publish_topology(spark, read_boundaries(spark, location), target or scratch_folder(spark, "topology"))


# Publication
def full_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Build all three products, then overwrite each output; report per product."""
    return R.full_refresh(spark, read_hourly_facts(spark, location), read_zone_dimension(spark, location),
                          read_boundaries(spark, location), read_arrival_log(spark, location, layout=True),
                          scratch_folder(spark, "full-refresh"))


def arrivals_only_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Rewrite only the arrivals output; the other products stay untouched."""
    return R.arrivals_only_refresh(spark, read_arrival_log(spark, location, layout=True),
                                   scratch_folder(spark, "arrivals-refresh"))


# Arrival log analytics
def arrival_code_breakdown(spark: SparkSession, location: str) -> DataFrame:
    """Rows and share of each arrival status code per station."""
    return AS.arrival_code_breakdown(read_arrival_log(spark, location))


def busiest_stations_daily(spark: SparkSession, location: str) -> DataFrame:
    """Top stations per day by reported trains (ties: station name ascending)."""
    return AS.busiest_stations_daily(read_arrival_log(spark, location))


def collection_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Stretches longer than the threshold with no collection run starting."""
    return AS.collection_gaps(read_arrival_log(spark, location))


def destination_share(spark: SparkSession, location: str) -> DataFrame:
    """Share of trains bound for each destination per station, line and direction."""
    return AS.destination_share(read_arrival_log(spark, location))


def distinct_trains_per_station_day(spark: SparkSession, location: str) -> DataFrame:
    """Exact distinct (line, train number) per station and day; a null line is one value."""
    return AS.distinct_trains_per_station_day(read_arrival_log(spark, location))


def distinct_trains_approx(spark: SparkSession, location: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct trains per station and day."""
    return AS.distinct_trains_approx(read_arrival_log(spark, location))


def duplicate_poll_report(spark: SparkSession, location: str) -> DataFrame:
    """(run, station as stored) polls whose rows contain exact repeats."""
    return AS.duplicate_poll_report(read_arrival_log(spark, location))


def eta_error_by_station(spark: SparkSession, location: str) -> DataFrame:
    """Error of reported seconds-until-arrival against the later 'arrived' report."""
    return AS.eta_error_by_station(read_arrival_log(spark, location))


def eta_quantiles_approx(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median and 90th percentile of seconds-until-arrival per station and line."""
    return AS.eta_quantiles_approx(read_arrival_log(spark, location))


def eta_stats_by_station_line(spark: SparkSession, location: str) -> DataFrame:
    """Count, mean, extremes and zero share of seconds-until-arrival per station, line, direction."""
    return AS.eta_stats_by_station_line(read_arrival_log(spark, location))


def headway_by_station_line(spark: SparkSession, location: str) -> DataFrame:
    """Seconds between successive arrivals per station, line and direction."""
    return AS.headway_by_station_line(read_arrival_log(spark, location))


def ingest_lag_report(spark: SparkSession, location: str) -> DataFrame:
    """Rows, late rows and worst load delay (whole minutes) per poll day; repeats included."""
    return AS.ingest_lag_report(read_arrival_log(spark, location))


def last_train_sightings(spark: SparkSession, location: str) -> DataFrame:
    """First and last last-train flag per station, line, direction and day."""
    return AS.last_train_sightings(read_arrival_log(spark, location))


def line_label_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Per line code: its display label, rows and distinct stations."""
    return AS.line_label_coverage(read_arrival_log(spark, location))


def run_health(spark: SparkSession, location: str) -> DataFrame:
    """Per run: size, replayed rows, stations, poll time spread and worst load delay."""
    return AS.run_health(read_arrival_log(spark, location))


def stale_feed_rows(spark: SparkSession, location: str) -> DataFrame:
    """Rows whose feed time is much older than the poll, or missing, per station and day."""
    return AS.stale_feed_rows(read_arrival_log(spark, location))


def station_hour_wait_profile(spark: SparkSession, location: str) -> DataFrame:
    """Mean reported seconds-until-arrival per station and hour of day."""
    return AS.station_hour_wait_profile(read_arrival_log(spark, location))


def station_name_canonical(spark: SparkSession, location: str) -> DataFrame:
    """Every raw station name, its canonical form and its row count (repeats counted)."""
    return AS.station_name_canonical(read_arrival_log(spark, location))


def station_poll_counts(spark: SparkSession, location: str) -> DataFrame:
    """Distinct polls (runs) and distinct rows per station and day."""
    return AS.station_poll_counts(read_arrival_log(spark, location))


def train_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Sessions of each train number: split wherever it goes unseen for over ``gap_minutes``."""
    return AS.train_sessions(read_arrival_log(spark, location))


def segment_run_times(spark: SparkSession, location: str) -> DataFrame:
    """Running times between neighbouring stations, per line and direction, as observed."""
    return AS.segment_run_times(read_arrival_log(spark, location))


def station_travel_times(spark: SparkSession, location: str) -> DataFrame:
    """Fastest observed travel time from every station to every other, with the route."""
    return TT.station_travel_times(read_arrival_log(spark, location))


def arrival_time_correction(spark: SparkSession, location: str) -> DataFrame:
    """Predicted waits for the trains of later polls, learned from how long earlier trains really took."""
    return AC.arrival_time_correction(read_arrival_log(spark, location))


def station_wait_any_period(spark: SparkSession, location: str, target: str | None = None, first: str = "2026-06-30",
                            last: str = "2026-07-08") -> DataFrame:
    """Typical reported waits per station and hour of day in a period, from stored summaries of every load."""
    target = target or scratch_folder(spark, "wait-summaries")
    WS.add_loads(spark, read_arrival_log(spark, location), target)
    return WS.read_waits(spark, target, first, last)


# Hourly facts ingest, merge and quality
def hourly_facts_upsert(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Merge the loads into a current-state table (one row per zone and hour) and return its state."""
    table = f"{target or scratch_folder(spark, 'hourly-upsert')}/facts"
    H.upsert_into_table(read_hourly_facts(spark, location), table, 0)
    return H.read_current_facts(spark, table)


def hourly_facts_asof_load(spark: SparkSession, location: str) -> DataFrame:
    """The facts as they stood at ``load_time``: the upsert of rows loaded by then."""
    return H.hourly_facts_asof_load(read_hourly_facts(spark, location))


def hourly_facts_ingest(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Check each row, write passing rows to the facts table and failing rows to quarantine; return the quarantine.

    Both tables of the newest complete run under ``target`` replace those before.
    """
    run = start_run(spark, target or scratch_folder(spark, "hourly-ingest"))
    H.ingest_hourly_facts(read_hourly_facts(spark, location), f"{run}/facts", f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


def hourly_gap_report(spark: SparkSession, location: str) -> DataFrame:
    """Per zone: first/last hour, distinct hours present and hours missing in the data period."""
    return H.hourly_gap_report(read_hourly_facts(spark, location))


def hourly_metric_quality(spark: SparkSession, location: str) -> DataFrame:
    """Per metric: rows, nulls, values below/above the expected range, extremes."""
    return H.hourly_metric_quality(read_hourly_facts(spark, location))


def late_load_report(spark: SparkSession, location: str) -> DataFrame:
    """Per data day: rows, rows loaded over ``late_hours`` late, worst delay in whole minutes."""
    return H.late_load_report(read_hourly_facts(spark, location))


def restated_hours_report(spark: SparkSession, location: str) -> DataFrame:
    """Zone-hours loaded more than once: repeats versus restatements with changed values."""
    return H.restated_hours_report(read_hourly_facts(spark, location))


# Zone views
def weekday_weekend_profile(spark: SparkSession, location: str) -> DataFrame:
    """Unrounded hour-of-day day-averages per zone, split into weekdays and weekends."""
    return Z.weekday_weekend_profile(read_hourly_facts(spark, location))


def zone_daily_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Daily mean of each metric per zone and the number of hourly values behind it."""
    return Z.zone_daily_metrics(read_hourly_facts(spark, location))


def zone_hour_obs_mean(spark: SparkSession, location: str) -> DataFrame:
    """Mean number of readings behind each hourly value per zone and hour of day."""
    return Z.zone_hour_obs_mean(read_hourly_facts(spark, location))


def zone_hour_weighted_means(spark: SparkSession, location: str) -> DataFrame:
    """Reading-weighted and plain hour-of-day means per zone."""
    return Z.zone_hour_weighted_means(read_hourly_facts(spark, location))


def zone_hour_median_approx(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median (a value present in the data) and exact count per metric."""
    return Z.zone_hour_median_approx(read_hourly_facts(spark, location))


def zone_peak_hour(spark: SparkSession, location: str) -> DataFrame:
    """Per zone and metric: the hours with the greatest and smallest day-average."""
    return Z.zone_peak_hour(read_hourly_facts(spark, location))


def zone_peak_hour_rounded(spark: SparkSession, location: str) -> DataFrame:
    """Peak and lowest hour per zone and metric as readers of the published, rounded profile see them."""
    return Z.zone_peak_hour_rounded(read_hourly_facts(spark, location))


def parking_alternatives(spark: SparkSession, location: str) -> DataFrame:
    """For every hour in which a zone's car parks were full: the nearest zone that still had room."""
    return PK.parking_alternatives(read_hourly_facts(spark, location), read_boundaries(spark, location))


def zone_profile_estimates(spark: SparkSession, location: str) -> DataFrame:
    """The profile's day-averages, with estimates from the zones around where a zone and hour has no data."""
    return PE.zone_profile_estimates(read_hourly_facts(spark, location), read_boundaries(spark, location))


def profile_export_history(spark: SparkSession, location: str) -> DataFrame:
    """The hour-of-day profile as it stood at every past daily export, where an export brought new rows."""
    return EH.profile_export_history(read_hourly_facts(spark, location))


def zone_level_shifts(spark: SparkSession, location: str) -> DataFrame:
    """Days on which a zone's usual level of congestion, waiting or parking changed for good."""
    return LS.zone_level_shifts(read_hourly_facts(spark, location))


def zone_code_matches(spark: SparkSession, location: str) -> DataFrame:
    """Map entries and dimension entries under different codes that likely mean the same zone."""
    return CM.zone_code_matches(read_zone_dimension(spark, location), read_boundaries(spark, location))


def profile_period_change(spark: SparkSession, location: str) -> DataFrame:
    """Hour-of-day means per zone and metric in two half-open periods, and their change."""
    return Z.profile_period_change(read_hourly_facts(spark, location))


def parking_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Hourly parking values more than ``z_limit`` standard deviations from their zone-hour mean."""
    return Z.parking_anomalies(read_hourly_facts(spark, location))


def district_hour_profile(spark: SparkSession, location: str) -> DataFrame:
    """District x hour-of-day means of the zones' unrounded day-averages."""
    return Z.district_hour_profile(read_hourly_facts(spark, location), read_zone_dimension(spark, location))


def zone_name_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Codes with more than one distinct (name, district) pair, and the pair the profile uses."""
    return Z.zone_name_conflicts(read_zone_dimension(spark, location))


def zone_coverage_report(spark: SparkSession, location: str) -> DataFrame:
    """For every code seen anywhere: fact rows, dimension rows, shapes and null shapes."""
    return Z.zone_coverage_report(read_hourly_facts(spark, location), read_zone_dimension(spark, location),
                                  read_boundaries(spark, location))


def choropleth_hour_layer(spark: SparkSession, location: str) -> DataFrame:
    """Each zone with a usable shape and its rounded profile values at ``hour``."""
    return Z.choropleth_hour_layer(read_hourly_facts(spark, location), read_boundaries(spark, location))


def boundary_name_mismatch(spark: SparkSession, location: str) -> DataFrame:
    """Boundary rows whose name or district differs from the dimension's chosen pair."""
    return Z.boundary_name_mismatch(read_zone_dimension(spark, location), read_boundaries(spark, location))


# Streaming jobs: each runs its stream over the table until all available files
# are processed (a restart resumes from the checkpoint) and returns the result.
# With a ``target`` folder, tables and checkpoints last there, and the next run
# goes on from them; without one, each run starts in a folder of its own.
def _stream_dirs(spark: SparkSession, purpose: str, target: str | None) -> tuple[str, str]:
    root = target or scratch_folder(spark, purpose)
    return f"{root}/table", f"{root}/checkpoint"


def arrival_log_stream_dedup(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Continuously append each distinct log row once, however late a repeat arrives."""
    table, ckpt = _stream_dirs(spark, "log-dedup-stream", target)
    source = stream_table(spark, location, TABLE_NAMES["arrival_log"], ARRIVAL_LOG)
    run_to_completion(AST.dedup_log_stream(source, table, ckpt))
    return AST.read_log_table(spark, table)


def late_rows_quarantine_stream(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Stream the arrival log, diverting rows loaded over an hour late; returns the quarantine."""
    root = target or scratch_folder(spark, "late-rows-stream")
    source = stream_table(spark, location, TABLE_NAMES["arrival_log"], ARRIVAL_LOG)
    for q in AST.quarantine_late_stream(source, f"{root}/main", f"{root}/quarantine", f"{root}/checkpoint"):
        run_to_completion(q)
    return spark.read.schema(ARRIVAL_LOG).parquet(f"{root}/quarantine")


def station_window_counts_stream(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Stream polls and distinct rows per station and 10-minute window."""
    table, ckpt = _stream_dirs(spark, "window-counts-stream", target)
    source = stream_table(spark, location, TABLE_NAMES["arrival_log"], ARRIVAL_LOG)
    run_to_completion(AST.window_counts_stream(source, table, ckpt))
    return AST.read_window_counts(spark, table)


def station_latest_poll_stream(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Stream the log into a board of each station's newest poll."""
    table, ckpt = _stream_dirs(spark, "latest-poll-stream", target)
    source = stream_table(spark, location, TABLE_NAMES["arrival_log"], ARRIVAL_LOG)
    run_to_completion(AST.latest_poll_stream(source, table, ckpt))
    return AST.read_latest_board(spark, table)


def silent_station_alarms(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Stream the log and raise an alarm for every station silent for over 90 minutes; returns all silences."""
    root = target or scratch_folder(spark, "silence-stream")
    source = stream_table(spark, location, TABLE_NAMES["arrival_log"], ARRIVAL_LOG)
    run_to_completion(SL.silence_stream(source, f"{root}/cover", f"{root}/alarms", f"{root}/checkpoint"))
    return SL.read_silences(spark, f"{root}/cover")


def profile_stream(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Stream hourly facts into zone x hour-of-day means."""
    table, ckpt = _stream_dirs(spark, "profile-stream", target)
    source = stream_table(spark, location, TABLE_NAMES["hourly_facts"], HOURLY_FACTS)
    run_to_completion(HST.profile_stream(source, table, ckpt))
    return HST.read_profile(spark, table)


def hourly_upsert_stream(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Stream hourly fact loads into the current-state table."""
    table, ckpt = _stream_dirs(spark, "upsert-stream", target)
    source = stream_table(spark, location, TABLE_NAMES["hourly_facts"], HOURLY_FACTS)
    run_to_completion(HST.upsert_stream(source, table, ckpt))
    return HST.read_current_state(spark, table)


def arrival_log_ingest(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Append valid, de-duplicated rows to a log table laid out by run day; return the table."""
    root = target or scratch_folder(spark, "arrival-ingest")
    AI.ingest_arrival_log(spark, read_arrival_log(spark, location), f"{root}/log", f"{root}/quarantine")
    return AST.read_log_table(spark, f"{root}/log")


def incremental_load(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Bring new hourly facts and arrival rows into lasting tables and report what each load changed."""
    return IN.incremental_load(spark, read_hourly_facts(spark, location), read_arrival_log(spark, location),
                               target or scratch_folder(spark, "incremental-load"))


def compact_tables(spark: SparkSession, location: str) -> DataFrame:
    """Merge the small files in the lasting tables that ``incremental_load`` keeps in the folder ``location``."""
    return IN.compact(spark, location.rstrip("/"))


def publish_dashboard(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Publish profile, boundary and arrivals as one JSON document each; returns the export summary."""
    return R.publish_dashboard(spark, read_hourly_facts(spark, location), read_zone_dimension(spark, location),
                               read_boundaries(spark, location), read_arrival_log(spark, location, layout=True),
                               target or scratch_folder(spark, "dashboard"))


def station_link_components(spark: SparkSession, location: str) -> DataFrame:
    """Each station or next-station name, its component (smallest name) and component size."""
    return NW.station_link_components(read_arrival_log(spark, location))


def bus_congestion_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Predicted bus congestion for every test (zone, hour) after ``train_end``."""
    return FC.bus_congestion_forecast(read_hourly_facts(spark, location))


def zone_profile_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster id of each zone and its distance to the cluster centre."""
    return CL.zone_profile_clusters(read_hourly_facts(spark, location))


def board_change_feed(spark: SparkSession, location: str) -> DataFrame:
    """Trains that appeared, left or changed their reported seconds between consecutive polls."""
    return BC.board_change_feed(read_arrival_log(spark, location))


def profile_cell_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Per zone and metric: hour slots of the published profile that hold a value."""
    return P.profile_cell_coverage(read_hourly_facts(spark, location))
