"""Monitoring and analysis jobs over the polled arrival log.

Most jobs count each exact repeated row once and compare stations by their
canonical name (NFC, surrounding white space removed), so replayed polls and
name variants do not inflate counts. Rows are de-duplicated after one shuffle on
the whole row, which no hot station can skew; names are computed in the row, so
the log is never shuffled on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.text import LINE_LABELS, canonical_name, line_label, strip_space
from zonecast.functions.timefmt import epoch_micros, seconds_between
from zonecast.operators.dedup import exact_distinct, row_counts
from zonecast.operators.ordering import successive_pairs
from zonecast.operators.timeline import sessions, with_next


def distinct_rows(log: DataFrame) -> DataFrame:
    """Each distinct log row once, with its canonical ``station`` and ``day``."""
    return exact_distinct(log).withColumns({"station": canonical_name("statn_nm"), "day": F.to_date("event_at")})


def station_name_canonical(log: DataFrame) -> DataFrame:
    """Every raw station name, its canonical form and its row count (repeats counted)."""
    return (log.groupBy(F.col("statn_nm").alias("raw_name")).agg(F.count(F.lit(1)).alias("rows"))
            .select("raw_name", canonical_name("raw_name").alias("station"), "rows"))


def arrival_code_breakdown(log: DataFrame) -> DataFrame:
    """Rows and share of each arrival status code per station."""
    g = distinct_rows(log).groupBy("station", "arvl_cd").agg(F.count(F.lit(1)).alias("rows"))
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy("station"))
    return g.select("station", "arvl_cd", "rows", share.alias("share"))


def busiest_stations_daily(log: DataFrame, top: int = 5) -> DataFrame:
    """Top stations per day by reported trains (ties: station name ascending)."""
    g = distinct_rows(log).groupBy("day", "station").agg(F.count(F.lit(1)).alias("trains"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("trains"), F.asc("station")))
    return (g.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)
            .select("day", "rank", "station", "trains"))


def collection_gaps(log: DataFrame, threshold_minutes: float = 10.0) -> DataFrame:
    """Stretches longer than the threshold with no collection run starting."""
    starts = log.groupBy("dag_run_id").agg(F.min("event_at").alias("start")).select("start").distinct()
    pairs = successive_pairs(starts, [], "start", prev_name="gap_start", next_name="gap_end")
    minutes = seconds_between("gap_start", "gap_end") / 60.0
    return (pairs.select("gap_start", "gap_end", minutes.alias("gap_minutes"))
            .where(F.col("gap_minutes") > threshold_minutes))


def destination_share(log: DataFrame) -> DataFrame:
    """Share of trains bound for each destination per station, line and direction."""
    d = distinct_rows(log).withColumn("dest", strip_space("terminal_statn_nm"))
    g = d.groupBy("station", "subway_id", "updn_line", "dest").agg(F.count(F.lit(1)).alias("rows"))
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy("station", "subway_id", "updn_line"))
    return g.select("station", "subway_id", "updn_line", "dest", "rows", share.alias("share"))


def _trains(log: DataFrame) -> DataFrame:
    return log.where(F.col("btrain_no").isNotNull()).select(
        canonical_name("statn_nm").alias("station"), F.to_date("event_at").alias("day"),
        F.struct("subway_id", "btrain_no").alias("train"))


def distinct_trains_per_station_day(log: DataFrame) -> DataFrame:
    """Exact distinct (line, train number) per station and day; a null line is one value."""
    return _trains(log).groupBy("station", "day").agg(F.count_distinct("train").alias("trains"))


def distinct_trains_approx(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct trains per station and day."""
    t = _trains(log)
    return t.groupBy("station", "day").agg(F.approx_count_distinct("train", rsd).alias("trains_approx"))


def duplicate_poll_report(log: DataFrame) -> DataFrame:
    """(run, station as stored) polls whose rows contain exact repeats."""
    per_row = row_counts(log, "_n")
    g = per_row.groupBy("dag_run_id", "statn_nm").agg(F.sum("_n").alias("rows"),
                                                      F.count(F.lit(1)).alias("distinct_rows"))
    return (g.withColumn("repeated", F.col("rows") - F.col("distinct_rows"))
            .where(F.col("repeated") > 0))


def eta_error_by_station(log: DataFrame, horizon_minutes: int = 60) -> DataFrame:
    """Error of reported seconds-until-arrival against the later 'arrived' report.

    A prediction (event_at + seconds) is matched to the earliest arrival
    (status 1) of the same station, line and train number within the horizon
    after it. Both sides are keyed by an hour bucket: a prediction probes its
    own and the next bucket, so the join never pairs sightings far apart in
    time and a busy train number cannot blow up into all pairs.
    """
    d = distinct_rows(log)
    bucket_us = horizon_minutes * 60 * 1_000_000
    ident = ["station", "subway_id", "btrain_no", "event_at", "barvl_dt_sec"]
    # Equal predictions have equal errors, so each is matched once and counted as often as it was made.
    preds = (d.where(F.col("btrain_no").isNotNull() & (F.col("barvl_dt_sec") > 0)).groupBy(*ident).agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_us", epoch_micros("event_at"))
             .withColumn("_bk", F.explode(F.array(F.floor(F.col("_us") / bucket_us), F.floor(F.col("_us") / bucket_us) + 1))))
    arrived = (d.where((F.col("arvl_cd") == 1) & F.col("btrain_no").isNotNull())
               .select("station", "subway_id", "btrain_no", F.col("event_at").alias("actual"))
               .distinct()
               .withColumn("_aus", epoch_micros("actual"))
               .withColumn("_bk", F.floor(F.col("_aus") / bucket_us)))
    j = preds.join(arrived, ["station", "subway_id", "btrain_no", "_bk"])
    j = j.where((F.col("_aus") > F.col("_us")) & (F.col("_aus") <= F.col("_us") + bucket_us))
    first = j.groupBy(*ident, "_n", "_us").agg(F.min("_aus").alias("_aus"))
    e = first.withColumn("e", (F.col("_aus") - F.col("_us")) / 1_000_000.0 - F.col("barvl_dt_sec"))
    n = F.sum("_n")
    return e.groupBy("station", "subway_id").agg(
        n.alias("n"), (F.sum(F.col("e") * F.col("_n")) / n).alias("mean_error_s"),
        (F.sum(F.abs("e") * F.col("_n")) / n).alias("mean_abs_error_s"))


def eta_quantiles_approx(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of seconds-until-arrival per station and line."""
    d = distinct_rows(log).where(F.col("barvl_dt_sec").isNotNull())
    q = F.percentile_approx("barvl_dt_sec", [0.5, 0.9], accuracy)
    return (d.groupBy("station", "subway_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("station", "subway_id", "n", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def eta_stats_by_station_line(log: DataFrame) -> DataFrame:
    """Count, mean, extremes and zero share of seconds-until-arrival per station, line, direction."""
    d = distinct_rows(log)
    eta = F.col("barvl_dt_sec")
    return d.groupBy("station", "subway_id", "updn_line").agg(
        F.count(F.lit(1)).alias("trains"),
        F.count(eta).alias("eta_n"),
        F.avg(eta).alias("eta_mean"),
        F.min(eta).alias("eta_min"),
        F.max(eta).alias("eta_max"),
        (F.count(F.when(eta == 0, 1)) / F.count(eta)).alias("zero_share"),
    ).withColumn("zero_share", F.when(F.col("eta_n") > 0, F.col("zero_share")))


def headway_by_station_line(log: DataFrame, max_gap_s: float = 3600.0) -> DataFrame:
    """Seconds between successive arrivals per station, line and direction."""
    group = ["station", "subway_id", "updn_line"]
    arr = (log.where(F.col("arvl_cd") == 1).select(canonical_name("statn_nm").alias("station"), *group[1:], "event_at").distinct())
    return with_next(arr, group, ["event_at"], max_gap_s).groupBy(*group).agg(
        F.count(F.lit(1)).alias("gaps"), F.avg("gap_s").alias("mean_gap_s"),
        F.min("gap_s").alias("min_gap_s"), F.max("gap_s").alias("max_gap_s"))


def segment_run_times(log: DataFrame, longest_s: float = 3600.0) -> DataFrame:
    """Running times of trains from one station to the next where they are reported as arrived.

    A train is its line, direction and number. Its arrivals stand in order of
    time, then station; two in a row at different stations make a run if they
    are more than 0 and at most ``longest_s`` seconds apart. So of several
    reports at one station the last before the train moves on counts.
    """
    train = ["subway_id", "updn_line", "btrain_no"]
    arrived = (log.where((F.col("arvl_cd") == 1) & F.col("btrain_no").isNotNull() & F.col("statn_nm").isNotNull())
               .select(*train, "event_at", canonical_name("statn_nm").alias("station")).distinct())
    runs = with_next(arrived, train, ["event_at", "station"], longest_s).where((F.col("gap_s") > 0) & (F.col("next.station") != F.col("station")))
    return (runs.groupBy("subway_id", "updn_line", F.col("station").alias("from_station"), F.col("next.station").alias("to_station"))
            .agg(F.count(F.lit(1)).alias("runs"), F.avg("gap_s").alias("mean_s"), F.min("gap_s").alias("min_s"), F.max("gap_s").alias("max_s")))


def ingest_lag_report(log: DataFrame, late_hours: float = 1.0) -> DataFrame:
    """Rows, late rows and worst load delay (whole minutes) per poll day; repeats included."""
    lag = seconds_between("event_at", "ingested_at")
    return (log.select(F.to_date("event_at").alias("day"), lag.alias("_lag"))
            .groupBy("day").agg(F.count(F.lit(1)).alias("rows"),
                                F.count(F.when(F.col("_lag") > late_hours * 3600, 1)).alias("late_rows"),
                                F.floor(F.max("_lag") / 60).cast("bigint").alias("max_lag_minutes")))


def last_train_sightings(log: DataFrame) -> DataFrame:
    """First and last last-train flag per station, line, direction and day."""
    d = distinct_rows(log).where(F.col("is_last_train") == F.lit(True))
    return d.groupBy("station", "subway_id", "updn_line", "day").agg(
        F.min("event_at").alias("first_seen"), F.max("event_at").alias("last_seen"),
        F.count(F.lit(1)).alias("sightings"))


def line_label_coverage(log: DataFrame) -> DataFrame:
    """Per line code: its display label, rows and distinct stations."""
    d = distinct_rows(log)
    return (d.groupBy("subway_id").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("station").alias("stations"))
            .select("subway_id", line_label("subway_id").alias("label"), "rows", "stations"))


def run_health(log: DataFrame) -> DataFrame:
    """Per run: size, replayed rows, stations, poll time spread and worst load delay."""
    per_row = row_counts(log, "_n")
    per_row = per_row.withColumns({"station": canonical_name("statn_nm"), "_lag": seconds_between("event_at", "ingested_at")})
    g = per_row.groupBy("dag_run_id").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("station").alias("stations"),
        F.min("event_at").alias("first_event"), F.max("event_at").alias("last_event"),
        F.max("_lag").alias("max_lag_s"))
    return g.select("dag_run_id", "rows", "distinct_rows", "stations", "first_event", "last_event",
                    seconds_between("first_event", "last_event").alias("spread_s"), "max_lag_s")


def stale_feed_rows(log: DataFrame, stale_minutes: int = 5) -> DataFrame:
    """Rows whose feed time is much older than the poll, or missing, per station and day."""
    d = distinct_rows(log).withColumn("_age", seconds_between("recptn_dt", "event_at"))
    return d.groupBy("station", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_age") > stale_minutes * 60, 1)).alias("stale"),
        F.count(F.when(F.col("recptn_dt").isNull(), 1)).alias("no_feed_time"))


def station_hour_wait_profile(log: DataFrame) -> DataFrame:
    """Mean reported seconds-until-arrival per station and hour of day."""
    d = distinct_rows(log).where(F.col("barvl_dt_sec").isNotNull())
    return d.groupBy("station", F.hour("event_at").cast("int").alias("hour")).agg(
        F.avg("barvl_dt_sec").alias("mean_eta"), F.count(F.lit(1)).alias("n"),
        F.count_distinct("day").alias("days"))


def station_poll_counts(log: DataFrame) -> DataFrame:
    """Distinct polls (runs) and distinct rows per station and day."""
    d = distinct_rows(log)
    return d.groupBy("station", "day").agg(F.count_distinct("dag_run_id").alias("polls"),
                                           F.count(F.lit(1)).alias("trains"))


def train_sessions(log: DataFrame, gap_minutes: int = 20) -> DataFrame:
    """Sessions of each train number: split wherever it goes unseen for over ``gap_minutes``."""
    group = ["btrain_no", "subway_id", "updn_line"]
    seen = log.where(F.col("btrain_no").isNotNull()).withColumn("station", canonical_name("statn_nm"))
    return sessions(seen, group, "event_at", gap_minutes * 60, "station", repeats=False).select(
        *group, F.col("start").alias("session_start"), F.col("end").alias("session_end"),
        F.col("rows").alias("sightings"), F.col("distinct").alias("stations"))


# DuckDB expression of the canonical station name (NFC, surrounding space removed).
STATION_SQL = r"regexp_replace(nfc_normalize(statn_nm), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')"
_DISTINCT_SQL = f"(select distinct *, {STATION_SQL} as station, cast(event_at as date) as day from subway_arrival)"

# DuckDB statement of the status-code shares per station.
ARRIVAL_CODE_BREAKDOWN_SQL = f"""
select station, arvl_cd, count(*) as rows,
       count(*) / sum(count(*)) over (partition by station) as share
from {_DISTINCT_SQL} d group by 1, 2
"""

# DuckDB statement of the five busiest stations per day.
BUSIEST_STATIONS_DAILY_SQL = f"""
select day, rank, station, trains from (
  select day, station, count(*) as trains,
         cast(row_number() over (partition by day order by count(*) desc, station) as integer) as rank
  from {_DISTINCT_SQL} d group by 1, 2) where rank <= 5
"""

# DuckDB statement of the gaps between consecutive run starts.
COLLECTION_GAPS_SQL = """
with s as (select distinct min(event_at) as st from subway_arrival group by dag_run_id),
p as (select st as gap_start, lead(st) over (order by st) as gap_end from s)
select gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 as gap_minutes
from p where gap_end is not null and (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 > 10
"""

# DuckDB statement of the destination shares.
DESTINATION_SHARE_SQL = f"""
select station, subway_id, updn_line, dest, count(*) as rows,
       count(*) / sum(count(*)) over (partition by station, subway_id, updn_line) as share
from (select *, regexp_replace(terminal_statn_nm, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') as dest
      from {_DISTINCT_SQL} d) x
group by 1, 2, 3, 4
"""

# DuckDB statement of the exact distinct trains per station and day.
DISTINCT_TRAINS_PER_STATION_DAY_SQL = f"""
select {STATION_SQL} as station, cast(event_at as date) as day,
       count(distinct (coalesce(subway_id, chr(1)), btrain_no)) as trains
from subway_arrival where btrain_no is not null group by 1, 2
"""

# DuckDB statement of the repeated polls.
DUPLICATE_POLL_REPORT_SQL = """
select dag_run_id, statn_nm, cast(sum(n) as bigint) as rows, count(*) as distinct_rows,
       cast(sum(n) - count(*) as bigint) as repeated
from (select *, count(*) as n from subway_arrival group by all) g
group by 1, 2 having sum(n) > count(*)
"""

# DuckDB statement of the arrival-time error, by brute force over all later arrivals.
ETA_ERROR_BY_STATION_SQL = f"""
with d as {_DISTINCT_SQL},
p as (select * from d where btrain_no is not null and barvl_dt_sec > 0),
a as (select distinct station, subway_id, btrain_no, event_at as actual from d
      where arvl_cd = 1 and btrain_no is not null),
m as (select p.station, p.subway_id, p.event_at, p.barvl_dt_sec,
             (select min(a.actual) from a where a.station = p.station and a.subway_id = p.subway_id
                and a.btrain_no = p.btrain_no and a.actual > p.event_at
                and a.actual <= p.event_at + interval 1 hour) as actual
      from p)
select station, subway_id, count(*) as n,
       avg((epoch_us(actual) - epoch_us(event_at)) / 1e6 - barvl_dt_sec) as mean_error_s,
       avg(abs((epoch_us(actual) - epoch_us(event_at)) / 1e6 - barvl_dt_sec)) as mean_abs_error_s
from m where actual is not null group by 1, 2
"""

# DuckDB statement of the seconds-until-arrival summary.
ETA_STATS_BY_STATION_LINE_SQL = f"""
select station, subway_id, updn_line, count(*) as trains, count(barvl_dt_sec) as eta_n,
       avg(barvl_dt_sec) as eta_mean, min(barvl_dt_sec) as eta_min, max(barvl_dt_sec) as eta_max,
       case when count(barvl_dt_sec) > 0
            then count(case when barvl_dt_sec = 0 then 1 end) / count(barvl_dt_sec) end as zero_share
from {_DISTINCT_SQL} d group by 1, 2, 3
"""

# DuckDB statement of the headways between successive arrivals.
HEADWAY_BY_STATION_LINE_SQL = f"""
with a as (select distinct {STATION_SQL} as station, subway_id, updn_line, event_at
           from subway_arrival where arvl_cd = 1),
g as (select station, subway_id, updn_line,
             (epoch_us(event_at) - epoch_us(lag(event_at) over (partition by station, subway_id, updn_line
                                                                 order by event_at))) / 1e6 as gap
      from a)
select station, subway_id, updn_line, count(*) as gaps, avg(gap) as mean_gap_s,
       min(gap) as min_gap_s, max(gap) as max_gap_s
from g where gap is not null and gap <= 3600 group by 1, 2, 3
"""

# DuckDB statement of the running times between stations.
SEGMENT_RUN_TIMES_SQL = f"""
with a as (select distinct subway_id, updn_line, btrain_no, event_at, {STATION_SQL} as station
           from subway_arrival where arvl_cd = 1 and btrain_no is not null),
n as (select *, lead(event_at) over w as next_at, lead(station) over w as next_station from a
      window w as (partition by subway_id, updn_line, btrain_no order by event_at, station)),
r as (select *, (epoch_us(next_at) - epoch_us(event_at)) / 1e6 as s from n where next_station <> station)
select subway_id, updn_line, station as from_station, next_station as to_station, count(*) as runs,
       avg(s) as mean_s, min(s) as min_s, max(s) as max_s
from r where s > 0 and s <= 3600 group by 1, 2, 3, 4
"""

# DuckDB statement of the load lag per poll day.
INGEST_LAG_REPORT_SQL = """
select cast(event_at as date) as day, count(*) as rows,
       count(case when epoch_us(ingested_at) - epoch_us(event_at) > 3600e6 then 1 end) as late_rows,
       cast(floor(max(epoch_us(ingested_at) - epoch_us(event_at)) / 60e6) as bigint) as max_lag_minutes
from subway_arrival group by 1
"""

# DuckDB statement of the last-train sightings.
LAST_TRAIN_SIGHTINGS_SQL = f"""
select station, subway_id, updn_line, day, min(event_at) as first_seen, max(event_at) as last_seen,
       count(*) as sightings
from {_DISTINCT_SQL} d where is_last_train group by 1, 2, 3, 4
"""

# DuckDB statement of the line label coverage; the labels are the display map.
LINE_LABEL_COVERAGE_SQL = f"""
select subway_id, coalesce(case subway_id {' '.join(f"when '{k}' then '{v}'" for k, v in LINE_LABELS.items())} end, '')
         as label,
       count(*) as rows, count(distinct station) as stations
from {_DISTINCT_SQL} d group by 1
"""

# DuckDB statement of the per-run health figures.
RUN_HEALTH_SQL = f"""
select dag_run_id, count(*) as rows,
       (select count(*) from (select distinct * from subway_arrival x where x.dag_run_id = a.dag_run_id)) as distinct_rows,
       count(distinct {STATION_SQL}) as stations, min(event_at) as first_event, max(event_at) as last_event,
       (epoch_us(max(event_at)) - epoch_us(min(event_at))) / 1e6 as spread_s,
       max(epoch_us(ingested_at) - epoch_us(event_at)) / 1e6 as max_lag_s
from subway_arrival a group by 1
"""

# DuckDB statement of the stale feed rows.
STALE_FEED_ROWS_SQL = f"""
select station, day, count(*) as rows,
       count(case when epoch_us(event_at) - epoch_us(recptn_dt) > 300e6 then 1 end) as stale,
       count(case when recptn_dt is null then 1 end) as no_feed_time
from {_DISTINCT_SQL} d group by 1, 2
"""

# DuckDB statement of the hour-of-day wait profile per station.
STATION_HOUR_WAIT_PROFILE_SQL = f"""
select station, cast(hour(event_at) as integer) as hour, avg(barvl_dt_sec) as mean_eta, count(*) as n,
       count(distinct day) as days
from {_DISTINCT_SQL} d where barvl_dt_sec is not null group by 1, 2
"""

# DuckDB statement of the canonical station names.
STATION_NAME_CANONICAL_SQL = f"""
select statn_nm as raw_name, {STATION_SQL} as station, count(*) as rows from subway_arrival group by 1, 2
"""

# DuckDB statement of the daily polls and trains per station.
STATION_POLL_COUNTS_SQL = f"""
select station, day, count(distinct dag_run_id) as polls, count(*) as trains from {_DISTINCT_SQL} d group by 1, 2
"""

# DuckDB statement of the train sessions, with ordinary windows.
TRAIN_SESSIONS_SQL = f"""
with d as (select * from {_DISTINCT_SQL} x where btrain_no is not null),
t as (select distinct btrain_no, subway_id, updn_line, event_at from d),
f as (select *, case when lag(event_at) over w is null
                      or epoch_us(event_at) - epoch_us(lag(event_at) over w) > 1200e6 then 1 else 0 end as st
      from t window w as (partition by btrain_no, subway_id, updn_line order by event_at)),
s as (select *, sum(st) over (partition by btrain_no, subway_id, updn_line order by event_at
                              rows between unbounded preceding and current row) as sid from f)
select s.btrain_no, s.subway_id, s.updn_line, min(d.event_at) as session_start, max(d.event_at) as session_end,
       count(*) as sightings, count(distinct d.station) as stations
from d join s on d.btrain_no = s.btrain_no and d.subway_id is not distinct from s.subway_id
     and d.updn_line is not distinct from s.updn_line and d.event_at = s.event_at
group by s.btrain_no, s.subway_id, s.updn_line, s.sid
"""
