"""Ingest, merge and quality jobs over the hourly zone facts.

The facts table is loaded incrementally: a zone-hour can be loaded again as an
exact repeat or as a restatement with revised values, and some rows arrive
hours late. These jobs check rows on the way in, keep one current row per zone
and hour, and report late loads, restatements and gaps.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.timefmt import epoch_micros, parse_instant, seconds_between
from zonecast.operators.dedup import latest_per_key, row_counts
from zonecast.plans.arrivals import ntz_literal
from zonecast.plans.metrics import METRICS
from zonecast.sources.tables import HOURLY_FACTS
from zonecast.streaming.io import append_batch, read_changelog

FACT_COLUMNS = ["admin_dong_code", "hour_at", "bus_congestion_avg", "subway_wait_avg_s", "parking_occupancy_avg",
                "bus_obs_cnt", "subway_obs_cnt", "parking_obs_cnt", "loaded_at"]
MERGE_KEY = ["admin_dong_code", "hour_at"]
# Latest load wins; among rows of one load, the greatest metric values (nulls lowest).
MERGE_ORDER = ["loaded_at", "bus_congestion_avg", "subway_wait_avg_s", "parking_occupancy_avg"]
DEFAULT_AS_OF_LOAD = "2026-07-10 00:00:00"


def hourly_facts_upsert(facts: DataFrame) -> DataFrame:
    """Current state: one row per (zone, hour) from the latest load; null-code rows once each.

    The reduction is a commutative, idempotent ``max`` per key, so merging the
    input in batches, in any order, or twice gives the same state.
    """
    keyed = latest_per_key(facts.where(F.col("admin_dong_code").isNotNull()), MERGE_KEY, MERGE_ORDER)
    loose = facts.where(F.col("admin_dong_code").isNull()).dropDuplicates()
    return keyed.unionByName(loose).select(*FACT_COLUMNS)


def merge_hourly_facts(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of loads into a current-state table (same rule as the upsert)."""
    return hourly_facts_upsert(state.select(*FACT_COLUMNS).unionByName(batch.select(*FACT_COLUMNS)))


def hourly_facts_asof_load(facts: DataFrame, load_time: str | datetime = DEFAULT_AS_OF_LOAD) -> DataFrame:
    """The facts as they stood at ``load_time``: the upsert of rows loaded by then."""
    t = parse_instant(load_time)
    return hourly_facts_upsert(facts.where(F.col("loaded_at") <= ntz_literal(t)))


def classify_hourly_facts(facts: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed check, or null for a valid row."""
    h = F.col("hour_at")
    on_hour = (F.minute(h) == 0) & (F.extract(F.lit("SECOND"), h) == 0)
    negative = F.lit(False)
    mismatch = F.lit(False)
    for _, value, count in METRICS:
        negative = negative | F.coalesce(F.col(value) < 0, F.lit(False))
        mismatch = (mismatch | (F.col(value).isNull() != F.col(count).isNull())
                    | F.coalesce(F.col(count) < 1, F.lit(False)))
    bus = F.col("bus_congestion_avg")
    reason = (F.when(h.isNull(), F.lit("null_hour"))
              .when(~on_hour, F.lit("not_on_hour"))
              .when(F.coalesce((bus < 3) | (bus > 5), F.lit(False)), F.lit("bus_range"))
              .when(negative, F.lit("negative"))
              .when(mismatch, F.lit("count_mismatch")))
    return facts.withColumn("reason", reason)


def hourly_facts_quarantine(facts: DataFrame) -> DataFrame:
    """Rows failing a check, unchanged, with the reason; repeats kept."""
    return classify_hourly_facts(facts).where(F.col("reason").isNotNull())


def ingest_hourly_facts(facts: DataFrame, facts_path: str, quarantine_path: str) -> dict[str, int]:
    """Write valid rows to the facts table and failing rows (with reason) to quarantine.

    Both outputs are overwritten, so a rerun on the same input gives the same
    tables. The check depends on the row alone, so each write takes its rows
    straight from the scan, and rows are counted as they are written.
    """
    classified = classify_hourly_facts(facts)

    def write(rows: DataFrame, path: str) -> int:
        written = Observation()
        rows.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        return written.get["rows"]

    return {"facts": write(classified.where(F.col("reason").isNull()).drop("reason"), facts_path),
            "quarantine": write(classified.where(F.col("reason").isNotNull()), quarantine_path)}


def hourly_gap_report(facts: DataFrame) -> DataFrame:
    """Per zone: first/last hour, clock hours present and clock hours missing in the data period.

    A row counts for the clock hour in which its time lies.
    """
    timed = facts.withColumn("_hour", F.floor(epoch_micros("hour_at") / 3_600_000_000))
    period = timed.agg((F.max("_hour") - F.min("_hour") + 1).cast("bigint").alias("expected"))
    zones = (timed.where(F.col("admin_dong_code").isNotNull()).groupBy("admin_dong_code")
             .agg(F.min("hour_at").alias("first_hour"), F.max("hour_at").alias("last_hour"),
                  F.count_distinct("_hour").alias("present")))
    return (zones.withColumn("_k", F.lit(1)).join(F.broadcast(period.withColumn("_k", F.lit(1))), "_k")
            .select("admin_dong_code", "first_hour", "last_hour", "present", "expected",
                    (F.col("expected") - F.col("present")).alias("missing")))


# (metric, value column, lower bound, upper bound or None) checked by the quality profile.
QUALITY_RANGES = [
    ("bus", "bus_congestion_avg", 3.0, 5.0),
    ("subway", "subway_wait_avg_s", 0.0, None),
    ("parking", "parking_occupancy_avg", 0.0, 1.0),
]


def hourly_metric_quality(facts: DataFrame) -> DataFrame:
    """Per metric: rows, nulls, values below/above the expected range, extremes."""
    stacked = facts.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(c).alias("v"), F.lit(lo).alias("lo"),
                 F.lit(hi).cast("double").alias("hi"))
        for m, c, lo, hi in QUALITY_RANGES])).alias("s")).select("s.*")
    v = F.col("v")
    return stacked.groupBy("metric").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(v.isNull(), 1)).alias("nulls"),
        F.count(F.when(v < F.col("lo"), 1)).alias("below"),
        F.count(F.when(F.col("hi").isNotNull() & (v > F.col("hi")), 1)).alias("above"),
        F.min(v).alias("min_value"), F.max(v).alias("max_value"))


def late_load_report(facts: DataFrame, late_hours: float = 6.0) -> DataFrame:
    """Per data day: rows, rows loaded over ``late_hours`` late, worst delay in whole minutes."""
    lag = seconds_between("hour_at", "loaded_at")
    return (facts.select(F.to_date("hour_at").alias("day"), lag.alias("_lag"))
            .groupBy("day").agg(F.count(F.lit(1)).alias("rows"),
                                F.count(F.when(F.col("_lag") > late_hours * 3600, 1)).alias("late_rows"),
                                F.floor(F.max("_lag") / 60).cast("bigint").alias("max_lag_minutes")))


def restated_hours_report(facts: DataFrame) -> DataFrame:
    """Zone-hours loaded more than once: repeats versus restatements with changed values."""
    values = F.struct(*[F.col(c) for _, v, n in METRICS for c in (v, n)])
    counted = row_counts(facts.where(F.col("admin_dong_code").isNotNull()).select(*FACT_COLUMNS), "_n")
    g = counted.groupBy(*MERGE_KEY).agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("loaded_at").alias("loads"),
        F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"),
        (F.min(values) != F.max(values)).alias("changed"))
    return g.where(F.col("rows") > 1)


# DuckDB statement of the current state: latest load per zone-hour, null-code rows once each.
HOURLY_FACTS_UPSERT_SQL = """
select * exclude (rk) from (
  select *, row_number() over (partition by admin_dong_code, hour_at order by loaded_at desc,
           bus_congestion_avg desc nulls last, subway_wait_avg_s desc nulls last,
           parking_occupancy_avg desc nulls last, bus_obs_cnt desc nulls last,
           subway_obs_cnt desc nulls last, parking_obs_cnt desc nulls last) as rk
  from transit_dong_hourly where admin_dong_code is not null) where rk = 1
union all
select distinct * from transit_dong_hourly where admin_dong_code is null
"""

# DuckDB statement of the facts as of the default load time.
HOURLY_FACTS_ASOF_LOAD_SQL = """
select * exclude (rk) from (
  select *, row_number() over (partition by admin_dong_code, hour_at order by loaded_at desc,
           bus_congestion_avg desc nulls last, subway_wait_avg_s desc nulls last,
           parking_occupancy_avg desc nulls last, bus_obs_cnt desc nulls last,
           subway_obs_cnt desc nulls last, parking_obs_cnt desc nulls last) as rk
  from transit_dong_hourly where admin_dong_code is not null
   and loaded_at <= timestamp '2026-07-10 00:00:00') where rk = 1
union all
select distinct * from transit_dong_hourly where admin_dong_code is null
   and loaded_at <= timestamp '2026-07-10 00:00:00'
"""

# DuckDB statement of the quarantined rows with their first failed check.
HOURLY_FACTS_INGEST_SQL = """
select * from (
  select *, case
    when hour_at is null then 'null_hour'
    when date_trunc('hour', hour_at) <> hour_at then 'not_on_hour'
    when bus_congestion_avg < 3 or bus_congestion_avg > 5 then 'bus_range'
    when bus_congestion_avg < 0 or subway_wait_avg_s < 0 or parking_occupancy_avg < 0 then 'negative'
    when (bus_congestion_avg is null) <> (bus_obs_cnt is null)
      or (subway_wait_avg_s is null) <> (subway_obs_cnt is null)
      or (parking_occupancy_avg is null) <> (parking_obs_cnt is null)
      or bus_obs_cnt < 1 or subway_obs_cnt < 1 or parking_obs_cnt < 1 then 'count_mismatch'
  end as reason from transit_dong_hourly) where reason is not null
"""

# DuckDB statement of the hourly gaps per zone.
HOURLY_GAP_REPORT_SQL = """
with p as (select date_diff('hour', min(hour_at), max(hour_at)) + 1 as expected from transit_dong_hourly)
select admin_dong_code, min(hour_at) as first_hour, max(hour_at) as last_hour,
       count(distinct date_trunc('hour', hour_at)) as present, any_value(p.expected) as expected,
       any_value(p.expected) - count(distinct date_trunc('hour', hour_at)) as missing
from transit_dong_hourly, p where admin_dong_code is not null group by 1
"""

# DuckDB statement of the metric quality profile.
HOURLY_METRIC_QUALITY_SQL = """
select 'bus' as metric, count(*) as rows, count(*) - count(bus_congestion_avg) as nulls,
       count(case when bus_congestion_avg < 3 then 1 end) as below,
       count(case when bus_congestion_avg > 5 then 1 end) as above,
       min(bus_congestion_avg) as min_value, max(bus_congestion_avg) as max_value from transit_dong_hourly
union all
select 'subway', count(*), count(*) - count(subway_wait_avg_s), count(case when subway_wait_avg_s < 0 then 1 end), 0,
       min(subway_wait_avg_s), max(subway_wait_avg_s) from transit_dong_hourly
union all
select 'parking', count(*), count(*) - count(parking_occupancy_avg),
       count(case when parking_occupancy_avg < 0 then 1 end), count(case when parking_occupancy_avg > 1 then 1 end),
       min(parking_occupancy_avg), max(parking_occupancy_avg) from transit_dong_hourly
"""

# DuckDB statement of the late loads per data day.
LATE_LOAD_REPORT_SQL = """
select cast(hour_at as date) as day, count(*) as rows,
       count(case when epoch_us(loaded_at) - epoch_us(hour_at) > 6 * 3600e6 then 1 end) as late_rows,
       cast(floor(max(epoch_us(loaded_at) - epoch_us(hour_at)) / 60e6) as bigint) as max_lag_minutes
from transit_dong_hourly group by 1
"""

# DuckDB statement of the restated zone-hours.
RESTATED_HOURS_REPORT_SQL = """
select admin_dong_code, hour_at, count(*) as rows,
       count(distinct (admin_dong_code, hour_at, bus_congestion_avg, subway_wait_avg_s, parking_occupancy_avg,
                       bus_obs_cnt, subway_obs_cnt, parking_obs_cnt, loaded_at)) as distinct_rows,
       count(distinct loaded_at) as loads, min(loaded_at) as first_loaded, max(loaded_at) as last_loaded,
       count(distinct (bus_congestion_avg, subway_wait_avg_s, parking_occupancy_avg,
                       bus_obs_cnt, subway_obs_cnt, parking_obs_cnt)) > 1 as changed
from transit_dong_hourly where admin_dong_code is not null group by 1, 2 having count(*) > 1
"""


def upsert_into_table(batch: DataFrame, table: str, batch_id: int) -> None:
    """Merge one load batch into the current-state table at ``table``.

    The batch is reduced to its latest row per zone-hour and appended to the
    table's change log under ``batch_id``; :func:`read_current_facts` applies the
    same commutative reduction over all batches. Rerunning a batch, or loading
    batches in any order, gives the same state, and a job stopped midway is
    simply rerun.
    """
    append_batch(hourly_facts_upsert(batch.select(*FACT_COLUMNS)), table, batch_id)


def read_current_facts(spark: SparkSession, table: str) -> DataFrame:
    """Current state of a table written by :func:`upsert_into_table`."""
    return hourly_facts_upsert(read_changelog(spark, table, HOURLY_FACTS).select(*FACT_COLUMNS))
