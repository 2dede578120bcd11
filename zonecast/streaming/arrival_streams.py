"""Streaming jobs over the polled arrival log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from zonecast.functions.text import canonical_name, run_day
from zonecast.functions.timefmt import epoch_micros, from_epoch_micros, minute_text, seconds_between
from zonecast.plans.arrivals import train_columns, train_order
from zonecast.sources.tables import ARRIVAL_LOG, RUN_DAY
from zonecast.streaming.io import append_batch, compact_changelog, path_exists, read_changelog

LOG_COLUMNS = [f.name for f in ARRIVAL_LOG.fields]
LATE_AFTER_S = 3600
WINDOW_MINUTES = 10


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> list:
    return [left[c].eqNullSafe(right[c]) for c in cols]


def rows_of_days(spark: SparkSession, table: str, schema: T.StructType, days: list) -> DataFrame:
    """Rows of a log table laid out by run day, of some days only; the folders of other days are not opened."""
    return spark.read.schema(schema).parquet(table).where(F.col(RUN_DAY).isin(days))


def new_log_rows(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """The distinct rows not yet in ``table``, laid out by ``run_day``.

    The layout column is the date embedded in the run id, so the arrival board
    can prune partitions when it reads one run. A repeat has the same run id as
    its original, so only the table rows of the load's own runs are compared.
    Rows of a run lie together, sorted by run id, so row-group statistics skip
    the others. That layout also brings repeats together, so rows move only once.
    """
    fresh = rows.select(*LOG_COLUMNS).withColumns({RUN_DAY: run_day("dag_run_id"), "_known": F.lit(False)})
    if path_exists(spark, table):
        keys = fresh.select(RUN_DAY, "dag_run_id").distinct()
        days = [r[0] for r in rows.select(run_day("dag_run_id")).distinct().collect()]  # one row a day
        have = rows_of_days(spark, table, fresh.drop("_known").schema, days)
        have = have.join(keys, _null_safe_on(have, keys, [RUN_DAY, "dag_run_id"]), "left_semi")
        fresh = fresh.unionByName(have.select(*LOG_COLUMNS, RUN_DAY, F.lit(True).alias("_known")))
    return (fresh.repartitionByRange(RUN_DAY, "dag_run_id").groupBy(*LOG_COLUMNS, RUN_DAY).agg(F.max("_known").alias("_known"))
            .where(~F.col("_known")).drop("_known"))


def append_new_rows(spark: SparkSession, rows: DataFrame, table: str) -> int:
    """Append the distinct rows not yet in ``table``, laid out by ``run_day``; rerunning with the same input appends nothing."""
    written = Observation()
    (new_log_rows(spark, rows, table).observe(written, F.count(F.lit(1)).alias("rows")).sortWithinPartitions(RUN_DAY, "dag_run_id")
     .write.mode("append").partitionBy(RUN_DAY).parquet(table))
    return written.get.get("rows", 0)


def dedup_log_stream(source: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Continuously append each distinct log row once, however late a repeat arrives."""
    def batch(df: DataFrame, batch_id: int) -> None:
        append_new_rows(df.sparkSession, df.select(*LOG_COLUMNS), table)

    return (source.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_log_table(spark: SparkSession, table: str) -> DataFrame:
    if not path_exists(spark, table):
        return spark.createDataFrame([], ARRIVAL_LOG)
    return spark.read.schema(ARRIVAL_LOG).parquet(table).select(*LOG_COLUMNS)


def is_late(limit_s: int = LATE_AFTER_S):
    return F.coalesce(seconds_between("event_at", "ingested_at") > limit_s, F.lit(False))


def quarantine_late_stream(source: DataFrame, main_table: str, quarantine_table: str,
                           checkpoint: str, limit_s: int = LATE_AFTER_S) -> list[StreamingQuery]:
    """Route rows loaded over ``limit_s`` after their poll to quarantine, the rest on.

    The decision depends only on the row, so two exactly-once file sinks (one
    per destination, each with its own checkpoint) split the stream.
    """
    late = is_late(limit_s)
    q1 = (source.where(late).writeStream.format("parquet").option("path", quarantine_table)
          .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(availableNow=True).start())
    q2 = (source.where(~late).writeStream.format("parquet").option("path", main_table)
          .option("checkpointLocation", f"{checkpoint}/main").trigger(availableNow=True).start())
    return [q1, q2]


WINDOW_ROWS = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    *ARRIVAL_LOG.fields,
])


def window_counts_stream(source: DataFrame, table: str, checkpoint: str, minutes: int = WINDOW_MINUTES) -> StreamingQuery:
    """Feed the counts of polls and distinct rows per station and event-time window.

    Each batch appends its rows with their station and window, and the
    reader counts each distinct row once. So a row counts however late it arrives, and
    the stream keeps no state.
    """
    width = minutes * 60_000_000

    def batch(df: DataFrame, batch_id: int) -> None:
        start = F.floor(epoch_micros("event_at") / width).cast("long") * width
        rows = df.select(*LOG_COLUMNS).withColumns({"station": canonical_name("statn_nm"), "_from": start, "_to": start + width})
        append_batch(rows.select("station", from_epoch_micros("_from").alias("window_start"), from_epoch_micros("_to").alias("window_end"),
                                 *LOG_COLUMNS), table, batch_id)

    return (source.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _window_rows(log: DataFrame) -> DataFrame:
    """Each distinct row once. The rows of a station and window stay together, so counting them moves nothing again."""
    return log.select(*WINDOW_ROWS.fieldNames()).repartition("station", "window_start").distinct()


def read_window_counts(spark: SparkSession, table: str) -> DataFrame:
    """Polls and trains per (station, window) over all rows seen so far."""
    window = ["station", "window_start", "window_end"]
    polls = _window_rows(read_changelog(spark, table, WINDOW_ROWS)).groupBy(*window, "dag_run_id").agg(F.count(F.lit(1)).alias("trains"))
    return polls.groupBy(*window).agg(F.count("dag_run_id").alias("polls"), F.sum("trains").alias("trains"))


def compact_window_counts(spark: SparkSession, table: str) -> int | None:
    """Snapshot the distinct rows so later reads skip the files behind them."""
    return compact_changelog(spark, table, WINDOW_ROWS, _window_rows)


def newest_poll_rows(rows: DataFrame) -> DataFrame:
    """Rows of each station's newest (event_at, run) poll; stations as stored."""
    newest = rows.groupBy("statn_nm").agg(F.max(F.struct("event_at", "dag_run_id")).alias("_p")).select(
        "statn_nm", F.col("_p.event_at").alias("event_at"), F.col("_p.dag_run_id").alias("dag_run_id"))
    return rows.join(newest, ["statn_nm", "event_at", "dag_run_id"], "left_semi")


def latest_poll_stream(source: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep each station's newest poll as the log streams in.

    Each batch contributes the rows of its own newest poll per station. The
    overall newest poll of a station is the newest in every batch holding its
    rows, so the change log always contains all of them, and a late row of an
    older poll never displaces a newer one.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        append_batch(newest_poll_rows(df.select(*LOG_COLUMNS)), table, batch_id)

    return (source.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _newest_polls(log: DataFrame) -> DataFrame:
    return newest_poll_rows(log.select(*LOG_COLUMNS)).dropDuplicates()


def compact_latest_polls(spark: SparkSession, table: str) -> int | None:
    """Snapshot each station's newest poll so later reads skip the files behind it."""
    return compact_changelog(spark, table, ARRIVAL_LOG, _newest_polls)


def read_latest_board(spark: SparkSession, table: str) -> DataFrame:
    """The current board: distinct rows of each station's newest poll, positioned."""
    rows = _newest_polls(read_changelog(spark, table, ARRIVAL_LOG))
    trains = train_columns(rows)
    w = Window.partitionBy("station")
    return (trains.withColumn("received", minute_text("event_at"))
            .withColumn("position", F.row_number().over(w.orderBy(*train_order())).cast("int"))
            .select("station", "received", "position", "line", "service", "updn", "eta_s", "msg", "dest", "last"))


# DuckDB statement of the de-duplicated log after the whole stream.
LOG_DEDUP_SQL = "select distinct * from subway_arrival"

# DuckDB statement of the quarantined late rows after the whole stream.
LATE_ROWS_SQL = "select * from subway_arrival where epoch_us(ingested_at) - epoch_us(event_at) > 3600e6"

# DuckDB statement of the 10-minute window counts after the whole stream.
WINDOW_COUNTS_SQL = r"""
select station, time_bucket(interval 10 minute, event_at) as window_start,
       time_bucket(interval 10 minute, event_at) + interval 10 minute as window_end,
       count(distinct dag_run_id) as polls, count(*) as trains
from (select distinct *, regexp_replace(nfc_normalize(statn_nm), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') as station
      from subway_arrival) d
group by 1, 2
"""

# DuckDB statement of the current board after the whole stream.
LATEST_POLL_BOARD_SQL = """
with d as (select distinct * from subway_arrival),
n as (select statn_nm, max((event_at, dag_run_id)) as p from d group by 1),
r as (select d.*, coalesce(train_line_nm, '') as service, coalesce(updn_line, '') as updn,
             coalesce(arvl_msg2, '') as msg, coalesce(terminal_statn_nm, '') as dest,
             coalesce(is_last_train, false) as last
      from d join n on d.statn_nm = n.statn_nm and d.event_at = n.p[1] and d.dag_run_id = n.p[2])
select statn_nm as station, strftime(event_at, '%Y-%m-%d %H:%M') as received,
       cast(row_number() over (partition by statn_nm order by subway_id nulls last, updn_line nulls last,
            barvl_dt_sec nulls last, service, msg, dest, last) as integer) as position,
       coalesce(case subway_id when '1001' then '1호선' when '1002' then '2호선' when '1003' then '3호선'
         when '1004' then '4호선' when '1005' then '5호선' when '1006' then '6호선' when '1007' then '7호선'
         when '1008' then '8호선' when '1009' then '9호선' when '1063' then '경의중앙선' when '1065' then '공항철도'
         when '1067' then '경춘선' when '1075' then '수인분당선' when '1077' then '신분당선'
         when '1092' then '우이신설선' when '1093' then '서해선' end, '') as line,
       service, updn, barvl_dt_sec as eta_s, msg, dest, last
from r
"""
