"""Alarms for stations from which the collector hears nothing.

The state is the time that each station's polls cover: stretches in which no two
polls are further apart than the longest silence allowed. Each batch adds its
own stretches; stretches of all batches join to the same cover in any order, so
batch boundaries, repeats and replays don't matter. What lies between two
stretches is a silence, and so is the time since a station's last one once the
newest poll of any station is late enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from zonecast.functions.text import canonical_name
from zonecast.operators.timeline import sessions
from zonecast.streaming.arrival_streams import is_late
from zonecast.streaming.io import append_batch, compact_changelog, read_changelog

#: Longest silence without alarm, in minutes: as far as the arrival board looks back.
SILENCE_MINUTES = 90
COVER = T.StructType([T.StructField("station", T.StringType()), T.StructField("first", T.TimestampNTZType()), T.StructField("last", T.TimestampNTZType())])
ALARMS = T.StructType([T.StructField("station", T.StringType()), T.StructField("last_poll_at", T.TimestampNTZType()), T.StructField("alarm_at", T.TimestampNTZType())])


def _after(time: str, minutes: int) -> Column:
    return F.expr(f"timestampadd(MINUTE, {int(minutes)}, `{time}`)")


def joined_cover(cover: DataFrame, minutes: int = SILENCE_MINUTES) -> DataFrame:
    """Stretches of each station that overlap or are at most ``minutes`` apart, as one."""
    order = Window.partitionBy("station").orderBy("first", "last")
    cover = cover.select(*COVER.names).withColumn("before", F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    new = F.col("before").isNull() | (F.col("first") > _after("before", minutes))
    return (cover.withColumn("part", F.count(F.when(new, 1)).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("station", "part").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("part"))


def silences(cover: DataFrame, minutes: int = SILENCE_MINUTES) -> DataFrame:
    """(station, last_poll_at, alarm_at, resumed_at): every silence of more than ``minutes``; ``resumed_at`` is null while it lasts."""
    stretches = joined_cover(cover, minutes)
    newest = cover.agg(F.max("last").alias("newest")).withColumn("one", F.lit(1))
    ends = (stretches.withColumn("resumed_at", F.lead("first").over(Window.partitionBy("station").orderBy("first"))).withColumn("one", F.lit(1))
            .join(F.broadcast(newest), "one").withColumn("alarm_at", _after("last", minutes)))
    return (ends.where(F.col("resumed_at").isNotNull() | (F.col("newest") > F.col("alarm_at")))
            .select("station", F.col("last").alias("last_poll_at"), "alarm_at", "resumed_at"))


def silence_stream(source: DataFrame, table: str, alarms: str, checkpoint: str, minutes: int = SILENCE_MINUTES) -> StreamingQuery:
    """Follow the arrival log and add an alarm to ``alarms`` as soon as a station has been silent for over ``minutes``.

    Rows loaded over an hour after their poll come too late to count. A row that
    comes less late can end a silence after its alarm; :func:`read_silences` then no longer lists it.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        polls = df.where(~is_late()).select(canonical_name("statn_nm").alias("station"), "event_at").distinct()
        heard = sessions(polls, ["station"], "event_at", minutes * 60, "station")
        append_batch(heard.select("station", F.col("start").alias("first"), F.col("end").alias("last")), table, batch_id)
        raised = read_changelog(spark, alarms, ALARMS).where(F.col("batch_id") != batch_id).select("station", "last_poll_at")
        new = read_silences(spark, table, minutes).join(raised, ["station", "last_poll_at"], "left_anti")
        append_batch(new.select(*ALARMS.names), alarms, batch_id)

    return source.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_silences(spark: SparkSession, table: str, minutes: int = SILENCE_MINUTES) -> DataFrame:
    """All silences over the rows seen so far."""
    return silences(read_changelog(spark, table, COVER), minutes)


def read_alarms(spark: SparkSession, alarms: str) -> DataFrame:
    """Every alarm raised so far, once."""
    return read_changelog(spark, alarms, ALARMS).select(*ALARMS.names).distinct()


def compact_cover(spark: SparkSession, table: str, minutes: int = SILENCE_MINUTES) -> int | None:
    """Snapshot the joined stretches so later batches skip the files behind them."""
    return compact_changelog(spark, table, COVER, lambda log: joined_cover(log, minutes))
