"""Streaming jobs over the hourly zone facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from zonecast.functions.rounding import round_half_even
from zonecast.plans.hourly_stats import FACT_COLUMNS, hourly_facts_upsert
from zonecast.plans.metrics import METRICS, PROFILE_PLACES, zoned
from zonecast.sources.tables import HOURLY_FACTS
from zonecast.streaming.io import BATCH_COLUMN, append_batch, compact_changelog, read_changelog

MEANS_STATE = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    *[T.StructField(n, T.DoubleType()) for n, _, _ in METRICS],
    *[T.StructField(f"{n}_days", T.LongType()) for n, _, _ in METRICS],
])


def profile_stream(source: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Zone x hour-of-day means maintained incrementally (update mode).

    Streaming state is one (sum, count) per zone-hour and metric, bounded by
    zones x 24, whatever the number of rows.
    """
    aggs = []
    for n, v, _ in METRICS:
        aggs += [F.avg(v).alias(n), F.count(v).alias(f"{n}_days")]
    agg = zoned(source).groupBy("code", "hour").agg(*aggs)

    def batch(df: DataFrame, batch_id: int) -> None:
        append_batch(df.select(*[f.name for f in MEANS_STATE.fields]), table, batch_id)

    return (agg.writeStream.outputMode("update").foreachBatch(batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _latest_means(log: DataFrame) -> DataFrame:
    rest = [f.name for f in MEANS_STATE.fields if f.name not in ("code", "hour")]
    best = log.groupBy("code", "hour").agg(F.max(F.struct(F.col(BATCH_COLUMN), *rest)).alias("_b"))
    return best.select("code", "hour", *[F.col(f"_b.{c}").alias(c) for c in [*rest, BATCH_COLUMN]])


def read_profile(spark: SparkSession, table: str, places: int = PROFILE_PLACES) -> DataFrame:
    """Latest means per zone-hour from the change log, rounded for publication."""
    m = _latest_means(read_changelog(spark, table, MEANS_STATE))
    return m.select("code", "hour", *[round_half_even(n, places).alias(n) for n, _, _ in METRICS],
                    *[f"{n}_days" for n, _, _ in METRICS])


def compact_profile(spark: SparkSession, table: str) -> int | None:
    """Snapshot the unrounded means so later reads skip the files behind them."""
    return compact_changelog(spark, table, MEANS_STATE, _latest_means)


def upsert_stream(source: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Merge each batch of loads into a current-state change log.

    Each batch is reduced to its latest row per zone-hour before it is
    appended; the reader applies the same commutative reduction across
    batches, so a replayed batch or any batch order gives the same state.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        append_batch(hourly_facts_upsert(df.select(*FACT_COLUMNS)), table, batch_id)

    return (source.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_current_state(spark: SparkSession, table: str) -> DataFrame:
    """Current facts: one row per zone-hour (latest load), null-code rows once each."""
    return _current(read_changelog(spark, table, HOURLY_FACTS))


def _current(log: DataFrame) -> DataFrame:
    return hourly_facts_upsert(log.select(*FACT_COLUMNS))


def compact_state(spark: SparkSession, table: str) -> int | None:
    """Snapshot the current facts so later reads skip the files behind them."""
    return compact_changelog(spark, table, HOURLY_FACTS, _current)
