"""Typical reported waits for any period, from small stored summaries.

Every load of the arrival log is summed up once: for each station, day and hour a
count and a quantile sketch of the reported seconds. Sketches merge, so any period is
answered from the summaries of its days, and the log is read again only for loads
that no call has seen. A call's summaries and the list of its loads count
once both are complete; one call at a time may write to a target.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.text import canonical_name
from zonecast.operators.dedup import exact_distinct
from zonecast.sources.runs import start_run
from zonecast.streaming.io import entries, path_exists

SUMMARY = "station string, day date, hour int, n long, waits binary"
#: Size of a sketch: a rank is off by about 0.3% of the values.
SKETCH = 1000


def _runs(spark: SparkSession, target: str) -> list[str]:
    return [f"{target.rstrip('/')}/{n}" for n in entries(spark, target) if path_exists(spark, f"{target.rstrip('/')}/{n}/loads/_SUCCESS")]


def add_loads(spark: SparkSession, log: DataFrame, target: str) -> int:
    """Sum up the loads (dates of ``ingested_at``) that ``target`` lacks; returns their number."""
    load = F.to_date("ingested_at")
    runs = _runs(spark, target)
    known = spark.read.schema("load date").parquet(*[f"{r}/loads" for r in runs]) if runs else spark.createDataFrame([], "load date")
    days = [r["load"] for r in log.select(load.alias("load")).distinct().join(known, "load", "left_anti").collect()]  # one row a date
    if not days:
        return 0
    rows = exact_distinct(log.where(load.isin(days))).where(F.col("barvl_dt_sec").isNotNull())
    summed = (rows.groupBy(canonical_name("statn_nm").alias("station"), F.to_date("event_at").alias("day"), F.hour("event_at").cast("int").alias("hour"))
              .agg(F.count("*").alias("n"), F.kll_sketch_agg_bigint(F.col("barvl_dt_sec").cast("long"), F.lit(SKETCH)).alias("waits")))
    run = start_run(spark, target)
    summed.sortWithinPartitions("day").write.parquet(f"{run}/summaries")
    spark.createDataFrame([(d,) for d in days], "load date").coalesce(1).write.parquet(f"{run}/loads")
    return len(days)


def read_waits(spark: SparkSession, target: str, first: str | date, last: str | date) -> DataFrame:
    """(station, hour, n, p50, p90) of the reported seconds in the days from ``first`` to ``last``, both included.

    ``n`` is exact; the quantiles are values of the group whose rank is within 1% of ``n``.
    """
    runs = _runs(spark, target)
    summaries = spark.read.schema(SUMMARY).parquet(*[f"{r}/summaries" for r in runs]) if runs else spark.createDataFrame([], SUMMARY)
    period = F.col("day").between(F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date"))
    merged = summaries.where(period).groupBy("station", "hour").agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("waits").alias("waits"))

    def at(share: float):
        return F.kll_sketch_get_quantile_bigint("waits", F.lit(share)).cast("int")

    return merged.select("station", "hour", "n", at(0.5).alias("p50"), at(0.9).alias("p90"))
