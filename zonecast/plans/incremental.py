"""Lasting tables that grow with every load, and a report of what each load changed.

A run adds what it received to ``<target>/facts`` and ``<target>/arrivals`` in a
partition of its own: every new row once, with its number of repeats and the
reason if it was rejected. Its report, under ``<target>/reports``, is written
last, and a run counts only once that is there, so
a run that stops half-way leaves nothing behind that readers see and the next
run takes its rows again. The tables are read from the accepted rows of all
finished runs; those rows combine in any order to the same tables. One run at a
time may write to a target.

``compact`` writes the rows of all finished runs again, unchanged, into few files under
``<target>/compacted``, and last of all which runs they came from. Reads then
take those files and only the runs since. Nothing is deleted, so a compaction that stops
half-way changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.operators.dedup import latest_per_key
from zonecast.plans.arrival_ingest import is_invalid
from zonecast.plans.arrivals import ntz_literal
from zonecast.plans.hourly_stats import FACT_COLUMNS, MERGE_KEY, MERGE_ORDER, classify_hourly_facts, hourly_facts_upsert
from zonecast.sources.tables import ARRIVAL_LOG, HOURLY_FACTS
from zonecast.sources.runs import start_run
from zonecast.streaming.io import entries, path_exists, total_bytes

SCHEMAS = {"facts": HOURLY_FACTS, "arrivals": ARRIVAL_LOG}
LOADED_AT = {"facts": "loaded_at", "arrivals": "ingested_at"}
HAPPENED_AT = {"facts": "hour_at", "arrivals": "event_at"}
ADDED = [T.StructField("repeats", T.LongType()), T.StructField("reason", T.StringType()),
         T.StructField("rejected", T.BooleanType()), T.StructField("load_day", T.DateType())]
#: Bytes in a file of a compacted table, and of those that are sorted at a time. Rows in memory take over twenty times as much.
FILE_BYTES, SORT_BYTES = 256 << 20, 16 << 20
REPORT = "run long, target string, load_day date, rows_in long, rejected long, inserted long, updated long"


def finished_runs(spark: SparkSession, target: str) -> list[str]:
    """Names of the runs whose report is complete, oldest first."""
    return [n for n in entries(spark, f"{target}/reports") if path_exists(spark, f"{target}/reports/{n}/_SUCCESS")]


def compacted(spark: SparkSession, target: str) -> tuple[str, set[str]]:
    """Folder of the newest complete compaction and the runs whose rows it holds; no runs if there is none."""
    folder = f"{target}/compacted"
    for name in reversed(entries(spark, folder)):
        if path_exists(spark, f"{folder}/{name}/runs/_SUCCESS"):
            return f"{folder}/{name}", {r["value"] for r in spark.read.text(f"{folder}/{name}/runs").collect()}  # one row a run
    return folder, set()


def received(spark: SparkSession, target: str, runs: Sequence[str], source: str) -> DataFrame:
    """Rows of ``source`` ('facts' or 'arrivals') that some runs received, with repeats, reason and load day."""
    schema = T.StructType([*SCHEMAS[source].fields, *ADDED])
    table, parts = f"{target}/{source}", []
    folder, covered = compacted(spark, target)
    if covered and covered <= set(runs):
        parts.append(spark.read.schema(schema).parquet(f"{folder}/{source}"))
        runs = [r for r in runs if r not in covered]
    if runs:
        parts.append(spark.read.schema(schema).option("basePath", table).parquet(*[f"{table}/run={r}" for r in runs]).select(*schema.names))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def read_facts(spark: SparkSession, target: str) -> DataFrame:
    """The facts table: one current row per zone and hour, rows without a zone once each."""
    return hourly_facts_upsert(received(spark, target, finished_runs(spark, target), "facts").where(~F.col("rejected")).select(*FACT_COLUMNS))


def read_arrivals(spark: SparkSession, target: str) -> DataFrame:
    """The arrival log table: each distinct valid row once."""
    return received(spark, target, finished_runs(spark, target), "arrivals").where(~F.col("rejected")).select(*ARRIVAL_LOG.names)


def read_quarantine(spark: SparkSession, target: str, source: str) -> DataFrame:
    """Rejected rows of ``source`` with their reason and number of repeats."""
    return received(spark, target, finished_runs(spark, target), source).where("rejected").drop("rejected")


def new_rows(rows: DataFrame, known: DataFrame, source: str) -> DataFrame:
    """Distinct rows that no finished run received, with repeats, reason and load day.

    A repeat has the same load day as its original, so only the days that the
    input has are compared. Rows move once, to their place by load day and time, where repeats meet.
    """
    names = SCHEMAS[source].names
    came = rows.select(*names, F.to_date(LOADED_AT[source]).alias("load_day"), F.lit(1).cast("long").alias("_came"))
    days = [r[0] for r in came.select("load_day").distinct().collect()]  # one row a day
    known = known.where(F.col("load_day").isNull() | F.col("load_day").isin(days)).select(*names, "load_day", F.lit(None).cast("long").alias("_came"))
    fresh = (came.unionByName(known).repartitionByRange("load_day", HAPPENED_AT[source]).groupBy(*names, "load_day")
             .agg(F.sum("_came").alias("repeats"), F.count_if(F.col("_came").isNull()).alias("_known")).where(F.col("_known") == 0).drop("_known"))
    checked = (classify_hourly_facts(fresh) if source == "facts" else fresh.withColumn("reason", F.when(is_invalid(), F.lit("invalid"))))
    return checked.withColumn("rejected", F.col("reason").isNotNull())


def facts_changes(before: DataFrame, new: DataFrame) -> DataFrame:
    """(load_day, inserted, updated) of accepted new fact rows against those received before.

    The current row of a key is its greatest, so a load changes a key if its
    greatest row exceeds all earlier ones.
    """
    keyed = new.where(F.col("admin_dong_code").isNotNull()).select(*FACT_COLUMNS, "load_day")
    touched = keyed.select(*MERGE_KEY).distinct()
    span = new.agg(F.min("hour_at").alias("first"), F.max("hour_at").alias("last")).first()
    if span["first"] is not None:
        before = before.where(F.col("hour_at").between(ntz_literal(span["first"]), ntz_literal(span["last"])))
    old = hourly_facts_upsert(before.where(F.col("admin_dong_code").isNotNull()).select(*FACT_COLUMNS).join(touched, MERGE_KEY, "left_semi"))
    loads = latest_per_key(keyed, [*MERGE_KEY, "load_day"], MERGE_ORDER).withColumn("_new", F.lit(True))
    rest = [c for c in FACT_COLUMNS if c not in MERGE_KEY]
    row = F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate([*MERGE_ORDER, *rest])])
    earlier = Window.partitionBy(*MERGE_KEY).orderBy("_new", "load_day").rowsBetween(Window.unboundedPreceding, -1)
    steps = (old.withColumns({"_new": F.lit(False), "load_day": F.lit(None).cast("date")}).unionByName(loads)
             .withColumn("_row", row).withColumn("_before", F.max("_row").over(earlier)).where("_new"))
    changed = steps.select("load_day", F.col("_before").isNull().alias("_in"), (F.col("_row") > F.col("_before")).alias("_up"))
    loose = new.where(F.col("admin_dong_code").isNull()).select("load_day", F.lit(True).alias("_in"), F.lit(False).alias("_up"))
    return changed.unionByName(loose).groupBy("load_day").agg(F.count_if("_in").alias("inserted"), F.count_if("_up").alias("updated"))


def load_report(spark: SparkSession, target: str) -> DataFrame:
    """One row per source and load day: what the load brought and changed, and the table's size after it.

    Rows of a load day that came in several runs are added up.
    """
    runs = finished_runs(spark, target)
    report = spark.read.schema(REPORT).parquet(*[f"{target}/reports/{r}" for r in runs]) if runs else spark.createDataFrame([], REPORT)
    so_far = Window.partitionBy("target").orderBy("run", "load_day")  # one row per run and day
    return (report.withColumn("table_rows", F.sum("inserted").over(so_far)).groupBy("target", "load_day")
            .agg(*[F.sum(c).alias(c) for c in ("rows_in", "rejected", "inserted", "updated")], F.max("table_rows").alias("table_rows")))


def incremental_load(spark: SparkSession, facts: DataFrame, log: DataFrame, target: str) -> DataFrame:
    """Take the rows that are new to ``target`` into its tables and return the load report.

    Rows already received are passed over, so a repeated call changes nothing.
    """
    runs = finished_runs(spark, target)
    number = 1 + max((int(r.split("-")[0]) for r in runs), default=0)
    run = f"{number:010d}-{uuid.uuid4().hex[:12]}"
    rows = []
    for source, data in (("facts", facts), ("arrivals", log)):
        known = received(spark, target, runs, source)
        (new_rows(data, known, source)
         .write.partitionBy("rejected", "load_day").parquet(f"{target}/{source}/run={run}"))
        new = received(spark, target, [run], source)
        accepted = new.where(~F.col("rejected"))
        came = new.groupBy("load_day").agg(F.sum("repeats").alias("rows_in"), F.sum(F.when(F.col("rejected"), F.col("repeats")).otherwise(0)).alias("rejected"))
        changes = (facts_changes(known.where(~F.col("rejected")), accepted) if source == "facts"
                   else accepted.groupBy("load_day").agg(F.count("*").alias("inserted"), F.lit(0).cast("long").alias("updated")))
        changes = changes.withColumnRenamed("load_day", "_day")
        rows += (came.join(changes, F.col("load_day").eqNullSafe(F.col("_day")), "left")
                 .select(F.lit(number).cast("long").alias("run"), F.lit(source).alias("target"), "load_day", "rows_in", "rejected",
                         F.coalesce("inserted", F.lit(0)).alias("inserted"), F.coalesce("updated", F.lit(0)).alias("updated"))
                 .collect())  # one row per load day
    if rows:
        spark.createDataFrame(rows, REPORT).coalesce(1).write.parquet(f"{target}/reports/{run}")
    return load_report(spark, target)


def merged(rows: DataFrame, size: int, files: int, time: str) -> DataFrame:
    """Rows that take ``size`` bytes, in as many partitions as there shall be files.

    They are sorted by load day and time, so that row groups hold few load days. Each
    file takes several ranges, sorted one after the other, so that sorting fits in memory however large the files are.
    """
    order = ["load_day", time]
    ranges = max(1, files, -(-size // SORT_BYTES))
    return rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order).coalesce(max(1, files))


def compact(spark: SparkSession, target: str) -> DataFrame:
    """Merge the files that repeated loads left in both tables, without changing a row.

    Returns (target, table_rows, files_before, files_after): the rows of each
    table and the files that a full read opens. Without new runs since the last
    compaction, and where merging would not save files, everything stays as it is.
    """
    runs = finished_runs(spark, target)
    before = {source: received(spark, target, runs, source).inputFiles() for source in SCHEMAS}
    if set(runs) - compacted(spark, target)[1]:
        size = {source: total_bytes(spark, files) for source, files in before.items()}
        wanted = {source: min(len(files), -(-size[source] // FILE_BYTES)) for source, files in before.items()}
        if any(wanted[source] < len(files) for source, files in before.items()):
            folder = start_run(spark, f"{target}/compacted")
            for source, time in HAPPENED_AT.items():
                merged(received(spark, target, runs, source), size[source], wanted[source], time).write.parquet(f"{folder}/{source}")
            spark.createDataFrame([(r,) for r in runs], "value string").coalesce(1).write.text(f"{folder}/runs")
    tables = {"facts": read_facts(spark, target), "arrivals": read_arrivals(spark, target)}
    return spark.createDataFrame([(source, table.count(), len(before[source]), len(received(spark, target, runs, source).inputFiles()))
                                  for source, table in tables.items()], "target string, table_rows long, files_before long, files_after long")
