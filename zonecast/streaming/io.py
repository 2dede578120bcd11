"""Stream sources, change-log sinks and helpers shared by the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from zonecast.functions.timefmt import epoch_micros
from zonecast.sources.tables import _is_path, table_location

BATCH_COLUMN = "batch_id"


def _fs_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_status(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_status(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_table(spark: SparkSession, location: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``location`` as a file stream with a declared schema.

    A table that is a folder is streamed as is; a table stored as one file is
    streamed from its parent folder restricted to that file name.
    """
    if not _is_path(location):
        return spark.readStream.table(table_location(location, name))
    path = table_location(location, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(path.rsplit("/", 1)[0])


def event_time(col: str = "event_at") -> Column:
    """A TIMESTAMP carrying the wall clock as UTC, for watermarks on naive times."""
    return F.timestamp_micros(epoch_micros(col))


def append_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Append one micro-batch to a change log, tagged with its batch id.

    Appends never delete; a replayed batch adds identical rows, which every
    change-log reader collapses.
    """
    df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.mode("append").parquet(table)


def snapshot_folder(table: str) -> str:
    return f"{table.rstrip('/')}.snapshots"


def entries(spark: SparkSession, folder: str) -> list[str]:
    """Names of the finished entries of a folder; none if there is no such folder."""
    if not path_exists(spark, folder):
        return []
    fs, p = _fs_status(spark, folder)
    return sorted(n for st in fs.listStatus(p) if (n := st.getPath().getName())[0] not in "._")


def total_bytes(spark: SparkSession, files: list[str]) -> int:
    """Size of some files together."""
    return sum(fs.getFileStatus(p).getLen() for fs, p in (_fs_status(spark, f) for f in files))


def _latest_snapshot(spark: SparkSession, table: str) -> tuple[str | None, set[str]]:
    """Folder of the newest complete snapshot and the log files it was computed from."""
    for name in reversed(entries(spark, snapshot_folder(table))):
        folder = f"{snapshot_folder(table)}/{name}"
        if path_exists(spark, f"{folder}/state/_SUCCESS"):
            return folder, {r[0] for r in spark.read.text(f"{folder}/files").collect()}
    return None, set()


def _log_rows(spark: SparkSession, table: str, schema: T.StructType, snapshot: str | None, files: list[str]) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    parts = [] if snapshot is None else [f"{snapshot}/state"]
    parts += [f"{table.rstrip('/')}/{f}" for f in files]
    return spark.read.schema(full).parquet(*parts) if parts else spark.createDataFrame([], full)


def read_changelog(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Change-log rows to reduce: the newest snapshot and every log file it does not cover.

    Which files a snapshot covers is written down by name, so a batch is read
    whatever its id and whenever it arrived. An empty frame if nothing was
    written.
    """
    snapshot, covered = _latest_snapshot(spark, table)
    return _log_rows(spark, table, schema, snapshot, [f for f in entries(spark, table) if f not in covered])


def compact_changelog(spark: SparkSession, table: str, schema: T.StructType, reduce: Callable[[DataFrame], DataFrame]) -> int | None:
    """Store the reduced change log as a snapshot that later reads start from.

    The files are listed once; ``reduce`` sees exactly their rows, and the
    snapshot covers exactly them. It keeps the log's columns, the batch id
    included where later reductions compare it. Nothing is deleted or
    overwritten. Returns the number of files covered, or None for an empty log.
    """
    files = entries(spark, table)
    if not files:
        return None
    snapshot, covered = _latest_snapshot(spark, table)
    state = reduce(_log_rows(spark, table, schema, snapshot, [f for f in files if f not in covered]))
    if BATCH_COLUMN not in state.columns:
        state = state.withColumn(BATCH_COLUMN, F.lit(0).cast("long"))
    folder = f"{snapshot_folder(table)}/{len(entries(spark, snapshot_folder(table))):010d}.{uuid.uuid4().hex[:12]}"
    spark.createDataFrame([(f,) for f in files], "value string").write.text(f"{folder}/files")
    state.write.parquet(f"{folder}/state")
    return len(files)


def run_to_completion(query: StreamingQuery) -> None:
    """Block until an available-now query has processed everything, raising its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
