"""Declared schemas of the four input tables and name-bound readers.

A table is addressed by a *location* plus a table name. A location that looks
like a path (contains ``/`` or a URI scheme) is a folder holding
``<name>.parquet``; anything else is a catalog namespace such as
``catalog.schema`` and the table is read with ``spark.read.table``.

Columns are bound by name, never by position. A declared column missing from the
source fails the read; types are cast to the declared ones (ANSI casts, so an
uncastable value fails the job). When the source already has the declared types
the casts are no-ops that Catalyst removes, so projections and filters still
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Hourly zone facts: one row per zone and clock hour as loaded.
HOURLY_FACTS = T.StructType([
    T.StructField("admin_dong_code", T.StringType()),
    T.StructField("hour_at", T.TimestampNTZType()),
    T.StructField("bus_congestion_avg", T.DoubleType()),
    T.StructField("subway_wait_avg_s", T.DoubleType()),
    T.StructField("parking_occupancy_avg", T.DoubleType()),
    T.StructField("bus_obs_cnt", T.LongType()),
    T.StructField("subway_obs_cnt", T.LongType()),
    T.StructField("parking_obs_cnt", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# Zone dimension: code -> name and district (not unique per code).
ZONE_DIMENSION = T.StructType([
    T.StructField("admin_dong_code", T.StringType()),
    T.StructField("admin_dong", T.StringType()),
    T.StructField("gu", T.StringType()),
])

# Zone shapes as WKT, longitude then latitude.
BOUNDARIES = T.StructType([
    T.StructField("admin_dong_code", T.StringType()),
    T.StructField("dong", T.StringType()),
    T.StructField("sigungu", T.StringType()),
    T.StructField("boundary_wkt", T.StringType()),
])

# Polled subway arrival log: one row per approaching train per poll.
ARRIVAL_LOG = T.StructType([
    T.StructField("dag_run_id", T.StringType()),
    T.StructField("event_at", T.TimestampNTZType()),
    T.StructField("statn_nm", T.StringType()),
    T.StructField("subway_id", T.StringType()),
    T.StructField("train_line_nm", T.StringType()),
    T.StructField("updn_line", T.StringType()),
    T.StructField("barvl_dt_sec", T.IntegerType()),
    T.StructField("arvl_msg2", T.StringType()),
    T.StructField("terminal_statn_nm", T.StringType()),
    T.StructField("is_last_train", T.BooleanType()),
    T.StructField("btrain_no", T.StringType()),
    T.StructField("arvl_cd", T.IntegerType()),
    T.StructField("recptn_dt", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

TABLE_NAMES = {
    "hourly_facts": "transit_dong_hourly",
    "zone_dimension": "admin_dong",
    "boundaries": "admin_dong_boundary",
    "arrival_log": "subway_arrival",
}


def _is_path(location: str) -> bool:
    return "/" in location or "://" in location or location.startswith("file:")


def table_location(location: str, name: str) -> str:
    """Path (or qualified name) of table ``name`` under ``location``."""
    if _is_path(location):
        return f"{location.rstrip('/')}/{name}.parquet"
    return f"{location}.{name}"


# Layout column of an arrival log written by the ingest jobs: the run's date as
# embedded in its run id. Kept on read when present, so joins on it can prune.
RUN_DAY = "run_day"


def bind_schema(df: DataFrame, schema: T.StructType, what: str = "table",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types.

    Columns named in ``keep`` (such as a partition column) follow when present.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"{what} lacks declared column(s): {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        src = df[present[f.name.lower()]]
        dtype = dict((x.name.lower(), x.dataType) for x in df.schema.fields)[f.name.lower()]
        cols.append((src if dtype == f.dataType else src.cast(f.dataType)).alias(f.name))
    cols += [df[present[k.lower()]].alias(k) for k in keep if k.lower() in present]
    return df.select(*cols)


def read_declared(spark: SparkSession, location: str, name: str, schema: T.StructType,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Read table ``name`` from ``location`` bound by name to ``schema``."""
    if _is_path(location):
        raw = spark.read.parquet(table_location(location, name))
    else:
        raw = spark.read.table(table_location(location, name))
    return bind_schema(raw, schema, name, keep)


def read_hourly_facts(spark: SparkSession, location: str, name: str = TABLE_NAMES["hourly_facts"]) -> DataFrame:
    return read_declared(spark, location, name, HOURLY_FACTS)


def read_zone_dimension(spark: SparkSession, location: str, name: str = TABLE_NAMES["zone_dimension"]) -> DataFrame:
    return read_declared(spark, location, name, ZONE_DIMENSION)


def read_boundaries(spark: SparkSession, location: str, name: str = TABLE_NAMES["boundaries"]) -> DataFrame:
    return read_declared(spark, location, name, BOUNDARIES)


def read_arrival_log(spark: SparkSession, location: str, name: str = TABLE_NAMES["arrival_log"],
                     layout: bool = False) -> DataFrame:
    """The arrival log; with ``layout``, a ``run_day`` partition column is kept when present."""
    return read_declared(spark, location, name, ARRIVAL_LOG, keep=(RUN_DAY,) if layout else ())
