"""Publication jobs: build the products, then overwrite their outputs.

``full_refresh`` builds the profile, boundary and arrival products and
materialises all three (reliable checkpoints in the cluster's checkpoint
folder) before writing any, so a failure in one build (say, a malformed WKT)
leaves every previous output in place. ``arrivals_only_refresh`` reads only the
arrival log and rewrites only the arrivals output.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.plans import arrivals as A
from zonecast.plans import boundary as B
from zonecast.plans import profile as P
from zonecast.session import durable
from zonecast.sources import json_sink as S

REPORT_SCHEMA = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("items", T.LongType()),
    T.StructField("detail", T.LongType()),
    T.StructField("bytes", T.LongType()),
])
PRODUCTS = ("profile", "boundary", "arrivals")


def profile_lines(facts: DataFrame, dim: DataFrame, generated: str | None = None) -> DataFrame:
    head = P.profile_header(facts, generated).select(
        S.json_text(F.struct("generated", F.array("range_start", "range_end").alias("range"), "days")).alias("value"),
        F.col("days").alias("detail"))
    zones = P.zone_record(P.zone_hour_profile(facts, dim)).select(
        F.col("code").alias("sort_key"),
        S.json_text(F.struct(F.col("code"), F.col("record.*"))).alias("value"),
        F.lit(0).cast("bigint").alias("detail"))
    return S.lines(head, zones)


def boundary_lines(boundaries: DataFrame) -> DataFrame:
    spark = boundaries.sparkSession
    head = spark.range(1).select(F.lit('{"type":"FeatureCollection"}').alias("value"),
                                 F.lit(0).cast("bigint").alias("detail"))
    feats = B.feature_json(B.boundary_layer(boundaries)).select(
        F.col("position").alias("sort_key"), F.col("feature").alias("value"), F.lit(0).cast("bigint").alias("detail"))
    return S.lines(head, feats)


def arrival_lines(log: DataFrame, t: str | datetime = A.DEFAULT_T, source: str = A.SOURCE_LABEL) -> DataFrame:
    # One run's rows: stored once, so that header and stations do not read the log again.
    entries = durable(A.station_entries(A.arrival_board(log, t)))
    head = (entries.agg(A.snapshot_minute(F.max("received"), t).alias("snapshot_kst"))
            .select(S.json_text(F.struct(F.lit(source).alias("source"), "snapshot_kst")).alias("value"), F.lit(0).cast("bigint").alias("detail")))
    st = entries.select(
        F.struct("station_rank", "station").alias("sort_key"),
        S.json_text(F.struct(F.col("station").alias("name"), "received", "arrivals")).alias("value"),
        F.size("arrivals").cast("bigint").alias("detail"))
    return S.lines(head, st)


def _materialise(lines: DataFrame) -> DataFrame:
    """Sort the lines for publication and store them (reliable checkpoint)."""
    return durable(S.in_order(lines))


def _publish(spark: SparkSession, built: dict[str, DataFrame], out_dir: str) -> DataFrame:
    rows = []
    for product, lines_df in built.items():
        w = S.write_lines(lines_df, f"{out_dir.rstrip('/')}/{product}", ordered=True)
        rows.append((product, w.items, w.detail if product != "boundary" else 0, w.bytes))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def full_refresh(spark: SparkSession, facts: DataFrame, dim: DataFrame, boundaries: DataFrame, log: DataFrame,
                 out_dir: str, t: str | datetime = A.DEFAULT_T, generated: str | None = None) -> DataFrame:
    """Build all three products, then overwrite each output; report per product.

    items = zones, features or stations; detail = data days, 0, or trains;
    bytes = size of the lines written.
    """
    built = {
        "profile": _materialise(profile_lines(facts, dim, generated)),
        "boundary": _materialise(boundary_lines(boundaries)),
        "arrivals": _materialise(arrival_lines(log, t)),
    }
    return _publish(spark, built, out_dir)


def arrivals_only_refresh(spark: SparkSession, log: DataFrame, out_dir: str,
                          t: str | datetime = A.DEFAULT_T) -> DataFrame:
    """Rewrite only the arrivals output; the other products stay untouched."""
    return _publish(spark, {"arrivals": _materialise(arrival_lines(log, t))}, out_dir)


PUBLISHED_SCHEMA = ("product string, file string, items long, detail long, range_start string, range_end string, "
                    "snapshot_kst string, bytes long")


def documents(facts: DataFrame, dim: DataFrame, boundaries: DataFrame, log: DataFrame, t: str | datetime = A.DEFAULT_T,
              generated: str | None = None) -> DataFrame:
    """Each product as one JSON object (``value``), with the figures of the export summary."""
    none = F.lit(None).cast("string")
    profile = P.profile_document(facts, dim, generated)
    board = A.arrival_board_document(log, t)
    trains = F.aggregate("stations", F.lit(0), lambda n, s: n + F.size(s["arrivals"]))
    parts = {
        "profile": profile.select(F.size("dongs").alias("items"), F.col("days").alias("detail"), F.col("range")[0].alias("range_start"),
                                  F.col("range")[1].alias("range_end"), none.alias("snapshot_kst"), S.json_text(F.struct("*")).alias("value")),
        "boundary": B.layer_text(boundaries).select("items", F.lit(0), none, none, none,
                                                    F.concat(F.lit('{"type":"FeatureCollection","features":'), "features", F.lit("}"))),
        "arrivals": board.select(F.size("stations"), trains, none, none, "snapshot_kst", S.json_text(F.struct("*"))),
    }
    return reduce(DataFrame.union, [df.select(F.lit(p).alias("product"), "*") for p, df in parts.items()])


def publish_dashboard(spark: SparkSession, facts: DataFrame, dim: DataFrame, boundaries: DataFrame, log: DataFrame, out_dir: str,
                      t: str | datetime = A.DEFAULT_T, generated: str | None = None) -> DataFrame:
    """Write profile.json, boundary.json and arrivals.json, each one valid JSON document, and return the export summary.

    All three are built and stored before any file is replaced, so an unusable
    shape leaves the previous files as they are. For outputs too large for one
    document use :func:`full_refresh`. The summary has one row per product and
    one with the total size.
    """
    built = durable(documents(facts, dim, boundaries, log, t, generated))
    rows = []
    for r in built.drop("value").collect():
        file = f"{r['product']}.json"
        size = S.write_document(built.where(F.col("product") == r["product"]).select("value"), f"{out_dir.rstrip('/')}/{file}")
        rows.append((r["product"], file, r["items"], r["detail"], r["range_start"], r["range_end"], r["snapshot_kst"], size))
    rows.append(("total", None, None, None, None, None, None, sum(r[-1] for r in rows)))
    return spark.createDataFrame(rows, PUBLISHED_SCHEMA)
