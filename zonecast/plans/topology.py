"""Zone borders stored once: the map layer cut into arcs that neighbours share.

A segment joins two consecutive points of a ring, in either direction. A point
is an end if other than two segments meet there, or if the two belong to different
features. An arc is a chain of segments from end to end. Between two ends every
ring that has one segment of an arc has all of it, so rings are cut where they
lie: the only shuffles are by segment, by point and by arc, and no border is
ever walked from one row to the next. A ring without ends starts at its smallest
point. Of an arc's two directions the smaller list of points names it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.operators.ordering import with_global_position
from zonecast.plans.boundary import boundary_layer
from zonecast.session import durable
from zonecast.sources.runs import newest_run, start_run

RING = ["position", "polygon", "ring"]
AREAS = {"Polygon": "array<array<array<double>>>", "MultiPolygon": "array<array<array<array<double>>>>"}


def rings(layer: DataFrame) -> DataFrame:
    """(position, code, polygon, ring, points): every ring of the layer's areas, each place once in a row and not closed."""
    def polygons(kind: str) -> Column:
        parsed = F.from_json("coordinates", AREAS[kind])
        return F.array(parsed) if kind == "Polygon" else parsed

    areas = layer.where(F.col("geometry_type").isin(*AREAS)).select(
        "position", "code", F.posexplode(F.when(F.col("geometry_type") == "Polygon", polygons("Polygon")).otherwise(polygons("MultiPolygon")))
        .alias("polygon", "rings"))
    points = F.transform("points", lambda p: F.array(p[0] + 0.0, p[1] + 0.0))  # no negative zeros
    moved = F.filter("points", lambda p, i: (i == 0) | (p != F.get("points", i - 1)))
    opened = F.when((F.size("points") > 1) & (F.get("points", F.lit(0)) == F.element_at("points", -1)), F.slice("points", 1, F.size("points") - 1)).otherwise(F.col("points"))
    return (areas.select("position", "code", "polygon", F.posexplode("rings").alias("ring", "points"))
            .withColumn("points", points).withColumn("points", moved).withColumn("points", opened))


def _ends(ringed: DataFrame) -> DataFrame:
    """Points at which arcs end."""
    following = F.transform("points", lambda p, i: F.array(p, F.get("points", F.pmod(i + 1, F.size("points")))))
    segments = (ringed.where(F.size("points") > 1).select("position", F.explode(following).alias("s"))
                .select("position", F.array_sort("s").alias("segment"))
                .groupBy("segment").agg(F.sort_array(F.collect_set("position")).alias("users")))
    return (segments.select(F.explode("segment").alias("point"), "users").groupBy("point")
            .agg(((F.count("*") != 2) | (F.min("users") != F.max("users"))).alias("end")).where("end").select("point"))


def ring_arcs(ringed: DataFrame) -> DataFrame:
    """(position, code, polygon, ring, place, points, reversed): the arcs of each ring in order.

    ``points`` is the arc as stored; ``reversed`` says that the ring walks it from its last point to its first.
    """
    walked = ringed.where(F.size("points") > 1).select(*RING, "code", F.posexplode("points").alias("i", "point"))
    marked = walked.join(_ends(ringed).withColumn("end", F.lit(True)), "point", "left")
    whole = marked.groupBy(*RING, "code").agg(F.sort_array(F.collect_list(F.struct("i", "point", "end"))).alias("all"),
                                              F.min("point").alias("least"), F.count("end").alias("ends"), F.count("*").alias("n"))
    at_cut = F.filter("all", lambda p: F.when(F.col("ends") > 0, p["end"].isNotNull()).otherwise(p["point"] == F.col("least")))
    cut = whole.withColumns({"cuts": F.transform(at_cut, lambda p: p["i"]), "twice": F.transform(F.concat("all", "all"), lambda p: p["point"])})

    def piece(start: Column, k: Column) -> Column:
        end = F.coalesce(F.get("cuts", k + 1), F.get("cuts", F.lit(0)) + F.col("n"))
        return F.slice("twice", start + 1, (end - start + 1).cast("int"))

    pieces = cut.select(*RING, "code", F.posexplode(F.transform("cuts", piece)).alias("place", "walk"))
    return pieces.select(*RING, "code", "place", F.least("walk", F.reverse("walk")).alias("points"), (F.reverse("walk") < F.col("walk")).alias("reversed"))


def arcs(walked: DataFrame) -> DataFrame:
    """(points, positions, codes): each arc once, with the features and zones on its sides."""
    return walked.groupBy("points").agg(F.sort_array(F.collect_set("position")).alias("positions"), F.sort_array(F.collect_set("code")).alias("codes"))


def publish_topology(spark: SparkSession, boundaries: DataFrame, target: str) -> DataFrame:
    """Write the map layer as ``arcs`` and ``rings`` in a new run of ``target`` and return its arcs.

    ``arcs`` holds each arc once under a number; ``rings`` holds for each ring the
    numbers of its arcs in order, each with whether it is walked in reverse. A
    shape that the map layer refuses fails the job before anything is written.
    Rings that shrink to one point when rounded have no arcs.
    """
    ringed = durable(rings(boundary_layer(boundaries)))
    walked = durable(ring_arcs(ringed))
    numbered = with_global_position(arcs(walked), ["points"], "arc")
    run = start_run(spark, target)
    numbered.select("arc", "points", "positions", "codes").write.parquet(f"{run}/arcs")
    numbers = spark.read.parquet(f"{run}/arcs").select("arc", "points")
    listed = F.transform(F.sort_array(F.collect_list(F.struct("place", "arc", "reversed"))), lambda x: F.struct(x["arc"].alias("arc"), x["reversed"].alias("reversed")))
    of_rings = walked.join(numbers, "points").groupBy(*RING).agg(listed.alias("arcs"))
    ringed.select(*RING, "code").join(of_rings, RING, "left").write.parquet(f"{run}/rings")
    return read_arcs(spark, target)


def read_arcs(spark: SparkSession, target: str) -> DataFrame:
    """(points, positions, codes) of the newest published topology."""
    return spark.read.parquet(f"{newest_run(spark, target, 'rings')}/arcs").select("points", "positions", "codes")


def read_rings(spark: SparkSession, target: str) -> DataFrame:
    """(position, polygon, ring, code, points): the rings of the newest published topology, put together from its arcs.

    A ring is closed again and starts at an end of one of its arcs.
    """
    run = newest_run(spark, target, "rings")
    used = spark.read.parquet(f"{run}/rings").select(*RING, "code", F.posexplode("arcs").alias("place", "use"))
    walked = used.join(spark.read.parquet(f"{run}/arcs").select("arc", "points"), F.col("use.arc") == F.col("arc"))
    walk = F.when(F.col("use.reversed"), F.reverse("points")).otherwise(F.col("points"))
    parts = F.sort_array(F.collect_list(F.struct("place", walk.alias("walk"))))
    joined = F.flatten(F.transform(parts, lambda p, i: F.when(i == 0, p["walk"]).otherwise(F.slice(p["walk"], 2, F.size(p["walk"])))))
    return walked.groupBy(*RING, "code").agg(joined.alias("points"))
