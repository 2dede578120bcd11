"""Zones that the map layer and the zone dimension know under different codes.

Entries are compared by the two-letter pairs of district and name. To be alike
enough, two sets must share one of their rarest pairs, so entries meet only over
those: a pair that most names have never brings all of them together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.text import nfc
from zonecast.plans.profile import zone_dimension_dedup


def letter_pairs(gu: Column, name: Column) -> Column:
    """Distinct two-character parts of district and name; case, white space and Unicode form don't matter."""
    text = F.regexp_replace(F.lower(nfc(F.concat(F.coalesce(gu, F.lit("")), F.coalesce(name, F.lit(""))))), r"[\s\p{Z}\x{85}\x1c-\x1f]+", "")
    places = F.when(F.char_length(text) > 1, F.sequence(F.lit(1), F.char_length(text) - 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(places, lambda i: F.substr(text, i, F.lit(2))))


def alike(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """Pairs of rows of ``left`` and ``right`` whose sets ``pairs`` have a Jaccard similarity of at least ``least``.

    Returns the structs ``left`` and ``right`` and their ``similarity``. An empty set is like nothing.
    """
    both = left.select("pairs").unionByName(right.select("pairs"))
    rarity = both.select(F.explode("pairs").alias("pair")).groupBy("pair").count()

    def by_rare_pairs(df: DataFrame, name: str) -> DataFrame:
        """Each row once for each of its rarest pairs: so many that sets alike enough share one."""
        ordered = (df.select(F.struct(*df.columns).alias(name), F.explode("pairs").alias("pair")).join(rarity, "pair")
                   .groupBy(name).agg(F.sort_array(F.collect_list(F.struct("count", "pair"))).alias("order")))
        enough = (F.size("order") - F.ceil(F.size("order") * least - 1e-9) + 1).cast("int")
        return ordered.select(name, F.explode(F.slice("order", F.lit(1), enough)).alias("rare")).select(name, F.col("rare.pair").alias("pair"))

    met = by_rare_pairs(left, "left").join(by_rare_pairs(right, "right"), "pair").select("left", "right").distinct()
    shared = F.size(F.array_intersect("left.pairs", "right.pairs"))
    return met.withColumn("similarity", shared / (F.size("left.pairs") + F.size("right.pairs") - shared)).where(F.col("similarity") >= least)


def zone_code_matches(dim: DataFrame, boundaries: DataFrame, least: float = 0.6) -> DataFrame:
    """Map entries and dimension entries that likely mean the same zone, though neither source knows the other's code.

    One row for each map entry and dimension entry with a similarity of at least
    ``least``: (map_code, map_name, map_gu, code, name, gu, similarity).
    """
    zones = zone_dimension_dedup(dim).select("code", "name", "gu")
    entries = boundaries.where(F.col("admin_dong_code").isNotNull()).select(
        F.col("admin_dong_code").alias("map_code"), F.col("dong").alias("map_name"), F.col("sigungu").alias("map_gu")).distinct()
    unknown = entries.join(zones, F.col("map_code") == F.col("code"), "left_anti").withColumn("pairs", letter_pairs(F.col("map_gu"), F.col("map_name")))
    unmapped = zones.join(entries, F.col("map_code") == F.col("code"), "left_anti").withColumn("pairs", letter_pairs(F.col("gu"), F.col("name")))
    return alike(unknown, unmapped, least).select("left.map_code", "left.map_name", "left.map_gu", "right.code", "right.name", "right.gu", "similarity")
