"""Fastest travel times between all stations over the observed running times.

Paths are joined end to end: after each round the table holds the fastest way of
up to twice as many links as before, so a line of n links takes log2(n) rounds.
Stations are dealt into blocks. For each pair of blocks one task holds the ways
that leave the first and those that reach the second, and keeps only the fastest
meeting of each pair of stations, so the many ways to meet are never written as
rows. Routes are put together only for the ways that win.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.plans.arrival_stats import segment_run_times
from zonecast.session import durable

PAIR = ["from_station", "to_station"]
#: A way must be faster by more than this share to replace another, so rounding ends no round late.
LEAST_GAIN = 1e-12
#: Stations in a block, about.
BLOCK = 200


def fastest_links(log: DataFrame) -> DataFrame:
    """(from_station, to_station, time_s): the fastest mean running time among the lines and directions of each link."""
    return segment_run_times(log).groupBy(*PAIR).agg(F.min("mean_s").alias("time_s"))


def _fastest_meetings(first: pd.DataFrame, then: pd.DataFrame) -> pd.DataFrame:
    """(from_station, to_station, time_s, via): the fastest pair of ways that meet, for stations of two blocks."""
    starts, ends = pd.Index(first["from_station"].unique()), pd.Index(then["to_station"].unique())
    middle = pd.Index(first["to_station"].unique()).intersection(then["from_station"].unique())
    out, back = np.full((len(middle), len(starts)), np.inf), np.full((len(middle), len(ends)), np.inf)
    for times, ways, meets, other, side in ((out, first, "to_station", "from_station", starts), (back, then, "from_station", "to_station", ends)):
        at = middle.get_indexer(ways[meets])
        times[at[at >= 0], side.get_indexer(ways[other])[at >= 0]] = ways["time_s"].to_numpy()[at >= 0]
    best, via = np.full((len(starts), len(ends)), np.inf), np.zeros((len(starts), len(ends)), int)
    for k in range(len(middle)):
        time = out[k][:, None] + back[k]
        faster = time < best
        best[faster], via[faster] = time[faster], k
    a, b = np.nonzero(np.isfinite(best) & (starts.to_numpy()[:, None] != ends.to_numpy()))
    return pd.DataFrame({"from_station": starts[a], "to_station": ends[b], "time_s": best[a, b], "via": middle[via[a, b]]})


def all_fastest(links: DataFrame, block: int = BLOCK) -> DataFrame:
    """(from_station, to_station, time_s, route) for every ordered pair of different stations that ``links`` join."""
    ways = durable(links.where(F.col("from_station") != F.col("to_station")).withColumn("route", F.array(*PAIR)))
    blocks = 1 + ways.select(F.explode(F.array(*PAIR))).distinct().count() // block
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def block_of(station: str):
        return F.pmod(F.xxhash64(station), F.lit(blocks)).cast("int")

    fresh = ways
    while not fresh.isEmpty():
        times = ways.select(*PAIR, "time_s")
        first = times.select("*", block_of("from_station").alias("rows"), every.alias("columns")).groupBy("rows", "columns")
        then = times.select("*", every.alias("rows"), block_of("to_station").alias("columns")).groupBy("rows", "columns")
        met = first.cogroup(then).applyInPandas(_fastest_meetings, "from_station string, to_station string, time_s double, via string")
        known = ways.select(*PAIR, F.col("time_s").alias("old"))
        faster = (met.join(known, PAIR, "left").where(F.col("old").isNull() | (F.col("time_s") < F.col("old") * (1 - LEAST_GAIN)))
                  .select(*PAIR, "time_s", "via"))
        first = ways.select("from_station", F.col("to_station").alias("via"), F.col("route").alias("first"))
        then = ways.select(F.col("from_station").alias("via"), "to_station", F.col("route").alias("then"))
        fresh = durable(faster.join(first, ["from_station", "via"]).join(then, ["via", "to_station"])
                        .select(*PAIR, "time_s", F.concat("first", F.slice("then", 2, F.size("then"))).alias("route")))
        ways = durable(ways.join(fresh, PAIR, "left_anti").unionByName(fresh))
    return ways


def station_travel_times(log: DataFrame) -> DataFrame:
    """Fastest observed travel time from every station to every other, across all lines, with the route.

    A link counts only in the direction in which trains were seen; changing
    trains costs nothing.
    """
    return all_fastest(fastest_links(log))
