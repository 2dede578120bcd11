"""Estimated profile values for zones and hours without data, from the zones around them.

A value that is not known equals the mean of the zone's neighbours, whose values
may be estimates themselves. So each metric and hour of day is a system of linear
equations, one for each zone without a value. The map is cut into tiles. Each tile
replaces the zones whose neighbours all lie in it by their own equations, so only the
zones along its edge are left; then tiles twice as wide do the same, until
nothing is left. On the way back each tile fills in its zones from the values
found along its edge. The number of rounds grows with the logarithm of the map's width.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.plans.metrics import METRICS, zone_hour_aggregates
from zonecast.plans.parking import AXES, EARTH_KM, zone_places
from zonecast.session import durable

SYSTEM = ["hour", "metric"]
CELL = [*SYSTEM, "code"]
TILE = [f"t{a}" for a in AXES]
#: Side of the first tiles, in km.
TILE_KM = 15.0
#: An equation: the share of each unknown neighbour, what known values add, their share and their range.
EQUATION = "near array<string>, weight array<double>, part double, given double, low double, high double"
STATE = f"hour int, metric string, code string, {', '.join(f'{t} int' for t in TILE)}, {EQUATION}"


def zone_neighbours(places: DataFrame, within_km: float) -> DataFrame:
    """(code, near): zones whose places are at most ``within_km`` apart, each pair both ways round."""
    def cube(axis: str):
        return F.floor(F.col(axis) / within_km)

    asked = places
    for a in AXES:
        asked = asked.withColumn(f"c{a}", F.explode(F.array(*[cube(a) + i for i in (-1, 0, 1)])))
    around = places.select(F.col("code").alias("near"), *[cube(a).alias(f"c{a}") for a in AXES], *[F.col(a).alias(f"n{a}") for a in AXES])
    chord = F.sqrt(sum(((F.col(a) - F.col(f"n{a}")) * (F.col(a) - F.col(f"n{a}")) for a in AXES), F.lit(0.0)))
    distance = 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), chord / (2 * EARTH_KM)))
    return asked.join(around, [f"c{a}" for a in AXES]).where((F.col("code") != F.col("near")) & (distance <= within_km)).select("code", "near")


def _equations(cells: DataFrame, links: DataFrame) -> DataFrame:
    """One equation for each cell without a value that has neighbours."""
    around = cells.select(*SYSTEM, F.col("code").alias("near"), F.col("value").alias("known"))
    share = 1 / F.count("*")
    return (cells.where(F.col("value").isNull()).select(*CELL).join(links, "code").join(around, [*SYSTEM, "near"]).groupBy(*CELL)
            .agg(F.collect_list(F.when(F.col("known").isNull(), F.col("near"))).alias("near"), share.alias("share"),
                 F.coalesce(F.sum("known") * share, F.lit(0.0)).alias("part"), (F.count("known") * share).alias("given"),
                 F.min("known").alias("low"), F.max("known").alias("high"))
            .withColumn("weight", F.transform("near", lambda _: F.col("share"))).drop("share"))


def _tile_solved(rows: pa.Table, back: bool) -> pa.Table:
    """The equations of a tile's edge without its inner zones or, on the way back, the values of all its zones."""
    names = rows["code"].to_pylist()
    n, place = len(names), {c: i for i, c in enumerate(names)}
    part, given, low, high = (rows[c].to_numpy().astype(float) for c in ("part", "given", "low", "high"))
    found = rows["value"].to_numpy().astype(float) if back else np.full(n, np.nan)
    part, low, high = (np.where(np.isnan(found), v, found) for v in (part, low, high))
    given = np.where(np.isnan(found), given, 1.0)
    terms = []
    for i, (near, weight) in enumerate(zip(rows["near"].to_pylist(), rows["weight"].to_pylist(), strict=True)):
        if np.isnan(found[i]):
            for c, w in zip(near, weight, strict=True):
                if c not in place:
                    place[c] = len(names)
                    names.append(c)
                terms.append((i, place[c], w))
    shares, linked = np.zeros((n, len(names))), np.eye(len(names), dtype=bool)
    for i, j, w in terms:
        shares[i, j] = w
        linked[i, j] = linked[j, i] = True
    linked, outside = linked[:n, :n], linked[:n, n:].any(axis=1)
    stretch, before = np.arange(n), None  # zones that chains within the tile join have the same number
    while before is None or (stretch != before).any():
        before, stretch = stretch, np.where(linked, stretch, n).min(axis=1)
    least, most = np.full(n, np.inf), np.full(n, -np.inf)
    np.fmin.at(least, stretch, low)
    np.fmax.at(most, stretch, high)
    low, high = least[stretch], most[stretch]
    edge = np.zeros(n, bool) if back else outside
    tied = np.isin(stretch, stretch[edge]) | (low <= high)
    inner, kept = np.flatnonzero(tied & ~edge), np.flatnonzero(edge)
    beyond = np.concatenate([kept, np.arange(n, len(names))]) if not back else kept
    right = np.column_stack([shares[:, beyond], part, given])
    solved = np.linalg.solve(np.eye(len(inner)) - shares[np.ix_(inner, inner)], right[inner])
    if back:
        found[inner] = np.clip(solved[:, -2] / solved[:, -1], low[inner], high[inner])
        return rows.select(CELL).append_column("value", pa.array(found, from_pandas=True))
    terms = right[kept] + shares[np.ix_(kept, inner)] @ solved
    own = np.arange(len(kept))
    terms[own, own] = 0.0
    terms /= terms.sum(axis=1, keepdims=True) - terms[:, -2:-1]
    joined = np.column_stack([stretch[kept][:, None] == stretch[kept], shares[kept, n:] > 0])
    joined[own, own] = False
    near = [np.flatnonzero(j) for j in joined]
    same = rows.select([*CELL, *TILE]).take(pa.array(kept))
    return pa.table({**{c: same[c] for c in same.column_names},
                     "near": pa.array([[names[beyond[j]] for j in js] for js in near], pa.list_(pa.string())),
                     "weight": pa.array([np.maximum(t[js], 0.0).tolist() for t, js in zip(terms, near, strict=True)], pa.list_(pa.float64())),
                     "part": terms[:, -2], "given": terms[:, -1],
                     **{c: pa.array(np.where(low <= high, v, np.nan)[kept], from_pandas=True) for c, v in (("low", low), ("high", high))}})


def _edge_equations(rows: pa.Table) -> pa.Table:
    return _tile_solved(rows, back=False)


def _tile_values(rows: pa.Table) -> pa.Table:
    return _tile_solved(rows, back=True)


def fill_from_neighbours(cells: DataFrame, links: DataFrame, places: DataFrame | None = None, tile_km: float = TILE_KM) -> DataFrame:
    """(hour, metric, code, value) of the cells whose ``value`` is null and that a chain of ``links`` ties to a known one.

    ``cells`` has one row for each hour, metric and code; ``links`` (code, near) holds each pair both ways round.
    ``places`` (code, x, y, z) cuts the map into tiles of ``tile_km``; without it the whole map is one tile.
    """
    equations = _equations(cells, links)
    if places is None:
        tiled = equations.select("*", *[F.lit(0).alias(t) for t in TILE])
    else:
        least = places.agg(*[F.min(a).alias(a) for a in AXES]).first()
        tiles = places.select("code", *[F.floor((F.col(a) - F.lit(least[a])) / tile_km).cast("int").alias(t) for a, t in zip(AXES, TILE, strict=True)])
        tiled = equations.join(tiles, "code")

    def by_tile(rows: DataFrame, level: int):
        return rows.groupBy(*SYSTEM, *[F.shiftright(t, level).alias(f"{t}_") for t in TILE])

    names = [f.split()[0] for f in STATE.split(", ")]
    left, levels = durable(tiled.select(*names)), []
    while not left.isEmpty():
        levels.append(left)
        left = durable(by_tile(left, len(levels) - 1).applyInArrow(_edge_equations, STATE))
    values = cells.select(*CELL, F.col("value").cast("double")).limit(0)
    for level in reversed(range(len(levels))):
        values = by_tile(levels[level].join(values, CELL, "left"), level).applyInArrow(
            _tile_values, "hour int, metric string, code string, value double")
    return values.where(F.col("value").isNotNull())


def zone_profile_estimates(facts: DataFrame, boundaries: DataFrame, within_km: float = 1.5) -> DataFrame:
    """One row per zone with a shape, hour of day and metric: its day-average, or an estimate from the zones around it.

    Neighbours are zones whose places are at most ``within_km`` apart. ``value`` is
    null where no chain of neighbours leads to a known value; ``estimated`` is
    true unless the value is known.
    """
    places = durable(zone_places(boundaries))
    names = [n for n, _, _ in METRICS]
    value = F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.when(~F.isnan(n), F.col(n)).alias("value")) for n in names])).alias("v")
    known = zone_hour_aggregates(facts).select("code", "hour", value).select("code", "hour", "v.*").where(F.col("value").isNotNull())
    every = (places.select("code", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
             .select("code", "hour", F.explode(F.array(*map(F.lit, names))).alias("metric")))
    cells = durable(every.join(known, CELL, "left"))
    found = fill_from_neighbours(cells, durable(zone_neighbours(places, within_km)), places).withColumnRenamed("value", "estimate")
    return cells.join(found, CELL, "left").select("code", "hour", "metric", F.coalesce("value", "estimate").alias("value"),
                                                  F.col("value").isNull().alias("estimated"))
