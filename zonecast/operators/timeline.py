"""What follows what on each key's timeline, when only short gaps matter.

The time axis is cut into slices, and every (key, slice) is ordered by itself.
What lies further apart than the longest gap of interest needs no comparison, so
a slice has to know only its neighbour: a busy key is spread over as many tasks
as it has slices, and nothing is stored or sorted globally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.timefmt import epoch_micros

_SLICE, _GUEST = "_zc_slice", "_zc_guest"


def _slice(time_col: str, seconds: float) -> Column:
    return F.floor(epoch_micros(time_col) / (seconds * 1_000_000))


def with_next(df: DataFrame, group: Sequence[str], order: Sequence[str], within_seconds: float, name: str = "next") -> DataFrame:
    """``df`` with a struct of the ``order`` columns of the row that follows in its group, and ``gap_s`` between them.

    ``order`` starts with a wall-clock time. A row whose follower is more than
    ``within_seconds`` away, or that has none, is left out. Nulls in ``group``
    are values of their own; rows without a time have no place and are left out.
    """
    time_col = order[0]
    row = F.struct(*order)
    sliced = df.where(F.col(time_col).isNotNull()).withColumn(_SLICE, _slice(time_col, within_seconds))
    # The first row of each slice also visits the slice before it.
    heads = (sliced.groupBy(*group, _SLICE).agg(F.min(row).alias("_zc_head"))
             .select(*group, (F.col(_SLICE) - 1).alias(_SLICE), F.col("_zc_head.*"), F.lit(True).alias(_GUEST)))
    both = sliced.withColumn(_GUEST, F.lit(False)).unionByName(heads, allowMissingColumns=True)
    w = Window.partitionBy(*group, _SLICE).orderBy(*order, _GUEST)
    out = both.withColumn(name, F.lead(row).over(w)).where(~F.col(_GUEST) & F.col(name).isNotNull())
    gap = F.expr(f"timestampdiff(MICROSECOND, `{time_col}`, `{name}`.`{time_col}`)") / 1_000_000.0
    return out.withColumn("gap_s", gap).where(F.col("gap_s") <= within_seconds).drop(_SLICE, _GUEST)


def sessions(df: DataFrame, group: Sequence[str], time_col: str, gap_seconds: float, distinct: str, slice_seconds: float = 3600.0,
             repeats: bool = True) -> DataFrame:
    """Sessions of each group: a new one starts after more than ``gap_seconds`` without a row.

    One row per session: the group, ``start``, ``end``, ``rows`` and the number
    of ``distinct`` non-null values of that column. Each slice is reduced to the
    pieces of sessions in it, a row for each value; pieces, at most a few for each slice, are then
    joined along the group. Without ``repeats``, rows equal in all columns of ``df`` count once.
    """
    sliced = df.where(F.col(time_col).isNotNull()).withColumn(_SLICE, _slice(time_col, slice_seconds))
    if not repeats:  # equal rows share a slice, so they meet where its rows are needed anyway
        sliced = sliced.repartition(*group, _SLICE).dropDuplicates()

    def number(frame: DataFrame, keys: list[str], start: str, before: str, name: str) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(start)
        apart = F.expr(f"timestampdiff(MICROSECOND, _zc_before, `{start}`)") > gap_seconds * 1_000_000
        return (frame.withColumn("_zc_before", F.lag(before).over(w))
                .withColumn(name, F.count(F.when(F.col("_zc_before").isNull() | apart, 1)).over(w)).drop("_zc_before"))

    piece = Window.partitionBy(*group, _SLICE, "_zc_piece")
    pieces = (number(sliced, [*group, _SLICE], time_col, time_col, "_zc_piece").groupBy(*group, _SLICE, "_zc_piece", F.col(distinct).alias("_zc_value"))
              .agg(F.min(time_col).alias("start"), F.max(time_col).alias("end"), F.count(F.lit(1)).alias("rows"))
              .withColumns({"start": F.min("start").over(piece), "end": F.max("end").over(piece)}))
    return (number(pieces, list(group), "start", "end", "_zc_session").groupBy(*group, "_zc_session")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("rows").alias("rows"), F.count_distinct("_zc_value").alias("distinct"))
            .drop("_zc_session"))
