"""Global order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
``with_global_position`` instead range-partitions on the sort key (Spark samples
the key to balance partitions, so a hot key is split across tasks), numbers rows
inside each partition in sort order, and adds each partition's offset. The
offsets table has one row per partition, so broadcasting it is bounded by the
partition count, not by the data.

The partition id and local index are stored by a reliable checkpoint before the
offsets are computed. Range bounds come from sampling seeded per shuffle, so two
evaluations of the same range repartition may cut the data differently; reading
both the counts and the rows from one checkpoint keeps them consistent, also
when a lost executor forces recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.session import durable

_PID, _LOCAL, _OFF = "_zc_pid", "_zc_local", "_zc_off"


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _ranged(df: DataFrame, keys: list[Column], partitions: int | None) -> DataFrame:
    """Range-partition and sort on ``keys``.

    Without an explicit count, adaptive execution may merge neighbouring small
    ranges (the shuffle-partition setting is the upper bound); the merged slices
    are still in key order, and their ids are stored before use.
    """
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)


def _stored(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the session's checkpoint folder."""
    return durable(df)


def with_global_position(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Add a 1-based, gap-free position in ``order`` (ties in arbitrary order)."""
    keys = _cols(order)
    tagged = (_ranged(df, keys, partitions)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_LOCAL, F.monotonically_increasing_id()))
    # monotonically_increasing_id = (partition id << 33) + row index in the partition
    tagged = _stored(tagged.withColumn(_LOCAL, F.col(_LOCAL) - F.shiftleft(F.col(_PID).cast("long"), 33)))
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_zc_n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("_zc_n").over(before), F.lit(0)).alias(_OFF))
    out = tagged.join(F.broadcast(offsets), _PID)
    return out.withColumn(name, F.col(_OFF) + F.col(_LOCAL) + 1).drop(_PID, _LOCAL, _OFF)


def successive_pairs(df: DataFrame, group: Sequence[str], order: str, value: str | None = None,
                     prev_name: str = "prev", next_name: str = "next") -> DataFrame:
    """Pairs of consecutive rows by ``order`` within each ``group`` (nulls form groups).

    Returns the group columns plus ``prev_name`` and ``next_name`` holding the
    ``value`` column (default: ``order``) of each consecutive pair. Built from a
    global position and an equi-join on position + 1, so no group is ever
    gathered into one task.
    """
    value = value or order
    base = df.select(*group, F.col(order).alias("_zc_o"), F.col(value).alias("_zc_v"))
    ranked = with_global_position(base, [*group, "_zc_o"], "_zc_pos")
    left = ranked.select(*[F.col(g).alias(f"_zc_l_{g}") for g in group],
                         F.col("_zc_v").alias(prev_name), (F.col("_zc_pos") + 1).alias("_zc_pos"))
    right = ranked.select(*group, F.col("_zc_v").alias(next_name), "_zc_pos")
    joined = left.join(right, "_zc_pos")
    same = F.lit(True)
    for g in group:
        same = same & F.col(f"_zc_l_{g}").eqNullSafe(F.col(g))
    return joined.where(same).select(*group, prev_name, next_name)


def with_running_sum(df: DataFrame, order: Sequence[Column | str], value: str, name: str,
                     partitions: int | None = None) -> DataFrame:
    """Add the inclusive running sum of ``value`` over the global ``order``.

    Rows are range-partitioned on the sort key, so every task holds a balanced
    slice even when one group dominates. Each slice is summed locally and
    shifted by the totals of the slices before it (one row per slice, so the
    broadcast is bounded by the partition count).
    """
    keys = _cols(order)
    tagged = _stored(_ranged(df, keys, partitions).withColumn(_PID, F.spark_partition_id()))
    local = Window.partitionBy(_PID).orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = tagged.withColumn(_LOCAL, F.sum(value).over(local))
    totals = tagged.groupBy(_PID).agg(F.sum(value).alias("_zc_t"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PID, F.coalesce(F.sum("_zc_t").over(before), F.lit(0)).alias(_OFF))
    out = summed.join(F.broadcast(offsets), _PID)
    return out.withColumn(name, F.col(_OFF) + F.col(_LOCAL)).drop(_PID, _LOCAL, _OFF)
