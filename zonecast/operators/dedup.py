"""Exact de-duplication and latest-row-per-key selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_distinct(df: DataFrame) -> DataFrame:
    """Each distinct row once.

    Exact repeats are rare (a replayed poll), so a map-side combine would hash
    every row to remove almost nothing. Rows are instead hash-partitioned on the
    whole row (no key can be hot: the key is the row) and de-duplicated in
    parallel after that single shuffle.
    """
    return df.repartition(*[F.col(c) for c in df.columns]).dropDuplicates()


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Per key, the row greatest by ``order`` (struct ordering: nulls lowest).

    A ``max`` of a struct is a partial aggregate, so a key holding a large share
    of the rows is reduced map-side before the shuffle. Among rows equal on
    ``order`` the greatest by all remaining columns wins, which makes the choice
    deterministic and lets exact repeats collapse.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_zc_o{i}") for i, o in enumerate(order_cols)],
                      *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_zc_best"))
    return best.select(*keys, *[F.col("_zc_best")[c].alias(c) for c in rest]).select(*df.columns)


def row_counts(df: DataFrame, name: str = "n") -> DataFrame:
    """Each distinct row once with the number of times it occurs.

    Shuffled on the whole row first, for the same reason as
    :func:`exact_distinct`: repeats are rare, so a map-side combine saves little.
    """
    cols = [F.col(c) for c in df.columns]
    return df.repartition(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias(name))
