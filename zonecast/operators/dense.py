"""Dense fixed-length arrays from sparse (key, slot) rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _slot_picker(src: str, fill: Column | None):
    def pick(i: Column) -> Column:
        v = F.try_element_at(F.col("_zc_m"), i)[src]
        return v if fill is None else F.coalesce(v, fill)
    return pick


def dense_slots(df: DataFrame, keys: Sequence[str], slot: str, fields: dict[str, tuple[str, Column | None]],
                slots: int = 24) -> DataFrame:
    """Pivot rows of (keys, slot, values) into one array per field and key.

    ``fields`` maps an output name to (input column, fill value for an empty
    slot). Each key gathers at most ``slots`` entries, so the per-group list is
    bounded whatever the data size.
    """
    cells = F.struct(*[F.col(src).alias(src) for src, _ in fields.values()])
    grouped = df.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct(F.col(slot), cells))).alias("_zc_m"))
    idx = F.sequence(F.lit(0), F.lit(slots - 1))
    out = []
    for name, (src, fill) in fields.items():
        out.append(F.transform(idx, _slot_picker(src, fill)).alias(name))
    return grouped.select(*keys, *out)
