"""Cut a corpus into shards of near-equal bytes by histogram sort.

Rows are ordered by a key made of a hash of the text and a hash of the id, so
equal texts stand together. The shard boundaries are found by counting exact
bytes below candidate keys: each round looks only inside the cells that hold a
wanted boundary and splits them further, until every boundary is within the
tolerance. Then the rows move once. A boundary falls between groups of equal
texts where that meets the tolerance and inside a group only where it must, so
a group larger than a shard is split.
"""

from __future__ import annotations

import bisect
from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.llm.frames import quoted, stored, without

#: Bytes that a row costs beside its text.
ROW_BYTES = 16
#: Key bits: the upper ones from the text, the lower ones from the id.
TEXT_BITS, ID_BITS = 38, 24
#: Bits of the key below the cells of each round.
ROUNDS = (50, 38, 24, 12, 0)
#: Slices of a shard that are numbered separately.
SLICES = 64
RESULT = ["size", "shard", "slot"]


def _key(text: Column, row_id: Column) -> Column:
    upper = F.xxhash64(text).bitwiseAND(F.lit((1 << TEXT_BITS) - 1))
    return F.shiftleft(upper, ID_BITS).bitwiseOR(F.xxhash64(row_id, F.lit(1)).bitwiseAND(F.lit((1 << ID_BITS) - 1)))


def splitters(keyed: DataFrame, shards: int, tolerance: float) -> list[int]:
    """The ``shards - 1`` keys at which a new shard begins.

    ``keyed`` has ``_key`` and ``_size``. A boundary is off its ideal place by
    at most ``tolerance`` of a shard, or by one row's bytes.
    """
    total = keyed.agg(F.sum("_size")).first()[0] or 0
    goals = {i: total * i / shards for i in range(1, shards)}
    found: dict[int, int] = {}
    below = {None: 0}  # bytes below each cell that is split in this round
    for bits in ROUNDS:
        cell = F.shiftright("_key", bits)
        rows = keyed if None in below else keyed.where(F.shiftright("_key", last).isin(list(below)))
        counted = sorted(rows.groupBy(cell.alias("cell")).agg(F.sum("_size").alias("bytes")).collect())
        parents: dict = {}
        for c, size in counted:
            parents.setdefault(None if None in below else c >> (last - bits), []).append((c, size))
        ends = {p: list(accumulate((s for _, s in cells), initial=below[p])) for p, cells in parents.items()}
        split = {}
        for i, goal in list(goals.items()):
            parent = next((p for p, e in ends.items() if e[0] <= goal <= e[-1]), None)
            if parent not in ends:  # an empty table
                continue
            e, cells = ends[parent], parents[parent]
            at = min(max(bisect.bisect_right(e, goal) - 1, 0), len(cells) - 1)
            near = min((at, at + 1), key=lambda j: abs(e[j] - goal))
            if abs(e[near] - goal) <= tolerance * total / shards or bits == 0:
                found[i] = (cells[near][0] if near < len(cells) else cells[-1][0] + 1) << bits
                del goals[i]
            else:
                split[cells[at][0]] = e[at]
        if not split:
            break
        below, last = split, bits
    return [found.get(i, 0) for i in range(1, shards)]


def shard(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", tolerance: float = 0.005) -> DataFrame:
    """Every row of ``docs`` with ``size`` (UTF-8 bytes + 16), ``shard`` and ``slot``.

    Shards are numbered from 0 and hold near-equal bytes; slots run from 0
    without gaps in each shard. Null texts count as empty. Columns of ``docs``
    named like a result are replaced. Rows with equal text and equal id cannot
    be told apart and always share a shard.
    """
    kept = without(docs, RESULT)
    text = F.coalesce(quoted(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.struct(*[quoted(c) for c in kept]).alias("_kept"), (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("_size"),
                       _key(text, quoted(id_col)).alias("_key"))
    keyed = stored(rows.select("_key", "_size"), "shard-keys")
    starts = splitters(keyed, shards, tolerance)
    number = reduce(add, [(F.col("_key") >= F.lit(s)).cast("int") for s in starts], F.lit(0))
    part = F.pmod(F.xxhash64("_key"), F.lit(SLICES)).cast("int")

    def dealt(df: DataFrame) -> DataFrame:
        return df.withColumns({"shard": number, "_slice": part})

    earlier = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt(keyed).groupBy("shard", "_slice").count()
               .select("shard", "_slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")))
    inside = Window.partitionBy("shard", "_slice").orderBy("_key")
    return (dealt(rows).withColumn("_at", F.row_number().over(inside))
            .join(F.broadcast(offsets), ["shard", "_slice"])  # at most shards x SLICES rows
            .select("_kept.*", F.col("_size").alias("size"), "shard",
                    (F.col("_before") + F.col("_at") - 1).cast("long").alias("slot")))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write each shard as its own sub-folder of a new ``folder``."""
    sharded.write.partitionBy("shard").parquet(folder)
