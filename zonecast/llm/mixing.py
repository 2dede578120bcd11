"""Mix sources to target weights by systematic sampling.

Every source gets a target number of words. A document's expected copies are
its source's target divided by the source's size. Within a source the documents
stand in a line, similar sizes together; the expected copies are summed along
it from one random offset, and a document is emitted once for each integer that
the running sum crosses in its stretch. So a source yields its target up to
about one document, and no document is emitted more often than its expectation
rounded up.

The line of a source is cut into cells (size band x hash slice). Positions are
counted inside cells and shifted by the sizes of earlier cells, so a source
holding most of the rows is still numbered by many tasks.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.llm.frames import quoted, stored, without, word_count

#: Columns that :func:`mix` adds; input columns of these names are replaced.
RESULT = ["size", "source_size", "target", "copies", "taken"]
#: Size bands for each doubling of the size, and hash slices for each band.
BANDS_PER_DOUBLING, SLICES = 8, 64


def source_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` among sources in proportion to ``weights``.

    No source gets more than ``most`` times its size; what it cannot take is
    shared again among the others by weight.
    """
    targets = [0.0] * len(sizes)
    open_sources = [i for i, size in enumerate(sizes) if size > 0]
    left = total
    while open_sources:
        weight = sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if left * weights[i] / weight >= most * sizes[i]]
        if not full:
            for i in open_sources:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        left = max(0.0, left - sum(targets[i] for i in full))
        open_sources = [i for i in open_sources if i not in set(full)]
    return targets


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 1,
        max_sources: int = 1_000_000) -> DataFrame:
    """Every row of ``docs`` with how often the mix takes it.

    Adds ``size`` (words), ``source_size``, ``target`` (words wanted of the
    source), ``copies`` and ``taken`` (= copies x size). ``weights`` repeat over
    the sources in code-point order, null last; the targets sum to ``share`` of
    all words. Null texts have size 0 and take nothing. The same rows give the
    same mix in any order. The list of sources goes through the driver; more
    than ``max_sources`` is an error.
    """
    spark = docs.sparkSession
    kept = without(docs, RESULT)
    sized = docs.select(F.struct(*[quoted(c) for c in kept]).alias("_kept"), quoted(id_col).alias("_id"),
                        quoted(source_col).cast("string").alias("_source"), word_count(quoted(text_col)).alias("_size"))
    band = F.floor(F.log2(F.col("_size") + 1) * BANDS_PER_DOUBLING).cast("int")
    sized = sized.withColumns({"_band": band, "_slice": F.pmod(F.xxhash64("_id", F.lit(seed)), F.lit(SLICES)).cast("int")})
    cells = stored(sized.groupBy("_source", "_band", "_slice").agg(F.count("*").alias("_rows"), F.sum("_size").alias("_words")),
                   "mixing-cells")
    per_source = (cells.groupBy("_source").agg(F.sum("_words").alias("words"))
                  .orderBy(F.col("_source").asc_nulls_last()).limit(max_sources + 1).collect())
    if len(per_source) > max_sources:
        raise ValueError(f"more than {max_sources} sources")
    words = [r["words"] for r in per_source]
    wanted = source_targets(words, [weights[i % len(weights)] for i in range(len(words))], share * sum(words), most)
    offset = [zlib.crc32(f"{seed}:{r['_source']}".encode()) / 2**32 for r in per_source]
    sources = spark.createDataFrame(
        [(i, r["_source"], r["words"], t, t / r["words"] if r["words"] else 0.0, u)
         for i, (r, t, u) in enumerate(zip(per_source, wanted, offset, strict=True))],
        "_no int, _name string, source_size long, target double, _rate double, _offset double")

    def numbered(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(sources), F.col("_source").eqNullSafe(F.col("_name"))).drop("_source", "_name")

    before = Window.partitionBy("_no").orderBy("_band", "_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (numbered(cells).withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
              .select("_no", "_band", "_slice", "_before"))
    inside = Window.partitionBy("_no", "_band", "_slice").orderBy("_size", "_id")
    placed = (numbered(sized).join(starts, ["_no", "_band", "_slice"])
              .withColumn("_at", F.col("_before") + F.row_number().over(inside)))

    def crossed(position):
        return F.floor(F.col("_offset") + F.col("_rate") * position)

    copies = (crossed(F.col("_at")) - crossed(F.col("_at") - 1)).cast("long")
    return (placed.withColumn("copies", F.when(F.col("_size") > 0, F.least(copies, F.lit(math.ceil(most)))).otherwise(F.lit(0)))
            .select("_kept.*", F.col("_size").alias("size"), "source_size", "target", "copies",
                    (F.col("copies") * F.col("_size")).alias("taken")))


def emit(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of :func:`mix` once per copy, without the added columns."""
    kept = [quoted(c) for c in without(mixed, RESULT)]
    copies = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")
    return mixed.where(F.col("copies") > 0).select(F.struct(*kept).alias("kept"), copies).select("kept.*")
