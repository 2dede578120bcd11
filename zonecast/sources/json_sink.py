"""JSON-lines sink of the published products.

Each product is one folder of compact UTF-8 JSON lines (non-ASCII unescaped,
nulls written): a header line first, then one line per zone, feature or
station in publication order. Lines are built with ``to_json`` in the JVM,
sorted by a range shuffle and written as text, so part files concatenate in
order. Counts and byte sizes are measured by an ``Observation`` during the same
write, not by a second pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from zonecast.session import scratch_folder

JSON_OPTIONS = {"ignoreNullFields": "false"}
HEADER, ENTITY = 0, 1


def json_text(col: Column) -> Column:
    """Compact JSON of a struct, nulls kept."""
    return F.to_json(col, JSON_OPTIONS)


def lines(header: DataFrame, entities: DataFrame) -> DataFrame:
    """Union of a one-row header and entity lines.

    Both inputs have columns ``value`` (JSON text), ``detail`` (a long folded
    into the report) and ``sort_key`` (a struct or scalar ordering the entity).
    """
    key_type = entities.schema["sort_key"].dataType
    head = header.select(F.lit(HEADER).alias("kind"), F.lit(None).cast(key_type).alias("sort_key"),
                         "value", "detail")
    body = entities.select(F.lit(ENTITY).alias("kind"), "sort_key", "value", "detail")
    return head.unionByName(body)


@dataclass
class Written:
    items: int
    detail: int
    bytes: int


def in_order(product: DataFrame) -> DataFrame:
    """The product's lines sorted for publication (header first)."""
    return product.orderBy("kind", "sort_key")


def write_lines(product: DataFrame, path: str, ordered: bool = False) -> Written:
    """Overwrite ``path`` with the product's lines in order and measure them.

    ``ordered`` says the lines are already stored in publication order (sorted,
    then checkpointed), so no second sort is needed.
    """
    obs = Observation()
    # Observed above the sort: the range shuffle's sampling pass runs the plan
    # below it once more, which would count the lines twice.
    measured = (product if ordered else in_order(product)).observe(
        obs,
        F.count(F.when(F.col("kind") == ENTITY, 1)).alias("items"),
        F.coalesce(F.sum("detail"), F.lit(0)).alias("detail"),
        F.coalesce(F.sum(F.octet_length("value") + 1), F.lit(0)).alias("bytes"),
    )
    measured.select("value").write.mode("overwrite").option("lineSep", "\n").text(path)
    m = obs.get
    return Written(int(m["items"]), int(m["detail"]), int(m["bytes"]))


def write_document(document: DataFrame, path: str) -> int:
    """Write the one text row of ``document`` as the single file ``path``, replacing the file there; returns its size.

    Spark writes folders, so the row is written to a folder of its own in the
    checkpoint folder and its file copied to ``path``.
    """
    spark = document.sparkSession
    folder = scratch_folder(spark, "document")
    document.coalesce(1).write.text(folder)
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    source, target = hadoop.Path(folder), hadoop.Path(path)
    from_fs, to_fs = source.getFileSystem(conf), target.getFileSystem(conf)
    part = next(s.getPath() for s in from_fs.listStatus(source) if s.getPath().getName().startswith("part-") and s.getLen())
    hadoop.FileUtil.copy(from_fs, part, to_fs, target, False, True, conf)
    return to_fs.getFileStatus(target).getLen()
