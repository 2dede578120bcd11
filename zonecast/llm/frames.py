"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.session import scratch_folder

#: One word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder and read back.

    Cuts the lineage: later reads, and recovery after a lost executor, start
    from the files instead of computing the plan again.
    """
    folder = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def without(df: DataFrame, names: list[str]) -> list[str]:
    """Columns of ``df`` that do not share a name (in any case) with ``names``."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def quoted(name: str) -> Column:
    """A top-level column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow array of strings without nulls, one after the other, and where each starts; the last end follows."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, "int64", len(texts) + 1, texts.offset * 8)
    whole = np.frombuffer(data or b"", "uint8")
    return whole[starts[0]: starts[-1]], starts - starts[0]


def slices(starts: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """(first, end) of runs of texts with about ``size`` bytes together; one text is never cut."""
    at, n = 0, len(starts) - 1
    while at < n:
        end = min(n, max(at + 1, int(np.searchsorted(starts, starts[at] + size, "right")) - 1))
        yield at, end
        at = end


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers from each start on, ``counts`` of them, in a row."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())
