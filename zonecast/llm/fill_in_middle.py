"""Fill-in-the-middle examples: a text is cut in two places and its middle moved to the end.

Cuts lie between whole units: lines, sentences or words. Every byte of a batch
of texts belongs to one class (line end, sentence stop, white space, inner byte
of a character, other), and a wavelet matrix over the classes tells how many of
a class lie before any byte. Unit ends are a sum of such ranks; bisection on
that sum finds both cuts of all texts of the batch at once, and the rank of inner
bytes turns byte places into characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm.frames import quoted, slices, utf8

OTHER, INNER, SPACE, STOP, NEWLINE = range(5)
#: Bits of a class number.
BITS = 3
#: Classes that end a unit. A text's last unit may lack its end.
UNIT_ENDS = {"line": (NEWLINE,), "sentence": (STOP, NEWLINE), "word": (SPACE, NEWLINE)}
#: Marks before the part before the middle, after it, and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text behind one matrix.
CHUNK = 4 << 20

CLASS_OF_BYTE = np.full(256, OTHER, "uint8")
CLASS_OF_BYTE[0x80:0xC0] = INNER
CLASS_OF_BYTE[list(b" \t\x0b\f\r")] = SPACE
CLASS_OF_BYTE[list(b".!?")] = STOP
CLASS_OF_BYTE[ord("\n")] = NEWLINE


class WaveletMatrix:
    """Ranks of small numbers: how often one occurs before any place."""

    def __init__(self, codes: np.ndarray, bits: int) -> None:
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (codes >> bit) & 1
            packed = np.zeros((len(codes) // 64 + 1) * 8, "uint8")
            packed[: -(-len(codes) // 8)] = np.packbits(ones, bitorder="little")
            blocks = packed.view("<u8")
            before = np.cumsum(np.append(0, np.bitwise_count(blocks[:-1])), dtype="int64")
            self.levels.append((bit, blocks, before, len(codes) - int(ones.sum(dtype="int64"))))
            codes = np.concatenate([codes[ones == 0], codes[ones == 1]])

    def rank(self, code: int, at: np.ndarray) -> np.ndarray:
        """How often ``code`` occurs among the first ``at`` numbers."""
        low, high = np.zeros(1, "int64"), at
        for bit, blocks, before, zeros in self.levels:
            low, high = (zeros + _ones(blocks, before, x) if code >> bit & 1 else x - _ones(blocks, before, x) for x in (low, high))
        return high - low


def _ones(blocks: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
    inside = (np.uint64(1) << (at & 63).astype("uint64")) - np.uint64(1)
    return before[at >> 6] + np.bitwise_count(blocks[at >> 6] & inside)


def find_cuts(data: np.ndarray, ends: np.ndarray, draws: np.ndarray, unit: str) -> np.ndarray:
    """(units, characters before the first cut, characters between the cuts) of each text.

    ``data`` holds the texts' UTF-8 bytes one after the other, ``ends`` their
    ends, and ``draws`` two numbers for each: a cut lies after as many units as
    its number modulo the number of units plus one.
    """
    begin = np.append(0, ends[:-1])
    matrix = WaveletMatrix(CLASS_OF_BYTE[data], BITS)

    def unit_ends(at):
        return sum(matrix.rank(c, at) for c in UNIT_ENDS[unit])

    before = unit_ends(begin)
    whole = unit_ends(ends) - before
    last = np.where(ends > begin, ends - 1, begin)
    units = whole + ((ends > begin) & (unit_ends(ends) == unit_ends(last)))
    cuts = []
    for wanted in np.sort(draws % (units + 1), axis=0):
        low, high = begin.copy(), ends.copy()  # the smallest place with enough unit ends before it
        while (low < high).any():
            middle = (low + high) >> 1
            enough = unit_ends(middle) - before >= wanted
            low, high = np.where(enough | (low == high), low, middle + 1), np.where(enough, middle, high)
        cuts.append(low)

    def characters(a, b):
        return b - a - (matrix.rank(INNER, b) - matrix.rank(INNER, a))

    return np.stack([units, characters(begin, cuts[0]), characters(cuts[0], cuts[1])])


def _cuts(text: Column, first: Column, second: Column, unit: str) -> Column:
    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, one, two in batches:
            data, offsets = utf8(texts)
            draws, found = np.stack([one.to_numpy(), two.to_numpy()]), [np.zeros((3, 0), "int64")]
            for a, b in slices(offsets, CHUNK):
                found.append(find_cuts(data[offsets[a]: offsets[b]], offsets[a + 1: b + 1] - offsets[a], draws[:, a:b], unit))
            yield pa.StructArray.from_arrays(list(map(pa.array, np.concatenate(found, axis=1))), ["units", "before", "between"])

    return F.arrow_udf(cut, "units long, before long, between long")(text, first, second)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = "line", percent: int = 100,
                   percent_suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """(id, text, n, form, prefix_chars, middle_chars, output) of every row.

    ``percent`` of the texts are rearranged, ``percent_suffix_first`` of those as
    suffix, prefix, middle (``spm``), the others as prefix, suffix, middle
    (``psm``); ``restore`` gives the text back. ``n`` is the number of units. All
    draws come from a hash of the seed and the id, so equal ids are cut alike
    (a null id counts as an empty one). Null texts count as empty. Empty texts and
    texts that hold one of the marks stay ``plain``.
    """
    if unit not in UNIT_ENDS:
        raise ValueError(f"unit must be one of {', '.join(UNIT_ENDS)}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(quoted(id_col).cast("string"), F.lit(""))), 256)
    first, second, third, fourth = (F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    text = F.coalesce(quoted(text_col).cast("string"), F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = F.when((text == "") | marked | (third % 100 >= percent), "plain").when(fourth % 100 < percent_suffix_first, "spm").otherwise("psm")
    cut = docs.select(quoted(id_col).alias("id"), text.alias("text"), form.alias("form"), _cuts(text, first, second, unit).alias("cut"))

    before, between = F.col("cut.before"), F.col("cut.between")
    parts = {"prefix": F.substr("text", F.lit(1), before), "middle": F.substr("text", before + 1, between), "suffix": F.substr("text", before + between + 1)}
    psm = F.concat(F.lit(PREFIX), parts["prefix"], F.lit(SUFFIX), parts["suffix"], F.lit(MIDDLE), parts["middle"])
    spm = F.concat(F.lit(SUFFIX), parts["suffix"], F.lit(PREFIX), parts["prefix"], F.lit(MIDDLE), parts["middle"])
    moved = F.col("form") != "plain"
    return cut.select(F.col("id").alias(id_col), "text", F.col("cut.units").alias("n"), "form", F.when(moved, before).alias("prefix_chars"),
                      F.when(moved, between).alias("middle_chars"), F.when(~moved, F.col("text")).when(F.col("form") == "psm", psm).otherwise(spm).alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
