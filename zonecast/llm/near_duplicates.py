"""Groups of near-duplicate texts by SimHash.

A text's fingerprint has 64 bits; each is the majority of that bit over the
hashes of the text's word shingles. Two fingerprints are linked if they differ
in at most ``radius`` bits, and linked texts form groups.

All pairs of distinct fingerprints are compared exactly, in tiles. A tile holds
the fingerprints with the same population counts of their four 16-bit words.
Fingerprints that differ in d bits have counts that differ by at most d in sum,
so only tiles within the radius of each other meet; all other tile pairs are
skipped. Large tiles are cut into blocks, which meet one by one. A tile reports
a tree for each linked group in it, never all its pairs.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.frames import quoted, stored

#: Fingerprints in a block, and rows of a comparison made at a time.
BLOCK, ROWS = 8192, 256
#: Rounds of joining groups before giving up; each at least halves the chains.
MAX_ROUNDS = 60


def simhash(text: bytes, words_in_shingle: int) -> int:
    """SimHash of a UTF-8 text over XXH64 (seed 42) of its shingles; 0 without words."""
    import xxhash

    words = text.lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    line = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]]).tolist()
    k = min(words_in_shingle, len(words))
    ends = (ends - 1)[k - 1:].tolist()
    digest, most, ones = xxhash.xxh64_intdigest, 1 << 16, np.zeros(64, "int64")
    for at in range(0, len(ends), most):
        hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts[at: at + most], ends[at: at + most])], "<u8")
        ones += np.unpackbits(hashes.view("uint8").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="int64")
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_in_shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every row; the fingerprint is the 64 bits as a signed long."""
    rows = docs.select(quoted(id_col).alias("id"), F.coalesce(quoted(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))

    def apply(batches):
        for b in batches:
            found = np.array([simhash(t.as_py(), words_in_shingle) for t in b.column(1)], "uint64")
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found.view("int64"))], ["id", "fingerprint"])

    return rows.mapInArrow(apply, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _counts(fingerprint):
    """Population counts of the four 16-bit words."""
    return [F.bit_count(F.shiftrightunsigned(fingerprint, 16 * i).bitwiseAND(F.lit(0xFFFF))) for i in range(4)]


def _code(counts):
    """One number for a tile; its parts run from 0 to 16."""
    return sum((c * F.lit(32**i) for i, c in enumerate(counts)), F.lit(0)).cast("int")


class Forest:
    """Linked positions; each group is known by its smallest position."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def link(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)


def tile_links(own: np.ndarray, guests: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A tree of links for each group among ``own`` and between ``own`` and ``guests``."""
    both = np.concatenate([own, guests])
    forest = Forest(len(both))
    for at in range(0, len(both), ROWS):
        left = both[at: at + ROWS]
        near = np.bitwise_count(left[:, None] ^ own[None, :]) <= radius
        for i, j in zip(*np.nonzero(near), strict=True):
            if at + i > j:
                forest.link(int(at + i), int(j))
    roots = np.array([forest.root(i) for i in range(len(both))], "int64")
    tied = np.flatnonzero(roots != np.arange(len(both)))
    return both[tied], both[roots[tied]]


def links(distinct: DataFrame, radius: int) -> DataFrame:
    """(a, b): enough links between the values of ``fingerprint`` to connect every group."""
    value = F.col("fingerprint")
    tiled = distinct.select(value, F.array(*_counts(value)).alias("counts"))
    sizes = tiled.groupBy(_code([F.col("counts")[i] for i in range(4)]).alias("tile")).count()
    blocks = sizes.select("tile", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    steps = [s for s in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius and s >= (0, 0, 0, 0)]
    # every fingerprint visits its own tile and one of each pair of neighbouring tiles
    visits = tiled.withColumn("step", F.explode(F.array(*[F.array(*map(F.lit, s)) for s in steps])))
    visits = visits.select("fingerprint", (F.abs(F.col("step")[0]) + F.abs(F.col("step")[1]) + F.abs(F.col("step")[2]) + F.abs(F.col("step")[3]) == 0).alias("home"),
                           *[(F.col("counts")[i] + F.col("step")[i]).alias(f"c{i}") for i in range(4)])
    inside = [F.col(f"c{i}").between(0, 16) for i in range(4)]
    visits = visits.where(inside[0] & inside[1] & inside[2] & inside[3]).withColumn("tile", _code([F.col(f"c{i}") for i in range(4)]))
    # there are at most 17^4 tiles, so their list is small at any size of the corpus
    visits = (visits.join(F.broadcast(blocks), "tile").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("mine", F.col("home") & (F.pmod(F.xxhash64("fingerprint"), F.col("blocks")) == F.col("block"))))
    dealt = (visits.select("tile", "block", "mine", "fingerprint").repartition("tile", "block")
             .sortWithinPartitions("tile", "block", F.col("mine").desc()))

    def compare(batches):
        own, guests, at = [], [], None

        def found():
            a, b = tile_links(np.concatenate(own), np.concatenate([*guests, np.zeros(0, "uint64")]), radius) if own else (own, own)
            return pa.RecordBatch.from_arrays([pa.array(np.asarray(x, "uint64").view("int64")) for x in (a, b)], ["a", "b"])

        for batch in batches:
            key = batch.column(0).to_numpy().astype("int64") << 32 | batch.column(1).to_numpy()
            mine, value = batch.column(2).to_numpy(zero_copy_only=False), batch.column(3).to_numpy().view("uint64")
            cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
            for i, j in zip(cuts[:-1], cuts[1:], strict=True):
                if i == j:
                    continue
                if at is not None and key[i] != at:
                    yield found()
                    own, guests = [], []
                at, here = key[i], mine[i:j]
                own += [value[i:j][here]] if here.any() else []
                guests += [value[i:j][~here]]
                if sum(map(len, guests)) > 8 * BLOCK:  # guests of a large tile, a part at a time
                    yield found()
                    guests = []
        if at is not None:
            yield found()

    return dealt.mapInArrow(compare, "a long, b long")


def connected(edges: DataFrame) -> DataFrame:
    """(value, least): the smallest value reachable from each value in ``edges`` (a, b).

    Each round ties the larger neighbours of a value to its smallest neighbour
    and then the smaller ones, until every value hangs on its group's smallest.
    """
    spark = edges.sparkSession
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    for _ in range(MAX_ROUNDS):
        ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ways.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = ways.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        after = stored(small.where("a <> b").distinct(), "links")
        if after.count() == edges.count() and after.exceptAll(edges).isEmpty():
            return after.select(F.col("a").alias("value"), F.col("b").alias("least"))
        edges = after
    raise RuntimeError(f"groups still change after {MAX_ROUNDS} rounds")


def near_duplicate_groups(docs: DataFrame, words_in_shingle: int = 3, radius: int = 2, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) of every row.

    ``component_id`` is the smallest id among all rows reachable over links, the
    row itself included. Null texts count as empty; texts without words have
    fingerprint 0, which is linked like any other. Repeated rows stay.
    """
    rows = stored(fingerprints(docs, words_in_shingle, id_col, text_col), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    groups = stored(connected(links(distinct.select("fingerprint"), radius)), "fingerprint-groups")
    known = distinct.join(groups, distinct["fingerprint"] == groups["value"], "left").select(
        "fingerprint", "first", F.coalesce("least", "fingerprint").alias("group"))
    smallest = known.groupBy("group").agg(F.min("first").alias("component_id"))
    named = known.join(smallest, "group").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, words_in_shingle: int = 3, radius: int = 2, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id, with all its columns.

    Rows without an id come after all others. Rows with equal ids are told apart
    by their texts; of rows with equal ids and texts one stays.
    """
    text = quoted(text_col).cast("string")
    row = F.struct(quoted(id_col).isNull().alias("last"), quoted(id_col).alias("id"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("text"))
    known = docs.select(F.struct("*").alias("kept"), row.alias("row"), text.alias("text"))
    groups = near_duplicate_groups(known, words_in_shingle, radius, "row", "text")
    first = groups.select(F.col("component_id").alias("first")).distinct()
    return known.join(first, F.col("row") == F.col("first"), "left_semi").dropDuplicates(["row"]).select("kept.*")
