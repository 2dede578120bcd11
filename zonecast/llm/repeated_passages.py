"""Remove passages that an earlier document already holds.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id. Sorting every suffix of a corpus would move it many
times over, so only some suffixes are sorted: in each string of ``LENGTH``
bytes the 10 bytes with the smallest hash are its anchor. Equal strings have
equal anchors at equal places, so they meet wherever suffixes that start with
the same anchor meet.

Suffixes at anchors travel with the strings around them. Splitters sampled from
their leading bytes cut them into ranges; each range is sorted by one 8-byte key
after the other, each key only within ties of those before. Equal leading bytes
share a range, so no match crosses a range's end. Among suffixes with the same
anchor, every string is compared, and all but the smallest document lose it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.frames import quoted, ragged

#: Bytes of a string, of its anchor, and places that an anchor can have in a string.
LENGTH, ANCHOR = 50, 10
PLACES = LENGTH - ANCHOR + 1
#: Bytes of text that a task works on together, and behind each range.
CHUNK, RANGE = 4 << 20, 8 << 20
#: Groups of spans that need no comparison, at least.
GROUPS = 64
#: Strings compared at a time.
STRINGS = 1 << 18
#: Documents from which splitters are sampled, at least, and for each range.
SAMPLE, SAMPLE_OF_RANGE = 2000, 2
ODD = np.uint64(0x9E3779B97F4A7C15)


def words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as a number, first byte highest; zeros after the end."""
    padded = np.concatenate([data, np.zeros(LENGTH + 16, "uint8")]).tobytes()
    out = np.empty(len(data) + LENGTH, "uint64")
    for i in range(8):
        part = out[i::8]
        part[:] = np.frombuffer(padded, ">u8", len(part), i)
    return out


class WordsOf:
    """Like :func:`words` of some bytes, but made only for the places asked for."""

    def __init__(self, data: np.ndarray) -> None:
        self.data = data

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return self.data[at[:, None] + np.arange(8)].view(">u8").ravel().astype("uint64")


def string_hash(w: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hash of the ``LENGTH`` bytes from each place in ``at`` on."""
    h = np.full(len(at), LENGTH, "uint64")
    for step in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        h = (h ^ w[at + step]) * ODD
        h ^= h >> np.uint64(29)
    return h


def stretches(w: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first, count): runs of neighbouring strings that share their anchor.

    ``starts`` marks the places where a whole string starts.
    """
    n = len(starts)
    h = (w[:n] * ODD) ^ w[ANCHOR - 8: n + ANCHOR - 8]
    h *= ODD
    least = (h & np.uint64(0xFFFFFFFF << 32)) | np.arange(n, dtype="uint64")
    reach = 1
    while reach < PLACES:
        step = min(reach, PLACES - reach)
        np.minimum(least[:-step], least[step:], out=least[:-step])
        reach += step
    at = np.flatnonzero(starts)
    anchor = (least[at] & np.uint64(0xFFFFFFFF)).astype("int64")
    cut = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1))) if len(at) else at
    return anchor[cut], at[cut], np.diff(np.append(cut, len(at)))


def sort_keys(keys: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(order, group): rows sorted by several keys, each used only within ties of the keys before; equal rows share a group."""
    keys = iter(keys)
    key = next(keys)
    order = np.argsort(key, kind="stable")
    new = np.append(True, key[order][1:] != key[order][:-1])[: len(order)]
    tied = None
    for key in keys:
        if tied is None:
            tied = np.flatnonzero(~new | ~np.append(new[1:], True)[: len(new)])
        if not len(tied):
            break
        value = key[order[tied]]
        if not ((value[1:] != value[:-1]) & ~new[tied[1:]]).any():
            continue  # all that tie so far tie here too
        inner = np.lexsort((value, np.cumsum(new[tied])))
        order[tied], value = order[tied[inner]], value[inner]
        new[tied[1:]] |= value[1:] != value[:-1]
        tied = None
    return order, np.cumsum(new) - 1


def string_keys(w: np.ndarray, *places: np.ndarray) -> Iterator[np.ndarray]:
    """Keys that sort rows by the strings at some places: a hash first, then, where hashes agree, their bytes."""
    yield from (string_hash(w, at) for at in places)
    yield from (w[at + step] for at in places for step in (*range(0, LENGTH - 8, 8), LENGTH - 8))


def repeated(group: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether a smaller ``doc`` has the same ``group``; groups are ascending."""
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    return doc > np.repeat(np.minimum.reduceat(doc, first), np.diff(np.append(first, len(group))))


def joined(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans without overlaps; spans that touch become one."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > ends[:-1])
    return starts[new], ends[np.append(new[1:], True)]


def _by_document(ids: np.ndarray, marks: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, list[int]]]:
    """(id, mark, [start, end, ...]) for each document with spans."""
    if not len(ids):
        return
    order = np.lexsort((marks, ids))
    ids, marks, starts, ends = ids[order], marks[order], starts[order], ends[order]
    cuts = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (marks[1:] != marks[:-1])))
    for a, b in zip(cuts, np.append(cuts[1:], len(ids)), strict=True):
        yield int(ids[a]), int(marks[a]), np.stack(joined(starts[a:b], ends[a:b]), axis=1).ravel()


ROW = pa.schema([("range", pa.int32()), ("id", pa.int64()), ("mark", pa.int64()), ("spans", pa.list_(pa.int64())), ("suffixes", pa.binary())])
COLUMNS = "range int, id long, mark long, spans array<long>, suffixes binary"
#: What travels with each suffix: the place of its document in the pack, where its strings start, how many, and the anchor's place.
SUFFIX = np.dtype([("doc", "<u4"), ("first", "<i8"), ("count", "u1"), ("place", "u1")])
DOCUMENT = np.dtype([("id", "<i8"), ("mark", "<i8")])
#: Zstandard level of packed suffixes.
LEVEL = 5


def pack(docs: np.ndarray, heads: np.ndarray, body: np.ndarray) -> bytes:
    """Documents, suffixes and their bytes in one compressed block, numbers by their first, second, ... bytes."""
    columns = [np.ascontiguousarray(t[n]).view("u1").reshape(len(t), -1).T.tobytes() for t in (docs, heads) for n in t.dtype.names]
    raw = b"".join([np.array([len(docs), len(heads)], "<i8").tobytes(), *columns, body.tobytes()])
    return len(raw).to_bytes(8, "little") + pa.Codec("zstd", compression_level=LEVEL).compress(raw, asbytes=True)


def unpack(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    raw = pa.decompress(block[8:], int.from_bytes(block[:8], "little"), "zstd", asbytes=True)
    at, tables = 16, []
    for size, kind in zip(np.frombuffer(raw, "<i8", 2).tolist(), (DOCUMENT, SUFFIX), strict=True):
        table = np.empty(size, kind)
        for name in kind.names:
            width = kind[name].itemsize
            planes = np.frombuffer(raw, "u1", size * width, at).reshape(width, size)
            table[name] = np.ascontiguousarray(planes.T).view(kind[name]).ravel()
            at += size * width
        tables.append(table)
    return *tables, np.frombuffer(raw, "u1", offset=at)


def _rows(spans, suffixes=(), groups: int = 1) -> pa.RecordBatch:
    """Span rows (id, mark, spans), dealt over ``groups`` ranges below zero, and packed suffixes in their own."""
    rows = [(-1 - hash((i, m)) % groups, i, m, s, None) for i, m, s in spans] + [(r, None, None, None, b) for r, b in suffixes]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True) if rows else [[]] * 5, ROW, strict=True)], schema=ROW)


def suffixes(texts: list[tuple[int, int, int, bytes]], splitters: np.ndarray) -> pa.RecordBatch:
    """Suffixes of some texts (id, mark, offset, bytes), packed by range.

    Of equal stretches only that of the smallest document is sent on; the
    others are known to be repeated.
    """
    data = np.frombuffer(b"".join(t for *_, t in texts), "uint8")
    sizes = np.array([len(t) for *_, t in texts])
    begin = np.cumsum(sizes) - sizes
    starts = np.zeros(len(data), bool)
    starts[ragged(begin, np.maximum(0, sizes - LENGTH + 1))] = True
    w = words(data)
    anchor, first, count = stretches(w, starts)
    if not len(anchor):
        return _rows([])
    text = np.searchsorted(begin, first, "right") - 1
    ids, marks, offsets = (np.array([t[i] for t in texts], "int64") for i in range(3))
    # two strings cover a stretch, so with its length they tell stretches apart
    order, group = sort_keys(chain([count], string_keys(w, first, first + count - 1)))
    doc = ids[text[order]]
    known = repeated(group, doc)
    at = first - begin[text] + offsets[text]
    gone = order[known]
    spans = _by_document(ids[text[gone]], marks[text[gone]], at[gone], at[gone] + count[gone] + LENGTH - 1)
    new = np.sort(order[~known])
    number = np.searchsorted(splitters, w[anchor[new]], "right")
    packed = []
    for r in np.unique(number).tolist():
        part = new[number == r]
        of, doc = np.unique(text[part], return_inverse=True)
        docs, heads = np.empty(len(of), DOCUMENT), np.empty(len(part), SUFFIX)
        docs["id"], docs["mark"] = ids[of], marks[of]
        heads["doc"], heads["first"], heads["count"], heads["place"] = doc, at[part], count[part], anchor[part] - first[part]
        packed.append((r, pack(docs, heads, data[ragged(first[part], count[part] + LENGTH - 1)])))
    return _rows(spans, packed, max(GROUPS, len(splitters) + 1))  # as many as ranges, so none grows with the corpus


def compare(blobs: list[bytes]) -> pa.RecordBatch:
    """Spans that the suffixes of one range show to be repeated."""
    docs, heads, bodies = zip(*map(unpack, blobs), strict=True)
    for before, head in zip(np.cumsum([0, *map(len, docs)], dtype="uint32"), heads, strict=False):
        head["doc"] += before
    docs, head, data = np.concatenate(docs), np.concatenate(heads), np.concatenate(bodies)
    del blobs, heads, bodies
    ids, marks = docs["id"][head["doc"]], docs["mark"][head["doc"]]
    sizes = head["count"].astype("int64") + LENGTH - 1
    begin = np.cumsum(sizes) - sizes
    anchor = begin + head["place"]
    order, group = sort_keys(WordsOf(data)[anchor + step] for step in (0, ANCHOR - 8))
    met = repeated(group, ids[order])  # anchors that only one document has need no comparison
    shared = np.zeros(group[-1] + 1, bool)
    shared[group[met]] = True
    order, group = order[shared[group]], group[shared[group]]
    done = np.cumsum(head["count"][order], dtype="int64") // STRINGS  # whole groups, some at a time
    last = np.flatnonzero(np.append(group[1:] != group[:-1], True)) if len(group) else group
    cuts = [0, *(last[np.append(done[last][1:] != done[last][:-1], True)] + 1).tolist()] if len(group) else [0]
    found = []

    def search(w, rows, groups, at, number):
        """Find repeats among the strings at ``at``, each the one with this number in its suffix."""
        string, same = sort_keys(chain([groups], string_keys(w, at)))
        gone = string[repeated(same, ids[rows[string]])]
        found.append((rows[gone], head["first"][rows[gone]] + number[gone]))

    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        rows, count = order[a:b], head["count"][order[a:b]].astype("int64")
        if count.sum() <= 2 * STRINGS:
            number = ragged(np.zeros(b - a, "int64"), count)
            local = np.cumsum(sizes[rows]) - sizes[rows]
            search(words(data[ragged(begin[rows], sizes[rows])]), np.repeat(rows, count), np.repeat(group[a:b], count), np.repeat(local, count) + number, number)
            continue
        for place in range(PLACES):  # a very common anchor: equal strings have it at the same place
            number = head["place"][rows].astype("int64") - place
            has = (number >= 0) & (number < count)
            if has.any():
                search(WordsOf(data), rows[has], group[a:b][has], begin[rows[has]] + number[has], number[has])
    row, at = (np.concatenate([np.zeros(0, "int64"), *x]) for x in (zip(*found, strict=True) if found else ([], [])))
    return _rows(_by_document(ids[row], marks[row], at, at + LENGTH))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, int, int, bytes]]]:
    """Texts, a few megabytes at a time; long ones in parts that overlap by all but one byte of a string."""
    chunk, size = [], 0
    for batch in batches:
        for row_id, mark, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
            text = text.as_py()
            for at in range(0, max(len(text) - LENGTH + 1, 0), CHUNK):
                part = text[at: at + CHUNK + LENGTH - 1]
                chunk.append((row_id, mark, at, part))
                size += len(part)
                if size >= CHUNK:
                    yield chunk
                    chunk, size = [], 0
    if chunk:
        yield chunk


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, removed, kept) of every row of ``docs``.

    ``removed`` lists the start and end of each removed run of UTF-8 bytes and
    ``kept`` holds the bytes left. Null texts count as empty. Ids are integers;
    rows with a null id come after all others, and rows with equal ids do not
    repeat each other. Only where ids repeat does a hash of the text travel with
    each suffix to tell their rows apart: it does not compress.
    """
    last = (1 << 63) - 1
    text = F.coalesce(quoted(text_col).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.coalesce(quoted(id_col).cast("long"), F.lit(last)).alias("id"), text.alias("text"))
    size = rows.agg(F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes"), F.count_distinct("id").alias("ids")).first()
    unique = size["ids"] == size["rows"]
    rows = rows.select("id", (F.lit(0).cast("long") if unique else F.xxhash64("text")).alias("mark"), "text")
    key = ["id"] if unique else ["id", "mark"]
    ranges = max(1, -(-(size["bytes"] or 0) // RANGE))

    def leading(batches):
        for chunk in _chunks(batches):
            data = [np.frombuffer(t, "uint8") for *_, t in chunk]
            for d in data:
                w, starts = words(d), np.arange(len(d)) <= len(d) - LENGTH
                yield pa.RecordBatch.from_arrays([pa.array(w[stretches(w, starts)[0][::16]].view("int64"))], ["word"])

    share = min(1.0, max(SAMPLE, SAMPLE_OF_RANGE * ranges) / max(size["rows"], 1))
    sampled = rows.where(F.pmod(F.xxhash64("id", F.lit(5)), F.lit(1_000_000)) < int(share * 1_000_000)).mapInArrow(leading, "word long")
    found = np.sort(sampled.toPandas()["word"].to_numpy("int64").view("uint64"))
    splitters = np.unique(found[[len(found) * i // ranges for i in range(1, ranges)]]) if len(found) else found

    def send(batches):
        for chunk in _chunks(batches):
            yield suffixes(chunk, splitters)

    def meet(table: pa.Table) -> pa.Table:
        packed = table["suffixes"].drop_null().to_pylist()
        return pa.Table.from_batches([compare(packed)]) if packed else table

    spans = (rows.mapInArrow(send, COLUMNS).groupBy("range").applyInArrow(meet, COLUMNS)
             .groupBy(*key).agg(F.flatten(F.collect_list("spans")).alias("spans")))

    def cut(batches):
        for b in batches:
            ids, sizes, removed, kept = b.column(0), [], [], []
            for text, found in zip(b.column(1), b.column(2), strict=True):
                text, pairs = text.as_py(), np.array(found.as_py() or [], "int64").reshape(-1, 2)
                starts, ends = joined(pairs[:, 0], pairs[:, 1]) if len(pairs) else (pairs[:, 0], pairs[:, 1])
                sizes.append(len(text))
                removed.append(np.stack([starts, ends], axis=1).ravel())
                kept.append(b"".join(text[a:z] for a, z in zip([0, *ends.tolist()], [*starts.tolist(), len(text)], strict=True)))
            yield pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.int64())), pa.array(kept, pa.binary())],
                                             ["id", "n_bytes", "removed", "kept"])

    return (rows.join(spans, key, "left").select("id", "text", "spans").mapInArrow(cut, "id long, n_bytes long, removed array<long>, kept binary")
            .select(F.when(F.col("id") != last, F.col("id")).alias(id_col), "n_bytes", "removed", "kept"))
