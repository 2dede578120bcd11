"""Align the tokens that two tokenizers make of the same text.

Tokenizer A is a byte-level one of the ``tokenizers`` library, B a
``sentencepiece`` model. Character spans reported by each library are coarse
cuts: tokens that share one character, or the bytes of a character that has no
token, report the same span. The bytes that each token stands for, known from its
vocabulary entry, cut inside such characters. Where a token of A and one of B end
at the same byte, a group ends; tokens whose bytes overlap are linked.

No token holds both a space and what lies before it, so texts are cut there and
each different stretch is encoded once for a block of documents. A block sums up
how many of its documents hold each linked pair; only these sums are shuffled to
count pairs over all documents, and the counts come back to the block.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.frames import quoted, ragged, stored

#: Bytes of text in a block, at least; a block holds whole documents.
BLOCK = 8 << 20
#: Stretches encoded together in one text and aligned at a time, and characters searched for stretches at a time.
TOGETHER, ALIGNED, PART = 200, 20_000, 1 << 20
#: White space for both tokenizers, without and with the plain space.
BLANK = "\t-\r\x85\xa0  -     　▁"
STRETCH = re.compile(f"[{BLANK} ]*[^{BLANK} ]+(?:[{BLANK}][{BLANK} ]*[^{BLANK} ]*)*|[{BLANK} ]+")
#: Where a stretch ends within a text.
END = re.compile(f"(?<=[^{BLANK} ])(?= )")
PIECE_SPACE = "▁"


def _byte_letters() -> dict[str, int]:
    """The letter by which a byte-level vocabulary writes each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


@dataclass
class Tokens:
    """Tokens of some texts in a row: ids, the byte after each, and whether their bytes are those of the texts."""

    ids: np.ndarray
    ends: np.ndarray
    same: bool


class ByteLevel:
    """Tokenizer A: a file of the ``tokenizers`` library with byte-level entries."""

    def __init__(self, file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(file)
        self.tokenizer.encode_special_tokens = True
        letters = _byte_letters()
        self.bytes = [b""] * self.tokenizer.get_vocab_size()
        for entry, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.bytes[number] = bytes(letters[c] for c in entry)
        self.sizes = np.array([len(b) for b in self.bytes])

    def encode(self, texts: list[str], places: list[np.ndarray]) -> list[Tokens]:
        """``places`` holds the byte at which each character of a text starts, and its end."""
        out = []
        for text, place, found in zip(texts, places, self.tokenizer.encode_batch(texts, add_special_tokens=False), strict=True):
            ids = np.array(found.ids, "int64")
            coarse = place[_flat(found.offsets)[1::2]]
            # of tokens that end in the same character, the last one ends it
            upto = np.cumsum(self.sizes[ids])
            last = np.searchsorted(coarse, coarse, "right") - 1
            same = b"".join(map(self.bytes.__getitem__, found.ids)) == text.encode()
            out.append(Tokens(ids, coarse - (upto[last] - upto), same))
        return out


class Pieces:
    """Tokenizer B: a ``sentencepiece`` model, given texts that already start with the space it would add."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        proto.normalizer_spec.add_dummy_prefix = False
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        byte = type(proto).SentencePiece.BYTE
        self.bytes = [bytes([int(p.piece[3:-1], 16)]) if p.type == byte else p.piece.replace(PIECE_SPACE, " ").encode() for p in proto.pieces]
        self.sizes = np.array([len(b) for b in self.bytes])

    def encode(self, texts: list[str], places: list[np.ndarray]) -> list[Tokens]:
        out = []
        for text, place, found in zip(texts, places, self.processor.encode(texts, return_type="offset_mapping", num_threads=1), strict=True):
            ids, coarse = np.array(found["ids"], "int64"), place[_flat(found["offsets"])[::2]]
            # of the bytes of one character, all report its start
            before = np.cumsum(self.sizes[ids]) - self.sizes[ids]
            first = np.searchsorted(coarse, coarse, "left")
            starts = coarse + before - before[first]
            same = b"".join(map(self.bytes.__getitem__, found["ids"])) == text.encode()
            out.append(Tokens(ids, np.append(starts[1:], place[-1])[: len(ids)], same))
        return out


def stretches(text: str) -> Iterator[list[str]]:
    """The stretches of a text, some at a time."""
    at = 0
    while at < len(text):
        cut = END.search(text, at + PART)
        end = cut.start() if cut else len(text)
        yield STRETCH.findall(text, at, end)
        at = end


@dataclass
class Aligned:
    """What is known of each of many stretches: numbers of tokens of A, of B, of groups and of links, its groups
    written out, whether both tokenizers kept its bytes, and its linked pairs (or their numbers), one stretch after the other."""

    counts: np.ndarray
    groups: list[str]
    same: np.ndarray
    pairs: np.ndarray


def align(parts: list[str], a: ByteLevel, b: Pieces, numbers: Numbers) -> Aligned:
    """Align both tokenizers' tokens of every stretch."""
    # what ends in white space could join the next stretch, so it ends a text
    runs, run = [], []
    for i, part in enumerate(parts):
        run.append(i)
        if len(run) == TOGETHER or part[-1].isspace() or part[-1] == PIECE_SPACE:
            runs.append(run)
            run = []
    runs += [run] if run else []
    kept: list[tuple[list[int], str, Tokens, Tokens]] = []
    while runs:
        texts = ["".join(parts[i] for i in run) for run in runs]
        places = [_places(t) for t in texts]
        found = list(zip(runs, texts, a.encode(texts, places), b.encode(texts, places), strict=True))
        kept += [f for f in found if f[2].same and f[3].same]
        # a text that one of them changed is taken stretch by stretch, to tell which stretch it was
        runs = [[i] for run, _, x, y in found if len(run) > 1 and not (x.same and y.same) for i in run]
    order = np.array([i for run, *_ in kept for i in run], "int64")
    same = np.zeros(len(parts), bool)
    same[order] = True
    ends = np.cumsum([len(parts[i].encode()) for i in order.tolist()], dtype="int64")
    shifts = np.append(0, ends[np.cumsum([len(run) for run, *_ in kept], dtype="int64") - 1])
    none = np.zeros(0, "int64")
    ids_a, ids_b = (np.concatenate([none, *(f[side].ids for f in kept)]) for side in (2, 3))
    ends_a, ends_b = (np.concatenate([none, *(f[side].ends + shift for f, shift in zip(kept, shifts, strict=False))]) for side in (2, 3))

    both = np.sort(np.concatenate([ends_a, ends_b]))
    again = np.diff(both, prepend=-1) == 0
    common, cuts = both[again], both[~again]  # between two neighbouring cuts lies one token of each
    pairs = (ids_a[np.searchsorted(ends_a, cuts, "left")] << 32) | ids_b[np.searchsorted(ends_b, cuts, "left")]
    counts = np.zeros((4, len(parts)), "int64")
    for row, places in enumerate((ends_a, ends_b, common, cuts)):
        counts[row, order] = np.bincount(np.searchsorted(ends, places, "left"), minlength=len(order))
    groups = [""] * len(parts)
    for i, text in zip(order.tolist(), _written(numbers, ids_a, ends_a, ids_b, ends_b, common, ends), strict=True):
        groups[i] = text
    first = np.zeros(len(parts), "int64")
    first[order] = np.cumsum(counts[3, order]) - counts[3, order]
    return Aligned(counts.astype("int32"), groups, same, pairs[ragged(first, counts[3])])


def _flat(spans: list[tuple[int, int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(spans), "int64", 2 * len(spans))


def _places(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), "uint8")
    return np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))


class Numbers:
    """Decimal numbers below ``count``, each followed by a comma, a bar and a semicolon, and their lengths."""

    def __init__(self, count: int) -> None:
        self.words = [f"{i}{mark}" for i in range(count) for mark in ",|;"]
        self.sizes = np.array(list(map(len, self.words)))


def _written(numbers: Numbers, ids_a, ends_a, ids_b, ends_b, common, ends) -> list[str]:
    """``a1,a2|b1;`` for every group, joined for each stretch."""
    ids, places = np.concatenate([ids_a, ids_b]), np.concatenate([ends_a, ends_b])
    side = np.repeat([0, 1], [len(ids_a), len(ids_b)])
    group = np.searchsorted(common, places, "left")
    order = np.argsort(group * 2 + side, kind="stable")
    last = common[group] == places
    word = (ids * 3 + last * (1 + side))[order]
    text = "".join(map(numbers.words.__getitem__, word.tolist()))
    upto = np.append(0, np.cumsum(numbers.sizes[word]))
    stops = upto[np.searchsorted(common[group[order]], ends, "right")].tolist()
    return [text[i:j] for i, j in zip([0, *stops], stops, strict=False)]


DOCUMENT = "block long, id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
#: A document's stretches by number; for the block itself the pairs of its stretches, and each pair with the number of its documents.
STORED = DOCUMENT + ", stretches binary, pairs binary, first binary, pair array<long>, documents array<int>"


class Block:
    """Documents read together."""

    def __init__(self, number: int) -> None:
        self.number, self.size = number, 0
        self.index: defaultdict[str, int] = defaultdict()
        self.index.default_factory = self.index.__len__  # a new stretch gets the next number
        self.ids: list = []
        self.texts: list[np.ndarray] = []

    def add(self, row_id, text: str | None) -> None:
        found = []
        if text:
            for part in stretches(" " + text):
                found.append(np.fromiter(map(self.index.__getitem__, part), "int32", len(part)))
            self.size += len(text)
        self.ids.append(row_id)
        self.texts.append(np.concatenate(found) if found else np.zeros(0, "int32"))

    def rows(self, a: ByteLevel, b: Pieces, numbers: Numbers, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        parts = list(self.index)
        self.index.clear()
        some = [align(parts[i: i + ALIGNED], a, b, numbers) for i in range(0, len(parts), ALIGNED)] or [align([], a, b, numbers)]
        del parts
        pair = np.unique(np.concatenate([np.unique(s.pairs) for s in some]))
        known = Aligned(np.concatenate([s.counts for s in some], axis=1), [g for s in some for g in s.groups],
                        np.concatenate([s.same for s in some]), np.concatenate([np.searchsorted(pair, s.pairs).astype("int32") for s in some]))
        del some
        first = np.append(0, np.cumsum(known.counts[3]))
        documents = np.zeros(len(pair), "int64")
        out: list[tuple] = []
        for row_id, text in zip(self.ids, self.texts, strict=True):
            if not known.same[text].all():
                text = text[:0]
            digest = hashlib.sha256("".join(map(known.groups.__getitem__, text.tolist()))[:-1].encode()).hexdigest() if len(text) else ""
            different = _distinct(text)
            documents[_distinct(known.pairs[ragged(first[different], known.counts[3, different])])] += 1
            out.append((self.number, row_id, *known.counts[:, text].sum(axis=1).tolist(), digest, text.tobytes(), None, None, None, None))
            if len(out) == 1000:
                yield _batch(out, schema)
                out = []
        used = documents > 0  # stretches of documents without tokens have pairs too
        place = np.where(used, np.cumsum(used) - 1, -1).astype("<i4")
        out.append((self.number, *[None] * 7, place[known.pairs].tobytes(), first.astype("<i8").tobytes(), pair[used], documents[used]))
        yield _batch(out, schema)


def _distinct(numbers: np.ndarray) -> np.ndarray:
    numbers = np.sort(numbers)
    return numbers[np.append(True, numbers[1:] != numbers[:-1])] if len(numbers) else numbers


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every row.

    Both tokenizers encode the text after one space, without special tokens. A
    pair's count is the number of rows whose text links it. ``n_best`` counts the
    links whose pair has the highest count for its token of A, ``count_sum`` adds up
    the counts of all links, and ``groups_sha256`` is the digest of the groups
    written as ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and texts whose bytes one
    of the tokenizers changes, have no tokens: zeros and an empty digest. Repeated rows
    count each. Both files are read by the session's own process.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    with open(byte_level_file, encoding="utf-8") as f:
        file_a = f.read()
    with open(piece_file, "rb") as f:
        file_b = f.read()
    session = docs.sparkSession
    files = session.sparkContext.broadcast((file_a, file_b))  # a few megabytes
    rows = docs.select(quoted(id_col).alias("id"), quoted(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    columns = STORED.format(kind=kind)
    schema = to_arrow_schema(session.createDataFrame([], columns).schema)

    def read(batches):
        a, b = ByteLevel(files.value[0]), Pieces(files.value[1])
        numbers = Numbers(max(len(a.bytes), len(b.bytes)))
        number = TaskContext.get().partitionId() << 32
        block = Block(number)
        for batch in batches:
            for row_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                block.add(row_id, text.as_py())
                if block.size >= BLOCK:
                    yield from block.rows(a, b, numbers, schema)
                    number += 1
                    block = Block(number)
        if block.ids:
            yield from block.rows(a, b, numbers, schema)

    blocks = stored(rows.mapInArrow(read, columns), "aligned-tokens")
    held = blocks.where(F.col("pair").isNotNull()).select(F.col("block").alias("of"), F.posexplode(F.arrays_zip("pair", "documents")).alias("place", "held"))
    counts = held.groupBy(F.col("held.pair").alias("pair")).agg(F.sum("held.documents").alias("count"))
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("count").alias("highest"))
    counts = counts.join(highest, F.shiftright("pair", 32) == F.col("a")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = held.select("of", "place", F.col("held.pair").alias("pair")).join(counts, "pair").select("of", "place", "count", "best")

    result = f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"

    def total(documents: pa.Table, counted: pa.Table) -> pa.Table:
        own = documents.filter(pa.compute.is_valid(documents["pairs"])).to_pylist()[0]
        pairs, first = np.frombuffer(own["pairs"], "<i4"), np.frombuffer(own["first"], "<i8")
        values = np.zeros((2, counted.num_rows + 1), "int64")  # the last place is for pairs that no document holds
        place = counted["place"].to_numpy()
        values[0, place], values[1, place] = counted["best"].to_numpy(), counted["count"].to_numpy()
        upto = np.concatenate([np.zeros((2, 1), "int64"), np.cumsum(values[:, pairs], axis=1)], axis=1)
        by_stretch = upto[:, first[1:]] - upto[:, first[:-1]]
        rows = documents.filter(pa.compute.is_null(documents["pairs"]))
        sums = [by_stretch[:, np.frombuffer(s.as_buffer(), "<i4")].sum(axis=1) for s in rows["stretches"]]
        sums = np.array(sums, "int64").reshape(-1, 2)
        return pa.table({"id": rows["id"], **{n: rows[n] for n in ("n_a", "n_b", "n_groups", "n_links")},
                         "n_best": sums[:, 0], "count_sum": sums[:, 1], "groups_sha256": rows["groups_sha256"]})

    documents = blocks.drop("pair", "documents")
    return documents.groupBy("block").cogroup(known.groupBy("of")).applyInArrow(total, result).withColumnRenamed("id", id_col)
