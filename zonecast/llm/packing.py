"""Pack tokenised documents into fixed-length training sequences.

Documents are tokenised where they lie and cut only if they are longer than a
sequence. Pieces are dealt into groups by a hash, and each group is packed best
fit decreasing: longest piece first, each into the open sequence with the least
room that still holds it, found in a segment tree over the remaining
capacities. Groups are large enough that their few last sequences hardly count
and small enough for one task's memory.
"""

from __future__ import annotations

import math
import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.frames import quoted

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Documents behind each packing group, or bytes of text where documents are long.
GROUP_DOCS, GROUP_BYTES = 8192, 64 << 20
#: Distinct words whose ids a task remembers; those not met for long are forgotten.
REMEMBERED_WORDS = 500_000
#: Small letters that are common in Latin script, and a word of them with what follows them.
LETTERS = string.ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
LETTERS_FIRST = re.compile(rb"((?:[a-z]++|\xc3[\x9f-\xb6\xb8-\xbf])++)([^A-Za-z'\x80-\xff]*)")
#: Bytes of a text that are tokenised at a time.
CHUNK = 4 << 20


@lru_cache(maxsize=1)
def read_tokenizer(vocabulary: str) -> Tokenizer:
    """The tokenizer of a file's text, kept for a worker's next task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
    from tokenizers import Tokenizer

    return Tokenizer.from_str(vocabulary)


class KnownWords(dict[bytes, bytes]):
    """Token ids of words, found when a word is first asked for.

    If the tokenizer ignores case and splits letters from punctuation, spellings
    such as ``word`` and ``word,`` share the ids of ``word``, which need no
    normalising.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.older: dict[bytes, bytes] = {}
        self.encode, self.tokenize = tokenizer.encode, tokenizer.model.tokenize
        normal, split = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.simple = bool(normal and split and normal.normalize_str(string.ascii_uppercase + LETTERS) == string.ascii_lowercase + LETTERS)
        if self.simple:
            #: How the vocabulary writes each letter.
            self.written = {ord(x): "".join(part for part, _ in split.pre_tokenize_str(x)) for x in LETTERS}
            word = LETTERS.translate(self.written)
            self.simple = [x for x, _ in split.pre_tokenize_str(f"{LETTERS},{LETTERS}1")] == [word, ",", word, "1"]

    def forget(self) -> None:
        """Let go of words not met since this was last called."""
        self.older = dict(self)
        self.clear()

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.pop(word, None)
        if ids is None:
            ids = self.find(word)
        self[word] = ids
        return ids

    def find(self, word: bytes) -> bytes:
        found = LETTERS_FIRST.fullmatch(word) if self.simple else None
        if not found:
            return b"".join([i.to_bytes(4, "little") for i in self.encode(word.decode(), add_special_tokens=False).ids])
        if found[2]:
            return self[found[1]] + self[found[2]]
        return b"".join([x.id.to_bytes(4, "little") for x in self.tokenize(word.decode().translate(self.written))])


class WordTokenizer:
    """Token ids of whole texts for tokenizers that never join words across white space.

    The ids of a text are then those of its words in a row, so a word is
    encoded once and remembered.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = read_tokenizer(vocabulary)
        self.known = KnownWords(self.tokenizer)
        self.special = [x.content.lower().encode() for x in self.tokenizer.get_added_tokens_decoder().values()]

    def ids(self, text: bytes) -> bytes:
        """Little-endian unsigned 32-bit ids of a UTF-8 text."""
        folded = text.lower() if self.known.simple else text
        if any(s in folded for s in self.special):  # these are case-sensitive
            folded = text
        words = folded.split()
        if len(self.known) > REMEMBERED_WORDS // 2:
            self.known.forget()
        return b"".join(map(self.known.__getitem__, words))

    def chunks(self, text: bytes) -> Iterator[bytes]:
        """:meth:`ids` of a text of any length, a few megabytes at a time, cut at spaces."""
        at = 0
        while len(text) - at > CHUNK:
            end = text.find(b" ", at + CHUNK)
            if end < 0:
                break
            yield self.ids(text[at:end])
            at = end
        yield self.ids(text[at:] if at else text)


class TightestFit:
    """Open sequences by remaining room, in a segment tree over the capacities."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """(room, sequence) with the least room of at least ``length``, removed; None if there is none."""
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: nothing more to the right below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not self.count[node]:
                node += 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.open[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece; no length exceeds ``capacity``."""
    sequence, offset = np.zeros(len(lengths), "int64"), np.zeros(len(lengths), "int64")
    fits, made = TightestFit(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = fits.take(length) if length < capacity else None
        if found is None:
            found, made = (capacity, made), made + 1
        room, sequence[i] = found
        offset[i] = capacity - room
        if room > length:
            fits.add(room - length, int(sequence[i]))
    return sequence, offset


def tokenized_pieces(docs: DataFrame, vocabulary_file: str, capacity: int = 2048, id_col: str = "doc_id",
                     text_col: str = "text", end_id: int = 0) -> DataFrame:
    """(row id, piece, start, length, ids): each document's token ids and ``end_id``, cut every ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit numbers. Null texts are empty:
    their only token is ``end_id``.
    """
    vocabulary = Path(vocabulary_file).read_text(encoding="utf-8")
    end, width = np.asarray([end_id], "<u4").tobytes(), 4 * capacity

    def cut(batches):
        words = WordTokenizer(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows, out = batch.slice(at, 256), []
                for row_id, text in zip(rows.column(0).to_pylist(), rows.column(1), strict=True):
                    rest, piece = b"", 0
                    for ids in words.chunks(text.as_py()):
                        rest += ids
                        while len(rest) > width:
                            full = len(rest) // width * width
                            full -= width * (full == len(rest))
                            out += [(row_id, piece + k, rest[k * width: (k + 1) * width]) for k in range(full // width)]
                            piece, rest = piece + full // width, rest[full:]
                    rest += end
                    out += [(row_id, piece + k, rest[k * width: (k + 1) * width]) for k in range(-(-len(rest) // width))]
                keys, pieces, ids = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.types[0]), pa.array(pieces, pa.int32()), pa.array(ids, pa.binary())],
                                                 ["id", "piece", "ids"])

    text = F.coalesce(quoted(text_col).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(quoted(id_col).alias("id"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, piece int, ids binary").select(
        F.col("id").alias(id_col), "piece", (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"), "ids")


def pack(docs: DataFrame, vocabulary_file: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text",
         end_id: int = 0) -> DataFrame:
    """Every piece of every document with its place in a training sequence.

    Adds ``sequence_id`` and ``offset`` to :func:`tokenized_pieces`; the pieces
    of a sequence follow each other from offset 0 without gaps. Repeated
    documents are packed as often as they occur. An empty table gives no rows.
    """
    pieces = tokenized_pieces(docs, vocabulary_file, capacity, id_col, text_col, end_id)
    size = docs.agg(F.count("*").alias("rows"), F.sum(F.octet_length(quoted(text_col))).alias("bytes")).first()
    groups = max(1, math.ceil(size["rows"] / GROUP_DOCS), math.ceil((size["bytes"] or 0) / GROUP_BYTES))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(quoted(id_col), "piece"), F.lit(groups)).cast("long"))

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), (id_col, "ascending"), ("piece", "ascending")])
        sequence, offset = best_fit_decreasing(table["length"].to_numpy(), capacity)
        group = table["_group"].to_numpy()
        return (table.drop_columns(["_group"]).append_column("sequence_id", pa.array(group * 2**32 + sequence))
                .append_column("offset", pa.array(offset)))

    kind = pieces.schema[id_col].dataType.simpleString()
    return dealt.groupBy("_group").applyInArrow(
        place, f"`{id_col}` {kind}, piece int, start long, length long, ids binary, sequence_id long, offset long")
