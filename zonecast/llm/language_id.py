"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. A run of three characters is
bound into one vector, the product of its letters' vectors, each permuted by
its place in the run. The vectors of all runs of a text are summed into its
profile, and the profiles of a language's texts into the language's prototype.
A text gets the language whose prototype has the largest cosine with its
profile.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.frames import quoted

#: Length of the vectors, characters in a run, texts summed at a time, runs bound at a time.
DIMENSIONS, RUN, TEXTS, BOUND = 1024, 3, 256, 4096
#: More languages than this is an error: their prototypes are sent to every task.
MAX_LANGUAGES = 5000
#: For texts without letters.
UNKNOWN = "und"


class Profiler:
    """Profiles of texts; keeps the letters' vectors between texts."""

    def __init__(self) -> None:
        #: Lower-case code point of each letter's code point, 0 for all else.
        self.letters = np.zeros(sys.maxunicode + 1, "uint32")
        for c in map(chr, range(sys.maxunicode + 1)):
            if c.isalpha():
                self.letters[ord(c)] = ord(c.lower()[0])
        self.vectors: dict[int, np.ndarray] = {}

    def runs(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Distinct three-character runs of a text, as numbers, and their counts.

        Case is ignored, and what lies between two words counts as one space.
        """
        letters = self.letters[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]
        letters = np.concatenate([[0], letters, [0]]).astype("int64")
        letters = letters[np.append(True, (letters[1:] != 0) | (letters[:-1] != 0))]
        if len(letters) < RUN:
            return np.zeros(0, "int64"), np.zeros(0, "int64")
        return np.unique((letters[:-2] << 42) | (letters[1:-1] << 21) | letters[2:], return_counts=True)

    def vector(self, letter: int) -> np.ndarray:
        if letter not in self.vectors:
            signs = np.random.default_rng([letter, 7]).integers(0, 2, DIMENSIONS, "int8")
            self.vectors[letter] = signs * np.int8(2) - np.int8(1)
        return self.vectors[letter]

    def bind(self, numbers: np.ndarray) -> np.ndarray:
        """The vector of each run."""
        mask = (1 << 21) - 1
        codes = np.stack([numbers >> 42, (numbers >> 21) & mask, numbers & mask])
        alphabet, at = np.unique(codes, return_inverse=True)
        vectors, at = np.stack([self.vector(int(c)) for c in alphabet]), at.reshape(codes.shape)
        return np.roll(vectors, 2, axis=1)[at[0]] * np.roll(vectors, 1, axis=1)[at[1]] * vectors[at[2]]

    def profiles(self, counted: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """One summed vector for each text's (runs, counts)."""
        out = np.zeros((len(counted), DIMENSIONS), "float32")
        distinct, column = np.unique(np.concatenate([n for n, _ in counted]), return_inverse=True)
        row = np.repeat(np.arange(len(counted)), [len(n) for n, _ in counted])
        times = np.concatenate([c for _, c in counted])
        order = np.argsort(column, kind="stable")
        row, column, times = row[order], column[order], times[order]
        for at in range(0, len(distinct), BOUND):
            here = slice(*np.searchsorted(column, [at, at + BOUND]))
            counts = np.zeros((len(counted), min(BOUND, len(distinct) - at)), "float32")
            counts[row[here], column[here] - at] = times[here]
            out += counts @ self.bind(distinct[at: at + BOUND]).astype("float32")
        return out


@dataclass(frozen=True)
class Prototypes:
    languages: list[str] = field(default_factory=list)
    vectors: np.ndarray = field(default_factory=lambda: np.zeros((0, DIMENSIONS)))


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Prototypes:
    """One prototype for each language in ``docs``; rows with a null text or language are left out."""
    rows = docs.where(quoted(text_col).isNotNull() & quoted(lang_col).isNotNull()).select(
        quoted(text_col).cast("string").alias("text"), quoted(lang_col).cast("string").alias("lang"))

    def total(batches):
        profiler, sums = Profiler(), {}
        for b in batches:
            for at in range(0, b.num_rows, TEXTS):
                part = b.slice(at, TEXTS)
                by_language: dict[str, list] = {}
                for text, lang in zip(part.column(0), part.column(1).to_pylist(), strict=True):
                    by_language.setdefault(lang, []).append(profiler.runs(text.as_py()))
                for lang, counted in by_language.items():
                    numbers, at_ = np.unique(np.concatenate([n for n, _ in counted]), return_inverse=True)
                    counts = np.bincount(at_, np.concatenate([c for _, c in counted]), len(numbers)).astype("int64")
                    sums[lang] = sums.get(lang, 0) + profiler.profiles([(numbers, counts)])[0].astype("float64")
        for lang, vector in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype="int32")),
                                              pa.array(np.rint(vector).astype("int64"))], ["lang", "place", "total"])

    summed = (rows.mapInArrow(total, "lang string, place int, total long").groupBy("lang", "place").agg(F.sum("total").alias("total"))
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "total"))).alias("vector"))
              .orderBy("lang").limit(MAX_LANGUAGES + 1).collect())
    if len(summed) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    vectors = np.array([[x["total"] for x in r["vector"]] for r in summed], "float64").reshape(-1, DIMENSIONS)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return Prototypes([r["lang"] for r in summed], vectors / np.where(norms > 0, norms, 1))


def predict(docs: DataFrame, prototypes: Prototypes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row id, lang_pred, score): the likeliest language of each whole text and the cosine, at least 0.

    ``und`` and 0 for null texts, texts without letters, and without prototypes.
    """
    rows = docs.select(quoted(id_col).alias("id"), quoted(text_col).cast("string").alias("text"))

    def apply(batches):
        names, profiler = prototypes.languages, Profiler()
        for b in batches:
            for at in range(0, b.num_rows, TEXTS):
                part = b.slice(at, TEXTS)
                counted = [profiler.runs(t.as_py() or "") for t in part.column(1)]
                vectors = profiler.profiles(counted).astype("float64")
                norms = np.linalg.norm(vectors, axis=1)
                lang, score = [UNKNOWN] * len(counted), np.zeros(len(counted))
                if names:
                    cosine = vectors @ prototypes.vectors.T / np.where(norms > 0, norms, 1)[:, None]
                    best = cosine.argmax(axis=1)
                    score = np.where(norms > 0, np.clip(cosine.max(axis=1), 0, 1), 0)
                    lang = [names[k] if n > 0 else UNKNOWN for k, n in zip(best, norms, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(lang, pa.string()), pa.array(score)], ["id", "lang_pred", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(apply, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
