"""Toxicity scores from logistic regression fitted by FTRL-proximal.

Features are hashed words, word stems (the first letters of a word, which
inflected forms share), word pairs and pairs that skip one word. The fit
keeps a learning rate for each weight, and its L1 term leaves most weights at
exactly zero, so the model is a short list that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm.frames import quoted

#: Two odd multipliers that tell the second word of a pair, next or after a skip, from the first.
NEXT, SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: Letters in a stem.
STEM = 4


@dataclass(frozen=True)
class Settings:
    """How the model is fitted.

    ``max_examples`` bounds the labelled texts it learns from, chosen by a hash
    of their id; ``bits`` is the log2 of the number of weights; the others are
    the usual parameters of FTRL-proximal.
    """

    max_examples: int = 20_000
    bits: int = 20
    epochs: int = 6
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.5


@dataclass(frozen=True)
class Model:
    """Weights other than zero by slot, the intercept, and whether there were examples to learn from."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float
    bits: int
    learned: bool = True

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << self.bits, "float32")
        out[self.slots] = self.weights
        return out


def word_hashes(text: Column) -> Column:
    """Hashes of each word of a text and then of each word's stem, in one array.

    A word is a run of letters and digits, in lower case.
    """
    words = F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    words = F.filter(words, lambda w: w != "")
    return F.concat(F.transform(words, lambda w: F.xxhash64(w)), F.transform(words, lambda w: F.xxhash64(F.substring(w, 1, STEM), F.lit(1))))


def features(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Slots of a text's words, stems, word pairs and skip pairs; repeats included."""
    words, stems = np.split(hashes.view("uint64"), 2)
    with np.errstate(over="ignore"):
        hashed = np.concatenate([words, words[:-1] ^ (words[1:] * NEXT), words[:-2] ^ (words[2:] * SKIP), stems])
        return ((hashed * NEXT) >> np.uint64(64 - bits)).astype("int32")


def distinct(slots: np.ndarray) -> np.ndarray:
    slots = np.sort(slots)
    return slots[np.append(True, slots[1:] != slots[:-1])] if len(slots) else slots


def _texts(words: pa.ListArray) -> Iterator[np.ndarray]:
    values, ends = words.values.to_numpy(zero_copy_only=False).astype("int64", copy=False), words.offsets.to_numpy()
    return (values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True))


def _sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def fit_ftrl(examples: list[tuple[np.ndarray, int]], s: Settings) -> Model:
    """One model from (slots, label) examples, seen in the given order in each epoch."""
    size = 1 << s.bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)  # the last slot is the intercept

    def weight(i, l1):
        return np.where(np.abs(z[i]) <= l1, 0.0, -(z[i] - np.sign(z[i]) * l1) / ((s.beta + np.sqrt(n[i])) / s.alpha + s.l2))

    for _ in range(s.epochs):
        for slots, label in examples:
            i = np.append(slots, size)
            l1 = np.full(len(i), s.l1)
            l1[-1] = 0.0
            w = weight(i, l1)
            slope = _sigmoid(w.sum()) - label
            seen = n[i]
            z[i] += slope - (np.sqrt(seen + slope * slope) - np.sqrt(seen)) / s.alpha * w
            n[i] = seen + slope * slope
    w = weight(np.arange(size), s.l1)
    slots = np.flatnonzero(w)
    return Model(slots, w[slots], float(weight(np.array([size]), 0.0)[0]), s.bits)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        settings: Settings = Settings()) -> Model:
    """Fit on the texts of ``docs`` that ``labels`` marks 0 or 1.

    Other labels and null ids are left out; an id marked twice counts as toxic
    if one mark says so. Without examples every score is 0.5.
    """
    label = quoted(label_col).cast("int")
    chosen = (labels.where(label.isin(0, 1) & quoted(id_col).isNotNull())
              .groupBy(quoted(id_col).alias("_id")).agg(F.max(label).alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(settings.max_examples))
    marked = (docs.select(quoted(id_col).alias("_id"), quoted(text_col).alias("_text"))
              .join(F.broadcast(chosen), "_id")  # at most max_examples rows
              .select("_id", "_label", word_hashes(F.col("_text")).alias("_words")))

    def reduce(batches):
        for b in batches:
            slots = [distinct(features(words, settings.bits)).astype("<i4").tobytes() for words in _texts(b.column(2))]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(slots, pa.binary())], ["_id", "_label", "_slots"])

    kind = marked.schema["_id"].dataType.simpleString()
    examples = (marked.mapInArrow(reduce, f"_id {kind}, _label int, _slots binary")
                .repartition(1).sortWithinPartitions(F.xxhash64("_id"), "_id", "_slots").select("_slots", "_label"))

    def learn(batches):
        seen = [(np.frombuffer(slots.as_buffer(), "<i4"), label) for b in batches
                for slots, label in zip(b.column(0), b.column(1).to_pylist(), strict=True)]
        if not seen:
            return
        m = fit_ftrl(seen, settings)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(m.slots, -1)), pa.array(np.append(m.weights, m.intercept))], ["slot", "weight"])

    fitted = examples.mapInArrow(learn, "slot long, weight double").toPandas()
    if fitted.empty:
        return Model(np.zeros(0, "int64"), np.zeros(0), 0.0, settings.bits, learned=False)
    own = fitted["slot"] >= 0
    return Model(fitted["slot"][own].to_numpy(), fitted["weight"][own].to_numpy(), float(fitted["weight"][~own].iloc[0]), settings.bits)


def score(text: Column, model: Model) -> Column:
    """How likely a whole text is toxic, from 0 to 1. Null and empty texts get the score of a text without features."""
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = model.dense()
        for b in batches:
            scores = []
            for words in _texts(b):
                slots = features(words, model.bits)
                slots = distinct(slots[weights[slots] != 0])
                scores.append(_sigmoid(float(weights[slots].sum(dtype="float64")) + model.intercept))
            yield pa.array(scores, pa.float64())

    return F.arrow_udf(apply, "double")(word_hashes(text))
