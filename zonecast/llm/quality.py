"""Quality scores from attention over the passages of a text.

Only whole texts have labels, but it is some of their passages that make them
good or bad. Every passage is encoded by its three-character runs and by how
often they recur. A gate learned together with the classifier gives each passage a weight, the weights of
a text sum to one, and the weighted sum of its passages is what gets the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm.frames import quoted, slices, utf8

#: Bytes in a passage, kinds of runs told apart, other numbers that describe a passage.
PASSAGE, FEATURES, SHAPE = 512, 512, 3
#: Bytes of text encoded at a time.
CHUNK = 2 << 20


def _kinds() -> np.ndarray:
    """Small number for each byte: 32 kinds."""
    kinds = np.full(256, 31, "int32")  # control characters
    kinds[0x80:] = 30
    kinds[0xC0:] = 29
    for letter in range(26):
        kinds[[ord("a") + letter, ord("A") + letter]] = letter
    kinds[list(b"0123456789")] = 26
    kinds[list(range(0x21, 0x30)) + list(range(0x3A, 0x41)) + list(range(0x5B, 0x61)) + list(range(0x7B, 0x7F))] = 27
    kinds[list(b" \t\r\n")] = 28
    return kinds


KINDS = _kinds()
#: Feature of each run of three kinds, spread by a multiplicative hash.
SLOTS = ((np.arange(1 << 15, dtype="uint32") * np.uint32(2654435769)) >> np.uint32(32 - FEATURES.bit_length() + 1)).astype("int64")


@dataclass(frozen=True)
class Settings:
    """``max_examples`` bounds the labelled texts that the model learns from, chosen by a hash of their id."""

    max_examples: int = 10_000
    hidden: int = 32
    gate: int = 16
    steps: int = 1500
    batch: int = 64
    rate: float = 0.004
    decay: float = 1e-5


@dataclass(frozen=True)
class Model:
    """Layers by name; without examples there are none and every score is 0.5."""

    layers: dict[str, np.ndarray]


def encode(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(counts, first): a row of feature counts for each passage, and the first passage of each text.

    ``starts`` tells where each text starts and the last ends. An empty text has one empty passage.
    """
    sizes = np.diff(starts)
    passages = np.maximum(1, -(-sizes // PASSAGE))
    first = np.cumsum(passages) - passages
    kinds = KINDS[data]
    runs = SLOTS[(kinds[:-2] << 10) | (kinds[1:-1] << 5) | kinds[2:]] if len(data) > 2 else np.zeros(0, "int64")
    text = np.repeat(np.arange(len(sizes)), sizes)[: len(runs)]
    place = np.arange(len(runs)) - starts[text]
    inside = place < sizes[text] - 2
    slot = (first[text] + place // PASSAGE) * FEATURES + runs
    counts = np.bincount(slot[inside], minlength=int(passages.sum()) * FEATURES)
    return np.minimum(counts, 255).astype("uint8").reshape(-1, FEATURES), first


def inputs(counts: np.ndarray) -> np.ndarray:
    """What the model sees of each passage: its runs, and how full and how repetitive it is."""
    runs = np.sqrt(counts, dtype="float32")
    total = np.square(runs).sum(axis=1)
    some = np.maximum(total, 1)
    repeats = np.einsum("ij,ij->i", np.square(runs), np.square(runs)) / some
    shape = np.stack([total / PASSAGE, (counts > 0).sum(axis=1) / some, np.log1p(repeats) / 4], axis=1)
    return np.concatenate([runs / np.sqrt(some)[:, None], shape], axis=1, dtype="float32")


def forward(layers: dict[str, np.ndarray], counts: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """All steps from passage counts to the ``score`` of each text."""
    x = inputs(counts)
    h = np.tanh(x @ layers["code"] + layers["code_0"])
    t, s = np.tanh(h @ layers["tanh"]), _sigmoid(h @ layers["sigmoid"])
    gate = (t * s) @ layers["gate"]
    sizes = np.diff(np.append(first, len(x)))
    weight = np.exp(gate - np.repeat(np.maximum.reduceat(gate, first), sizes))
    weight /= np.repeat(np.add.reduceat(weight, first), sizes)
    z = np.add.reduceat(h * weight[:, None], first, axis=0)
    return {"x": x, "h": h, "t": t, "s": s, "weight": weight, "z": z, "score": _sigmoid(z @ layers["out"] + layers["out_0"])}


def gradients(layers: dict[str, np.ndarray], run: dict[str, np.ndarray], first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Slopes of the mean log loss for every layer."""
    x, h, t, s, weight = (run[k] for k in ("x", "h", "t", "s", "weight"))
    sizes = np.diff(np.append(first, len(x)))
    error = (run["score"] - labels) / len(labels)
    dz = np.repeat(error, sizes)[:, None] * layers["out"]
    along = (dz * h).sum(axis=1)
    dgate = weight * (along - np.repeat(np.add.reduceat(weight * along, first), sizes))
    dts = dgate[:, None] * layers["gate"]
    dt, ds = dts * s * (1 - t * t), dts * t * s * (1 - s)
    dh = (dz * weight[:, None] + dt @ layers["tanh"].T + ds @ layers["sigmoid"].T) * (1 - h * h)
    return {"code": x.T @ dh, "code_0": dh.sum(axis=0), "tanh": h.T @ dt, "sigmoid": h.T @ ds, "gate": (t * s).T @ dgate,
            "out": run["z"].T @ error, "out_0": error.sum(keepdims=True)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(examples: list[tuple[np.ndarray, int]], s: Settings) -> Model:
    """Fit by Adam on (passage counts, label) pairs, in an order drawn with a fixed seed."""
    rng = np.random.default_rng(1)
    shapes = {"code": (FEATURES + SHAPE, s.hidden), "code_0": (s.hidden,), "tanh": (s.hidden, s.gate), "sigmoid": (s.hidden, s.gate),
              "gate": (s.gate,), "out": (s.hidden,), "out_0": (1,)}
    layers = {k: (rng.standard_normal(n) * (0 if k.endswith("_0") else n[0] ** -0.5)).astype("float32") for k, n in shapes.items()}
    layers["code"] *= 5  # inputs have length one
    mean, spread = {k: 0.0 for k in layers}, {k: 0.0 for k in layers}
    order = np.zeros(0, "int64")
    for step in range(1, s.steps + 1):
        if not len(order):
            order = rng.permutation(len(examples))
        chosen, order = [examples[i] for i in order[: s.batch]], order[s.batch:]
        sizes = np.array([len(c) for c, _ in chosen])
        first, labels = np.cumsum(sizes) - sizes, np.array([y for _, y in chosen], "float32")
        slope = gradients(layers, forward(layers, np.concatenate([c for c, _ in chosen]), first), first, labels)
        for k, g in slope.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            spread[k] = 0.999 * spread[k] + 0.001 * g * g
            pace = s.rate * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            layers[k] = (layers[k] * (1 - s.decay) - pace * mean[k] / (np.sqrt(spread[k]) + 1e-8)).astype("float32")
    return Model(layers)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        settings: Settings = Settings()) -> Model:
    """Learn from the texts of ``docs`` that ``labels`` marks 0 or 1.

    Other labels and null ids are left out; an id marked twice counts as good if
    one mark says so. Null texts count as empty.
    """
    label = quoted(label_col).cast("int")
    chosen = (labels.where(label.isin(0, 1) & quoted(id_col).isNotNull())
              .groupBy(quoted(id_col).alias("id")).agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(settings.max_examples))
    texts = docs.select(quoted(id_col).alias("id"), F.coalesce(quoted(text_col).cast("string"), F.lit("")).alias("text"))
    marked = texts.join(F.broadcast(chosen), "id").select("id", "label", "text")  # at most max_examples rows

    def count(batches):
        for b in batches:
            data, starts = utf8(b.column(2))
            for a, z in slices(starts, CHUNK):
                counts, first = encode(data[starts[a]: starts[z]], starts[a: z + 1] - starts[a])
                packed = [counts[i:j].tobytes() for i, j in zip(first, [*first[1:], len(counts)], strict=True)]
                yield pa.RecordBatch.from_arrays([b.column(0)[a:z], b.column(1)[a:z], pa.array(packed, pa.binary())], ["id", "label", "counts"])

    kind = marked.schema["id"].dataType.simpleString()
    counted = marked.mapInArrow(count, f"id {kind}, label int, counts binary")

    def learn(batches):
        examples = [(np.frombuffer(c.as_buffer(), "uint8").reshape(-1, FEATURES), y)
                    for b in batches for c, y in zip(b.column(1), b.column(0).to_pylist(), strict=True)]
        if examples:
            layers = train(examples, settings).layers
            yield pa.RecordBatch.from_arrays([pa.array(list(layers)), pa.array([v.astype("<f4").tobytes() for v in layers.values()], pa.binary()),
                                              pa.array([list(v.shape) for v in layers.values()], pa.list_(pa.int32()))], ["name", "numbers", "shape"])

    rows = (counted.repartition(1).sortWithinPartitions(F.xxhash64("id"), "id", "counts").select("label", "counts")
            .mapInArrow(learn, "name string, numbers binary, shape array<int>").collect())  # the layers: a few dozen KB
    return Model({r["name"]: np.frombuffer(r["numbers"], "<f4").reshape(r["shape"]) for r in rows})


def score(text: Column, model: Model) -> Column:
    """How likely a whole text is good, from 0 to 1. Null and empty texts get the score of an empty passage."""
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, starts = utf8(texts)
            scores = np.full(len(texts), 0.5)
            for a, z in slices(starts, CHUNK) if model.layers else ():
                counts, first = encode(data[starts[a]: starts[z]], starts[a: z + 1] - starts[a])
                scores[a:z] = forward(model.layers, counts, first)["score"]
            yield pa.array(scores)

    return F.arrow_udf(apply, "double")(F.coalesce(text.cast("string"), F.lit("")))
