"""Find secrets in whole texts: known forms, and strings that look random.

Known forms are assignments to names such as ``password``, access key ids and
long hexadecimal numbers. Beside them, candidate strings of a character class
are searched for stretches of high Shannon entropy: a window slides over the
string, and only the counts of the character that leaves and of the one that
enters change its entropy. What matches the allow list (placeholders, counting
sequences) is cut out of a candidate, and the pieces between are searched. One
such stretch makes the whole candidate a secret.

All steps are DataFrame expressions. Positions count code points from 0; ends
are exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm.frames import quoted


@dataclass(frozen=True)
class Form:
    """A known form: leftmost matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


FORMS = (
    Form("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Form("access", "AKIA[A-Z0-9]+", 0, 20),
    Form("hex", "[0-9a-f]+", 0, 24),
)


@dataclass(frozen=True)
class CharacterClass:
    """Candidates of one class and the bits a character that make a window suspicious."""

    kind: str
    pattern: str
    bits: float


def _run(letters: str) -> str:
    """Pattern of a whole run of ``letters``, unless a word before it names it a sample."""
    return f"(?<![{letters}])(?=[{letters}]{{24}})(?<!(?i:example|placeholder|changeme|your)[_-])[{letters}]{{24,}}+"


#: Strings over a small alphabet repeat characters sooner, so each alphabet has its own bound: what the best window
#: of 99 in 100 random strings of 24 characters reaches. Paths and titles come close to random base64, so strings
#: with separators need more, unless they mix cases and hold no long word.
CLASSES = (
    CharacterClass("random_hex", "(?<![0-9A-Fa-f])[0-9A-Fa-f]{24,}+", 3.0),
    CharacterClass("random_lower", _run("a-z0-9"), 3.5),
    CharacterClass("random_upper", _run("A-Z0-9"), 3.5),
    CharacterClass("random_base64", _run("A-Za-z0-9"), 3.8),
    CharacterClass("random_base64", "(?<![#])(?=[#]{24})(?=[#]*[a-z])(?=[#]*[A-Z])(?![#]*[a-z]{8})[#]{24,}+".replace("#", "A-Za-z0-9+/_=-"), 3.8),
    CharacterClass("random_base64", "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}+", 4.1),
)
#: Characters in a window, and characters of a candidate that are searched together.
WINDOW, PART = 24, 256
#: Parts of a candidate that are not secret; a word that names a sample takes the run joined to it along.
ALLOWED = r"(?i)(?:example|placeholder|changeme)(?:[_-][a-z0-9]+)?|your[_-][a-z0-9]*|abcdefgh|01234567|12345678|(.)\1{7,}"
#: Stands in a text for a secret taken out.
REDACTED = "[SECRET]"

SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def running_totals(numbers: Column) -> Column:
    """Sums of the first 1, 2, ... elements of an array of int, in time linear in its size up to a small factor."""
    block = 256
    blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(block)), lambda at: F.slice(numbers, at, block))
    start = F.array(F.array(F.lit(0)))
    sums = F.aggregate(blocks, start, lambda done, b: F.array_append(done, F.aggregate(
        b, F.slice(F.element_at(done, -1), -1, 1), lambda s, x: F.array_append(s, F.element_at(s, -1) + x))))
    return F.flatten(F.transform(F.slice(sums, 2, F.size(sums)), lambda s: F.slice(s, 2, F.size(s))))


def _matches(text: Column, pattern: str, wanted: Callable[[Column], Column], rank: int, kind: str,
             within: Callable[[Column], Column] | None = None) -> Column:
    """Spans of the matches that are ``wanted``; ``within`` gives the (start, end) in a match that counts."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(hits)), hits, lambda gap, hit: F.char_length(gap) + F.char_length(hit))
    found = F.filter(F.zip_with(hits, running_totals(steps), lambda hit, end: F.struct(hit.alias("hit"), end.alias("end"))), lambda x: wanted(x["hit"]))
    if within is not None:
        found = F.filter(F.transform(found, lambda x: F.struct(x["hit"].alias("hit"), x["end"].alias("end"), within(x["hit"]).alias("part"))),
                         lambda x: x["part"]["start"].isNotNull())

    def span(x: Column) -> Column:
        start = x["end"] - F.char_length(x["hit"])
        a, b = (start, x["end"]) if within is None else (start + x["part"]["start"], start + x["part"]["end"])
        return F.struct(a.cast("int").alias("start"), F.lit(rank).alias("rank"), b.cast("int").alias("end"), F.lit(kind).alias("kind"))

    return F.when(text.rlike(pattern), F.transform(found, span)).otherwise(F.array().cast(SPAN))


def _random_stretch(string: Column, bits: float) -> Column:
    """(start, end) from the first to the last window with at least ``bits`` of entropy a character; nulls if there is none."""
    weight = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)])
    none = F.lit(None).cast("int")

    def count(window: Column, char: Column) -> Column:
        return F.char_length(window) - F.char_length(F.replace(window, char, F.lit("")))

    def slide(part: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            full = i >= WINDOW
            window = F.substring(part, F.greatest(i - WINDOW, F.lit(0)) + 1, F.least(i, F.lit(WINDOW)))
            leaves, enters = count(window, F.substring(window, F.lit(1), F.lit(1))), F.substring(part, i + 1, F.lit(1))
            others = count(F.when(full, F.substring(window, F.lit(2), F.lit(WINDOW))).otherwise(window), enters)
            change = F.get(weight, others + 1) - F.get(weight, others) + F.when(full, F.get(weight, leaves - 1) - F.get(weight, leaves)).otherwise(0.0)
            return F.struct((state["sum"] + change).alias("sum"), F.array_append(state["sums"], state["sum"] + change).alias("sums"))
        start = F.struct(F.lit(0.0).alias("sum"), F.array().cast("array<double>").alias("sums"))
        return F.aggregate(F.sequence(F.lit(0), F.char_length(part) - 1), start, step, lambda s: s["sums"])

    # parts overlap by all but one character of a window, so each window lies in one part
    parts = F.regexp_extract_all(string, F.lit(f"(?=(.{{1,{PART + WINDOW - 1}}})).{{1,{PART}}}"), F.lit(1))
    most = (math.log2(WINDOW) - bits) * WINDOW + 1e-9
    ends = F.flatten(F.transform(parts, lambda part, k: F.filter(
        F.transform(slide(part), lambda total, i: F.when((i >= WINDOW - 1) & (total <= most), k * PART + i + 1).otherwise(none)), lambda e: e.isNotNull())))
    return F.struct((F.array_min(ends) - WINDOW).alias("start"), F.array_max(ends).alias("end"))


def find(text: Column, forms: tuple[Form, ...] = FORMS, classes: tuple[CharacterClass, ...] = CLASSES, allowed: str = ALLOWED) -> Column:
    """All secrets of a text as an array of (start, rank, end, kind), by start and then by kind as listed."""
    spans = []
    for rank, form in enumerate(forms):
        def enough(hit: Column, form: Form = form) -> Column:
            return F.char_length(F.regexp_extract(hit, form.pattern, form.group) if form.group else hit) >= form.least
        # without a long enough run there is no need to list the short ones
        some = F.lit(True) if form.group else text.rlike(form.pattern.removesuffix("+") + f"{{{form.least - len(form.pattern.split('[')[0])},}}")
        spans.append(F.when(some, _matches(text, form.pattern, enough, rank, form.kind)).otherwise(F.array().cast(SPAN)))
    kinds = list(dict.fromkeys(c.kind for c in classes))
    for c in classes:
        rank = len(forms) + kinds.index(c.kind)

        def candidate(hit: Column) -> Column:
            return (F.char_length(hit) >= WINDOW) & hit.rlike("[0-9]") & hit.rlike("[A-Za-z]")

        def random(hit: Column, c: CharacterClass = c) -> Column:
            pieces = F.filter(F.split(hit, allowed, -1), candidate)
            some = F.exists(pieces, lambda piece: _random_stretch(piece, c.bits)["start"].isNotNull())
            # the ends of a token need not look random, so all of the candidate counts
            return F.when(some, F.struct(F.lit(0).alias("start"), F.char_length(hit).alias("end")))

        spans.append(_matches(text, c.pattern, candidate, rank, c.kind, random))
    return F.sort_array(F.array_distinct(F.concat(*spans)))  # classes of one kind can find the same string


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, secrets) of every row; null and empty texts have none."""
    return docs.select(quoted(id_col).alias(id_col), find(F.coalesce(quoted(text_col).cast("string"), F.lit(""))).alias("secrets"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every secret replaced by a marker; overlapping secrets become one."""
    def merge(done: Column, s: Column) -> Column:
        last, new = F.element_at(done, -1), F.struct(s["start"].alias("start"), s["end"].alias("end"))
        return F.when(s["start"] <= last["end"], F.array_append(F.slice(done, 1, F.size(done) - 1), F.struct(
            last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end")))).otherwise(F.array_append(done, new))

    # a first span of no width before the text keeps the list from ever being empty
    before = F.array(F.struct(F.lit(-1).alias("start"), F.lit(-1).alias("end")))
    merged = F.aggregate(spans, before, merge)
    after = F.concat(F.transform(F.slice(merged, 2, F.size(merged)), lambda s: s["start"]), F.array(F.char_length(text)))
    kept = F.zip_with(merged, after, lambda s, end: F.substring(text, F.greatest(s["end"], F.lit(0)) + 1, end - F.greatest(s["end"], F.lit(0))))
    return F.when(F.size(spans) > 0, F.array_join(kept, REDACTED)).otherwise(text)


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with the secrets in its text replaced by a marker; null texts stay null."""
    found = docs.select(F.struct("*").alias("kept"), find(F.coalesce(quoted(text_col).cast("string"), F.lit(""))).alias("secrets"))
    return found.select(*[(redacted(F.col("kept")[c], F.col("secrets")) if c.lower() == text_col.lower() else F.col("kept")[c]).alias(c) for c in docs.columns])
