"""Document fingerprints that add up over paragraphs.

A fingerprint is a sum of wide vectors, one hashed from each paragraph, with
every lane taken modulo a power of two. So it does not depend on the order of
paragraphs, and a paragraph is put in or taken out by adding or subtracting its
vector (:func:`combined`) without reading the rest.

The lanes are of two kinds. Digest lanes (32 bits each) are hashed from the
whole paragraph and tell different documents apart. Sketch lanes count, for each
of 128 hash bits, in how many of the paragraph's short phrases the bit is set;
the angle between two sketches says how much text two documents share.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.llm.frames import quoted

DIGEST_LANES, SKETCH_LANES = 8, 128
MODULUS = 1 << 32
#: Up to eight words, ended early by the end of a sentence or paragraph.
PHRASE = r"(?:[^\s.!?]+[^\S\n]*){1,8}[.!?]*"
#: Documents in a stretch of the id order, and most stretches.
STRETCH, MOST_STRETCHES = 4096, 4096


def _hashed(text: Column) -> Column:
    """One entry for each paragraph and each phrase of a text: whether it is a phrase, and 128 hash bits."""
    def entry(phrase: bool):
        return lambda s: F.struct(F.lit(phrase).alias("phrase"), F.xxhash64(s).alias("h"), F.xxhash64(s, F.lit(1)).alias("g"))
    return F.concat(F.transform(F.split(text, "\n"), entry(False)),
                    F.transform(F.regexp_extract_all(text, F.lit(PHRASE), F.lit(0)), entry(True)))


def _sums() -> list[Column]:
    """Aggregates of exploded entries ``e``: the digest lanes, the phrases, and the sketch lanes two to a number."""
    whole, phrase = ~F.col("e.phrase"), F.col("e.phrase")
    digest = [F.sum(F.when(whole, F.xxhash64("e.h", "e.g", F.lit(i)).bitwiseAND(F.lit(MODULUS - 1))).otherwise(F.lit(0))) for i in range(DIGEST_LANES)]
    pairs = [F.sum(F.when(phrase, F.shiftrightunsigned(f"e.{w}", i).bitwiseAND(F.lit(MODULUS + 1))).otherwise(F.lit(0))) for w in "hg" for i in range(32)]
    return [F.array(*[F.pmod(d, F.lit(MODULUS)) for d in digest]).alias("digest"), F.sum(phrase.cast("long")).alias("phrases"),
            F.flatten(F.array(*[F.array(p.bitwiseAND(F.lit(MODULUS - 1)), F.shiftrightunsigned(p, 32)) for p in pairs])).alias("sketch")]


def fingerprint(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys`` and the struct ``fingerprint`` (digest, phrases, sketch) of each row's whole text; null counts as empty.

    ``keys`` must tell the rows apart; rows with equal keys are summed.
    """
    text = F.coalesce(quoted(text_col).cast("string"), F.lit(""))
    sums = _sums()
    return (texts.select(*keys, F.explode(_hashed(text)).alias("e")).groupBy(*keys).agg(*sums)
            .select(*keys, F.struct("digest", "phrases", "sketch").alias("fingerprint")))


def combined(a: Column, b: Column, sign: int = 1) -> Column:
    """Fingerprint of the paragraphs of ``a`` and ``b`` together, or of ``a`` without those of ``b`` (``sign`` -1)."""
    def lanes(name: str) -> Column:
        return F.zip_with(a[name], b[name], lambda x, y: F.pmod(x + sign * y, F.lit(MODULUS)))
    return F.struct(lanes("digest").alias("digest"), (a["phrases"] + sign * b["phrases"]).alias("phrases"), lanes("sketch").alias("sketch"))


def text_of(print_: Column) -> Column:
    """A fingerprint as hexadecimal text, eight digits a lane."""
    return F.array_join(F.transform(F.concat(print_["digest"], print_["sketch"]), lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """About the share of phrases that two texts have in common, from 0 to 1; 1 for equal fingerprints."""
    def product(x: Column, y: Column) -> Column:
        centred = F.zip_with(x["sketch"], y["sketch"], lambda p, q: (2.0 * p - x["phrases"]) * (2.0 * q - y["phrases"]))
        return F.aggregate(centred, F.lit(0.0), lambda s, v: s + v)
    size = F.sqrt(product(a, a) * product(b, b))
    return (F.when((a["digest"] == b["digest"]) & (a["sketch"] == b["sketch"]), 1.0)
            .when(size > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), product(a, b) / size))).otherwise(0.0))


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(stretch, place, id, text, next_text, last) with the text that follows each in id order.

    After the last document comes the first. Null texts count as empty; null ids
    come before all others. Ids must be numbers. The id order is cut into
    stretches at sampled ids, and each stretch also gets the first document of
    the next one, marked ``last``, so every row moves once and none waits for
    a global sort. Equal ids follow each other in the order of their texts.
    """
    rows = docs.select(quoted(id_col).alias("id"), F.coalesce(quoted(text_col).cast("string"), F.lit("")).alias("text"))
    count = rows.count()
    stretches = min(MOST_STRETCHES, max(1, -(-count // STRETCH)))
    ranks = [i / stretches for i in range(1, stretches)]
    found = rows.agg(F.min("id").alias("least"), F.percentile_approx("id", ranks or [0.5], 100 * max(stretches, 100)).alias("cuts")).first()
    starts = sorted({found["least"], *(found["cuts"] or [] if ranks else [])} - {None})
    known, place = F.array(*map(F.lit, starts)) if starts else F.array(F.lit(0)), rows.withColumn("stretch", F.lit(0))
    step = 1 << max(len(starts) - 1, 0).bit_length()
    while step := step >> 1:  # binary search for the last start not above the id
        place = place.withColumn("stretch", F.col("stretch") + F.when(F.get(known, F.col("stretch") + step) <= F.col("id"), step).otherwise(0))
    heads = (place.where(F.col("id").isin(starts)).groupBy("stretch", "id").agg(F.min("text").alias("text"))  # one row a stretch
             .select("id", "text", F.pmod(F.col("stretch") - 1, F.lit(max(len(starts), 1))).alias("stretch"), F.lit(True).alias("last")))
    order = Window.partitionBy("stretch").orderBy("last", "id", "text")
    return place.withColumn("last", F.lit(False)).unionByName(heads).select(
        "stretch", F.row_number().over(order).alias("place"), "id", "text", F.lead("text").over(order).alias("next_text"), "last")


def edited(text: Column, following: Column) -> Column:
    """``text`` with its last half (rounded down) replaced by the start of ``following``."""
    half = F.floor(F.char_length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.char_length(text) - half), F.substring(following, F.lit(1), half))


def compare_with_edit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each document and of its edited text, and how alike they are.

    One row for each row of ``docs``: id, ``n_chars``, ``edited_sha256``, the
    structs ``own``, ``edited`` and ``next`` (of the document that
    follows). An empty table gives no rows.
    """
    rows = with_next(docs, id_col, text_col)
    changed = edited(F.col("text"), F.coalesce("next_text", F.lit("")))
    versions = (rows.withColumn("changed", changed).select(
        "stretch", "place", "id", "last", F.char_length("text").cast("long").alias("n_chars"), F.sha2(F.col("changed").cast("binary"), 256).alias("edited_sha256"),
        F.posexplode(F.array("text", "changed")).alias("version", "text")))
    keys = ["stretch", "place", "version", "id", "last", "n_chars", "edited_sha256"]
    order = Window.partitionBy("stretch").orderBy("place", "version")
    return (fingerprint(versions, keys).withColumns({"edited": F.lead("fingerprint", 1).over(order), "next": F.lead("fingerprint", 2).over(order)})
            .where((F.col("version") == 0) & ~F.col("last"))
            .select(F.col("id").alias(id_col), "n_chars", "edited_sha256", F.col("fingerprint").alias("own"), "edited", "next"))
