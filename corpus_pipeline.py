"""From raw documents to packed training sequences.

Each stage gets what the one before it kept, written as Parquet, and applies
one text operator: toxic documents go, one document of each group of
near-duplicates stays, secrets are blotted out, sources are mixed to their
target weights, and the mix is packed into sequences of 2048 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm import mixing, near_duplicates, packing, secrets, toxicity
from zonecast.llm.frames import stored
from zonecast.llm.queries import table, vocabulary_file


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half; all of them if no label tells what is toxic.

    Null and empty texts have no words to be toxic and stay; repeated rows stay or go together.
    """
    model = toxicity.fit(docs, table(spark, sf_dir, "labels"))
    if not model.learned:
        return docs
    return docs.where(toxicity.score(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked within two bits.

    All texts without words are alike, so one of them stays, and one of any repeated rows.
    """
    return near_duplicates.without_near_duplicates(docs, words_in_shingle=3, radius=2)


def blot_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a marker in place of each secret; null texts stay null.

    A column ``n_chars`` then gives the new length.
    """
    plain = secrets.redact(docs)
    if "n_chars" not in docs.columns:
        return plain
    return plain.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; null texts and texts without words are not taken."""
    return mixing.emit(mixing.mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document piece and its place in a training sequence; an empty text is one end mark."""
    return packing.pack(docs, vocabulary_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", blot_out_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
