"""The text operators applied to a folder of tables.

Each function takes the session and the folder holding ``documents``,
``labels`` and ``embeddings``, runs its operator over the whole table and
returns one row per document (or per piece or neighbour).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm import (fill_in_middle, fingerprints, language_id, mixing, near_duplicates, neighbours, packing, quality, repeated_passages, secrets,
                          sharding, tokenizer_alignment, toxicity)

#: Tokenizer of packed sequences, and the two that are aligned, in the folder that TOKENIZER_DIR names.
VOCABULARY, BYTE_LEVEL, PIECES = "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def vocabulary_file(name: str = VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predicted language of every document, learned from the documents not held out."""
    docs = table(spark, location, "documents")
    model = language_id.fit(docs.where(~held_out(F.col("doc_id"))))
    return language_id.predict(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels not held out."""
    docs, labels = table(spark, location, "documents"), table(spark, location, "labels")
    model = toxicity.fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Secrets in every document: numbers by known form, a digest of those, and all spans."""
    found = secrets.scan(table(spark, location, "documents"))
    known = [f.kind for f in secrets.FORMS]

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin(known))
    return found.select("doc_id", *map(number, known), F.sha2(secrets.written(base).cast("binary"), 256).alias("base_sha256"),
                        secrets.written(F.col("secrets")).alias("spans"))


def document_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprint of every document, and how like it an edited text and the next document are."""
    compared = fingerprints.compare_with_edit(table(spark, location, "documents"))
    return compared.select("doc_id", "n_chars", "edited_sha256", fingerprints.text_of(F.col("own")).alias("fingerprint"),
                           fingerprints.text_of(F.col("edited")).alias("edited_fingerprint"),
                           fingerprints.likeness(F.col("own"), F.col("edited")).alias("near_edited"),
                           fingerprints.likeness(F.col("own"), F.col("next")).alias("near_next"))


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """SimHash of every document over three-word shingles and its group within two bits."""
    return near_duplicates.near_duplicate_groups(table(spark, location, "documents"), words_in_shingle=3, radius=2).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, to every twentieth vector."""
    vectors = table(spark, location, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def documents_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """What is left of every document without passages that an earlier document holds."""
    left = repeated_passages.remove_repeated(table(spark, location, "documents"))
    spans = (F.size("removed") / 2).cast("long")
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), spans.alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""
    return packing.pack(table(spark, location, "documents"), vocabulary_file()).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """How many words of every document a mix of 150% of all words takes, by source weight."""
    return mixing.mix(table(spark, location, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Shard and slot of every document in 40 shards of near-equal bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = table(spark, location, "documents").select("doc_id", "text", F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shard(docs, 40).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                           F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality score of every document, learned from the labels not held out."""
    docs, labels = table(spark, location, "documents"), table(spark, location, "labels")
    model = quality.fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def rearranged_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, by digest, and the text got back from it."""
    moved = fill_in_middle.fill_in_middle(table(spark, location, "documents"))

    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                        digest(fill_in_middle.restore(F.col("output"), F.col("form"))).alias("restored_sha256"))


def aligned_tokens(spark: SparkSession, location: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document, and how usual its links are."""
    return tokenizer_alignment.align_tokens(table(spark, location, "documents"), vocabulary_file(BYTE_LEVEL), vocabulary_file(PIECES))
