"""Corpus jobs over a folder of tables; each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import (collocations, exact_dedup, fingerprints, html_text, language_id, language_model, line_dedup, mixing,
                            ngram_join, packing, sharding, toxicity)
from creditlens.llm.common import read


def fold(parts: int) -> Column:
    """Remainder that decides which documents a model may learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def held_out_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, folder, "documents")
    model = language_id.fit_languages(docs.filter(fold(4) != 2))
    return language_id.predict_languages(docs, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes; ``grown_shard`` is null because sizes decide, not ids."""
    return sharding.assign_shards(read(spark, folder, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat the text of an earlier one."""
    return exact_dedup.mark_duplicates(read(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited versions of them, with their likeness."""
    found = fingerprints.fingerprint_with_edits(read(spark, folder, "documents"))
    return (found.withColumn("fingerprint", fingerprints.as_text(F.col("fingerprint")))
            .withColumn("edited_fingerprint", fingerprints.as_text(F.col("edited_fingerprint"))))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.near_duplicate_groups(read(spark, folder, "documents"), 3, 90)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document enter a mix of one and a half times the corpus."""
    return mixing.mix_sources(read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def held_out_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").select("doc_id", "toxic").filter(fold(3) != 1)
    model = toxicity.fit_toxicity(toxicity.labelled_texts(docs, labels))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them."""
    scored = language_model.score_documents(read(spark, folder, "documents"), fold(7) != 2)
    return scored.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of every web page."""
    return html_text.extract_text(read(spark, folder, "pages"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in windows of 4,096 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that many documents repeat."""
    return line_dedup.drop_repeated_lines(read(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two to five words in each language."""
    return collocations.mine_collocations(read(spark, folder, "documents"))
