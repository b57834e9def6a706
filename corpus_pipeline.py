"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns documents with the
same columns and a key of their row, by which the stages decide; the last one returns the pieces of the packed sequences. ``run`` writes
every stage to the shared folder and hands the files on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import exact_dedup, language_id, mixing, ngram_join, packing
from creditlens.llm.common import read, stored, text_or_empty


ROW = "row_key"


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """Key every row by its id, or by its position if ids are missing or repeated."""
    repeated = docs.groupBy("doc_id").count().filter("doc_id is null or count > 1")
    key = F.col("doc_id").cast("long") if repeated.isEmpty() else F.monotonically_increasing_id()
    return docs.withColumn(ROW, key)


def _by_row(docs: DataFrame) -> DataFrame:
    """The documents with their row key as id."""
    return docs.withColumn("doc_id", F.col(ROW))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose row key is not in ``dropped``; Spark broadcasts the keys if the file is small."""
    keys = stored(dropped.select(F.col("doc_id").alias(ROW)), "dropped-documents")
    return docs.join(keys, ROW, "left_anti").select(*docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language (no text or no letters); fill in missing ``lang`` labels."""
    model = language_id.fit_languages(docs)
    docs = _with_row_keys(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language_id.language_column(spark, model)(text_or_empty()))
    return (found.filter(F.col("_found.lang_pred") != language_id.UNKNOWN)
            .withColumn("lang", F.coalesce("lang", "_found.lang_pred")).select(*docs.columns))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest row key of every group of equal texts."""
    return _without(docs, exact_dedup.mark_duplicates(_by_row(docs)).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest row key of every group that shares most five-word shingles."""
    return _without(docs, ngram_join.near_duplicate_groups(_by_row(docs), 5, 80).filter("component_id <> doc_id"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that every source comes near its target share."""
    copies = mixing.mix_sources(_by_row(docs)).select(F.col("doc_id").alias(ROW), F.col("copies").alias("_copies"))
    return (docs.join(copies.filter("_copies > 0"), ROW)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into full windows."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
