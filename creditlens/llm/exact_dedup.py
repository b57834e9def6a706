"""Exact deduplication through an extendible-hash index kept as files.

Texts are hashed; a directory maps the leading hash bits to buckets and doubles
whenever a bucket is overfull. Where the directory cannot double again, a full bucket
gets a directory of its own, so buckets stay small however large the corpus is. Each
bucket, a contiguous range of hashes, has one owner task, which compares the texts that
share a hash byte by byte and writes one index row for each distinct text.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.common import int_table, stored, text_or_empty
from creditlens.session import ship_library

DIRECTORY_BITS = 14
BUCKET_BYTES = 16 << 20
#: Beyond this many buckets, neighbours share a task; more tasks would burden Spark's bookkeeping.
MOST_TASKS = 1 << 16


def normalised(column: str = "text"):
    """The text with each run of ASCII white space made one space; null is empty.

    The pattern skips single spaces, which need no change.
    """
    return F.regexp_replace(text_or_empty(column), r"[\t-\r][\x20\t-\r]*|\x20[\x20\t-\r]+", " ")


def grow_directory(loads: np.ndarray, capacity: int) -> np.ndarray:
    """Bucket number of every directory slot.

    ``loads`` holds the bytes under each of 2**k hash prefixes. The directory
    starts with one slot; an overfull bucket that owns a single slot doubles it,
    and one that owns several hands over the upper half.
    """
    directory, depth, deepest = np.zeros(1, int), 0, int(np.log2(len(loads)))
    while True:
        slots = loads.reshape(len(directory), -1).sum(axis=1)
        full = np.flatnonzero(np.bincount(directory, slots) > capacity)
        shared = np.bincount(directory) > 1
        single = [b for b in full if not shared[b]]
        if single and depth < deepest:
            directory, depth = np.repeat(directory, 2), depth + 1
        elif not any(shared[b] for b in full):
            return directory
        for b in full:
            own = np.flatnonzero(directory == b)
            if len(own) > 1:
                directory[own[len(own) // 2:]] = directory.max() + 1


def own_directories(directory: np.ndarray, loads: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """First bucket number and further hash bits of every directory slot.

    A bucket that is still overfull is split by as many further bits as its load needs.
    Hashes are spread evenly, so its parts are about equal; one text is never split.
    """
    held = np.bincount(directory, loads.reshape(len(directory), -1).sum(axis=1))
    bits = np.ceil(np.log2(np.maximum(held / capacity, 1))).astype(int)
    first = np.concatenate([[0], np.cumsum(1 << bits)[:-1]])
    return first[directory], bits[directory]


def _bucket(first: np.ndarray, bits: np.ndarray) -> Column:
    """Bucket of a row's ``key``: the slot of its leading bits, then the bits its bucket adds."""
    depth = len(first).bit_length() - 1
    if not depth:
        slot, rest = F.lit(1), F.col("key")
    else:
        slot = F.shiftrightunsigned("key", 64 - depth).cast("int") + 1
        rest = F.shiftleft("key", depth)
    number = F.element_at(int_table(first), slot)
    if not bits.any():
        return number
    # One bit goes first, because Spark takes a shift by 64 for a shift by 0.
    added = F.call_function("shiftrightunsigned", F.shiftrightunsigned(rest, 1),
                            (63 - F.element_at(int_table(bits), slot)).cast("int"))
    return number + added


def _merge_copies(batches):
    """Collapse equal texts within each batch, so that a hot text crosses the network rarely."""
    import pyarrow as pa
    for batch in batches:
        merged = pa.Table.from_batches([batch]).group_by(["bucket", "key", "body"]).aggregate(
            [("doc_id", "min"), ([], "count_all")])
        merged = merged.select(["bucket", "key", "body", "doc_id_min", "count_all"])
        yield from merged.rename_columns(["bucket", "key", "body", "keep_id", "copies"]).to_batches()


def build_index(docs: DataFrame, entries: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per distinct text: bucket, key, text_sha256, keep_id, group_size; stored as files."""
    ship_library(docs.sparkSession)
    prefix = F.shiftrightunsigned("key", 64 - DIRECTORY_BITS)
    loads = np.zeros(1 << DIRECTORY_BITS, np.int64)
    for slot, size in (entries.groupBy("key").agg(F.max("size").alias("size"))
                       .groupBy(prefix.cast("int")).agg(F.sum("size")).collect()):
        loads[slot] = size
    directory = grow_directory(loads, bucket_bytes)
    first, bits = own_directories(directory, loads, bucket_bytes)
    buckets = int((first + (1 << bits)).max())
    tasks = min(buckets, MOST_TASKS)
    keyed = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalised().alias("body"))
             .withColumn("key", F.xxhash64("body")).withColumn("bucket", _bucket(first, bits)))
    owner = F.floor(F.col("bucket") * tasks / buckets).cast("int")
    merged = keyed.select("bucket", "key", "body", "doc_id").mapInArrow(
        _merge_copies, "bucket long, key long, body string, keep_id long, copies long")
    index = (merged.withColumn("owner", owner).repartitionById(tasks, "owner")
             .groupBy("owner", "bucket", "key", "body")
             .agg(F.min("keep_id").alias("keep_id"), F.sum("copies").alias("group_size"))
             .select("bucket", "key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"))
    return stored(index, "text-index")


def mark_duplicates(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Find documents with equal normalised text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per document: ``doc_id``, ``keep_id`` (smallest id of its group),
    ``group_size``, ``kept`` and ``text_sha256``. Null texts are empty texts.
    Rows that repeat the smallest id are one document and are all kept; a row
    without id is kept only if no equal text has one. An empty table gives none.
    """
    entries = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalised().alias("body"))
        .select("doc_id", F.xxhash64("body").alias("key"), F.sha2("body", 256).alias("text_sha256"),
                F.octet_length("body").alias("size")), "text-hashes")
    index = build_index(docs, entries, bucket_bytes).select("key", "text_sha256", "keep_id", "group_size")
    return (entries.select("doc_id", "key", "text_sha256").join(index, ["key", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
