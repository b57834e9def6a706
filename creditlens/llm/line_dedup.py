"""Removal of lines that many documents repeat.

An index of line keys is kept as sorted runs on levels. Every batch of documents is merged
with the runs: keys that no run holds are new and get their keeper from the batch, all others
only add to the count. The batch then becomes a run of its own, and a level that is full is
compacted into one run of the next. Batches arrive in falling order of document id, so the
batch that brings a key also holds the last document with it.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.common import stored, text_or_empty

KEY = ["key", "check"]        # two independent hashes of a line's key
BLANK = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANK)), ascii_uppercase, ascii_lowercase)


class LineRuns:
    """Levelled sorted runs of line keys with their document count and, once per key, its keeper."""

    def __init__(self, runs_per_level: int = 3):
        self.runs_per_level = runs_per_level
        self.levels: list[list[DataFrame]] = [[]]

    def all(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.unionByName, runs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Merge a batch of lines (``key``, ``check``, ``document``) with the runs and store it as a new run.

        Documents of later batches must have smaller ids than those of earlier ones.
        """
        batch = lines.groupBy(*KEY).agg(F.count(F.lit(1)).alias("documents"), F.max("document").alias("keeper"))
        runs = self.all()
        if runs is not None:
            known = runs.filter("keeper is not null").select(*KEY, F.lit(True).alias("known"))
            batch = batch.join(known, KEY, "left").select(
                *KEY, "documents", F.when(F.col("known").isNull(), F.col("keeper")).alias("keeper"))
        self.levels[0].append(self._run(batch))
        level = 0
        while len(self.levels[level]) >= self.runs_per_level:
            full, self.levels[level] = self.levels[level], []
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._run(self._merged(reduce(DataFrame.unionByName, full))))
            level += 1

    def repeated(self, least_documents: int) -> DataFrame:
        """Keys held by at least so many documents, with the last of these."""
        return self._merged(self.all()).filter(F.col("documents") >= least_documents).select(*KEY, "keeper")

    @staticmethod
    def _merged(runs: DataFrame) -> DataFrame:
        return runs.groupBy(*KEY).agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))

    @staticmethod
    def _run(keys: DataFrame) -> DataFrame:
        return stored(keys.sortWithinPartitions(*KEY), "line-run")


def drop_repeated_lines(docs: DataFrame, least_chars: int = 40, least_documents: int = 5,
                        batches: int = 4) -> DataFrame:
    """Drop long lines that many documents hold, except in the document with the largest id.

    Lines end at ``\\n``; lines are equal if their ``line_key`` is. A line goes if its key has at
    least ``least_chars`` characters and is found in at least ``least_documents`` documents.
    Returns ``doc_id``, ``n_lines``, ``n_dropped`` and ``text`` (the other lines, joined by ``\\n``),
    one row per row of ``docs``.

    A null text is one empty line. Repeated rows count as one document and lose the same lines;
    different texts that share an id count each, and keep a line together. A row without id is a document before all others.
    Other columns are ignored; an empty table gives an empty result.
    """
    text_hash = F.xxhash64("text")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    texts = texts.withColumns({
        "document": F.coalesce("doc_id", F.least(text_hash, F.bitwise_not(text_hash))), "text_hash": text_hash})
    bounds = sorted(set(texts.approxQuantile("document", [i / batches for i in range(1, batches)], 0.01)))
    number = sum((F.col("document") > bound).cast("int") for bound in bounds) if bounds else F.lit(0)
    keys = (texts.select("document", "text_hash", F.posexplode(F.split("text", "\n", -1)).alias("line", "content"))
            .withColumn("content", line_key(F.col("content"))).filter(F.length("content") >= least_chars)
            .select("document", "text_hash", "line", F.xxhash64("content").alias("key"),
                    F.xxhash64(F.lit(1), "content").alias("check"), number.alias("batch")))
    lines = stored(keys, "line-keys")
    runs = LineRuns()
    for batch in range(len(bounds), -1, -1):
        runs.add(lines.filter(F.col("batch") == batch).select("document", "text_hash", *KEY).distinct())
    repeated = stored(runs.repeated(least_documents), "repeated-lines")
    dropped = stored(lines.join(repeated, KEY).filter("document <> keeper")
                     .groupBy("document", "text_hash").agg(F.collect_set("line").alias("dropped")), "dropped-lines")
    split = F.split("text", "\n", -1)
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.col("n_lines").cast("int") - 1), "dropped"),
                       lambda i: F.get("parts", i))
    return (texts.join(dropped, ["document", "text_hash"], "left").withColumn("parts", split)
            .withColumn("n_lines", F.size("parts").cast("long"))
            .select("doc_id", "n_lines", F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
                    F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text")))
