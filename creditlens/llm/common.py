"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.session import new_output_dir

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = r"\x20\x09-\x0D"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a derived table below the shared folder and read it back.

    Later steps read the files instead of recomputing their inputs, and a lost
    executor costs only the tasks that ran on it.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def middle(column: str, most_chars: int) -> Column:
    """The middle ``most_chars`` characters of a text, or all of a shorter one."""
    start = F.greatest(F.lit(0), F.length(column) - most_chars) / 2
    return F.substring(column, start.cast("int") + 1, F.lit(most_chars))


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    inner = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(inner == "", 0).otherwise(F.size(F.split(inner, f"[{BLANKS}]+"))).cast("long")


def release_free_memory() -> None:
    """Give memory that Arrow keeps for later batches back to the machine.

    Python workers live on between tasks, beside the executor's own memory.
    """
    import pyarrow as pa
    pa.default_memory_pool().release_unused()


def int_table(values) -> Column:
    """A constant array column; Spark folds the cast once, whatever the length."""
    return F.split(F.lit(",".join(str(int(v)) for v in values)), ",").cast("array<bigint>")


def numbered(df: DataFrame, group: list[str], order: list[str], name: str,
             rows: int, lane_rows: int = 50_000) -> DataFrame:
    """Add gapless numbers from 0 within each group without gathering a group in one task.

    Rows are dealt to hash lanes of about ``lane_rows`` rows, numbered there,
    and shifted by the sizes of the lanes before theirs. ``rows`` is the row
    count of the table. Rows equal in ``order`` are interchangeable.
    """
    lanes = rows // lane_rows + 1
    dealt = df.withColumn("_lane", F.pmod(F.xxhash64(*order), F.lit(lanes)))
    keys = [*group, "_lane"]
    before = Window.partitionBy(*group).orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    shift = (dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
             .select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift")))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return (dealt.withColumn("_within", within).join(shift, keys)
            .withColumn(name, (F.col("_within") + F.col("_shift")).cast("long"))
            .drop("_lane", "_within", "_shift"))


def in_order(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 in the given order, nulls first.

    The table is dealt to ranges of (group, order), so a group with very many rows is numbered in
    several tasks; a range continues the count of the ranges before it. Only one group can
    reach from one range into the next, so the rows that carry the counts over are fewer than the ranges.
    """
    ranged = stored(df.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_rows"))
               .withColumn("_carried", F.sum("_rows").over(before)).filter("_carried is not null")
               .select(group, "_range", "_carried"))
    within = F.row_number().over(Window.partitionBy("_range", group).orderBy(*order)) - 1
    return (ranged.withColumn("_within", within).join(F.broadcast(carried), [group, "_range"], "left")
            .withColumn(name, (F.col("_within") + F.coalesce("_carried", F.lit(0))).cast("long"))
            .drop("_range", "_within", "_carried"))
