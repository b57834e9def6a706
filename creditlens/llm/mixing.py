"""Mixing sources to target weights by pivotal dependent rounding.

Each document should enter the mix ``target / source size`` times. The whole part
is fixed; the fractions are rounded in pairs: words move at random from one document
to the other until one of the two is taken or left whole, so the words expected of
each document and the words taken from the source both stay the same. Documents that
are still fractional meet again at the next level of a reduction tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.common import stored, text_or_empty, word_count

WEIGHTS = (5, 2, 1)
FAN_IN = 256
_ITEM = "struct<size:bigint,doc_id:bigint,tie:bigint,whole:int,part:double>"


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``, ``documents``.

    ``share`` times all words are split by weight. Sources in code-point order (null
    last) carry the weights in turn. No target exceeds ``most`` times its source; what
    is cut off goes to the others by weight. Water level: with the sources sorted by
    the level at which each is full, the final level is the highest one reached when
    the fullest sources are taken out one after another.
    """
    stats = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = stats.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))
    by_level = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum("source_size").over(before), F.lit(0)) * most
    level = (F.sum("source_size").over(everything) * share - full) / F.sum("weight").over(onward)
    return weighed.withColumn("level", level).select(
        "source", "source_size", "documents",
        F.least(F.col("source_size") * F.lit(most), F.col("weight") * F.max("level").over(everything))
        .alias("target"))


def _pair(state: Column, item: Column, seed: int) -> Column:
    """Round one of two fractional documents and carry the other on."""
    held = state["held"]
    to_held = F.least((1 - held["part"]) * held["size"], item["part"] * item["size"])
    from_held = F.least(held["part"] * held["size"], (1 - item["part"]) * item["size"])
    drawn = F.pmod(F.xxhash64(F.lit(seed), held["doc_id"], held["tie"], item["doc_id"], item["tie"]),
                   F.lit(1 << 40)) / float(1 << 40)
    moved = F.when(drawn * (to_held + from_held) < from_held, to_held).otherwise(-from_held)

    def whole(part: Column) -> Column:
        return F.when(part < 1e-9, 0.0).when(part > 1 - 1e-9, 1.0).otherwise(part)

    def with_part(one: Column, part: Column) -> Column:
        return F.struct(one["size"].alias("size"), one["doc_id"].alias("doc_id"), one["tie"].alias("tie"),
                        one["whole"].alias("whole"), part.alias("part"))

    first = with_part(held, whole(held["part"] + moved / held["size"]))
    second = with_part(item, whole(item["part"] - moved / item["size"]))
    done = first["part"].isin(0.0, 1.0)
    return F.struct(F.when(done, second).otherwise(first).alias("held"),
                    F.concat(state["done"], F.array(F.when(done, first).otherwise(second))).alias("done"))


def round_copies(items: DataFrame, most_documents: int, seed: int = 0, fan_in: int = FAN_IN) -> DataFrame:
    """Round the ``part`` of every item to 0 or 1, keeping the taken words of each source.

    ``items``: source, documents (of the source) and ``item``, a struct of size,
    doc_id, tie, whole and part. Nodes of the tree hold about ``fan_in`` items. The
    one item of each source that is left at the root keeps its fraction.
    """
    nodes = F.ceil(F.col("documents") / fan_in)
    level = items.withColumn("node", F.pmod(F.xxhash64("item.doc_id", "item.tie", F.lit(seed)), nodes))
    settled, width = [], -(-most_documents // fan_in)
    while True:
        reduced = (level.groupBy("source", "node")
                   .agg(F.sort_array(F.collect_list("item"), asc=False).alias("items"))
                   .withColumn("state", F.aggregate(
                       F.slice("items", 2, F.greatest(F.size("items") - 1, F.lit(0))),
                       F.struct(F.element_at("items", 1).alias("held"),
                                F.array().cast(f"array<{_ITEM}>").alias("done")),
                       lambda state, item: _pair(state, item, seed))))
        reduced = stored(reduced.select("source", "node", "state.held", "state.done"), "mix-level")
        settled.append(reduced.select("source", F.explode("done").alias("item")))
        if width <= 1:
            last = reduced.select("source", F.col("held").alias("item"))
            break
        width = -(-width // fan_in)
        level = reduced.select("source", F.floor(F.col("node") / fan_in).alias("node"), F.col("held").alias("item"))
    for part in settled:
        last = last.unionByName(part)
    return last


def mix_sources(docs: DataFrame, weights=WEIGHTS, share: float = 1.5, most: float = 2.0,
                seed: int = 0) -> DataFrame:
    """Decide how often each document enters the mix.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; size is the number of words
    (null text: 0). Returns per document ``doc_id``, ``size``, ``source``,
    ``source_size``, ``target``, ``copies`` (whole passes) and ``taken``, the words that
    the mix takes: ``copies * size``, except that one document of each source is taken
    in part, which makes the source meet its target; its ``copies`` are rounded. Null
    sources form one source; repeated rows are rounded one by one; documents without
    words are never taken; the same input and seed give the same mix.
    """
    sizes = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        word_count(text_or_empty()).alias("size"), F.xxhash64(text_or_empty()).alias("tie")), "mix-sizes")
    targets = stored(source_targets(sizes, weights, share, most), "mix-targets")
    most_documents = targets.agg(F.coalesce(F.max("documents"), F.lit(0))).first()[0]
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    joined = sizes.join(targets.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own")))
    rated = joined.withColumn("whole", F.floor(rate + 1e-9).cast("int")).withColumn(
        "part", F.greatest(rate - F.col("whole"), F.lit(0.0)))
    item = F.struct("size", "doc_id", "tie", "whole", "part").cast(_ITEM).alias("item")
    open_part = (F.col("part") > 1e-9) & (F.col("size") > 0)
    rounded = round_copies(rated.filter(open_part).select("source", "documents", item), most_documents, seed)
    plain = rated.filter(~open_part).withColumn("part", F.lit(0.0)).select("source", item)
    decided = rounded.unionByName(plain).select("source", "item.*")
    return (decided.join(targets.select(F.col("source").alias("own"), "source_size", "target"),
                         F.col("source").eqNullSafe(F.col("own")))
            .withColumn("share", F.when(F.col("size") > 0, F.col("whole") + F.col("part")).otherwise(0.0))
            .select("doc_id", "size", "source", "source_size", "target",
                    F.round("share").cast("int").alias("copies"),
                    F.round(F.col("share") * F.col("size")).cast("long").alias("taken")))
