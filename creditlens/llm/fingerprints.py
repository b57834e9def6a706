"""Document fingerprints by a homomorphic multiset hash of paragraphs.

Every paragraph hashes to a wide vector of bits; a document's fingerprint is the sum of
its paragraphs' vectors, lane by lane, modulo 2**32. The order of the paragraphs does not
matter, and paragraphs are added or removed by adding or subtracting their vectors.
Read as sums of +1 and -1, two fingerprints also have an angle, which estimates the share
of paragraphs that the documents have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.common import int_table, text_or_empty

#: A paragraph ends at a line break; long ones are cut after their sentences, so that an
#: edit touches little of the sum.
PARAGRAPH_END = r"\n|(?<=[.!?]) "
#: Each 64-bit hash gives 32 sums, each sum two lanes of 32 bits.
HASHES = 2
LANES = 64 * HASHES
_PAIR = (1 << 32) | 1
BUCKET_BYTES = 16 << 20
_NODE = 256


def lane_sums(hashed: str = "paragraph") -> list[Column]:
    """Aggregates that sum the vectors of a group's paragraphs; two lanes share a long."""
    seeded = [F.col(hashed) if k == 0 else F.xxhash64(F.lit(k), hashed) for k in range(HASHES)]
    return [F.sum(F.shiftrightunsigned(h, i).bitwiseAND(F.lit(_PAIR))).alias(f"sum_{k}_{i}")
            for k, h in enumerate(seeded) for i in range(32)]


def combine(left: Column, right: Column) -> Column:
    """Fingerprint of the paragraphs of both documents together."""
    return F.zip_with(left, right, lambda a, b: _packed(_low(a) + _low(b), _high(a) + _high(b)))


def remove(whole: Column, part: Column) -> Column:
    """Fingerprint of what is left when the paragraphs of ``part`` leave ``whole``."""
    return F.zip_with(whole, part, lambda a, b: _packed(_low(a) - _low(b), _high(a) - _high(b)))


def _low(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit(0xFFFFFFFF))


def _high(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, 32)


def _packed(low: Column, high: Column) -> Column:
    return F.shiftleft(_low(high), 32).bitwiseOR(_low(low))


def likeness(left: Column, right: Column, left_count: Column, right_count: Column) -> Column:
    """Cosine of two fingerprints as sums of signs, from 0 (nothing shared) to 1 (equal)."""
    def signed(packed: Column, count: Column) -> tuple[Column, Column]:
        return 2.0 * _low(packed) - count, 2.0 * _high(packed) - count

    def dot(a: Column, b: Column, a_count: Column, b_count: Column) -> Column:
        def product(x: Column, y: Column) -> Column:
            (xl, xh), (yl, yh) = signed(x, a_count), signed(y, b_count)
            return xl * yl + xh * yh
        return F.aggregate(F.zip_with(a, b, product), F.lit(0.0), lambda total, x: total + x)

    norms = F.sqrt(dot(left, left, left_count, left_count) * dot(right, right, right_count, right_count))
    cosine = F.when(norms > 0, dot(left, right, left_count, right_count) / norms).otherwise(0.0)
    return F.when(left == right, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.hex(x))), ".")


def _range_bucket(value: Column, bounds: list[int]) -> Column:
    """Number of bounds below ``value``, looked up in two steps."""
    if not bounds:
        return F.lit(0)
    nodes = [bounds[i:i + _NODE] for i in range(0, len(bounds), _NODE)]
    node = F.size(F.filter(int_table([n[-1] for n in nodes]), lambda b: b < value))
    inner = F.split(F.element_at(
        F.split(F.lit("|".join(",".join(map(str, n)) for n in nodes) + "|-1"), r"\|"), node + 1), ",")
    below = F.size(F.filter(inner.cast("array<bigint>"), lambda b: b < value))
    return F.when(node >= len(nodes), len(bounds)).otherwise(node * _NODE + below)


def with_next_text(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Each document beside the text of the next one in descending ``doc_id``.

    Documents are dealt to ranges of ids of about ``bucket_bytes`` of text. The largest id of
    the range below is copied into each range as its last row (``guard``), and the largest of
    all into the lowest range, so neighbours always meet. Returns ``bucket``, ``place``,
    ``guard``, ``doc_id``, ``body`` and ``next_body``.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("body"))
    size, last = rows.agg(F.sum(F.octet_length("body") + 1), F.max("doc_id")).first()
    buckets = min(_NODE * _NODE, (size or 0) // bucket_bytes + 1)
    bounds: list[int] = []
    if buckets > 1 and last is not None:
        found = rows.agg(F.percentile_approx(
            "doc_id", [i / buckets for i in range(1, buckets)], max(10_000, 20 * buckets))).first()[0]
        bounds = sorted(set(found) - {last})
    own = F.coalesce(_range_bucket(F.col("doc_id"), bounds), F.lit(0)).cast("int")
    copies = F.when(F.col("doc_id") == F.lit(last), F.array("own", F.lit(0)))
    if bounds:
        copies = copies.when(F.col("doc_id") == F.get(int_table(bounds), F.col("own")),
                             F.array(F.col("own"), F.col("own") + 1))
    dealt = (rows.withColumn("own", own)
             .select("doc_id", "body", F.posexplode(copies.otherwise(F.array("own"))).alias("guard", "bucket")))
    order = Window.partitionBy("bucket").orderBy(
        "guard", F.col("doc_id").desc_nulls_last(), F.xxhash64("body"))
    return dealt.select("bucket", F.row_number().over(order).alias("place"), "guard", "doc_id", "body",
                        F.lead("body", 1, "").over(order).alias("next_body"))


def fingerprint_with_edits(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Fingerprint every text, its edited version, and compare both with their neighbours.

    The edited text has its last third replaced by as many leading characters of the next
    document in descending ``doc_id`` (the first follows the last). ``docs`` needs ``doc_id``
    and ``text``. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint`` (arrays of packed lanes), ``near_edited`` and ``near_next``. Null
    texts are empty; a missing id sorts last; repeated rows follow each other; a single
    document is its own neighbour. All sums are taken where the neighbours met, so texts
    cross the network once.
    """
    third = F.floor(F.col("n_chars") / 3).cast("int")
    texts = with_next_text(docs, bucket_bytes).withColumn("n_chars", F.length("body")).withColumn(
        "edited", F.concat(F.substr("body", F.lit(1), F.col("n_chars") - third),
                           F.substr("next_body", F.lit(1), third)))

    def hashes(column: str) -> Column:
        return F.transform(F.split(column, PARAGRAPH_END), lambda p: F.xxhash64(p))

    keys = ["bucket", "place", "guard", "doc_id", "n_chars", "edited_digest", "version"]
    versions = texts.select(
        "bucket", "place", "guard", "doc_id", "n_chars", F.unhex(F.sha2("edited", 256)).alias("edited_digest"),
        F.posexplode(F.array(hashes("body"), hashes("edited"))).alias("version", "paragraphs"))
    summed = (versions.select(*keys, F.explode("paragraphs").alias("paragraph"))
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("paragraphs"), *lane_sums()))
    packed = summed.select(*keys, "paragraphs", F.array(
        *[F.col(f"sum_{k}_{i}") for k in range(HASHES) for i in range(32)]).alias("fingerprint"))
    order = Window.partitionBy("bucket").orderBy("place", "version")
    beside = packed.select(
        *keys, "paragraphs", "fingerprint",
        *[F.lead(c, n).over(order).alias(f"{c}_{n}") for n in (1, 2) for c in ("paragraphs", "fingerprint")])
    return beside.filter((F.col("version") == 0) & (F.col("guard") == 0)).select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"),
        F.lower(F.hex("edited_digest")).alias("edited_sha256"), "fingerprint",
        F.col("fingerprint_1").alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("fingerprint_1"), F.col("paragraphs"), F.col("paragraphs_1"))
        .alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("fingerprint_2"), F.col("paragraphs"), F.col("paragraphs_2"))
        .alias("near_next"))
