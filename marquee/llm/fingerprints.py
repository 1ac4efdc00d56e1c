"""Document fingerprints: threshold-scaled sketches of word shingles.

A fingerprint keeps every shingle hash below a fixed fraction of the hash
range, so its length grows with the document.  That makes containment of a
short text in a very long one measurable, and fingerprints of parts can be
merged into the fingerprint of the whole.  The smallest hash is always kept, so
that texts with few shingles have a fingerprint too.

Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = 5
FRACTION = 1 / 2  # of all hashes; with less, texts of a few dozen words keep too few to compare
_LOWEST = -(1 << 63)


def _below(fraction: float) -> Column:
    return F.lit(_LOWEST + int(fraction * (1 << 64)))


def with_sketch(docs: DataFrame, text: str, sketch: str, words: int = WORDS, fraction: float = FRACTION) -> DataFrame:
    """Add the sorted kept hashes of a text's word shingles as column ``sketch``.

    Words are separated by ASCII white space.  A text with fewer words is one
    shingle; null and empty texts are the same single, empty one.
    """
    hashed = docs.withColumn("_words", F.transform(
        F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), lambda w: F.xxhash64(w)))

    def shingle(first: Column, i: Column) -> Column:
        return F.xxhash64(first, *(F.get("_words", i + k) for k in range(1, words)))

    hashed = hashed.withColumn("_shingles", F.slice(
        F.transform("_words", shingle), F.lit(1), F.greatest(F.size("_words") - (words - 1), F.lit(1)))).drop("_words")
    kept = F.filter("_shingles", lambda h: h < _below(fraction))
    return hashed.withColumn(sketch, F.array_sort(F.array_distinct(
        F.concat(kept, F.array(F.array_min("_shingles")))))).drop("_shingles")


def merge(a: str | Column, b: str | Column, fraction: float = FRACTION) -> Column:
    """The sketch of two texts' shingles together."""
    both = F.array_sort(F.array_union(a, b))
    return F.filter(both, lambda h, i: (h < _below(fraction)) | (i == 0))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingle sets, from 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def containment(a: str | Column, b: str | Column) -> Column:
    """Estimated share of the first text's shingles that are also in the second, from 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.size(a)


def as_text(sketch: str | Column) -> Column:
    """A sketch as one string of 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next(docs: DataFrame, key: str, columns: list[str], blocks: int) -> DataFrame:
    """Add ``next``, a struct of the ``columns`` of the row with the next smaller ``key``.

    After the row with the smallest key comes the one with the largest.  Keys
    are split into ``blocks`` ranges of about equal size that are ordered on
    their own.  The first row of each range is copied to the end of the range
    before it, so no range needs another one.  Null keys come last; rows that
    repeat a key follow each other in any order.
    """
    bounds = docs.agg(F.percentile_approx(key, [i / blocks for i in range(1, blocks)], 100 * blocks)).first()[0] or []
    limits = F.lit(sorted(set(bounds))) if bounds else F.array().cast("array<long>")
    # The number of bounds below the key, by steps of halving size.
    n, steps = len(set(bounds)), [1 << b for b in reversed(range(len(bounds).bit_length()))]
    place = F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(
        (at + step <= n) & (F.get(limits, at + step - 1) < F.col(key)), at + step).otherwise(at)) if bounds else F.lit(0)
    block = F.when(F.col(key).isNull(), F.lit(0)).otherwise(place)
    heads = docs.select(key, block.alias("block")).groupBy("block").agg(F.max(key).alias("head")).orderBy("block").collect()
    if not heads:
        return docs.withColumn("next", F.struct(*columns))
    # Blocks follow each other downwards; the largest key of a block also ends the block above it.
    above = [heads[(i + 1) % len(heads)]["block"] for i in range(len(heads))]
    by_block = F.element_at(F.create_map(*(F.lit(x) for h, a in zip(heads, above) for x in (h["block"], a))), F.col("_block"))
    largest = F.element_at(F.create_map(*(F.lit(x) for h in heads for x in (h["block"], h["head"]))), F.col("_block"))
    is_head = F.col(key).eqNullSafe(largest)
    order = Window.partitionBy("_block").orderBy("_copy", F.col(key).desc_nulls_last())
    return (docs.withColumn("_block", block)
            .withColumn("_rows", F.when(is_head, F.array(F.struct(F.col("_block").alias("b"), F.lit(False).alias("c")),
                                                         F.struct(by_block.alias("b"), F.lit(True).alias("c"))))
                        .otherwise(F.array(F.struct(F.col("_block").alias("b"), F.lit(False).alias("c")))))
            .select(*docs.columns, F.explode("_rows").alias("_row"))
            .select(*docs.columns, F.col("_row.b").alias("_block"), F.col("_row.c").alias("_copy"))
            .withColumn("next", F.lead(F.struct(*columns)).over(order))
            .where(~F.col("_copy")).drop("_block", "_copy"))
