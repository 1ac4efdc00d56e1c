"""Near-duplicate documents by SuperMinHash signatures, banding and exact verification.

1. Every text becomes the set of its word shingles.  Documents with equal sets
   are folded into one representative before anything is compared.
2. A SuperMinHash signature is taken of each set.  Each shingle visits the
   signature's places in an order of its own, with a rank that grows by one per
   visit.  The ranks are correlated, which lowers the variance of the estimate,
   and once every place holds a lower rank no later visit can matter.
3. Signatures are cut into bands; representatives that agree on a band share a
   bucket.  Each is compared with its bucket's smallest id only, so a bucket of
   n documents gives n pairs, however large it is.
4. Pairs are verified on their full shingle sets, and the links are grouped by
   union-find.
5. Inside a bucket, only documents that are still in a different group than the
   smallest id can have missed a link.  They are compared with all others of
   the bucket that are in other groups, and the grouping is repeated.

Before pairs are verified, parity sketches rule most of them out.  A set's sketch
has one bit per residue of its hashes, which tells whether their number is odd.
Two sketches never differ in more bits than their sets differ in elements, so
this drops no pair that is similar enough.

No pair is left out but those that share no band at all.  With the default 25
bands of 5, that chance is 0.00005 for a pair at similarity 0.8 and falls
quickly above it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
PARITY_BITS = 2048
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    A-Z count as a-z.  A text with fewer words is one shingle; without words
    the set is empty.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    width = min(words, len(hashes))
    out = np.full(len(hashes) - width + 1, np.uint64(width))
    for i in range(width):
        out = _mix(out * _STEP + hashes[i:i + len(out)])
    return np.unique(out)


def super_minhash(elements: np.ndarray, places: int) -> np.ndarray:
    """SuperMinHash signature of a non-empty set of distinct 64-bit hashes."""
    signature = np.full(places, np.inf)
    rows, order = np.arange(len(elements)), None
    for step in range(places):
        drawn = _mix(elements + np.uint64(int(_STEP) * (step + 1) % 2 ** 64))
        rank = step + (drawn >> np.uint64(20)).astype(np.float64) / 2.0 ** 44
        other = step + ((drawn & np.uint64(0xFFFFF)) * np.uint64(places - step) >> np.uint64(20)).astype(np.int64)
        if step == 0:
            first = place = other
        else:
            if order is None:  # most long texts are done after the first visit and need no orders
                order = np.tile(np.arange(places, dtype=np.int32), (len(elements), 1))
                order[rows, first], order[:, 0] = 0, first
            place = order[rows, other]
            order[rows, other] = order[:, step]
        np.minimum.at(signature, place, rank)
        if signature.max() < step + 1:
            break
    return signature


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of a signature."""
    parts = signature.view(np.uint64).reshape(bands, -1)
    keys = np.arange(1, bands + 1, dtype=np.uint64)  # the band's number keeps equal parts of two bands apart
    for i in range(parts.shape[1]):
        keys = _mix(keys * _STEP + parts[:, i])
    return keys.view(np.int64)


def parity_sketch(elements: np.ndarray) -> np.ndarray:
    """For each residue of the hashes, whether an odd number of elements has it, as 64-bit words."""
    counts = np.bincount((elements & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def may_be_similar(a: str, b: str, percent: int) -> Column:
    """False only if the sets of two structs ``size, parity`` must differ in too many elements."""
    differ = reduce(add, (F.bit_count(F.get(f"{a}.parity", F.lit(i)).bitwiseXOR(F.get(f"{b}.parity", F.lit(i))))
                          for i in range(PARITY_BITS // 64)))
    return (100 + percent) * differ <= (100 - percent) * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def signatures(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """Set size, a 128-bit key of the whole set, its parity sketch, and band keys of every document."""

    def sign(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                elements = shingle_set(text, words)
                key = xxhash.xxh3_128_digest(elements.tobytes())
                keys = band_keys(super_minhash(elements, bands * rows), bands) if len(elements) else None
                out.append((len(elements), key, parity_sketch(elements), keys))
            size, key, parity, keys = zip(*out) if out else ((), (), (), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_shingles": size, "set_key": key,
                                "parity": parity, "bands": keys})

    return docs.select("doc_id", "text").mapInPandas(
        sign, "doc_id long, n_shingles long, set_key binary, parity array<long>, bands array<long>")


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """Full shingle sets as arrays, for verification."""

    @F.pandas_udf("array<long>")
    def full(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, words).view(np.int64) for t in texts], dtype=object)

    return docs.select("doc_id", full("text").alias("shingles"))


def verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` whose full sets have 100 * intersection >= percent * union."""
    pairs = stored(pairs.distinct(), "candidate-pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(shingle_sets(docs.join(ids, "doc_id", "left_semi"), words).dropDuplicates(["doc_id"]),
                  "candidate-sets")
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b")
            .select("a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("common"),
                    (F.size("of_a") + F.size("of_b")).alias("total")))
    return stored(both.where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b"),
                  "links")


def groups(links: DataFrame) -> DataFrame:
    """Group linked ids by union-find: ``(id, root)`` with the smallest id of each group as its root.

    Each round hooks every id to the smallest root among its neighbours and
    then replaces each root by that root's own root, until nothing changes.
    """
    edges = links.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("near")),
                                           F.struct(F.col("b").alias("id"), F.col("a").alias("near")))).alias("e")
                         ).select("e.*").distinct()
    edges = stored(edges, "edges")
    found = stored(edges.groupBy("id").agg(F.min("near").alias("near"))
                   .select("id", F.least("id", "near").alias("root")), "groups")
    while True:
        roots = found.select(F.col("id").alias("near"), F.col("root").alias("near_root"))
        hooked = (edges.join(roots, "near").groupBy("id").agg(F.min("near_root").alias("near_root"))
                  .join(found, "id")
                  .select("id", F.col("root").alias("old"), F.least("root", "near_root").alias("root")))
        above = found.select(F.col("id").alias("root"), F.col("root").alias("top"))
        jumped = stored(hooked.join(above, "root")
                        .select("id", "old", F.least("root", "top").alias("root")), "groups")
        found = jumped.select("id", "root")
        if jumped.where("root <> old").isEmpty():
            return found


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, bands: int = 25, rows: int = 5) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of at least ``percent``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id of its group) and ``kept`` (whether it is that one).  Null texts
    and texts without words are linked with nothing.  Rows that repeat an id
    count as one document.  Rows with a null id stay alone, with a null group,
    and are kept.  An empty table gives an empty result.
    """
    signed = stored(signatures(docs, words, bands, rows), "signatures")
    known = signed.where("n_shingles > 0 and doc_id is not null")
    copies = stored(known.groupBy("set_key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                    .where("first < last").select("set_key", "first"), "equal-sets")
    folded = (known.join(copies, "set_key", "left").where("first is null or first = doc_id")
              .select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket")))
    centres = folded.groupBy("bucket").agg(F.min("id").alias("centre"), F.max("id").alias("last")).where("centre < last")
    shared = stored(folded.join(centres.drop("last"), "bucket"), "buckets")

    def of(name: str) -> DataFrame:  # size and sketch of the document in column ``name``
        return known.select(F.col("doc_id").alias(name), F.struct(F.col("n_shingles").alias("size"), "parity").alias(f"{name}_set"))

    first_pairs = (shared.where("id <> centre").select("id", "centre").distinct().join(of("id"), "id").join(of("centre"), "centre")
                   .where(may_be_similar("id_set", "centre_set", percent))
                   .select(F.col("centre").alias("a"), F.col("id").alias("b")))
    links = verified(first_pairs, docs, words, percent)
    found = groups(links)

    roots = shared.join(found, "id", "left").withColumn("root", F.coalesce("root", "id"))
    centre_roots = found.select(F.col("id").alias("centre"), F.col("root").alias("centre_root"))
    placed = (roots.join(centre_roots, "centre", "left")
              .withColumn("outside", F.col("root") != F.coalesce("centre_root", "centre")))
    open_buckets = placed.where("outside").select("bucket").distinct()
    placed = stored(placed.where("id <> centre").join(open_buckets, "bucket", "left_semi").join(of("id"), "id"), "placed")
    missed = (placed.where("outside").alias("o").join(placed.alias("r"), F.expr(
        "o.bucket = r.bucket and o.root <> r.root and (not r.outside or o.id < r.id)")
        & may_be_similar("o.id_set", "r.id_set", percent))
        .select(F.least("o.id", "r.id").alias("a"), F.greatest("o.id", "r.id").alias("b")))
    more = verified(missed, docs, words, percent)
    if not more.isEmpty():
        found = groups(links.union(more))

    return (signed.join(copies, "set_key", "left")
            .withColumn("id", F.when(F.col("n_shingles") > 0, F.coalesce("first", "doc_id")).otherwise(F.col("doc_id")))
            .join(found, "id", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_repeated_rows(docs: DataFrame) -> DataFrame:
    """Keep one of the rows that agree in ``doc_id`` and ``text``; nulls agree with nulls.

    Texts are shuffled only if some rows repeat.
    """
    hashed = docs.withColumn("_text", F.sha2("text", 256))
    if hashed.groupBy("doc_id", "_text").count().where("count > 1").isEmpty():
        return docs
    return hashed.dropDuplicates(["doc_id", "_text"]).select(docs.columns)


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document, the one with the smallest id, of every group of near duplicates.

    Rows that repeat an id and its text are kept once.
    """
    dropped = near_duplicates(docs, words, percent).where(~F.col("kept")).select("doc_id")
    return drop_repeated_rows(docs).join(dropped, "doc_id", "left_anti").select(docs.columns)
