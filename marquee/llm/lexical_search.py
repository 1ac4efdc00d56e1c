"""Ranked search of documents by words, exact and without looking at every document.

Each term has a posting list: the documents that hold it.  Documents of one list
are grouped into blocks of similar ones, and a block's summary keeps the largest
value of every term among them.  A query weighed against the summary gives a
bound that no document of the block can exceed.  A block is skipped only if that
bound is below the worst hit that the query has so far, so the result is that of
scoring everything.

A task indexes and searches its own documents, some thousands at a time.  So a
posting list is spread over all tasks, however frequent its term is, and only the
best hits of each query travel.  Queries are worked off in blocks of their own.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import stored

# ASCII letters are lower-cased, other ASCII characters but digits separate terms, all else belongs to terms.
_TERM_BYTES = bytes(c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))

VECTORS = "doc_id long, n long, terms array<int>, counts array<int>"
HITS = "item_id long, doc_id long, score long"
NO_ID = np.iinfo(np.int64).max  # stands for a null id, so that it comes last among equals
SHARD_CELLS = 1 << 23  # documents times terms that a task indexes at once: 64 MB


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(_TERM_BYTES).split()


def _vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Length and term counts of every document with at least one term; only terms of the vocabulary are kept."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value
        for batch in batches:
            ids, lengths, ends, found, counts = [], [], [0], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())):
                words = terms(text.as_py() or b"")
                if words:
                    times = Counter(words)
                    held = times.keys() & number.keys()
                    ids.append(doc_id)
                    lengths.append(len(words))
                    found += [number[w] for w in held]
                    counts += [times[w] for w in held]
                    ends.append(len(found))
            offsets = pa.array(ends, pa.int32())
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()),
                                   pa.ListArray.from_arrays(offsets, pa.array(found, pa.int32())),
                                   pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))],
                                  names=["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(count, VECTORS)


class Hits:
    """The best documents of every query so far."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = [np.zeros(0)] * queries
        self.ids = [np.zeros(0, np.int64)] * queries
        self.floor = np.ones(queries)  # what a further hit must reach

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.floor[query]
        if good.any():
            scores, ids = np.append(self.scores[query], scores[good]), np.append(self.ids[query], ids[good])
            best = np.lexsort((ids, -scores))[:self.k]
            self.scores[query], self.ids[query] = scores[best], ids[best]
            if len(best) == self.k:
                self.floor[query] = scores[best[-1]]


def search_shard(ids: np.ndarray, impacts: np.ndarray, queries: np.ndarray, hits: Hits) -> int:
    """Search some documents for all queries; returns how many documents were scored.

    ``impacts`` has a row for each term, rare ones first, and a column for each
    document; ``queries`` has a row for each query and a column for each term.
    All numbers are integers below 2**53, so sums of doubles are exact.
    """
    n = len(ids)
    # Documents join the most similar of some that are spread over the shard; this order cuts every list into blocks.
    centres = impacts[:, ::max(1, math.isqrt(n))]
    centres = centres / np.maximum(np.linalg.norm(centres, axis=0), 1)
    cluster = np.argmax(impacts.T @ centres, axis=1)
    order = np.argsort(cluster, kind="stable")
    ids, impacts, cluster = ids[order], impacts[:, order], cluster[order]

    rest = np.cumsum((queries * impacts.max(axis=1))[:, ::-1], axis=1)[:, ::-1]  # most that this and later terms can give
    seen, scored = np.zeros((len(queries), n), bool), 0
    for term in np.flatnonzero(impacts.any(axis=1)):
        asking = np.flatnonzero((queries[:, term] > 0) & (rest[:, term] >= hits.floor))
        if not len(asking):
            continue
        # A document not seen yet has none of the query's earlier terms, so later ones tell its whole score.
        used = term + np.flatnonzero(queries[asking, term:].any(axis=0))
        weights = queries[np.ix_(asking, used)]
        posting = np.flatnonzero(impacts[term])
        block = cluster[posting]
        starts = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
        values = impacts[np.ix_(used, posting)]
        summaries = np.maximum.reduceat(values, starts, axis=1)
        bounds, sizes = weights @ summaries, np.diff(np.append(starts, len(posting)))
        # The most promising block comes first, as its hits may rule out the others.
        for turn in (bounds == bounds.max(axis=1, keepdims=True), True) if len(starts) > 1 else (True,):
            wanted = np.repeat((bounds >= hits.floor[asking, None]) & turn, sizes, axis=1)
            fresh = wanted & ~seen[np.ix_(asking, posting)]
            seen[np.ix_(asking, posting)] |= wanted
            needed = np.flatnonzero(fresh.any(axis=0))
            if len(needed):
                scores = weights @ values[:, needed]
                scored += int(fresh.sum())
                for row in np.flatnonzero(fresh.any(axis=1)):
                    at = fresh[row, needed]
                    hits.add(asking[row], scores[row, at], ids[posting[needed[at]]])
        seen[np.ix_(asking, posting)] = True
    return scored


def _search_block(docs: DataFrame, items: list[tuple[int | None, Counter]], k: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*[words for _, words in items])))}
    vectors = stored(_vectors(docs, vocabulary), "term-vectors")
    n_docs, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = count  # one row for each term of the queries
    value = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    place = np.empty(len(held), np.int64)
    place[np.argsort(held, kind="stable")] = np.arange(len(held))  # rare terms first
    queries = np.zeros((len(items), len(held)))
    for row, (_, words) in enumerate(items):
        for word, times in words.items():
            queries[row, place[vocabulary[word]]] = times
    shared = spark.sparkContext.broadcast((queries, place, value, [i for i, _ in items]))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, place, value, item_ids = shared.value
        hits, size = Hits(len(queries), k), max(64, SHARD_CELLS // max(1, len(place)))
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                n = part["n"].to_numpy()
                per_doc = part["terms"].value_lengths().to_numpy()
                doc, term = np.repeat(np.arange(len(n)), per_doc), part["terms"].flatten().to_numpy()
                tf = part["counts"].flatten().to_numpy().astype(np.int64)
                length = 75 + 25 * n * n_docs // n_terms
                impacts = np.zeros((len(place), len(n)))
                impacts[place[term], doc] = value[term] * (1_000_000_000 * tf // (1000 * tf + 12 * length[doc]))
                search_shard(part["doc_id"].fill_null(NO_ID).to_numpy(), impacts, queries, hits)
        found = [(i, d, s) for i, ids, scores in zip(item_ids, hits.ids, hits.scores)
                 for d, s in zip(ids.tolist(), scores.astype(np.int64).tolist())]
        yield pa.record_batch([pa.array([i for i, _, _ in found], pa.int64()),
                               pa.array([None if d == NO_ID else d for _, d, _ in found], pa.int64()),
                               pa.array([s for _, _, s in found], pa.int64())], names=["item_id", "doc_id", "score"])

    return vectors.mapInArrow(search, HITS)


def search(docs: DataFrame, items: DataFrame, k: int = 20, block_items: int = 256) -> DataFrame:
    """The ``k`` documents that fit each item best: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored.  An item's score adds up its terms, as
    often as they occur in it: rare terms count more, further occurrences in the
    document less and less, and long documents less than short ones.  Equal scores
    are ranked by ``doc_id``, null last.  Documents without any of an item's terms
    are no hits.  Repeated documents are hits of their own; repeated items count
    once, and texts of equal ``item_id`` make one item.  Empty tables and null texts
    give no hits.

    All documents are read once for every ``block_items`` items.
    """
    wanted = (items.where("text is not null").groupBy("item_id")
              .agg(F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text")))
    blocks = -(-wanted.count() // block_items)
    results = []
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if rows:
            results.append(_search_block(docs, [(r["item_id"], Counter(terms(r["text"].encode()))) for r in rows], k))
    if not results:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (reduce(DataFrame.union, results).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
