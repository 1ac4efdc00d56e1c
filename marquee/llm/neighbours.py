"""Approximate nearest neighbours by collision counting on single projections.

Every vector is projected on random directions, and each direction keeps its
projections in a sorted array.  Around a query's own projection a window is
opened in every array; a vector that lies in the window collides with the query
there.  Virtual rehashing widens all windows step by step until enough vectors
collide on enough directions.  Those are verified: their exact cosine decides.

Vectors and queries are split into blocks and every pair of blocks is one task,
so neither side has to fit into memory.  Only each task's nearest are shuffled.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score double"
_WIDTHS = 0.05 * 1.12 ** np.arange(0, 44)  # half widths of the windows, for vectors of length 1


def cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosine of a query with each row, in double precision; equal rows give equal values."""
    products = (vectors * query).sum(axis=1)
    return products / (math.sqrt((query * query).sum()) * np.sqrt((vectors * vectors).sum(axis=1)))


class ProjectionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projections: int, seed: int):
        self.first: int | None = None
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        directions = np.random.default_rng(seed).normal(size=(vectors.shape[1], projections))
        self.directions = directions * math.sqrt(vectors.shape[1]) / np.linalg.norm(directions, axis=0)
        values = (self.vectors / np.linalg.norm(self.vectors, axis=1)[:, None]) @ self.directions
        self.order = np.argsort(values, axis=0, kind="stable").astype(np.int32).T.copy()
        self.sorted = np.take_along_axis(values.T, self.order.astype(np.int64), axis=1)

    def widen(self, query: np.ndarray, first: int, wanted: int, threshold: float) -> tuple[np.ndarray, int]:
        """Rows that collide with the query on a share ``threshold`` of all directions, and the width reached.

        Windows start at width number ``first``.  Each step counts only what the wider windows add.
        """
        at = (query / math.sqrt((query * query).sum())) @ self.directions
        hits, ends = np.zeros(len(self.ids), np.int64), None
        for width in range(first, len(_WIDTHS)):
            now = [(np.searchsorted(values, x - _WIDTHS[width]), np.searchsorted(values, x + _WIDTHS[width], "right"))
                   for values, x in zip(self.sorted, at)]
            before = ends or [(low, low) for low, _ in now]
            added = [part for row, (low, high), (old_low, old_high) in zip(self.order, now, before)
                     for part in (row[low:old_low], row[old_high:high])]
            hits += np.bincount(np.concatenate(added), minlength=len(hits))
            ends = now
            rows = np.flatnonzero(hits >= threshold * len(at))
            if len(rows) >= wanted:
                return rows, width
        return np.arange(len(self.ids)), len(_WIDTHS) - 1

    def candidates(self, query: np.ndarray, share: float, least: int, threshold: float) -> np.ndarray:
        """At least ``least`` rows and a ``share`` of the block that collide with the query most."""
        wanted = max(least, math.ceil(share * len(self.ids)))
        if wanted >= len(self.ids):
            return np.arange(len(self.ids))
        if self.first is None:  # the block's own first vector shows from which width on it is worth counting
            self.first = max(0, self.widen(self.vectors[0], 0, wanted, threshold)[1] - 2)
        return self.widen(query, self.first, wanted, threshold)[0]

    def nearest(self, query_id: int, query: np.ndarray, k: int, share: float, threshold: float) -> list[tuple]:
        rows = self.candidates(query, share, 100 * k, threshold)
        rows = rows[self.ids[rows] != query_id]
        scores = cosines(query, self.vectors[rows])
        first = np.lexsort((self.ids[rows], -scores))[:k]
        return [(query_id, int(self.ids[rows[i]]), float(scores[i])) for i in first]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, projections: int = 160,
                       share: float = 0.15, threshold: float = 0.5, block_rows: int = 8192,
                       seed: int = 0) -> DataFrame:
    """The ``k`` nearest vectors of each query by cosine, without the query's own row.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors that are null, empty, zero, or hold null or non-finite components
    take no part on either side.  Vectors are compared with queries of their own
    length only.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id.  Queries without any other vector, and
    empty tables, give no rows.

    ``share`` is the part of each block that is verified at least.  It sets the
    recall; measured values are in the tests.
    """
    def usable(df: DataFrame) -> DataFrame:
        v = F.col("embedding")
        df = df.select("vec_id", v.cast("array<double>").alias("embedding")).where("vec_id is not null")
        return df.where(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists(v, lambda x: x != 0)).withColumn("size", F.size(v))

    rows, asked = usable(vectors), usable(queries)
    n_rows, n_asked = vectors.count(), queries.count()
    row_blocks, query_blocks = -(-n_rows // block_rows) or 1, -(-n_asked // block_rows) or 1

    def block(blocks: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    keys = ["size", "row_block", "query_block"]
    left = rows.select("*", block(row_blocks).alias("row_block"),
                       F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    right = asked.select("*", block(query_blocks).alias("query_block"),
                         F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))).alias("row_block"))

    def search(held: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(held) and len(wanted):
            index = ProjectionIndex(held["vec_id"].to_numpy(), np.stack(held["embedding"].to_numpy()), projections, seed)
            for query_id, query in zip(wanted["vec_id"], wanted["embedding"]):
                found += index.nearest(int(query_id), query, k, share, threshold)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(search, FOUND)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
