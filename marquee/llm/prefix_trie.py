"""The trie of conversation prefixes: how many conversations begin alike, and what sharing them saves.

Conversations that start with the same turns can share one computation of those
turns.  Sorted by their turns, all conversations with a common prefix stand next
to each other, and the shared depth of two neighbours (their LCP) tells where
prefixes end.  A sparse table answers the least LCP of any range at once, so each
prefix finds its first and last conversation by two binary searches of its own.
Sums over such an interval then give everything the node reports.

The sorted order is cut into blocks that are searched apart.  A prefix that
reaches over the edge of a block is reported in parts, at most one for every
depth on either side of the edge; those few parts are added up afterwards.  So a
first turn that all conversations share needs no task that sees them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import stored

KEY_BYTES = 16  # of one turn's MD5
ID_RANGE = 256  # conversation ids joined to one piece of text before hashing

SEQUENCES = "path binary, sizes array<int>, n_convs long, conv_id long, ends_sha256 string"
PARTS = ("node_id string, parent_id string, conv_id long, depth long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def ordered_turns(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``turns`` in order, each a ``key`` and a ``size``.

    ``messages`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Rows are ordered by ``turn``, null first, equal ones by role and
    then by their key; a repeated row is a further turn.  A null role or text is
    an empty one.  Rows without ``conv_id`` belong to no conversation.  The key
    stands for role and text, the size is the text's length in characters.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    return (messages.where("conv_id is not null")
            .select("conv_id", F.struct("turn", role.alias("role"), key.alias("key"), F.length(text).alias("size")).alias("t"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["key"], t["size"])).alias("turns")))


def _distinct(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per sequence of turns, from pieces sorted by sequence and id; ids are hashed as they pass."""
    columns = [c.split()[0] for c in SEQUENCES.split(", ")]
    path, row, ends = None, None, None
    for batch in batches:
        done = []
        for next_path, sizes, n, first, ids in zip(batch["path"], batch["sizes"], batch["n_convs"], batch["conv_id"],
                                                   batch["ids"]):
            if next_path != path:
                if row:
                    done.append((*row, ends.hexdigest()))
                path, row, ends = next_path, [next_path, sizes, n, first], hashlib.sha256(ids.encode())
            else:
                row[2] += n
                ends.update(b"," + ids.encode())
        if done:
            yield pd.DataFrame(done, columns=columns)
    if row:
        yield pd.DataFrame([(*row, ends.hexdigest())], columns=columns)


def _shared(a: bytes, b: bytes) -> int:
    """Number of turns that both paths begin with."""
    most = min(len(a), len(b))
    for at in range(0, most, KEY_BYTES):
        if a[at:at + KEY_BYTES] != b[at:at + KEY_BYTES]:
            return at // KEY_BYTES
    return most // KEY_BYTES


def _prefix_ids(path: bytes, depth: int) -> np.ndarray:
    """Names of the first prefixes of a path, down to ``depth``."""
    seen, names = hashlib.md5(), []
    for d in range(depth + 1):
        names.append(seen.hexdigest())
        seen.update(path[d * KEY_BYTES:(d + 1) * KEY_BYTES])
    return np.array(names, dtype=object)


class RangeMinimum:
    """Sparse table: the least of every range whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << len(self.levels) - 1 <= len(values):
            last, half = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from ``first`` to ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for j in np.unique(level):
            at = level == j
            out[at] = np.minimum(self.levels[j][first[at]], self.levels[j][last[at] - (1 << j) + 1])
        return out

    def left_end(self, start: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """The smallest index from which all values up to ``start`` (excluded) are at least ``floor``."""
        at = start.copy()
        for j in range(len(self.levels) - 1, -1, -1):
            to = at - (1 << j)
            at = np.where((to >= 0) & (self.levels[j][np.maximum(to, 0)] >= floor), to, at)
        return at

    def right_end(self, start: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """The largest index up to which (excluded) all values from ``start`` on are at least ``floor``."""
        at = start.copy()
        for j in range(len(self.levels) - 1, -1, -1):
            table, to = self.levels[j], at + (1 << j)
            at = np.where((at < len(table)) & (table[np.minimum(at, len(table) - 1)] >= floor), to, at)
        return at


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


def block_nodes(rows: pd.DataFrame, before: bytes | None, after: bytes | None) -> pd.DataFrame:
    """Trie nodes of sorted, distinct sequences that stand between two others in the whole order.

    A node that goes on before the first or after the last row is a part: it has
    a ``node_id``, and its counts are those of this block.  A node under such a
    part names it as ``parent_id`` instead of giving ``parent_conv_id``.
    """
    paths, n = rows["path"].tolist(), len(rows)
    turns = np.array([len(p) // KEY_BYTES for p in paths])
    inner = np.array([_shared(a, b) for a, b in zip(paths, paths[1:])], dtype=np.int64)
    left = -1 if before is None else _shared(before, paths[0])
    right = -1 if after is None else _shared(paths[-1], after)
    weight, first_conv = rows["n_convs"].to_numpy(np.int64), rows["conv_id"].to_numpy(np.int64)

    # Intervals: each place between two neighbours asks how far its shared prefix goes; single rows are intervals too.
    single = np.arange(n)
    if n > 1:
        table, place = RangeMinimum(inner), np.arange(n - 1)
        low, high = table.left_end(place, inner), table.right_end(place + 1, inner)
        _, kept, interval_of = np.unique(low * n + high, return_index=True, return_inverse=True)
        low, high = np.concatenate([low[kept], single]), np.concatenate([high[kept], single])
        deepest = np.concatenate([inner[kept], turns])
    else:
        interval_of, low, high, deepest = np.zeros(0, np.int64), single, single, turns
    lcp = np.concatenate([[-1], inner, [-1]])  # of each row and the one before it, inside the block
    outer = np.maximum(lcp[low], lcp[high + 1])
    least = RangeMinimum(first_conv).least(low, high)
    around = np.where(lcp[low] >= lcp[high + 1], low - 1, high)  # the place that the next larger interval has in common
    least_around = least[interval_of[np.clip(around, 0, n - 2)]] if n > 1 else least
    low_around = low[interval_of[np.clip(around, 0, n - 2)]] if n > 1 else low
    high_around = high[interval_of[np.clip(around, 0, n - 2)]] if n > 1 else high

    # Nodes: every depth that an interval has to itself.
    times = np.maximum(deepest - outer, 0)
    of = np.repeat(np.arange(len(low)), times)
    depth = outer[of] + 1 + np.arange(len(of)) - np.repeat(np.cumsum(times) - times, times)
    a, b = low[of], high[of]
    top = depth == outer[of] + 1  # its parent is the interval around

    lengths = np.concatenate([np.zeros(1, np.int64), *[np.asarray(s, np.int64) for s in rows["sizes"]]])
    total, begin = np.cumsum(lengths), _sums(turns)

    def read(row: np.ndarray, d: np.ndarray) -> np.ndarray:
        """Characters in a row's first d turns."""
        return total[begin[row] + np.maximum(d, 0)] - total[begin[row]]

    edge = np.concatenate([[left], inner, [right]])  # as lcp, but with the neighbours outside
    whole = read(single, turns)
    with_copies, once = _sums(weight * whole), _sums(whole - read(single, edge[:-1]))
    leaves, convs = _sums(edge[1:] < turns), _sums(weight)
    starts_here = edge[a] < depth
    n_convs = convs[b + 1] - convs[a]
    shorter = read(a, depth - 1)
    distinct = once[b + 1] - once[a] + np.where(starts_here, read(a, edge[a]) - shorter, 0)
    saved = with_copies[b + 1] - with_copies[a] - n_convs * shorter - distinct
    by_depth = np.sort(inner * (n + 1) + np.arange(1, n))  # rows by the depth they share with the row before
    children = (np.searchsorted(by_depth, depth * (n + 1) + b, "right") - np.searchsorted(by_depth, depth * (n + 1) + a, "right")
                + ((turns[a] > depth) & (edge[a] <= depth)))

    # Parts: nodes that go on outside the block.
    left_ids, right_ids = _prefix_ids(paths[0], left), _prefix_ids(paths[-1], right)

    def names(first: np.ndarray, last: np.ndarray, d: np.ndarray) -> np.ndarray:
        out = np.full(len(d), None, dtype=object)
        at = (last == n - 1) & (d <= right) & (d >= 0)
        out[at] = right_ids[d[at]]
        at = (first == 0) & (d <= left) & (d >= 0)
        out[at] = left_ids[d[at]]
        return out

    parent_id = names(np.where(top, low_around[of], a), np.where(top, high_around[of], b), depth - 1)
    parent_conv = pd.array(np.where(top, least_around[of], least[of]), dtype="Int64")
    parent_conv[(depth == 0) | (parent_id != None)] = pd.NA  # noqa: E711
    ends = np.where(turns[a] == depth, rows["ends_sha256"].to_numpy(object)[a], None)
    return pd.DataFrame({"node_id": names(a, b, depth), "parent_id": parent_id, "conv_id": least[of], "depth": depth,
                         "parent_conv_id": parent_conv, "n_convs": n_convs, "n_children": children,
                         "n_leaves": leaves[b + 1] - leaves[a], "saved_tokens": saved, "ends_sha256": ends})


def _nodes(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of each run of rows; a run ends with its batch or its block, and rows without a count only mark edges."""
    last, held = None, None
    for batch in chain(batches, [None]):
        if held is not None:
            after = None if batch is None else (batch["block"].iat[0], batch["path"].iat[0])
            block, path = held["block"].to_numpy(), held["path"]
            real = held["n_convs"].to_numpy() > 0
            cut = np.flatnonzero((block[1:] != block[:-1]) | (real[1:] != real[:-1])) + 1
            for i, j in zip([0, *cut], [*cut, len(held)]):
                if real[i]:
                    here = block[i]
                    earlier = (block[i - 1], path.iat[i - 1]) if i else last
                    later = (block[j], path.iat[j]) if j < len(held) else after
                    yield block_nodes(held.iloc[i:j], earlier[1] if earlier and earlier[0] == here else None,
                                      later[1] if later and later[0] == here else None)
            last = (block[-1], path.iat[-1])
        held = batch if batch is None or len(batch) else held


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct prefix of the given conversations, from the empty one (depth 0) down.

    ``conversations`` holds ``conv_id`` and ``turns`` as ``ordered_turns`` returns
    them; a conversation may have no turns.  An empty table has no nodes.  Per node:

    - ``conv_id``: smallest id of the conversations that begin with it, ``n_convs`` their number
    - ``depth``: its number of turns; ``parent_conv_id``: the ``conv_id`` of the prefix one turn shorter
    - ``n_children``, ``n_leaves``: prefixes one turn longer; longest prefixes at or under it
    - ``saved_tokens``: characters that need not be read again at and under it if every prefix is read once
    - ``ends_sha256``: hash of the ids that end here, ascending and joined by commas
    """
    spark = conversations.sparkSession
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = F.unhex(F.array_join(F.transform("turns", lambda t: t["key"]), ""))
    pieces = (conversations.select("conv_id", path.alias("path"), F.transform("turns", lambda t: t["size"]).alias("sizes"))
              .groupBy("path", F.floor(F.col("conv_id") / ID_RANGE).alias("piece"))
              .agg(F.first("sizes").alias("sizes"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                   F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    sequences = pieces.repartition("path").sortWithinPartitions("path", "piece").mapInPandas(_distinct, SEQUENCES)
    in_order = stored(sequences.repartitionByRange(blocks, "path").withColumn("block", F.spark_partition_id()), "trie-order")

    # Each block also gets the last sequence before it and the first one after it.
    by_block = Window.orderBy("block")  # one row per block
    edges = (in_order.groupBy("block").agg(F.min("path").alias("low"), F.max("path").alias("high"))
             .select("block", F.array(F.lag("high").over(by_block), F.lead("low").over(by_block)).alias("around"))
             .selectExpr("block", "explode(around) AS path", "0L AS conv_id", "0L AS n_convs").where("path is not null"))
    parts = stored(in_order.unionByName(edges, allowMissingColumns=True)
                   .repartition(blocks, "block").sortWithinPartitions("block", "path").mapInPandas(_nodes, PARTS), "trie-nodes")

    joined = (parts.where("node_id is not null").groupBy("node_id")
              .agg(*[F.min(c).alias(c) for c in ("parent_id", "conv_id", "depth", "parent_conv_id")],
                   *[F.sum(c).alias(c) for c in SUMS], F.max("ends_sha256").alias("ends_sha256")))
    parents = joined.select(F.col("node_id").alias("parent_id"), F.col("conv_id").alias("joined_conv_id"))
    return (parts.where("node_id is null").unionByName(joined).join(parents, "parent_id", "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "joined_conv_id").alias("parent_conv_id"), *SUMS,
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
