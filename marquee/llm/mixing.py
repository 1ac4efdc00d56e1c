"""Mixing overlapping sources to target weights by min-cost flow.

A document may belong to several sources.  Documents are first summed up by
membership pattern, the set of sources they belong to.  Each pattern then sends
tokens to the quotas of its sources: a first pass over its documents is free
and every further pass costs more, so the flow repeats text only where a quota
cannot be met otherwise.  The flow says how many tokens each pattern gives.
Documents are taken in the order of a seeded hash, in slices of the hash range,
as long as they fit into that number.

Only the pattern sums reach the driver.  Their number depends on how sources
overlap, not on how many documents there are.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored

SLICES = 1 << 16
_START = object()  # begins a path; None is a source


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], share: float = 1.5,
                   most: float = 2.0) -> dict[str | None, float]:
    """Words wanted from each source.

    Sources in code-point order, null last, take the ``weights`` in turn and
    split ``share`` times the total by them.  No target exceeds ``most`` times
    its source's size; what is cut off goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, open_sources = share * sum(sizes.values()), list(order)
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if left * weight[s] / total >= most * sizes[s]]
        if not full:
            return targets | {s: left * weight[s] / total for s in open_sources}
        targets |= {s: most * sizes[s] for s in full}
        left = max(0.0, left - sum(targets[s] for s in full))
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def route(patterns: dict[tuple, int], targets: dict, passes: int = 2) -> dict[tuple, int]:
    """Tokens that each membership pattern gives, by successive cheapest paths.

    ``patterns`` maps a tuple of sources to its tokens.  The network runs from
    a pattern (one arc per pass, pass k at cost k) to its sources and on to
    their targets.  All flow on a path is of the pattern's next pass, so the
    cheapest path is the one that starts with the lowest pass; rerouting earlier
    flow between sources is free.
    """
    given = dict.fromkeys(patterns, 0)
    room = {s: int(round(t)) for s, t in targets.items()}
    sent: dict[tuple, int] = {}
    members: dict = {}
    for pattern in patterns:
        for s in pattern:
            members.setdefault(s, []).append(pattern)
    for step in range(1, passes + 1):
        for pattern, size in sorted(patterns.items(), key=lambda p: (len(p[0]), str(p[0]))):
            while given[pattern] < step * size:
                came, queue, end = {}, deque(), _START
                for s in pattern:
                    came[s] = (_START, pattern)
                    queue.append(s)
                while queue and end is _START:
                    s = queue.popleft()
                    if room.get(s, 0) > 0:
                        end = s
                        break
                    for other in members[s]:  # another pattern may move its flow from s to one of its other sources
                        if sent.get((other, s), 0) > 0:
                            for t in other:
                                if t not in came:
                                    came[t] = (s, other)
                                    queue.append(t)
                if end is _START:
                    break
                path, at = [], end
                while at is not _START:
                    path.append((at, *came[at]))
                    at = came[at][0]
                amount = min(room[end], step * size - given[pattern],
                             *(sent[(via, before)] for _, before, via in path if before is not _START))
                for at, before, via in path:
                    sent[(via, at)] = sent.get((via, at), 0) + amount
                    if before is not _START:
                        sent[(via, before)] -= amount
                room[end] -= amount
                given[pattern] += amount
    return given


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.5, passes: int = 2,
                seed: int = 0, memberships: str | None = None) -> DataFrame:
    """Choose how often each document is used so that sources meet their targets.

    ``docs`` needs ``doc_id``, ``text`` and ``source``, or an array column named
    by ``memberships`` that lists all sources of a document.  A document's size
    is its number of words; null texts have none.  A null source is a source of
    its own.  An empty table gives an empty result.

    Returns one row per input row: ``doc_id``, ``size``, ``source_size`` (words
    of the first source), ``target`` (of that source), ``taken`` (words used,
    repeats counted) and ``repeats``.  No document is used more than ``passes``
    times.  The result depends on ``seed``, ids and texts only, so reruns agree.
    """
    sources = F.col(memberships) if memberships else F.array("source")
    sized = stored(docs.select(
        "doc_id", F.array_sort(F.array_distinct(sources)).alias("pattern"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", F.length("text")), F.lit(SLICES)).alias("slice")), "sized")
    sums = {tuple(r["pattern"]): r["size"] for r in sized.groupBy("pattern").agg(F.sum("size").alias("size")).collect()}
    if not sums:
        return sized.select("doc_id", "size", F.lit(0).cast("long").alias("source_size"),
                            F.lit(0.0).alias("target"), F.lit(0).cast("long").alias("taken"),
                            F.lit(0).alias("repeats"))
    totals: dict = {}
    for pattern, size in sums.items():
        for s in pattern:
            totals[s] = totals.get(s, 0) + size
    targets = source_targets(totals, weights, share, passes)
    given = route(sums, targets, passes)

    rows = [(i, list(p), totals[p[0]], float(targets[p[0]]), *(divmod(given[p], size) if size else (0, 0)))
            for i, (p, size) in enumerate(sums.items())]
    plan = sized.sparkSession.createDataFrame(
        rows, "pattern_id int, pattern array<string>, source_size long, target double, whole long, rest long")
    plan = F.broadcast(plan)  # a row per pattern, as the driver has just held

    def fill(slices: pd.DataFrame) -> pd.DataFrame:
        """Slices of one pattern, in hash order, that still fit into its part of a pass."""
        left, taken = int(slices["rest"].iloc[0]), []
        for words in slices["words"]:
            taken.append(words <= left)
            left -= words * taken[-1]
        return slices[taken][["pattern_id", "slice"]]

    chosen = (sized.groupBy("pattern", "slice").agg(F.sum("size").alias("words")).join(plan, "pattern")
              .groupBy("pattern_id").applyInPandas(lambda g: fill(g.sort_values("slice")), "pattern_id int, slice long")
              .withColumn("more", F.lit(1)))
    return (sized.join(plan, "pattern").join(chosen, ["pattern_id", "slice"], "left")
            .withColumn("repeats", F.least(F.col("whole") + F.coalesce("more", F.lit(0)), F.lit(passes)).cast("int"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"),
                    "repeats"))


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Rows of ``docs`` as often as ``mix``, a result of :func:`mix_sources`, uses them; unused ones go."""
    times = mix.where("repeats > 0").groupBy("doc_id").agg(F.max("repeats").alias("_times"))
    return (docs.join(times, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
            .select(docs.columns))
