import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from marquee.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def brute_force(rows):
    convs = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            convs[conv_id].append(((turn is not None, turn or 0), role or "", text or ""))
    members = defaultdict(list)
    for conv_id in sorted(convs):
        turns = tuple(t[1:] for t in sorted(convs[conv_id]))
        for d in range(len(turns) + 1):
            members[turns[:d]].append((conv_id, len(turns) == d))
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, ids in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(ids) - 1) * (len(node[-1][1]) if node else 0)
    return {(ids[0][0], len(node), members[node[:-1]][0][0] if node else None, len(ids), children.get(node, 0), leaves[node],
             saved[node], hashlib.sha256(",".join(str(i) for i, ends in ids if ends).encode()).hexdigest())
            for node, ids in members.items()}


def trie(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    out = prefix_trie.prefix_trie(prefix_trie.ordered_turns(df)).collect()
    assert len(out) == len(set(out))
    return {tuple(r) for r in out}


def made_up_conversations(n, seed):
    """Invented chat turns that often repeat, so that prefixes are shared at every depth."""
    draw = random.Random(seed)
    rows = []
    for conv_id in draw.sample(range(-50, 40 * n), n):
        for turn in range(draw.choice((1, 1, 2, 3, 6, 12))):
            rows.append((conv_id, turn, draw.choice(("user", "assistant")), "ab"[:draw.randrange(3)] + "é" * (turn % 2), 7))
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_equals_brute_force_however_the_order_is_cut(spark, batch_rows):
    rows = made_up_conversations(400, batch_rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        assert trie(spark, rows) == brute_force(rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_odd_rows(spark):
    # Made-up turns: nulls, repeated rows, equal turn numbers, one conversation that many others copy, a long text.
    rows = [(i, 0, "user", "hello", 0) for i in range(700)]
    rows += [(None, 0, "user", "lost", 0), (900, None, None, None, 0), (900, None, None, None, 0), (901, 5, "a", "x" * 100_000, 0),
             (901, 5, "a", "x" * 100_000, 0), (902, 1, "b", "", 0), (902, 1, "a", "", 0), (3, 1, "user", "hello again", 0)]
    assert trie(spark, rows) == brute_force(rows)
    assert trie(spark, []) == set()


def test_conversation_without_turns_is_a_member_of_the_root(spark):
    df = spark.createDataFrame([(4, []), (2, [("0" * 32, 3)])], "conv_id long, turns array<struct<key string, size int>>")
    nodes = {r["depth"]: r for r in prefix_trie.prefix_trie(df).collect()}
    assert (nodes[0]["n_convs"], nodes[0]["n_children"], nodes[0]["n_leaves"]) == (2, 1, 1)
    assert nodes[0]["ends_sha256"] == hashlib.sha256(b"4").hexdigest()


def test_range_minimum():
    values = np.array([random.Random(i).randrange(5) for i in range(37)])
    table, place = prefix_trie.RangeMinimum(values), np.arange(37)
    left, right = table.left_end(place, values), table.right_end(place, values)
    for i in place:
        assert left[i] == next(a for a in range(i + 1) if values[a:i + 1].min() >= values[i])
        assert right[i] == next(b for b in range(37, i, -1) if values[i:b].min() >= values[i])
        assert table.least(np.array([i // 2]), np.array([i]))[0] == values[i // 2:i + 1].min()
