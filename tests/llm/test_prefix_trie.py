"""The tree of shared beginnings against one built in memory, on made-up conversations."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cohortlake.llm.list_ranking import sums_before
from cohortlake.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, size string"


def brute_force(conversations):
    nodes = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        parents = {p[:-1] for p in below if p}
        ends = sorted(c for c in members if len(conversations[c]) == len(path))
        rows.add((
            min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), sum(len(p) == len(path) + 1 for p in below),
            sum(p not in parents for p in below), sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("task_elements", [1 << 20, 40])
def test_nodes_equal_those_of_a_tree_in_memory(spark, task_elements):
    rng = random.Random(task_elements)
    conversations = {c * 7 - 100: [("user", rng.choice("aé")) for _ in range(rng.randint(1, 6))] for c in range(150)}
    conversations |= {5000 + c: [("user", "a"), ("", f"only {c}")] for c in range(120)}  # a wide node
    conversations |= {6000: [("user", "a")] * 90, 6001: [("user", "a")] * 88 + [("", "")]}  # deep ones
    rows = [(c, 10 * i if i else None, r or None, t or None, "d", "s") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "a", "d", "s"))
    conversations |= {-3: [], 9000: []}
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids, task_elements).collect()
    assert {tuple(r) for r in got} == brute_force(conversations) and len(got) == len(set(got))


def test_repeated_turns_and_no_conversations(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a", "", "")] * 3 + [(2, 0, "user", "a", "", "")], SCHEMA)
    assert sorted((r.conv_id, r.depth, r.n_convs, r.saved_tokens) for r in conversation_trie(turns).collect()) == [(1, 0, 2, 1), (1, 1, 2, 1), (1, 2, 1, 0), (1, 3, 1, 0)]
    assert conversation_trie(turns.limit(0)).collect() == []


def test_sums_along_a_shuffled_list(spark):
    order = random.Random(1).sample(range(3000), 3000)
    rows = [(x, x % 3, n, n % 3 if n >= 0 else -1, x) for x, n in zip(order, [*order[1:], -1])]
    elements = spark.createDataFrame(rows, "a long, b long, next_a long, next_b long, w long")
    got = {r.a: r.w for r in sums_before(elements, ["w"], 500).collect()}
    total, want = 0, {}
    for x in order:
        want[x], total = total, total + x
    assert got == want
    assert sums_before(elements.where(F.lit(False)), ["w"]).collect() == []
