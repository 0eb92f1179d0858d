import hashlib
import random

import numpy as np
import pytest

from carelake.llm import prefix_trie

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def by_brute_force(conversations):
    """All nodes of the trie, from dictionaries of whole prefixes."""
    members = {}
    for conv_id, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append((conv_id, len(turns)))
    out = []
    for prefix, held in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        ends = sorted(c for c, n in held if n == len(prefix))
        out.append((min(held)[0], len(prefix), min(members[prefix[:-1]])[0] if prefix else None, len(held),
                    sum(len(p) == len(prefix) + 1 for p in below),
                    sum(not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below) for p in below),
                    sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=repr)


def made_up_conversations(n, seed):
    """Dialogues that often repeat each other, made up for the test."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        if out and rng.random() < 0.3:
            turns = out[0 if rng.random() < 0.5 else rng.randrange(len(out))][1]
            turns = (turns or [])[:rng.randrange(6)]
        else:
            turns = []
        turns = turns + [(rng.choice(["user", "bot", None]), rng.choice(["hi", "", None, "é😀", "longer text"]))
                         for _ in range(rng.choice([0, 0, 1, 2, 5]))]
        out.append((i * 7 % 1009 - 20, turns or rng.choice([[], None])))
    return out


@pytest.mark.parametrize("block", [1 << 17, 40, 1])
def test_nodes_equal_brute_force(spark, monkeypatch, block):
    conversations = made_up_conversations(300, 4) + [(5000 + i, [("user", "hi"), ("bot", "hello")]) for i in range(80)]
    monkeypatch.setattr(prefix_trie, "_BLOCK", block)
    monkeypatch.setattr(prefix_trie, "_PIECE", 7)
    table = spark.createDataFrame(conversations, "conv_id bigint, turns array<struct<role:string,text:string>>")
    rows = prefix_trie.with_ends_digest(prefix_trie.prefix_trie(table)).select(*COLUMNS).collect()
    assert sorted((tuple(r) for r in rows), key=repr) == by_brute_force(conversations)


def test_extents_equal_a_scan():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 17, 64, 100):
        shared = rng.integers(0, 4, n - 1)
        row, depth = rng.integers(0, n, 200), rng.integers(0, 5, 200)
        first, last = prefix_trie.extents(prefix_trie.least_in_runs(shared), row, depth)
        for r, d, a, b in zip(row, depth, first, last):
            assert (shared[a:b] >= d).all() and a <= r <= b
            assert (a == 0 or shared[a - 1] < d) and (b == n - 1 or shared[b] < d)


def test_odd_conversations(spark):
    schema = "conv_id int, turns array<struct<role:string,text:string>>, node string, ends int"
    assert prefix_trie.with_ends_digest(prefix_trie.prefix_trie(spark.createDataFrame([], schema))).count() == 0
    table = spark.createDataFrame([(None, [("a", "b")], "x", 1), (3, None, "x", 1)], schema)
    rows = prefix_trie.with_ends_digest(prefix_trie.prefix_trie(table)).select(*COLUMNS).collect()
    assert [tuple(r) for r in rows] == by_brute_force([(3, [])])
    long = [(i, [("user", f"{k % 10} {'x' * 50}") for k in range(2000 + i)]) for i in range(3)]
    nodes = prefix_trie.prefix_trie(spark.createDataFrame(long, "conv_id int, turns array<struct<role:string,text:string>>")).nodes
    assert nodes.count() == 2003


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "x"), (1, None, "a", None), (1, 0, None, "y"), (1, 0, None, "b"), (2, 1, "a", "z")]
    found = prefix_trie.gather_turns(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"), "conv_id")
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in found.collect()} == {
        1: [("a", ""), ("", "b"), ("", "y"), ("b", "x")], 2: [("a", "z")]}
