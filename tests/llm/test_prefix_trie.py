import hashlib

import numpy as np
import pytest

from feedlens.llm.prefix_trie import SlotTable, gathered_turns, prefix_trie


def brute(conversations):
    """Every prefix of every conversation, held in one dictionary."""
    members = {}
    for i, turns in conversations:
        path = tuple(((t or ("", ""))[0] or "", (t or ("", ""))[1] or "") for t in turns or ())
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append((i, len(path) == d))
    out = []
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = ",".join(str(i) for i, end in sorted(ids) if end)
        out.append((min(i for i, _ in ids), len(path), min(i for i, _ in members[path[:-1]]) if path else None, len(ids),
                    sum(len(p) == len(path) + 1 for p in below),
                    sum(not any(len(q) > len(p) and q[:len(p)] == p for q in below) for p in below),
                    sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def made_up(seed, n=300, longest=7):
    """Made-up conversations in which early turns repeat often, some of them odd."""
    rng = np.random.default_rng(seed)
    texts = ["hi", "", "é", None, "how are you", "fine"]
    turns = lambda: [(["user", "bot", None][rng.integers(3)], texts[min(int(rng.exponential()), 5)])
                     if rng.random() < 0.98 else None for _ in range(rng.integers(longest))]
    rows = [(int(i), turns()) for i in rng.permutation(n)]
    return rows + [(n, None), (n + 1, []), (n + 2, [("user", "hi")] * 60), (5, [("user", "hi")]), (5, [("user", "hi")])]


@pytest.mark.parametrize("top", [0, 3, 40, 10_000])
def test_equals_listing_every_prefix(spark, top):
    rows = made_up(top)
    table = spark.createDataFrame([(*r, "x", 1) for r in rows],
                                  "conv_id long, turns array<struct<role:string,text:string>>, hi string, depth int")
    got = prefix_trie(table.repartition(5), top_conversations=top).collect()
    assert sorted(map(tuple, got), key=repr) == brute(rows)


def test_null_ids_and_empty_tables(spark):
    schema = "conv_id long, turns array<struct<role:string,text:string>>"
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0
    assert prefix_trie(spark.createDataFrame([(None, [("a", "b")])], schema)).count() == 0


def test_slots_are_minimal_and_verified():
    rng = np.random.default_rng(1)
    digests = rng.integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    digests[:50, 0] = 7  # equal halves
    table = SlotTable(digests)
    assert sorted(table.find(digests)) == list(range(5000))
    assert (table.find(rng.integers(0, 1 << 63, (500, 2)).astype(np.uint64)) == -1).all()


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "later"), (1, None, None, "first"), (1, 2, "a", None), (2, 0, "a", "x"), (2, 0, "a", "x")]
    got = gathered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got.collect()} == {
        1: [("", "first"), ("a", ""), ("b", "later")], 2: [("a", "x"), ("a", "x")]}
