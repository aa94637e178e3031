import random

import numpy as np
import pytest

from feedlens.llm import text_dedup
from feedlens.llm.jobs import documents, near_duplicate_documents

WHITE = " \t\n\x0b\x0c\r"


def shingles(text, width):
    """Plain-Python shingle set of a text."""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = "".join(" " if c in WHITE else c for c in lowered).split(" ")
    words = [w for w in words if w]
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def brute_groups(rows, width, pct):
    sets = {i: shingles(t, width) for i, t in rows}
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= pct * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    return {i: (len(sets[i]), top(i), top(i) == i) for i in sets}


def result(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([3, 12, 60, 300]))]
        for _ in range(rng.choice([1, 2, 8])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows) + 1, " ".join(copy)))
    rows += [(1000, None), (1001, ""), (1002, " \n\t"), (1003, "One"), (1004, "one "), (1005, "two")]
    got = result(text_dedup.near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2))
    assert got == brute_groups(rows, 2, 80)


def test_a_chain_of_near_copies_is_one_group(spark):
    words = [f"x{i}" for i in range(100)]
    rows = []
    for step in range(12):
        rows.append((50 - step, " ".join(words)))
        words = words[4:] + [f"new{step}-{i}" for i in range(4)]
    got = result(text_dedup.near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2))
    assert {g[1] for g in got.values()} == {39}


def test_a_large_chance_bucket_hides_no_near_copies(spark):
    members = {1: range(10, 40), 2: [10, 50, 51], 3: [50, 51, 52], 4: [50, 52, 53]}
    buckets = spark.createDataFrame([(key, i, len(ids)) for key, ids in members.items() for i in ids],
                                    "key long, id long, members long")
    pairs = {tuple(r) for r in text_dedup._central_partners(buckets).collect()}
    assert {(10, 50), (10, 51), (50, 51), (50, 52), (50, 53)} <= pairs
    assert len(pairs) <= buckets.count()


def test_odd_rows(spark):
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (None, "a b c", "y"), (2, None, None), (3, "a b c", "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = sorted(map(tuple, text_dedup.near_duplicate_groups(df, shingle_words=2).collect()), key=str)
    assert got == sorted([(1, 2, 1, True), (1, 2, 1, True), (None, 2, None, True), (2, 0, 2, True),
                          (3, 2, 1, False)], key=str)
    assert text_dedup.near_duplicate_groups(df.limit(0)).count() == 0


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9, 0.95])
def test_some_chunk_has_one_error_at_most(threshold):
    errors = text_dedup.radius(threshold)
    parts = text_dedup.chunks(errors)
    assert errors < 2 * len(parts)
    assert sorted(i for part in parts for i in part) == list(range(text_dedup.SYMBOLS))


def test_documents_equal_comparing_all_pairs(spark, small):
    rows = [(r.doc_id, r.text) for r in documents(spark, small).collect()]
    assert result(near_duplicate_documents(spark, small)) == brute_groups(rows, 2, 80)


@pytest.mark.parametrize("size", [0, 1, 50, 5000])
def test_parity_bits_never_overstate_the_difference(size):
    rng = np.random.default_rng(size)
    a = np.unique(rng.integers(0, 2**64, size, np.uint64))
    b = np.unique(np.concatenate([a[size // 10:], rng.integers(0, 2**64, size // 7, np.uint64)]))
    bits = np.unpackbits(text_dedup.parity_bits(a) ^ text_dedup.parity_bits(b)).sum()
    assert bits <= len(np.setxor1d(a, b))
