import numpy as np
import pytest

from feedlens.llm import vector_dedup
from feedlens.llm.vector_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, threshold=0.9):
    """Compare all pairs of usable vectors of equal size."""
    unit = {}
    for i, v, *_ in rows:
        if v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            x = np.float32(v).astype(float)
            unit[i] = x / np.linalg.norm(x)
    links = {i: {j for j in unit if j != i and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= threshold}
             for i in unit}
    out = {}
    for i, *_ in rows:
        seen, todo = {i}, [i]
        while todo:
            new = links.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        out[i] = (len(links.get(i, ())), min(seen), min(seen) == i)
    return out


def clustered(rng, size, n, spread):
    centres = rng.standard_normal((n // 12, size))
    return [(c + spread * rng.standard_normal(size)).tolist() for c in centres for _ in range(12)]


@pytest.mark.parametrize("size", [1, 2, 5, 64])
def test_equals_comparing_all_pairs(spark, size, monkeypatch):
    monkeypatch.setattr(vector_dedup, "TILE", 40)
    rng = np.random.default_rng(size)
    rows = [(i, v, 0) for i, v in enumerate(clustered(rng, size, 360, 0.3))]
    got = {r[0]: tuple(r)[1:] for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = brute(rows)
    found, all_links = (sum(x[0] for x in y.values()) for y in (got, want))
    assert 0.98 * all_links <= found <= all_links
    if found == all_links:
        assert got == want


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 0), (2, [2.0, 0.1], 1), (3, [0.0, 0.0], 0), (4, None, 0), (5, [], 0), (6, [1.0, None], 0),
            (7, [nan, 1.0], 0), (8, [inf, 1.0], 0), (9, [1.0, 0.0, 0.0], 0), (10, [1.0, 0.0], None)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert {r[0]: tuple(r)[1:] for r in near_duplicate_vectors(df).collect()} == brute(rows)
    twice = near_duplicate_vectors(df.where("vec_id < 2").union(df.where("vec_id < 2"))).collect()
    assert [tuple(r) for r in twice] == [(1, 1, 1, True)] * 2
    assert near_duplicate_vectors(df.limit(0)).count() == 0
