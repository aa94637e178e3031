import random

from feedlens.operators.components import component_stars


def components(df):
    return {r.node: r.component for r in df.collect()}


def test_chain_whose_ids_fall_along_it(spark):
    edges = spark.createDataFrame([(500 - i, 499 - i) for i in range(499)], "a long, b long")
    assert components(component_stars(edges)) == {i: 1 for i in range(2, 501)}


def test_random_graph_equals_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    parent = list(range(300))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in edges:
        x, y = sorted((top(a), top(b)))
        parent[y] = x
    got = components(component_stars(spark.createDataFrame(edges + [(7, None)], "a long, b long")))
    assert got == {i: top(i) for i in range(300) if top(i) != i}


def test_no_edges(spark):
    assert components(component_stars(spark.createDataFrame([], "a long, b long"))) == {}
