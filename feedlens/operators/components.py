"""Connected components of a graph held as a table of edges.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014): the large star links every
larger neighbour of a node to the smallest node it knows, the small star
links the node and its smaller neighbours to the smallest of them.  Both keep
the components as they are; repeated until the edges stop changing they leave
one star per component around its smallest node, after a number of rounds
that grows with the logarithm of the graph's size, long chains included.

A node with very many neighbours stays cheap: its smallest neighbour is a
partial aggregate, and the join that hands it back can be split by adaptive
execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import fresh_path


def _stored(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
    return (both.where(F.col("dst") > F.col("src")).join(least, "src")
            .select(F.col("dst").alias("src"), F.col("least").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` have ``src > dst``."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    others = (edges.join(least, "src").where(F.col("dst") != F.col("least"))
              .select(F.col("dst").alias("src"), F.col("least").alias("dst")))
    return least.select("src", F.col("least").alias("dst")).unionByName(others).distinct()


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst")),
                    F.bit_xor(F.xxhash64("dst", "src"))).first()
    return tuple(row)


def component_stars(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that is linked to a smaller one.

    ``edges`` has two columns of comparable ids, taken as undirected; rows
    with a null end and loops are ignored.  ``component`` is the smallest id
    reachable from ``node``.  Nodes missing from the result (the smallest of
    each component, and nodes without edges) are their own component.
    """
    a, b = edges.columns[:2]
    stars = _stored(edges.where(F.col(a) != F.col(b))
                    .select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst"))
                    .distinct(), "edges")
    state = _state(stars)
    while True:
        stars = _stored(_small_star(_large_star(stars)), "edges")
        before, state = state, _state(stars)
        if state == before:
            return stars.select(F.col("src").alias("node"), F.col("dst").alias("component"))
