"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Vectors are projected on many random directions and each direction sorts them.
Only the far end of a direction tells vectors apart, so a vector joins the
sorted lists of those directions on which it reaches furthest.  In a list,
vectors within a window around a vector's own position collide with it.  Close
vectors collide in several lists, others hardly ever: pairs that reach a count
of collisions are verified by their cosine.  The count is calibrated on random
pairs at the threshold, so that nearly all of them reach it.

Pairs never leave the task that finds them.  A list's task returns, for each
vector, its number of links and the smallest vector it is connected to there; a
pair that meets in several lists counts in the first of them.  Long lists are
cut into tiles, and every two tiles meet in a task of their own.  Equal vectors
are one from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.components import component_stars
from feedlens.session import fresh_path

#: Random directions, fewer for vectors of few dimensions, and lists that a vector joins.
DIRECTIONS = 8192
LISTS = 12
#: Share of pairs at the threshold that must reach the collision count.
RECALL = 0.995
#: Vectors of a list that one tile holds.
TILE = 2048
_PAIRS_AT_ONCE = 50_000


@dataclass
class Projections:
    """Directions for vectors of one size, the window's half width and the count to reach."""

    directions: np.ndarray
    window: float
    count: int

    def furthest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the directions on which each unit vector reaches furthest, and its places there."""
        places = vectors @ self.directions.T
        lists = np.argpartition(-places, LISTS - 1, axis=1)[:, :LISTS]
        return lists.astype(np.int32), np.take_along_axis(places, lists, axis=1).astype(np.float32)


def collisions(lists: np.ndarray, places: np.ndarray, a: np.ndarray, b: np.ndarray,
               window: float) -> tuple[np.ndarray, np.ndarray]:
    """For pairs of rows: in how many lists they collide, and the first of these lists."""
    same = lists[a][:, :, None] == lists[b][:, None, :]
    same &= np.abs(places[a][:, :, None] - places[b][:, None, :]) <= window
    of_a = same.any(axis=2)
    return of_a.sum(axis=1), np.where(of_a, lists[a], np.iinfo(np.int32).max).min(axis=1)


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@cache
def projections(size: int, threshold: float) -> Projections:
    """As many directions as let pairs at ``threshold`` collide twice or more."""
    rng = np.random.default_rng(size)
    first = _units(rng.standard_normal((2000, size)))
    other = rng.standard_normal((2000, size))
    other -= (other * first).sum(axis=1, keepdims=True) * first
    if size > 1:
        other = _units(other)
    pairs = np.concatenate((first, threshold * first + np.sqrt(1 - threshold**2) * other))
    window = np.sqrt(2 - 2 * threshold) * min(1.0, 4 / np.sqrt(size))
    number = DIRECTIONS
    while True:
        found = Projections(_units(rng.standard_normal((number, size))), window, 1)
        counts, _ = collisions(*found.furthest(_units(pairs)), np.arange(2000), np.arange(2000, 4000), window)
        found.count = int(np.quantile(counts, 1 - RECALL, method="lower"))
        if found.count >= 2 or number <= 2 * LISTS:
            found.count = max(1, found.count)
            return found
        number //= 2


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _entries(threshold: float):
    """A row for each list that a vector joins."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch.column("vector").value_lengths())
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                for start in range(0, part.num_rows, 1000):
                    rows = part.slice(start, 1000)
                    n = rows.num_rows
                    vectors = _units(_matrix(rows.column("vector"), n).astype(float))
                    lists, places = projections(int(size), threshold).furthest(vectors)
                    again = pa.array(np.repeat(np.arange(n), LISTS))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n * LISTS, size, np.int32)), pa.array(lists.ravel()),
                         *(rows.column(c).take(again) for c in ("id", "copies", "vector")),
                         pa.FixedSizeListArray.from_arrays(pa.array(lists.ravel()), LISTS).cast(
                             pa.list_(pa.int32())).take(again),
                         pa.FixedSizeListArray.from_arrays(pa.array(places.ravel()), LISTS).cast(
                             pa.list_(pa.float32())).take(again)],
                        names=["size", "list", "id", "copies", "vector", "lists", "places"])
    return run


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row connected to each of ``n`` rows by links ``a[i]``-``b[i]``."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _links(threshold: float):
    """Links of two tiles of a list (or within one), summed up for each vector."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("id")
        n, size, number = len(table), table["size"][0].as_py(), table["list"][0].as_py()
        plan = projections(size, threshold)
        column = {c: table[c].combine_chunks() for c in ("vector", "lists", "places")}
        vectors = _units(_matrix(column["vector"], n).astype(float))
        lists, places = _matrix(column["lists"], n), _matrix(column["places"], n)
        tile = table["tile"].to_numpy()
        between = table["low"][0].as_py() != table["high"][0].as_py()

        place = places[lists == number]
        order = np.argsort(place, kind="stable")
        ends = np.searchsorted(place[order], place[order] + np.float32(plan.window), side="right")
        reach = np.cumsum(ends - np.arange(n) - 1)
        linked = [np.empty((2, 0), np.int64)]
        start = 0
        while start < n:
            done = reach[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(reach, done + _PAIRS_AT_ONCE, side="right")))
            widths = (ends - np.arange(n) - 1)[start:stop]
            a = np.repeat(np.arange(start, stop), widths)
            b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(widths) - widths, widths)
            a, b = order[a], order[b]
            if between:
                a, b = a[tile[a] != tile[b]], b[tile[a] != tile[b]]
            counts, first = collisions(lists, places, a, b, plan.window)
            chosen = (counts >= plan.count) & (first == number)
            a, b = a[chosen], b[chosen]
            close = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= threshold
            linked.append(np.array((a[close], b[close])))
            start = stop
        a, b = np.concatenate(linked, axis=1)
        copies = table["copies"].to_numpy()
        links = np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
        ids = table["id"].to_numpy()
        some = links > 0
        return pa.table({"id": ids[some], "links": links[some].astype(np.int64),
                         "root": ids[_roots(n, a, b)][some]})
    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """``(id_col, n_links, component_id, kept)`` for every row of ``vectors``.

    Rows are linked when the cosine of their vectors is at least ``threshold``.
    ``n_links`` counts the other rows a row is linked with, ``component_id`` is
    the smallest id reachable over links, its own included, and ``kept`` marks
    the row that bears it.  A vector that is null, empty or zero, or that holds
    a null or non-finite component, is linked with nothing, nor is a row
    without an id; vectors of different sizes aren't linked.  Repeated rows are
    linked with each other.  Other columns are not read.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    usable = (F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
              & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    path = fresh_path(spark, "distinct-vectors")
    (rows.where("vector is not null").groupBy("vector")
     .agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")).write.parquet(path))
    nodes = spark.read.parquet(path)

    kind = vectors.schema[vector_col].dataType.simpleString()
    path = fresh_path(spark, "projection-lists")
    (nodes.select(F.col("node").alias("id"), "copies", "vector")
     .mapInArrow(_entries(threshold), f"size int, list int, id long, copies long, vector {kind}, "
                                      "lists array<int>, places array<float>").write.parquet(path))
    entries = spark.read.parquet(path)
    lengths = entries.groupBy("size", "list").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("tiles"))
    tiled = (entries.join(lengths, ["size", "list"])
             .withColumn("tile", F.pmod(F.xxhash64("id"), "tiles"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
             .withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other")))
    path = fresh_path(spark, "vector-links")
    (tiled.drop("tiles", "other").groupBy("size", "list", "low", "high")
     .applyInArrow(_links(threshold), "id long, links long, root long").write.parquet(path))
    links = spark.read.parquet(path)

    stars = component_stars(links.select("id", "root"))
    found = (nodes.join(links.groupBy("id").agg(F.sum("links").alias("links")), F.col("node") == F.col("id"), "left")
             .drop("id").join(stars.withColumnRenamed("node", "at"), F.col("node") == F.col("at"), "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    component = F.coalesce("component_id", "id")
    return rows.join(found, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
