"""Balanced shards by vector bin packing of groups of equal texts.

Every shard has room for an equal share of the bytes, words and rows.  Groups
are placed largest first, each where the dot product of its size vector with
the shard's remaining room is highest, so a group goes where what it has most
of is still wanted.

Placing is done on a bounded number of items, whatever the number of
documents.  A group too large for a bundle is an item of its own; there are few
of these, since each holds a fixed share of all bytes or rows.  A hash deals
the smaller groups to bundles, and Spark sums the bundles' sizes.  Only a group
larger than a whole shard is split by row.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bundles for each shard; the sizes of shards differ by less than a bundle or so.
BUNDLES_PER_SHARD = 256
_SIZES = ["bytes", "words", "rows"]


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each row of ``sizes``, largest rows first.

    Sizes are taken as shares of their column's total.  Among shards with room
    for the row the dot product with the room decides; without such a shard,
    the row goes where the most room is left.
    """
    share = sizes / np.maximum(sizes.sum(axis=0), 1)
    room = np.full((shards, sizes.shape[1]), 1 / shards)
    placed = np.zeros(len(sizes), np.int64)
    for row in np.lexsort((np.arange(len(sizes)), -share.max(axis=1))):
        score = room @ share[row]
        fits = (room >= share[row]).all(axis=1)
        if fits.any():
            score = np.where(fits, score, -np.inf)
        else:
            score = room.min(axis=1)
        placed[row] = int(np.argmax(score))
        room[placed[row]] -= share[row]
    return placed


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                  columns: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """``columns`` of every row of ``docs``, with its ``size``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as empty.
    ``slot`` numbers the rows of a shard from 0 without gaps, in an order that
    repeats on every run.  Equal texts share a shard unless they are more than
    an equal share of all bytes or rows.
    Repeated rows and null ids are placed like any other row.  An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    bundles = shards * BUNDLES_PER_SHARD
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.struct(*columns).alias("row"), F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.xxhash64(text).alias("group"))

    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    total = groups.agg(F.sum("bytes"), F.sum("rows")).first()
    share = F.greatest(F.col("bytes") / F.lit(total[0] or 1), F.col("rows") / F.lit(total[1] or 1))
    # each large group holds over 1 / bundles of all bytes or rows: at most twice as many as bundles
    large = groups.select("group", share.alias("share")).where(F.col("share") > 1 / bundles).orderBy("group").collect()
    # its rows are numbered in parts of a bundle's size, which stay together unless no shard can hold them
    parts, item_of, first = [], {}, bundles
    for r in large:
        n = math.ceil(r.share * bundles)
        parts.append((r.group, first, n))
        if r.share <= 1 / shards:
            item_of.update(dict.fromkeys(range(first, first + n), first))
        first += n
    parts = F.broadcast(spark.createDataFrame(parts, "group long, first_part long, parts long"))
    bundle = F.coalesce(F.col("first_part") + F.pmod(F.xxhash64("id", "group"), F.col("parts")),
                        F.pmod("group", F.lit(bundles)))
    rows = rows.join(parts, "group", "left").withColumn("bundle", bundle)

    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    sums = (docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).alias("size"),
                        F.xxhash64(text).alias("group"), words.alias("words"))
            .join(parts, "group", "left").groupBy(bundle.alias("bundle"))
            .agg(F.sum("size").alias("bytes"), F.sum("words").alias("words"), F.count(F.lit(1)).alias("rows"))
            .orderBy("bundle").collect())
    items, item = np.unique([item_of.get(r.bundle, r.bundle) for r in sums], return_inverse=True)
    sizes = np.zeros((len(items), len(_SIZES)))
    np.add.at(sizes, item, np.array([[r[x] for x in _SIZES] for r in sums], float).reshape(-1, len(_SIZES)))
    shard = place(sizes, shards)[item]
    filled = [0] * shards
    placed = []
    for r, s in zip(sums, shard.tolist(), strict=True):
        placed.append((r.bundle, s, filled[s]))
        filled[s] += r["rows"]
    placed = spark.createDataFrame(placed, "bundle long, shard int, first_slot long")
    in_bundle = F.row_number().over(Window.partitionBy("bundle").orderBy("id", "size", "group"))
    return (rows.withColumn("in_bundle", in_bundle).join(F.broadcast(placed), "bundle")
            .select(*(F.col("row")[c].alias(c) for c in columns), "size", "shard",
                    (F.col("first_slot") + F.col("in_bundle") - 1).alias("slot")))
