"""Near-duplicate texts by a multi-index Hamming join of b-bit MinHash signatures.

A text's set holds its distinct runs of ``shingle_words`` words (a shorter
text is one shingle, its whole word sequence); two texts are linked when the
Jaccard index of their sets reaches a threshold.

1. Each set gets a signature of 64 one-byte MinHash symbols.  Texts at the
   threshold differ in a binomial number of symbols, which gives a radius
   that all but ``missed`` of such pairs keep to.
2. The signature is split into chunks.  By the pigeonhole principle, two
   signatures within the radius agree in some chunk but for one symbol at
   most, so every chunk is indexed once for each symbol it may leave out.
   That finds *all* pairs within the radius.
3. Pairs that are too far apart are ruled out by their sets' sizes, the
   signature distance and a parity sketch (Mitzenmacher et al., "Efficient
   Estimation for High Similarities using Odd Sketches", WWW 2014); links are
   confirmed on the full sets.

Texts with equal sets are one node from the start.  Each text is first compared
with the most central text of each of its buckets, which joins most near copies of
a large group at a few comparisons each.  Then the members of a
bucket that are still in different components are compared with each other, so
no link between two components is lost.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.words import by_bytes, mixed, split_words
from feedlens.operators.components import component_stars
from feedlens.session import fresh_path

SYMBOLS = 64
LANES = [f"lane_{i}" for i in range(SYMBOLS // 8)]
#: Bits of a parity sketch, a power of two.
PARITY_BITS = 1024
PARITIES = [f"parity_{i}" for i in range(PARITY_BITS // 64)]
SKETCH = ["n_shingles", *LANES, *PARITIES]
_KEY_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = mixed(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)


def radius(threshold: float, missed: float = 1e-3) -> int:
    """Differing symbols that pairs at ``threshold`` exceed with probability ``missed`` at most."""
    differ = (1 - threshold) * (1 - 1 / 256)
    within, errors = 0.0, -1
    while within < 1 - missed:
        errors += 1
        within += math.comb(SYMBOLS, errors) * differ**errors * (1 - differ) ** (SYMBOLS - errors)
    return errors


def chunks(errors: int) -> list[np.ndarray]:
    """Symbol positions of each chunk, as few chunks as leave one error to one of them.

    With ``m`` chunks and fewer than ``2 m`` errors, some chunk has one at most.
    """
    return np.array_split(np.arange(SYMBOLS), min(SYMBOLS, errors // 2 + 1))


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of each text."""
    words = split_words(texts)
    hashes = words.hashes()[words.codes]
    for start, stop in zip(words.starts[:-1], words.starts[1:], strict=True):
        own = hashes[start:stop]
        width = min(shingle_words, len(own))
        if not width:
            yield own
            continue
        runs = np.full(len(own) - width + 1, width, np.uint64)
        for i in range(width):
            runs = mixed(runs + own[i:len(own) - width + 1 + i])
        yield np.unique(runs)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """One byte of the smallest value that each hash function gives the set."""
    least = np.full(SYMBOLS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        values = np.multiply.outer(_FACTORS, shingles[at:at + 4096])
        np.minimum(least, values.min(axis=1), out=least)
    return (mixed(least) >> np.uint64(56)).astype(np.uint8)


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """For each of ``PARITY_BITS`` slots, whether an odd number of the set's hashes falls into it.

    A shingle that only one of two sets holds changes one bit, so sets differ
    in at least as many shingles as their sketches do in bits.
    """
    slots = (shingles >> np.uint64(64 - PARITY_BITS.bit_length() + 1)).astype(np.int64)
    return np.packbits(np.bincount(slots, minlength=PARITY_BITS).astype(np.uint8) & 1)


def _signatures(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                sizes, digests, lanes = [], [], []
                for shingles in shingle_sets(part.column("text"), shingle_words):
                    sizes.append(len(shingles))
                    digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                                   if len(shingles) else None)
                    lanes.append(np.concatenate([min_hashes(shingles), parity_bits(shingles)]).view(np.int64))
                columns = np.array(lanes).reshape(-1, len(LANES) + len(PARITIES))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                     *(pa.array(np.ascontiguousarray(c)) for c in columns.T)],
                    names=["id", "n_shingles", "set_digest", *LANES, *PARITIES])
    return run


def _bucket_keys(errors: int):
    plans = [(number, left_out, np.delete(chunk, left_out))
             for number, chunk in enumerate(chunks(errors)) for left_out in range(len(chunk))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lanes = np.column_stack([batch.column(x).to_numpy() for x in LANES])
            symbols = np.ascontiguousarray(lanes).view(np.uint8).reshape(-1, SYMBOLS)
            for number, left_out, kept in plans:
                key = np.full(len(symbols), number * SYMBOLS + left_out, np.uint64)
                for position in kept:
                    key = key * _KEY_FACTOR + symbols[:, position]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mixed(key).view(np.int64)), batch.column("id")], names=["key", "id"])
    return run


def differing_symbols(a: str, b: str) -> Column:
    """Number of bytes in which the signatures of two aliased tables differ."""
    def of_lane(lane: str) -> Column:
        x = F.col(f"{a}.{lane}").bitwiseXOR(F.col(f"{b}.{lane}"))
        for shift in (4, 2, 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        return F.bit_count(x.bitwiseAND(F.lit(0x0101010101010101)))
    return reduce(lambda x, y: x + y, map(of_lane, LANES))


def may_be_linked(a: str, b: str, threshold_pct: int) -> Column:
    """Whether the sketches of two aliased tables allow their sets to reach the threshold."""
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    total = sizes[0] + sizes[1]
    changed = reduce(lambda x, y: x + y, (
        F.bit_count(F.col(f"{a}.{x}").bitwiseXOR(F.col(f"{b}.{x}"))) for x in PARITIES))
    # the most shingles that linked sets can differ in, and the bits that so many change:
    # four standard deviations above the mean, as several may fall into one slot
    most = total * ((100 - threshold_pct) / (100 + threshold_pct))
    odd = (1 - F.exp(most * (-2 / PARITY_BITS))) / 2
    return ((100 * F.least(*sizes) >= threshold_pct * F.greatest(*sizes))
            & (differing_symbols(a, b) <= radius(threshold_pct / 100))
            & ((100 + threshold_pct) * changed <= (100 - threshold_pct) * total)
            & (changed <= 1 + PARITY_BITS * odd + 4 * F.sqrt(PARITY_BITS * odd * (1 - odd))))


def _with_sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                sets = [x.view(np.int64) for x in shingle_sets(part.column("text"), shingle_words)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])
    return run


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 5, threshold_pct: int = 80) -> DataFrame:
    """``(id_col, n_shingles, component_id, kept)`` for every row of ``docs``.

    Ids are 64-bit integers.  ``component_id`` is the smallest id reachable
    over links between near-duplicate texts, the row's own included, and
    ``kept`` marks the row that bears it.  Texts that are null or hold no word
    have no shingles and are linked with nothing.  Rows that repeat an id get
    one row each, with the verdict of their own text.  A row with a null id
    can't stand for a group: it is never linked and always kept.  Other
    columns are not read; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    lane_types = ", ".join(f"{x} long" for x in LANES + PARITIES)
    path = fresh_path(spark, "signatures")
    (rows.mapInArrow(_signatures(shingle_words),
                     f"id long, n_shingles long, set_digest binary, {lane_types}")
     .write.parquet(path))
    signed = spark.read.parquet(path)

    # texts with equal sets are one node, named by its smallest id
    linkable = signed.where("id is not null and set_digest is not null")
    path = fresh_path(spark, "distinct-sets")
    linkable.groupBy("set_digest").agg(F.min("id").alias("id"),
                                       *(F.first(x).alias(x) for x in SKETCH)).write.parquet(path)
    nodes = spark.read.parquet(path)

    # without null checks the comparison stays small enough for the JVM to compile
    sketches = nodes.select("id", *(F.coalesce(x, F.lit(0).cast("long")).alias(x) for x in SKETCH))
    buckets = _shared_buckets(nodes, radius(threshold_pct / 100))
    firsts = (_central_partners(buckets).join(sketches.alias("x"), F.col("a") == F.col("x.id"))
              .join(sketches.alias("y"), F.col("b") == F.col("y.id"))
              .where(may_be_linked("x", "y", threshold_pct)).select("a", "b"))
    stars = component_stars(_confirmed(rows, firsts, shingle_words, threshold_pct))

    # buckets whose members are still apart: compare those, whatever component they are in
    placed = (buckets.join(stars, buckets["id"] == stars["node"], "left")
              .select("key", "id", F.coalesce("component", "id").alias("component")))
    apart = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where(F.col("low") < F.col("high")).select("key"))
    members = placed.join(apart, "key").join(sketches, "id")
    across = (members.alias("x").join(
        members.alias("y"),
        (F.col("x.key") == F.col("y.key")) & (F.col("x.id") < F.col("y.id"))
        & (F.col("x.component") != F.col("y.component")) & may_be_linked("x", "y", threshold_pct))
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())
    late = _confirmed(rows, across, shingle_words, threshold_pct)
    joined = component_stars(stars.toDF("a", "b").unionByName(late))

    groups = nodes.select("set_digest", F.col("id").alias("node_id")).join(
        joined, F.col("node_id") == F.col("node"), "left").select(
        "set_digest", F.coalesce("component", "node_id").alias("component_id"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return signed.join(groups, "set_digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def _shared_buckets(nodes: DataFrame, errors: int) -> DataFrame:
    """``(key, id, members)`` of every bucket with two members or more, stored."""
    spark = nodes.sparkSession
    keys = nodes.select("id", *LANES).mapInArrow(_bucket_keys(errors), "key long, id long")
    path = fresh_path(spark, "bucket-sizes")
    keys.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1").write.parquet(path)
    sizes = spark.read.parquet(path)
    path = fresh_path(spark, "buckets")
    keys.join(sizes, "key").write.parquet(path)
    return spark.read.parquet(path)


def _central_partners(buckets: DataFrame) -> DataFrame:
    """Distinct pairs ``(a, b)``, ``a < b``, of a text and the most central text of one of its buckets.

    A text is the more central, the more members its buckets have: the least
    edited copy of a group agrees with most of the others.  There are never more
    pairs than rows in ``buckets``.
    """
    central = buckets.groupBy("id").agg(F.sum("members").alias("weight"))
    leaders = (buckets.select("key", "id").join(central, "id")
               .groupBy("key").agg(F.max(F.struct("weight", "id"))["id"].alias("leader")))
    return (buckets.select("key", "id").join(leaders, "key").where(F.col("id") != F.col("leader"))
            .select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct())


def _confirmed(rows: DataFrame, pairs: DataFrame, shingle_words: int,
               threshold_pct: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets reach the threshold, stored."""
    spark = rows.sparkSession
    path = fresh_path(spark, "candidates")
    pairs.write.parquet(path)
    pairs = spark.read.parquet(path)
    named = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    path = fresh_path(spark, "shingle-sets")
    # the ids grow with the documents, so the plan never depends on broadcasting them
    (rows.join(named.hint("merge"), "id", "left_semi")
     .mapInArrow(_with_sets(shingle_words), "id long, shingles array<long>").write.parquet(path))
    sets = spark.read.parquet(path)
    a, b = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")
    common = F.size(F.array_intersect("of_a", "of_b"))
    path = fresh_path(spark, "links")
    (pairs.join(a, "a").join(b, "b")
     .where(100 * common >= threshold_pct * (F.size("of_a") + F.size("of_b") - common))
     .select("a", "b").distinct().write.parquet(path))
    return spark.read.parquet(path)
