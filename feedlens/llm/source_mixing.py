"""Mix sources to target weights by a low-discrepancy schedule of equal blocks.

Each source's documents are shuffled and laid end to end, and the stream of
their words is cut into blocks of equal length.  The mixture is a row of
slots, one block each.  Slot ``k`` of ``n`` gets the point ``k * g mod n``,
where ``g`` is the integer next to ``n`` times the golden ratio that shares no
factor with ``n``: golden-ratio points rounded to a grid on which each place
is used once.  The point falls into one source's interval of the cumulative
weights, so every stretch of the mixture holds the sources close to their
weights, and the whole mixture holds them exactly.  Slots are ranked within
their source, and the rank names the block to read; after a source's last
block its documents come again.

Running totals over a source are taken in two steps, over parts and within a
part, so that no task handles a whole source.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import fresh_path

#: Parts into which a source's shuffled documents are cut for running totals.
PARTS = 4096
#: Consecutive slots, or points, that are handled together.
STRETCH = 1 << 16
GOLDEN = (math.sqrt(5) - 1) / 2


@dataclass
class Mixture:
    """``documents``: one row per input row: id, source, size, source_size, target, taken.

    ``slices``: the mixture itself, rows ``(slot, source, id, start, length)``:
    which words of which document come in which slot.
    """

    documents: DataFrame
    slices: DataFrame


def n_words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def running_total(rows: DataFrame, key: str, part: str, order: list[str], value: Column,
                  name: str) -> DataFrame:
    """Add the sum of ``value`` over the key's earlier rows, in order of ``part``, then ``order``."""
    rows = rows.withColumn("own_value", value.cast("long"))
    parts = rows.groupBy(key, part).agg(F.sum("own_value").alias("part_value"))
    before = parts.select(key, part, F.coalesce(F.sum("part_value").over(
        Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("before"))
    within = F.coalesce(F.sum("own_value").over(
        Window.partitionBy(key, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (rows.withColumn("within", within).join(before, [key, part])
            .withColumn(name, F.col("before") + F.col("within")).drop("before", "within", "own_value"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], repeat_limit: float) -> DataFrame:
    """``(source, number, source_size, target)`` from rows ``(source, source_size)``.

    Sources in order of their code points, null last, get ``weights`` in turn.
    A target is ``level * weight``, but ``repeat_limit`` times the source's
    size at most; the level is where all targets add up to all sizes.
    """
    weight = F.get(F.array(*map(F.lit, map(float, weights))), F.pmod("number", F.lit(len(weights))))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    rows = (sizes.withColumn("number", F.row_number().over(by_name) - 1).withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * F.lit(float(repeat_limit))))
    # sources reach their limits in the order of limit / weight; the level is free of those before it
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    rows = rows.withColumn("level", level)
    found = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"),
                         F.struct(F.col("limit") / F.col("weight"), "number", "level"))).over(everything)["level"]
    return rows.select("source", "number", "source_size",
                       F.least("limit", F.coalesce(found, F.lit(0.0)) * F.col("weight")).alias("target"))


def golden_step(n: int) -> int:
    """The integer next to ``n`` times the golden ratio that shares no factor with ``n``."""
    step = max(1, round(n * GOLDEN))
    while math.gcd(step, n) != 1:
        step += 1
    return step


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), repeat_limit: float = 3,
                block_words: int = 256, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> Mixture:
    """Plan a mixture as large as ``docs`` in which sources have their weights.

    Sizes are counts of words (``[^\\x20\\x09-\\x0D]+``); a null text has none
    and is never taken.  ``taken`` counts a document's words in the mixture,
    repeats included: whole multiples of its size, but for one document of
    each source at which the target is reached.  A null source is a source of
    its own; repeated rows are taken separately.  An empty table gives an
    empty mixture.  Other columns are not read, and the same rows and seed
    give the same mixture.
    """
    spark = docs.sparkSession
    rows = _stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               n_words(F.col(text_col)).alias("size")), "document-sizes")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, repeat_limit)
    size, words = F.col("source_size"), F.round("target").cast("long")

    def blocks(n: Column) -> Column:
        return F.ceil(n / F.lit(block_words)).cast("long")

    passes = F.when(size > 0, F.floor(words / size)).otherwise(0).cast("long")
    targets = targets.withColumn("passes", passes).withColumn("rest", words - F.col("passes") * size)
    targets = targets.withColumn("pass_slots", blocks(size)).withColumn(
        "slots", F.col("passes") * F.col("pass_slots") + blocks(F.col("rest")))
    first = F.sum("slots").over(Window.orderBy("number")) - F.col("slots")
    targets = _stored(targets.withColumn("first_point", first), "source-targets")

    order = F.xxhash64("id", "size", F.lit(seed))
    placed = rows.join(targets.select("source", "number", "source_size", "target"),
                       rows["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    placed = placed.withColumn("shuffled", order).withColumn("part", F.pmod("shuffled", F.lit(PARTS)))
    placed = _stored(running_total(placed, "number", "part", ["shuffled", "id"], F.col("size"), "position")
                     .withColumn("row_id", F.monotonically_increasing_id()), "placed-documents")

    slots = _schedule(targets)
    end = F.col("position") + F.col("size")
    pieces = (placed.where("size > 0")
              .select("number", "row_id", "source", "id", "position", "size", F.explode(F.sequence(
                  F.floor(F.col("position") / block_words), F.floor((end - 1) / block_words))).alias("block")))
    start = F.greatest("position", F.col("block") * block_words)
    stop = F.least(end, (F.col("block") + 1) * block_words, "in_pass")
    slices = _stored(
        slots.join(pieces, ["number", "block"]).where(stop > start)
        .select("slot", "source", "id", "row_id", (start - F.col("position")).alias("start"),
                (stop - start).alias("length")), "mixture")
    taken = slices.groupBy("row_id").agg(F.sum("length").alias("taken"))
    documents = placed.join(taken, "row_id", "left").select(
        "id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    return Mixture(documents, slices.select("slot", "source", "id", "start", "length"))


def _schedule(targets: DataFrame) -> DataFrame:
    """``(slot, number, block, in_pass)``: the block that each slot reads.

    ``in_pass`` is how far into the source's words the slot's pass over them goes.
    """
    n = targets.agg(F.sum("slots")).first()[0] or 0
    if n > 1 << 40:
        raise ValueError("more than 2**40 slots: take longer blocks")
    step = golden_step(n) if n else 1
    count = F.lit(max(n, 1))
    # slot * step mod n, in two halves that stay below 2**62
    high = F.pmod(F.shiftrightunsigned("slot", 20) * step, count) * (1 << 20)
    point = F.pmod(high + F.col("slot").bitwiseAND(F.lit((1 << 20) - 1)) * step, count)
    slots = (targets.sparkSession.range(n).select(F.col("id").alias("slot"))
             .withColumn("point", point).withColumn("stretch", F.floor(F.col("point") / STRETCH)))
    last_point = F.col("first_point") + F.col("slots") - 1
    intervals = targets.where("slots > 0").withColumn("stretch", F.explode(F.sequence(
        F.floor(F.col("first_point") / STRETCH), F.floor(last_point / STRETCH))))
    owned = (slots.join(intervals, "stretch")
             .where((F.col("point") >= F.col("first_point")) & (F.col("point") <= last_point))
             .select("slot", "number", "passes", "pass_slots", "rest", "source_size",
                     F.floor(F.col("slot") / STRETCH).alias("part")))
    ranked = running_total(owned, "number", "part", ["slot"], F.lit(1), "rank")
    block = F.pmod("rank", "pass_slots")
    whole = F.floor(F.col("rank") / F.col("pass_slots")) < F.col("passes")
    return ranked.select("slot", "number", block.alias("block"),
                         F.when(whole, F.col("source_size")).otherwise(F.col("rest")).alias("in_pass"))
