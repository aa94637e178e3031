"""A set of 64-bit hashes of fixed size, which every task can hold.

Each hash takes one of ``64 * 2 ** word_bits`` slots.  A row whose slot is free is
in no case among the hashes; a row whose slot is taken may be, so it needs a
second look.  However many hashes there are, the set has some ten megabytes at
most once broadcast (with ``WORD_BITS``), and no row has to move for the test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 18
_WORD, _BIT, _TAKEN = "__word", "__bit", "__taken"


def _word(hashed: Column, word_bits: int) -> Column:
    return F.shiftrightunsigned(hashed, 64 - word_bits)


def _bit(hashed: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), hashed.bitwiseAND(F.lit(63)).cast("int"))


def taken_slots(hashes: DataFrame, path: str, word_bits: int = WORD_BITS) -> DataFrame:
    """The slots that the only column of ``hashes`` takes, stored at ``path``."""
    hashed = F.col(hashes.columns[0])
    (hashes.groupBy(_word(hashed, word_bits).alias(_WORD)).agg(F.bit_or(_bit(hashed)).alias(_TAKEN))
     .write.mode("overwrite").parquet(path))
    return hashes.sparkSession.read.parquet(path)


def with_slot_taken(df: DataFrame, hashed: Column, slots: DataFrame, name: str,
                    word_bits: int = WORD_BITS) -> DataFrame:
    """``df`` and a column ``name``: whether the slot of ``hashed`` is taken."""
    looked_up = df.withColumns({_WORD: _word(hashed, word_bits), _BIT: _bit(hashed)}).join(F.broadcast(slots), _WORD, "left")
    taken = F.coalesce(F.col(_TAKEN).bitwiseAND(F.col(_BIT)) != 0, F.lit(False))
    return looked_up.select(*[F.col(f"`{c}`") for c in df.columns], taken.alias(name))


def with_repeats_marked(df: DataFrame, path: str, name: str) -> DataFrame:
    """``df`` and a column ``name``: false only for rows that no other row equals.

    Only an 8-byte digest of each row is moved; ``path`` receives the slots of
    the digests that several rows have.
    """
    digest = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    shared = (df.groupBy(digest.alias("digest")).agg(F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("digest"))
    return with_slot_taken(df, digest, taken_slots(shared, path), name)
