"""Exact substring search for many phrases at once.

Every phrase is filed under its beginnings of 3, 6, 12 ... characters.  At each
position of a text, what follows is compared with these beginnings, shortest
first, and dropped as soon as no phrase goes on like it.  So the work grows with
the texts and with the phrases really in them, not with texts times phrases.
The beginnings are kept as a set of fixed size (:mod:`feedlens.operators.slots`);
what passes it is compared with the phrases themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.slots import taken_slots, with_slot_taken

#: Characters of the shortest beginning, and the most that are compared piece by piece.
FIRST, LONGEST = 3, 192


def texts_with_phrases(texts: DataFrame, phrases: DataFrame, folder: str) -> DataFrame:
    """``phrase`` and the row of ``texts``, for every row whose ``text`` contains the phrase as one substring.

    ``phrases`` has one column ``phrase`` without repeats.  Null and empty
    phrases are in no text.  ``folder`` receives the phrases' beginnings.
    """
    phrases = phrases.where(F.length("phrase") > 0).withColumn("start", F.substring("phrase", 1, LONGEST))
    lengths = sorted(r[0] for r in phrases.select(F.length("start")).distinct().collect())
    longest = lengths[-1] if lengths else 1
    steps = [FIRST]
    while steps[-1] < longest:
        steps.append(2 * steps[-1])

    begun = F.array(*(F.when(F.length("start") >= n, F.xxhash64(F.substring("start", 1, n))) for n in steps))
    filed = phrases.select(F.explode(F.array_append(begun, F.xxhash64("start", F.lit("whole")))).alias("hash"))
    slots = taken_slots(filed.where("hash is not null").distinct(), f"{folder}/beginnings")

    # what follows each position, as far as the longest phrase may reach
    followed = F.regexp_extract_all("text", F.lit(f"(?s)(?=(.{{1,{longest}}}))."), F.lit(1))
    own = [F.col(f"`{c}`") for c in texts.columns]
    numbered = texts.where("text is not null").withColumn("__row", F.monotonically_increasing_id())
    found = (numbered.select(*own, "__row", F.explode(F.array_distinct(followed)).alias("__follows"))
             .withColumn("start", F.lit(None).cast("string")))
    for low, high in zip([0, *steps], [*steps, longest + 1], strict=True):
        ends = [F.struct(F.lit(None).cast("string").alias("__follows"), F.substring("__follows", 1, n).alias("start"))
                for n in lengths if low <= n < high]
        goes_on = F.struct("__follows", "start")
        options = F.when(F.col("__follows").isNull(), F.array(goes_on)).otherwise(F.array(*ends, goes_on))
        found = found.select(*own, "__row", F.inline(options))
        hashed = F.when(F.col("start").isNotNull(), F.xxhash64("start", F.lit("whole"))).otherwise(
            F.xxhash64(F.substring("__follows", 1, high)))
        found = with_slot_taken(found, hashed, slots, "__known").where("__known").drop("__known")
    found = found.where("start is not null").drop("__follows").join(phrases, "start")
    if longest == LONGEST:
        found = found.where(F.contains("text", "phrase"))
    return found.dropDuplicates(["phrase", "__row"]).select("phrase", *own)
