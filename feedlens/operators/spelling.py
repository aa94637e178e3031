"""Words that differ by one typing error.

Comparing two vocabularies word by word grows with their product.  Here every
word is listed under the forms it takes with one character left out, and words
meet in those forms:

* a word that equals another word's shortened form is one insertion or
  deletion away from it;
* two different words with the same form and the same *place* of the missing
  character differ in exactly that character.

Both are exact, so no pair needs a further check and none is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shortened_forms(words: DataFrame) -> DataFrame:
    """``(word, place, form)``: each word without its character at ``place``."""
    places = F.posexplode(F.split("word", "")).alias("place", "character")
    return (words.where(F.length("word") > 0).select("word", places)
            .select("word", "place", F.expr("concat(left(word, place), substr(word, place + 2))").alias("form")))


def one_edit_pairs(searched: DataFrame, known: DataFrame) -> DataFrame:
    """``(word, suggestion)`` for words of ``searched`` and ``known`` one edit apart.

    Both tables have a column ``word`` without repeats.  An edit inserts,
    deletes or replaces one character.  Null words match nothing.  Known words
    longer than any searched word by two characters or more can't match and
    are left out before their forms are listed.
    """
    longest = searched.agg(F.max(F.length("word")).alias("longest"))
    known = (known.join(F.broadcast(longest), F.length("word") <= F.col("longest") + 1).select("word"))
    asked_forms, known_forms = shortened_forms(searched), shortened_forms(known)
    suggestion = known.select(F.col("word").alias("suggestion"))

    replaced = (asked_forms.join(known_forms.withColumnRenamed("word", "suggestion"), ["place", "form"])
                .where(F.col("word") != F.col("suggestion")).select("word", "suggestion"))
    # a run of equal characters gives the same form at several places
    shorter = (asked_forms.select("word", "form").distinct()
               .join(suggestion, F.col("form") == F.col("suggestion")).select("word", "suggestion"))
    longer = (known_forms.select(F.col("word").alias("suggestion"), "form").distinct()
              .join(searched.select("word"), F.col("form") == F.col("word")).select("word", "suggestion"))
    return replaced.unionByName(shorter).unionByName(longer)
