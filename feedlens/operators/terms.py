"""Term statistics behind a word cloud: frequencies and collocations.

Tokens are the space-separated words of cleaned texts.  All-digit tokens
and stop words are dropped.  Counting is an ``explode`` followed by a
grouped count, which Spark combines map-side, so a very frequent word
costs one partial count per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.stopwords import word_cloud_stop_words


def _kept(token: Column, stop_words) -> Column:
    return ((token != "") & ~token.rlike("^[0-9]+$")
            & ~token.isin(*stop_words))


def word_tokens(texts: DataFrame, text: str = "text") -> DataFrame:
    """Each text as an array of its space-separated words (NULL texts left out)."""
    return texts.where(F.col(text).isNotNull()).select(
        F.split(F.col(text), " ").alias("tokens"))


def distinct_words(text: Column, stop_words=None) -> Column:
    """The distinct words of a text that are neither stop words nor digits."""
    stop = stop_words or word_cloud_stop_words()
    return F.filter(F.array_distinct(F.split(text, " ")), lambda w: _kept(w, stop))


def kept_token_counts(tokens: DataFrame, stop_words=None) -> DataFrame:
    """``(term, n)`` over tokens that are neither stop words nor digits."""
    stop = stop_words or word_cloud_stop_words()
    return (tokens.select(F.explode("tokens").alias("term"))
            .where(_kept(F.col("term"), stop))
            .groupBy("term").agg(F.count(F.lit(1)).alias("n")))


def fold_plurals(counts: DataFrame) -> DataFrame:
    """Count a word ending in ``s`` (not ``ss``) as its singular when the
    singular occurs too.  A self-join of the vocabulary, not of the text."""
    plural = F.col("term").endswith("s") & ~F.col("term").endswith("ss")
    singular = F.expr("substr(term, 1, length(term) - 1)")
    vocab = counts.select(F.col("term").alias("s_term"))
    mapped = (counts.withColumn("__single", F.when(plural, singular))
              .join(vocab, F.col("__single") == F.col("s_term"), "left")
              .select(F.coalesce("s_term", "term").alias("term"), "n"))
    return mapped.groupBy("term").agg(F.sum("n").alias("n"))


def word_frequencies(texts: DataFrame, top: int = 150, text: str = "text") -> DataFrame:
    """The ``top`` words by count, ties to the smaller word, with
    ``weight = n / largest n``."""
    counts = fold_plurals(kept_token_counts(word_tokens(texts, text)))
    best = counts.orderBy(F.desc("n"), F.asc("term")).limit(top)
    # The window spans only the ``top`` rows left after the limit.
    return best.select("term", F.col("n").cast("bigint"),
                       (F.col("n") / F.max("n").over(Window.partitionBy())).alias("weight"))


def _log_l(k: Column, n: Column, x: Column) -> Column:
    """k ln x + (n - k) ln(1 - x), with 0 ln 0 taken as 0."""
    first = F.when(k == 0, F.lit(0.0)).otherwise(k * F.log(x))
    second = F.when(n - k == 0, F.lit(0.0)).otherwise((n - k) * F.log(F.lit(1.0) - x))
    return first + second


def collocations(texts: DataFrame, threshold: float = 30.0,
                 text: str = "text") -> DataFrame:
    """Adjacent word pairs scored by Dunning's log-likelihood ratio.

    Pairs never cross texts.  Neither word of a pair may be a stop word or
    all digits.  ``c1``, ``c2`` are the words' counts over all kept tokens
    (``N`` of them), ``c12`` the pair's count.
    """
    stop = word_cloud_stop_words()
    tokens = word_tokens(texts, text)
    # Used three times below; Spark reuses the one aggregation exchange.
    unigrams = kept_token_counts(tokens, stop)
    total = unigrams.agg(F.sum("n").alias("N"))
    pairs = (tokens.where(F.size("tokens") >= 2)
             .select(F.explode(F.arrays_zip(
                 F.slice("tokens", 1, F.size("tokens") - 1).alias("w1"),
                 F.slice("tokens", 2, F.size("tokens") - 1).alias("w2"))).alias("p"))
             .select(F.col("p.w1").alias("w1"), F.col("p.w2").alias("w2"))
             .where(_kept(F.col("w1"), stop) & _kept(F.col("w2"), stop))
             .groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("c12")))
    c1 = unigrams.select(F.col("term").alias("w1"), F.col("n").alias("c1"))
    c2 = unigrams.select(F.col("term").alias("w2"), F.col("n").alias("c2"))
    scored = pairs.join(c1, "w1").join(c2, "w2").crossJoin(F.broadcast(total))
    n, k1_, k2_, k12 = (F.col("N").cast("double"), F.col("c1").cast("double"),
                        F.col("c2").cast("double"), F.col("c12").cast("double"))
    p = k2_ / n
    p1 = k12 / k1_
    p2 = F.when(n - k1_ > 0, (k2_ - k12) / (n - k1_)).otherwise(F.lit(0.0))
    score = F.lit(2.0) * (_log_l(k12, k1_, p1) + _log_l(k2_ - k12, n - k1_, p2)
                          - _log_l(k12, k1_, p) - _log_l(k2_ - k12, n - k1_, p))
    return (scored.select(F.concat_ws(" ", "w1", "w2").alias("phrase"),
                          F.col("c12").cast("bigint").alias("n"), score.alias("score"))
            .where(F.col("score") > threshold))


def words_and_phrases(texts: DataFrame, top: int = 150, threshold: float = 30.0,
                      text: str = "text") -> DataFrame:
    """The ``top`` words and phrases in one ranking, ties to the smaller term.

    A phrase's occurrences no longer count for its two words (or for the
    singulars they are folded into); words without any left are dropped.
    """
    phrases = collocations(texts, threshold, text).select(F.col("phrase").alias("term"), "n")
    within = phrases.select(F.explode(F.split("term", " ")).alias("term"), (-F.col("n")).alias("n"))
    # phrase words are in the vocabulary already, so folding sees the same words
    counts = (kept_token_counts(word_tokens(texts, text)).unionByName(within)
              .groupBy("term").agg(F.sum("n").alias("n")))
    ranked = (fold_plurals(counts).where(F.col("n") > 0).unionByName(phrases)
              .orderBy(F.desc("n"), F.asc("term")).limit(top))
    return ranked.select("term", F.col("n").cast("bigint"),
                         (F.col("n") / F.max("n").over(Window.partitionBy())).alias("weight"))
