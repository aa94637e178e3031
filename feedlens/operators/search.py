"""Inverted index and BM25 ranking over post texts.

Index layout: a postings table ``(term, tweet_id, tf, doc_len)`` written
sorted by ``(term, tweet_id)``, and a documents table ``(tweet_id, text,
terms, doc_len)``.  Each text is analysed once and its terms are stored with
the document; the postings then take a single range shuffle on
``(term, tweet_id)``.

Scoring follows Robertson and Zaragoza's BM25::

    idf(t)   = ln(1 + (N - df(t) + 0.5) / (df(t) + 0.5))
    score(d) = sum over matched t of
               idf(t) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * doc_len / avgdl))

with ``N`` documents of mean length ``avgdl`` (documents without terms
count).  Documents and queries share one analyser
(:func:`feedlens.functions.text.analyzed_terms`).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.text import analyzed_terms
from feedlens.operators.slots import taken_slots, with_slot_taken
from feedlens.sources.documents import write_table

DEFAULT_K1 = 1.2
DEFAULT_B = 0.75
#: Queries of more terms are not split into choices of terms.
LONG_QUERY = 6


@dataclass
class SearchIndex:
    postings: DataFrame      # term, tweet_id, tf, doc_len (sorted by term)
    documents: DataFrame     # tweet_id, text, terms, doc_len
    lexicon: DataFrame       # term, df


def build_index(docs: DataFrame, folder: str, key: str = "tweet_id",
                text: str = "text") -> SearchIndex:
    """Analyse every document and write the index tables under ``folder``.

    ``docs`` must hold one row per ``key``.  Besides the postings (written
    sorted by term) the index keeps each term's document frequency.
    """
    analysed = docs.select(F.col(key).alias("tweet_id"), F.col(text).alias("text"),
                           analyzed_terms(text).alias("terms"))
    documents = write_table(
        analysed.withColumn("doc_len", F.size("terms").cast("int")), f"{folder}/documents")
    # One range shuffle on (term, tweet_id) both clusters the occurrences
    # for counting and orders the postings for the sorted write; a term held
    # by a third of all documents still spreads over many partitions.
    occurrences = documents.select("tweet_id", "doc_len", F.explode("terms").alias("term"))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    postings = write_table(
        occurrences.repartitionByRange(parts, "term", "tweet_id")
        .groupBy("term", "tweet_id", "doc_len")
        .agg(F.count(F.lit(1)).cast("int").alias("tf"))
        .sortWithinPartitions("term", "tweet_id")
        .select("term", "tweet_id", "tf", "doc_len"), f"{folder}/postings")
    lexicon = write_table(postings.groupBy("term").agg(F.count(F.lit(1)).alias("df")),
                          f"{folder}/lexicon")
    return SearchIndex(postings, documents, lexicon)


def corpus_stats(index: SearchIndex) -> DataFrame:
    """One row: ``n_docs`` and ``avgdl``."""
    return index.documents.agg(F.count(F.lit(1)).alias("n_docs"),
                               F.avg("doc_len").alias("avgdl"))


def _bm25(tf: Column, doc_len: Column, df_: Column, n_docs: Column, avgdl: Column,
          k1: float, b: float) -> Column:
    idf = F.log(F.lit(1.0) + (n_docs - df_ + F.lit(0.5)) / (df_ + F.lit(0.5)))
    norm = tf + F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * doc_len / avgdl)
    return idf * tf * F.lit(k1 + 1.0) / norm


def _total(parts: Column) -> Column:
    """Sum of score parts in steps of 2**-40: whole numbers add up alike in any
    order, so equal documents get equal scores and rank by their ids."""
    return F.sum(F.round(parts * F.lit(2.0 ** 40)).cast("long")) / F.lit(2.0 ** 40)


def query_terms(spark: SparkSession, query: str) -> list[str]:
    """The distinct analysed terms of one query string."""
    row = (spark.createDataFrame([(query,)], "q string")
           .select(F.array_distinct(analyzed_terms("q")).alias("t")).first())
    return sorted(row["t"])


def search(index: SearchIndex, query: str, limit: int = 10,
           k1: float = DEFAULT_K1, b: float = DEFAULT_B) -> DataFrame:
    """Documents holding any query term, best BM25 score first."""
    spark = index.postings.sparkSession
    terms = query_terms(spark, query)
    if not terms or limit == 0:
        return spark.createDataFrame([], "tweet_id bigint, text string, score double")
    hits = index.postings.where(F.col("term").isin(terms))
    doc_freq = index.lexicon.where(F.col("term").isin(terms))
    stats = corpus_stats(index)
    scored = (hits.join(F.broadcast(doc_freq), "term")
              .crossJoin(F.broadcast(stats))
              .select("tweet_id", _bm25(F.col("tf"), F.col("doc_len"), F.col("df"),
                                        F.col("n_docs"), F.col("avgdl"), k1, b)
                      .alias("s"))
              .groupBy("tweet_id").agg(_total(F.col("s")).alias("score")))
    top = scored.orderBy(F.desc("score"), F.asc("tweet_id")).limit(limit)
    return (F.broadcast(top).join(index.documents, "tweet_id")
            .select("tweet_id", "text", "score")
            .orderBy(F.desc("score"), F.asc("tweet_id")))


def _parts(weighted: DataFrame, postings: DataFrame, k1: float, b: float) -> DataFrame:
    """``(tweet_id, term, part)``: what each queried term adds to a document's score.

    Parts are whole numbers in steps of 2**-40, so that they add up alike in any
    order, and equal documents get equal scores and rank by their ids.
    """
    part = _bm25(F.col("tf"), F.col("doc_len"), F.col("df"), F.col("n_docs"), F.col("avgdl"), k1, b)
    return postings.join(weighted, "term").select(
        "tweet_id", "term", F.round(part * F.lit(2.0 ** 40)).cast("long").alias("part"))


def _best(scored: DataFrame, group: str, k: Column) -> DataFrame:
    """The first ``k`` documents of each group: score descending, then document id."""
    w = Window.partitionBy(group).orderBy(F.desc("score"), F.asc("tweet_id"))
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


#: SQL: every choice of the sorted ``terms``, each term after a space; the first is empty.
_CHOICES = "aggregate(terms, array(''), (found, t) -> concat(found, transform(found, c -> concat(c, ' ', t))))"

#: SQL: the choice of terms made so far, and that choice with each later term of the document.
_LONGER = """inline(concat(
    filter(array(struct(choice, score, slice(rest, 1, 0) AS rest)), x -> x.choice <> ''),
    transform(rest, (x, i) -> struct(concat(choice, ' ', x.term) AS choice, score + x.part AS score,
                                     slice(rest, i + 2, size(rest)) AS rest))))"""


def _best_by_choice(parts: DataFrame, choices: DataFrame, longest: int, k_max: int, work: str) -> DataFrame:
    """``(choice, tweet_id, score)``: the best documents that hold all terms of each choice.

    Documents are taken to their choices term by term, and only on to those that
    some query may ask for.
    """
    asked = taken_slots(choices.select(F.xxhash64("choice")).distinct(), f"{work}/choices")
    found = (parts.groupBy("tweet_id").agg(F.sort_array(F.collect_list(F.struct("term", "part"))).alias("rest"))
             .select("tweet_id", F.lit("").alias("choice"), F.lit(0).cast("long").alias("score"), "rest"))
    for _ in range(longest):
        found = with_slot_taken(found.select("tweet_id", F.expr(_LONGER)), F.xxhash64("choice"), asked, "asked")
        found = found.where("asked").drop("asked")
    return _best(found.select("choice", "tweet_id", "score"), "choice", F.lit(k_max)).drop("rank")


def batch_search(index: SearchIndex, requests: DataFrame, work: str,
                 default_k: int = 10, k1: float = DEFAULT_K1,
                 b: float = DEFAULT_B) -> DataFrame:
    """Top-k documents for every request ``(request_id, query_text, k)``.

    Requests are reduced to their distinct analysed term sets first, so a
    query asked by a tenth of all users is answered once.  A document in a
    query's top k is also among the best k documents that hold the terms the
    two have in common, since all documents before it there score at least as
    much for the whole query.  So the best documents are found once for each
    choice of terms that queries share, and a query only compares those of its
    own choices.  Queries of more than ``LONG_QUERY`` terms have too many
    choices and are scored against every document that holds one of their terms.
    ``work`` receives the intermediate tables.  Ranking: score descending, then
    document id.
    """
    spark = requests.sparkSession
    reqs = (requests.select("request_id",
                            F.coalesce(F.col("k"), F.lit(default_k)).alias("k"),
                            F.array_sort(F.array_distinct(analyzed_terms("query_text")))
                            .alias("terms"))
            .where((F.size("terms") > 0) & (F.col("k") > 0)))
    # Terms hold no spaces, so the joined term set is an exact query key.
    reqs = write_table(reqs.withColumn("query", F.array_join("terms", " ")),
                       f"{work}/requests")
    short = F.size("terms") <= LONG_QUERY
    asked = reqs.agg(F.max("k").alias("k"), F.max(F.when(short, F.size("terms"))).alias("longest"),
                     F.count_if(~short).alias("long")).first()
    if asked["k"] is None:
        return spark.createDataFrame(
            [], "request_id bigint, rank int, tweet_id bigint, score double")
    queries = write_table(reqs.groupBy("query").agg(F.first("terms").alias("terms"), F.max("k").alias("most"))
                          .withColumn("qid", F.monotonically_increasing_id()),
                          f"{work}/queries")
    terms = queries.select(F.explode("terms").alias("term")).distinct()
    weighted = write_table(terms.join(index.lexicon, "term").crossJoin(F.broadcast(corpus_stats(index))),
                           f"{work}/query-terms")
    parts = _parts(weighted, index.postings, k1, b)
    scored = []
    if asked["longest"]:
        choices = (queries.where(short).select("qid", "most", F.explode(F.expr(_CHOICES)).alias("choice"))
                   .where("choice <> ''"))
        best = _best_by_choice(parts, choices, asked["longest"], asked["k"], work)
        # the whole of what a query and a document have in common scores highest
        scored.append(choices.join(best, "choice").groupBy("qid", "tweet_id", "most").agg(F.max("score").alias("score")))
    if asked["long"]:
        of_long = queries.where(~short).select("qid", "most", F.explode("terms").alias("term"))
        scored.append(of_long.join(parts, "term").groupBy("qid", "tweet_id", "most").agg(F.sum("part").alias("score")))
    ranked = _best(reduce(DataFrame.unionByName, scored).where("score > 0"), "qid", F.col("most"))
    wanted = reqs.join(queries.select("query", "qid"), "query").select("request_id", "qid", "k")
    return (wanted.join(ranked, "qid")
            .where(F.col("rank") <= F.col("k"))
            .select("request_id", F.col("rank").cast("int"), "tweet_id",
                    (F.col("score") / F.lit(2.0 ** 40)).alias("score")))
