"""Word statistics and full-text search over the cleaned posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.text import clean_text, word_tokens_sql
from feedlens.operators import search as _search
from feedlens.operators import terms as _terms
from feedlens.operators.phrases import texts_with_phrases
from feedlens.operators.spelling import one_edit_pairs
from feedlens.plans import staging
from feedlens.plans.posts import CLEANED_POSTS_SQL
from feedlens.session import fresh_path
from feedlens.sources.documents import write_table
from feedlens.sources.tables import read_table


def word_frequencies(spark: SparkSession, data_dir: str, top: int = 150) -> DataFrame:
    """The most frequent words of cleaned texts with relative weights."""
    return _terms.word_frequencies(staging.cleaned_posts(spark, data_dir), top)


def word_collocations(spark: SparkSession, data_dir: str,
                      threshold: float = 30.0) -> DataFrame:
    """Adjacent word pairs with a log-likelihood ratio above ``threshold``."""
    return _terms.collocations(staging.cleaned_posts(spark, data_dir), threshold)


def word_cloud(spark: SparkSession, data_dir: str, top: int = 150) -> DataFrame:
    """Words and strongly associated phrases in one ranking with relative weights."""
    return _terms.words_and_phrases(staging.cleaned_posts(spark, data_dir), top)


def text_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inverted index: per term and post, term frequency and length."""
    return staging.search_index(spark, data_dir).postings


def text_search(spark: SparkSession, data_dir: str, query: str = "baggage lost",
                limit: int = 10) -> DataFrame:
    """Posts holding any query word, ranked by BM25."""
    return _search.search(staging.search_index(spark, data_dir), query, limit)


def batch_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged search request answered with its top-k posts."""
    requests = read_table(spark, data_dir, "search_requests")
    return _search.batch_search(staging.search_index(spark, data_dir),
                                requests.select("request_id", "query_text",
                                                F.col("k").cast("int")),
                                fresh_path(spark, "batch-search"))


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each searched word, the words of posts one typing error away.

    ``word_posts`` and ``suggestion_posts`` count the posts that hold either
    word, so a search can fall back on the more common spelling.
    """
    requests = read_table(spark, data_dir, "search_requests")
    searched = requests.select(F.explode(F.expr(word_tokens_sql("query_text"))).alias("word")).distinct()
    known = write_table(
        staging.cleaned_posts(spark, data_dir)
        .select("tweet_id", F.explode(F.array_distinct(F.split("text", " "))).alias("word"))
        .where("word <> ''").distinct().groupBy("word").agg(F.count(F.lit(1)).alias("posts")),
        fresh_path(spark, "post-words"))
    return (one_edit_pairs(searched, known.select("word"))
            .join(known.toDF("suggestion", "suggestion_posts"), "suggestion")
            .join(known.toDF("word", "word_posts"), "word", "left")
            .select("word", "suggestion", F.coalesce("word_posts", F.lit(0)).alias("word_posts"),
                    "suggestion_posts"))


SPELLING_SUGGESTIONS_SQL = CLEANED_POSTS_SQL + """,
searched AS (
  SELECT DISTINCT unnest(regexp_extract_all(lower(query_text), '[a-z0-9]+')) AS word FROM search_requests),
known AS (
  SELECT word, count(DISTINCT tweet_id) AS posts
  FROM (SELECT tweet_id, unnest(string_split(text, ' ')) AS word FROM cleaned) WHERE word <> '' GROUP BY word)
SELECT s.word, k.word AS suggestion, coalesce(own.posts, 0) AS word_posts, k.posts AS suggestion_posts
FROM searched s JOIN known k ON levenshtein(s.word, k.word) = 1 LEFT JOIN known own ON own.word = s.word"""


def phrase_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per searched phrase, the requests for it, the posts that contain it literally and the latest of them."""
    requests = read_table(spark, data_dir, "search_requests")
    phrases = write_table(
        requests.select(clean_text(F.col("query_text")).alias("phrase")).where("phrase <> ''")
        .groupBy("phrase").agg(F.count(F.lit(1)).alias("requests")), fresh_path(spark, "phrases"))
    posts = staging.stored_documents(spark, data_dir).select("tweet_id", "text", "tweet_created")
    hits = texts_with_phrases(posts, phrases.select("phrase"), fresh_path(spark, "phrase-index"))
    # one row a post first, so that no phrase needs a set of its posts
    mentions = (hits.groupBy("phrase", "tweet_id").agg(F.max("tweet_created").alias("last"))
                .groupBy("phrase").agg(F.count(F.lit(1)).alias("posts"), F.max("last").alias("last_created")))
    return (phrases.join(mentions, "phrase", "left")
            .select("phrase", "requests", F.coalesce("posts", F.lit(0)).alias("posts"), "last_created"))
