"""Review workflow reports: what is waiting, and what was decided."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.times import utc_day
from feedlens.plans import staging
from feedlens.plans.documents import latest_reviews
from feedlens.plans.posts import CLEANED_POSTS_SQL
from feedlens.sources.tables import read_table

# DuckDB: the latest review of each post.
LATEST_REVIEWS_SQL = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY reviewed_at DESC, review_id DESC) AS rn
    FROM tweet_reviews)
  WHERE rn = 1)"""


def _still_open() -> Column:
    """Whether a review leaves its post waiting: not completed, or still pending."""
    return (~F.coalesce(F.col("is_reviewed"), F.lit(False))
            | F.coalesce(F.lower(F.trim("action_taken")) == "pending", F.lit(False)))


def review_backlog(spark: SparkSession, data_dir: str,
                   sentiment: str = "negative") -> DataFrame:
    """Per airline, negative posts whose latest review is missing, not
    completed, or still pending, and the oldest creation time among them."""
    posts = (staging.cleaned_posts(spark, data_dir)
             .where(F.col("airline_sentiment") == sentiment)
             .groupBy("airline", "tweet_id")
             .agg(F.min("tweet_created").alias("created")))
    latest = latest_reviews(read_table(spark, data_dir, "tweet_reviews"))
    joined = posts.join(latest, "tweet_id", "left")
    return (joined.where(F.col("review_id").isNull() | _still_open()).groupBy("airline")
            .agg(F.count(F.lit(1)).alias("backlog"),
                 F.min("created").alias("oldest_created")))


REVIEW_BACKLOG_SQL = CLEANED_POSTS_SQL + "," + LATEST_REVIEWS_SQL + """,
posts AS (
  SELECT airline, tweet_id, min(tweet_created) AS created FROM cleaned
  WHERE airline_sentiment = 'negative' GROUP BY 1, 2)
SELECT p.airline, count(*) AS backlog, min(p.created) AS oldest_created
FROM posts p LEFT JOIN latest l ON p.tweet_id = l.tweet_id
WHERE l.review_id IS NULL OR NOT coalesce(l.is_reviewed, false)
   OR coalesce(lower(trim(l.action_taken)) = 'pending', false)
GROUP BY p.airline"""


def backlog_history(spark: SparkSession, data_dir: str, sentiment: str = "negative") -> DataFrame:
    """Per airline and UTC day with a new or reviewed post, its new posts and the backlog when the day ended.

    A post enters the backlog on the day it was created and leaves or enters it
    again with the last review of a day.  Days are summed from these changes,
    so no day looks at all posts.
    """
    posts = (staging.cleaned_posts(spark, data_dir).where(F.col("airline_sentiment") == sentiment)
             .groupBy("airline", "tweet_id").agg(utc_day(F.min("tweet_created")).alias("created"))
             .where("created is not null"))
    verdicts = (read_table(spark, data_dir, "tweet_reviews")
                .groupBy("tweet_id", utc_day(F.col("reviewed_at")).alias("day"))
                .agg(F.max_by(_still_open(), F.struct("reviewed_at", "review_id")).alias("open")))
    creations = posts.select("airline", "tweet_id", "created", F.col("created").alias("day"),
                             F.lit(None).cast("boolean").alias("open"))
    days = (posts.join(verdicts, "tweet_id").select(*creations.columns).unionByName(creations)
            .groupBy("airline", "tweet_id", "created", "day").agg(F.max("open").alias("open")))

    so_far = Window.partitionBy("airline", "tweet_id").orderBy("day")
    waiting = F.when(F.col("day") >= F.col("created"),
                     F.coalesce(F.last("open", ignorenulls=True).over(so_far), F.lit(True)).cast("int")).otherwise(0)
    changes = (days.withColumn("waiting", waiting)
               .withColumn("change", F.col("waiting") - F.lag("waiting", 1, 0).over(so_far))
               .groupBy("airline", "day").agg(F.count_if(F.col("day") == F.col("created")).alias("new_posts"),
                                              F.sum("change").alias("change")))
    # one row for each day of an airline
    return changes.select("airline", "day", "new_posts",
                          F.sum("change").over(Window.partitionBy("airline").orderBy("day")).alias("backlog"))


BACKLOG_HISTORY_SQL = CLEANED_POSTS_SQL + """,
posts AS (
  SELECT airline, tweet_id, CAST(timezone('UTC', min(tweet_created)) AS DATE) AS created FROM cleaned
  WHERE airline_sentiment = 'negative' GROUP BY 1, 2 HAVING min(tweet_created) IS NOT NULL),
reviews AS (SELECT *, CAST(timezone('UTC', reviewed_at) AS DATE) AS reviewed FROM tweet_reviews),
days AS (
  SELECT airline, created AS day FROM posts
  UNION SELECT p.airline, r.reviewed FROM posts p JOIN reviews r ON r.tweet_id = p.tweet_id),
latest AS (
  SELECT d.airline, d.day, p.tweet_id, p.created, r.review_id, r.is_reviewed, r.action_taken,
         row_number() OVER (PARTITION BY d.airline, d.day, p.tweet_id
                            ORDER BY r.reviewed_at DESC NULLS LAST, r.review_id DESC) AS rn
  FROM days d LEFT JOIN posts p ON p.airline IS NOT DISTINCT FROM d.airline AND p.created <= d.day
  LEFT JOIN reviews r ON r.tweet_id = p.tweet_id AND r.reviewed <= d.day)
SELECT airline, day, count(*) FILTER (created = day) AS new_posts,
       count(*) FILTER (tweet_id IS NOT NULL AND (review_id IS NULL OR NOT coalesce(is_reviewed, false)
                        OR coalesce(lower(trim(action_taken)) = 'pending', false))) AS backlog
FROM latest WHERE rn = 1 GROUP BY 1, 2"""


def review_action_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per airline and final review action (trimmed, lower case)."""
    posts = (staging.cleaned_posts(spark, data_dir)
             .select("airline", "tweet_id").distinct())
    latest = latest_reviews(read_table(spark, data_dir, "tweet_reviews"))
    action = F.coalesce(F.lower(F.trim("action_taken")), F.lit("none"))
    return (posts.join(latest, "tweet_id")
            .groupBy("airline", action.alias("action"))
            .agg(F.count(F.lit(1)).alias("posts")))


REVIEW_ACTION_SUMMARY_SQL = CLEANED_POSTS_SQL + "," + LATEST_REVIEWS_SQL + """,
posts AS (SELECT DISTINCT airline, tweet_id FROM cleaned)
SELECT p.airline, coalesce(lower(trim(l.action_taken)), 'none') AS action, count(*) AS posts
FROM posts p JOIN latest l ON p.tweet_id = l.tweet_id GROUP BY 1, 2"""


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer (NULL is one group), distinct reviews naming a post id
    that no cleaned post has, and how many such post ids they name."""
    reviews = read_table(spark, data_dir, "tweet_reviews").dropDuplicates(["review_id"])
    known = staging.cleaned_posts(spark, data_dir).select("tweet_id")
    orphans = reviews.join(known, "tweet_id", "left_anti")
    return orphans.groupBy("reviewer").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("tweet_id").alias("unknown_posts"))


ORPHAN_REVIEWS_SQL = CLEANED_POSTS_SQL + """,
reviews AS (SELECT DISTINCT ON (review_id) * FROM tweet_reviews)
SELECT reviewer, count(*) AS reviews, count(DISTINCT tweet_id) AS unknown_posts
FROM reviews r WHERE NOT EXISTS (SELECT 1 FROM cleaned c WHERE c.tweet_id = r.tweet_id)
GROUP BY reviewer"""


def reviewer_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agent and UTC day of decision: reviews made (each review once),
    distinct posts reviewed, and the share of reviews that reopened a case."""
    reviews = read_table(spark, data_dir, "tweet_reviews").dropDuplicates(["review_id"])
    return (reviews.groupBy("reviewer", utc_day(F.col("reviewed_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_distinct("tweet_id").alias("posts"),
                 (F.count_if(F.col("is_reviewed") == F.lit(False)) / F.count(F.lit(1)))
                 .alias("reopened_share")))


REVIEWER_WORKLOAD_SQL = """
WITH reviews AS (SELECT DISTINCT ON (review_id) * FROM tweet_reviews)
SELECT reviewer, CAST(timezone('UTC', reviewed_at) AS DATE) AS day, count(*) AS reviews,
       count(DISTINCT tweet_id) AS posts,
       count(*) FILTER (WHERE is_reviewed = false) / count(*) AS reopened_share
FROM reviews GROUP BY 1, 2"""


def retweet_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post with usable polls: polls, first and latest count (by poll time,
    then observation id) and the growth per hour between them (NULL when both
    polls share a time).  Only aggregates are used: a post polled very often
    costs one partial result per input partition, not one task's memory."""
    polls = (read_table(spark, data_dir, "retweet_counts")
             .where(F.col("retweet_count").isNotNull())
             .dropDuplicates(["obs_id"]))
    order = F.struct("observed_at", "obs_id")
    grown = polls.groupBy("tweet_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.min_by("retweet_count", order).alias("first_count"),
        F.max_by("retweet_count", order).alias("latest_count"),
        F.min("observed_at").alias("first_at"),
        F.max("observed_at").alias("latest_at"))
    hours = (F.unix_seconds("latest_at") - F.unix_seconds("first_at")) / F.lit(3600.0)
    return grown.select(
        "tweet_id", "polls", "first_count", "latest_count",
        F.when(hours > 0, (F.col("latest_count") - F.col("first_count")) / hours)
        .alias("growth_per_hour"))


RETWEET_GROWTH_SQL = """
WITH polls AS (SELECT DISTINCT ON (obs_id) * FROM retweet_counts WHERE retweet_count IS NOT NULL),
g AS (
  SELECT tweet_id, count(*) AS polls,
         arg_min(retweet_count, (observed_at, obs_id)) AS first_count,
         arg_max(retweet_count, (observed_at, obs_id)) AS latest_count,
         min(observed_at) AS first_at, max(observed_at) AS latest_at
  FROM polls GROUP BY tweet_id)
SELECT tweet_id, polls, first_count, latest_count,
       CASE WHEN epoch(latest_at) > epoch(first_at)
            THEN (latest_count - first_count) / ((epoch(latest_at) - epoch(first_at)) / 3600.0) END
         AS growth_per_hour
FROM g"""


def retweet_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post whose polled count ever fell below the poll before it: how
    often, by how much in all and by how much at most.

    Polls are compared within each hour, then each hour's first poll with the
    last one of the hour before it that has any, so a post that holds most of
    the polls is spread over many tasks.
    """
    polls = (read_table(spark, data_dir, "retweet_counts")
             .where(F.col("retweet_count").isNotNull())
             .dropDuplicates(["obs_id"])
             .withColumn("hour", F.floor(F.unix_seconds("observed_at") / 3600)))
    within = Window.partitionBy("tweet_id", "hour").orderBy("observed_at", "obs_id")
    lost = polls.select("tweet_id", (F.lag("retweet_count").over(within) - F.col("retweet_count")).alias("lost"))
    order = F.struct("observed_at", "obs_id")
    hours = polls.groupBy("tweet_id", "hour").agg(F.min_by("retweet_count", order).alias("first"),
                                                  F.max_by("retweet_count", order).alias("last"))
    between = Window.partitionBy("tweet_id").orderBy("hour")
    lost = lost.unionByName(
        hours.select("tweet_id", (F.lag("last").over(between) - F.col("first")).alias("lost")))
    return (lost.where(F.col("lost") > 0).groupBy("tweet_id")
            .agg(F.count(F.lit(1)).alias("drops"), F.sum("lost").alias("total_lost"),
                 F.max("lost").alias("largest_drop")))


RETWEET_DROPS_SQL = """
WITH polls AS (SELECT DISTINCT ON (obs_id) * FROM retweet_counts WHERE retweet_count IS NOT NULL),
steps AS (
  SELECT tweet_id, lag(retweet_count) OVER (PARTITION BY tweet_id ORDER BY observed_at, obs_id)
                   - retweet_count AS lost
  FROM polls)
SELECT tweet_id, count(*) AS drops, CAST(sum(lost) AS BIGINT) AS total_lost, max(lost) AS largest_drop
FROM steps WHERE lost > 0 GROUP BY 1"""
