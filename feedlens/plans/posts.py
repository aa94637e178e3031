"""Reports over the cleaned posts table.

Each job takes ``(spark, data_dir)``, cleans ``tweets_raw`` of that folder
(once per application, see :mod:`feedlens.plans.staging`) and returns the
report as a DataFrame.  The ``*_SQL`` constants state the same results in
DuckDB SQL over the raw tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.text import (HASHTAG_PATTERN, MENTION_PATTERN,
                                     SPACE_RUN_PATTERN, SYMBOL_PATTERN,
                                     URL_PATTERN, clean_text)
from feedlens.functions.times import (ISO_UTC, NO_OFFSET, WITH_OFFSET, parse_offset,
                                      utc_day)
from feedlens.operators.aggregates import (group_counts, numeric_summary,
                                           top_n, top_n_per_group, value_counts)
from feedlens.plans import staging
from feedlens.sources.tables import read_table


def _inner(pattern: str) -> str:
    """A whole-text pattern without its anchors."""
    return pattern.removeprefix("^").removesuffix(r"\z")


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _duck_parse(s: str) -> str:
    fmt = "'%Y-%m-%d %H:%M:%S %z'"
    return (
        f"timezone('UTC', CASE "
        f"WHEN regexp_full_match({s}, {_sql_text(_inner(WITH_OFFSET))}) THEN try_strptime({s}, {fmt}) "
        f"WHEN regexp_full_match({s}, {_sql_text(_inner(NO_OFFSET))}) THEN try_strptime({s} || ' +0000', {fmt}) "
        f"WHEN regexp_full_match({s}, {_sql_text(_inner(ISO_UTC))}) "
        f"THEN try_strptime(substr({s}, 1, 10) || ' ' || substr({s}, 12, 8) || ' +0000', {fmt}) END)")


def _duck_clean(s: str) -> str:
    for pattern, repl in ((URL_PATTERN, ""), (MENTION_PATTERN, ""),
                          (HASHTAG_PATTERN, ""), (SYMBOL_PATTERN, ""),
                          (SPACE_RUN_PATTERN, " ")):
        s = f"regexp_replace({s}, {_sql_text(pattern)}, {_sql_text(repl)}, 'g')"
    return f"lower(trim({s}))"


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


# DuckDB: the cleaned posts of tweets_raw, as a WITH clause ending in
# ``cleaned``.  Which columns cleaning drops depends on the data; these are
# the ones dropped for the shipped tables (the audit and coordinate columns).
CLEANED_POSTS_SQL = f"""
WITH raw AS (
  SELECT tweet_id, airline_sentiment, {_nan_null('airline_sentiment_confidence')},
         negativereason, {_nan_null('negativereason_confidence')}, airline,
         airline_sentiment_gold, name, negativereason_gold, retweet_count, text,
         tweet_coord, tweet_created, tweet_location, user_timezone
  FROM tweets_raw),
distinct_rows AS (SELECT DISTINCT * FROM raw),
medians AS (
  SELECT quantile_cont(airline_sentiment_confidence, 0.5) AS m_conf,
         quantile_cont(negativereason_confidence, 0.5) AS m_reason_conf,
         quantile_cont(retweet_count, 0.5) AS m_retweets
  FROM distinct_rows),
cleaned AS (
  SELECT tweet_id,
         coalesce(airline_sentiment, 'Unknown') AS airline_sentiment,
         coalesce(airline_sentiment_confidence, m_conf) AS airline_sentiment_confidence,
         coalesce(negativereason, 'Unknown') AS negativereason,
         coalesce(negativereason_confidence, m_reason_conf) AS negativereason_confidence,
         coalesce(airline, 'Unknown') AS airline,
         coalesce(name, 'Unknown') AS name,
         coalesce(CAST(retweet_count AS DOUBLE), m_retweets) AS retweet_count,
         {_duck_clean("coalesce(text, 'Unknown')")} AS text,
         {_duck_parse("coalesce(tweet_created, 'Unknown')")} AS tweet_created,
         coalesce(tweet_location, 'Unknown') AS tweet_location,
         coalesce(user_timezone, 'Unknown') AS user_timezone
  FROM distinct_rows, medians)
"""


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.cleaned_posts(spark, data_dir)


# ---------------------------------------------------------------- cleaning

def clean_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned posts table (written to the work folder)."""
    return _posts(spark, data_dir)


CLEAN_TWEETS_SQL = CLEANED_POSTS_SQL + "SELECT * FROM cleaned"


def clean_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw post's text beside its normalised form."""
    raw = read_table(spark, data_dir, "tweets_raw")
    return raw.select("tweet_id", "text", clean_text(F.col("text")).alias("clean"))


CLEAN_TEXT_SQL = f"SELECT tweet_id, text, {_duck_clean('text')} AS clean FROM tweets_raw"


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts, dropped columns and quality scores of the cleaning run."""
    return staging.cleaning(spark, data_dir).report()


CLEANING_REPORT_SQL = CLEANED_POSTS_SQL + """,
raw_stats AS (
  SELECT count(*) AS n,
         count(tweet_id) + count(airline_sentiment) + count(airline_sentiment_confidence)
         + count(negativereason) + count(negativereason_confidence) + count(airline)
         + count(airline_sentiment_gold) + count(name) + count(negativereason_gold)
         + count(retweet_count) + count(text) + count(tweet_coord) + count(tweet_created)
         + count(tweet_location) + count(user_timezone) AS filled
  FROM raw),
clean_stats AS (
  SELECT count(*) AS n,
         count(tweet_id) + count(airline_sentiment) + count(airline_sentiment_confidence)
         + count(negativereason) + count(negativereason_confidence) + count(airline)
         + count(name) + count(retweet_count) + count(text) + count(tweet_created)
         + count(tweet_location) + count(user_timezone) AS filled,
         count(tweet_created) AS valid_times,
         count(*) FILTER (WHERE regexp_matches(text, '""" + URL_PATTERN.replace("'", "''") + """')) AS links
  FROM cleaned)
SELECT r.n AS rows_before, c.n AS rows_after, r.n - c.n AS rows_removed,
       ['airline_sentiment_gold', 'negativereason_gold', 'tweet_coord'] AS dropped_columns,
       100.0 * r.filled / (r.n * 15) AS completeness_before,
       100.0 * c.filled / (c.n * 12) AS completeness_after,
       CASE WHEN c.n = 0 THEN 0 ELSE 100.0 * c.valid_times / c.n END AS consistency,
       100.0 * (c.n - c.links) / c.n AS accuracy
FROM raw_stats r, clean_stats c
"""


# ---------------------------------------------------------------- flat reports

def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir).agg(F.count(F.lit(1)).alias("total_rows"))


ROW_COUNT_SQL = CLEANED_POSTS_SQL + "SELECT count(*) AS total_rows FROM cleaned"


def describe_numeric(spark: SparkSession, data_dir: str,
                     column: str = "retweet_count") -> DataFrame:
    return numeric_summary(_posts(spark, data_dir), column)


DESCRIBE_NUMERIC_SQL = CLEANED_POSTS_SQL + """
SELECT count(retweet_count) AS count, avg(retweet_count) AS mean,
       stddev_samp(retweet_count) AS stddev, min(retweet_count) AS min,
       max(retweet_count) AS max FROM cleaned"""


def filter_flat(spark: SparkSession, data_dir: str, airline: str = "US Airways",
                sentiment: str = "negative") -> DataFrame:
    posts = _posts(spark, data_dir)
    return (posts.where((F.col("airline") == airline)
                        & (F.col("airline_sentiment") == sentiment))
            .select("tweet_id", "airline", "airline_sentiment", "text"))


FILTER_FLAT_SQL = CLEANED_POSTS_SQL + """
SELECT tweet_id, airline, airline_sentiment, text FROM cleaned
WHERE airline = 'US Airways' AND airline_sentiment = 'negative'"""


def text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return _posts(spark, data_dir).select(
        "tweet_id", "airline", "airline_sentiment", "text",
        F.length("text").alias("text_length"))


TEXT_LENGTH_SQL = CLEANED_POSTS_SQL + """
SELECT tweet_id, airline, airline_sentiment, text,
       CAST(length(text) AS INTEGER) AS text_length FROM cleaned"""


def avg_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean retweets per airline, two decimals, highest first."""
    return (_posts(spark, data_dir).groupBy("airline")
            .agg(F.round(F.avg("retweet_count"), 2).alias("avg_retweets"))
            .orderBy(F.desc("avg_retweets"), F.asc("airline")))


AVG_RETWEETS_SQL = CLEANED_POSTS_SQL + """
SELECT airline, round(CAST(sum(retweet_count) AS DECIMAL(38, 6)) / count(*), 2)::DOUBLE AS avg_retweets
FROM cleaned GROUP BY airline ORDER BY avg_retweets DESC, airline"""


def top_unique_texts(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Most retweeted posts, each distinct text counted once."""
    posts = _posts(spark, data_dir)
    order = [F.desc("retweet_count"), F.asc("tweet_id"), F.asc("airline")]
    best = top_n_per_group(posts, ["text"], order, 1).drop("rank")
    return top_n(best, order, limit).select("airline", "retweet_count", "text", "tweet_id")


TOP_UNIQUE_TEXTS_SQL = CLEANED_POSTS_SQL + """,
best AS (
  SELECT *, row_number() OVER (PARTITION BY text ORDER BY retweet_count DESC, tweet_id, airline) AS rn
  FROM cleaned)
SELECT airline, retweet_count, text, tweet_id FROM best WHERE rn = 1
ORDER BY retweet_count DESC, tweet_id, airline LIMIT 5"""


def top_k_preview(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top posts by retweets, ranked, with an 80-character preview."""
    order = [F.desc("retweet_count"), F.asc("tweet_id"), F.asc("airline"), F.asc("text")]
    top = top_n(_posts(spark, data_dir), order, k)
    # Numbering the k rows left after the top-k needs one small window.
    ranked = top_n_per_group(top.withColumn("_all", F.lit(0)), ["_all"], order, k)
    return ranked.select(
        F.col("rank").cast("int"), "airline", "retweet_count",
        F.concat(F.substring("text", 1, 80), F.lit("...")).alias("preview"),
        "tweet_id")


TOP_K_PREVIEW_SQL = CLEANED_POSTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY retweet_count DESC, tweet_id, airline, text) AS INTEGER) AS rank,
       airline, retweet_count, substr(text, 1, 80) || '...' AS preview, tweet_id
FROM cleaned ORDER BY retweet_count DESC, tweet_id, airline, text LIMIT 5"""


NEGATIVE_COUNTS_QUERY = """
SELECT airline, count(*) AS total_negative_feedback
FROM cleaned_posts
WHERE airline_sentiment = :sentiment
GROUP BY airline
ORDER BY total_negative_feedback DESC, airline ASC
"""


def sql_negative_counts(spark: SparkSession, data_dir: str,
                        sentiment: str = "negative") -> DataFrame:
    """Negative counts per airline, through SQL over a registered view."""
    _posts(spark, data_dir).createOrReplaceTempView("cleaned_posts")
    return spark.sql(NEGATIVE_COUNTS_QUERY, args={"sentiment": sentiment})


SQL_NEGATIVE_COUNTS_SQL = CLEANED_POSTS_SQL + """
SELECT airline, count(*) AS total_negative_feedback FROM cleaned
WHERE airline_sentiment = 'negative' GROUP BY airline
ORDER BY total_negative_feedback DESC, airline"""


def top_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most retweeted post of each airline."""
    order = [F.desc("retweet_count"), F.asc("tweet_id"), F.asc("text")]
    best = top_n_per_group(_posts(spark, data_dir), ["airline"], order, 1)
    return (best.select("airline", "retweet_count", "text", "tweet_id")
            .orderBy(F.desc("retweet_count"), F.asc("airline")))


TOP_PER_GROUP_SQL = CLEANED_POSTS_SQL + """,
best AS (
  SELECT *, row_number() OVER (PARTITION BY airline ORDER BY retweet_count DESC, tweet_id, text) AS rn
  FROM cleaned)
SELECT airline, retweet_count, text, tweet_id FROM best WHERE rn = 1
ORDER BY retweet_count DESC, airline"""


# ---------------------------------------------------------------- chart tables

def sentiment_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts(_posts(spark, data_dir), "airline_sentiment",
                        name="sentiment", count_name="n")


SENTIMENT_RANKING_SQL = CLEANED_POSTS_SQL + """
SELECT airline_sentiment AS sentiment, count(*) AS n FROM cleaned
WHERE airline_sentiment IS NOT NULL GROUP BY 1 ORDER BY n DESC, sentiment"""


def daily_counts(spark: SparkSession, data_dir: str, tz: str = "-08:00") -> DataFrame:
    """Posts per calendar day at a fixed UTC offset; empty days absent."""
    posts = _posts(spark, data_dir).where(F.col("tweet_created").isNotNull())
    day = utc_day(F.col("tweet_created"), parse_offset(tz))
    return (posts.select(day.alias("day")).groupBy("day")
            .agg(F.count(F.lit(1)).alias("n")).orderBy("day"))


DAILY_COUNTS_SQL = CLEANED_POSTS_SQL + """
SELECT CAST(tweet_created - INTERVAL 8 HOUR AS DATE) AS day, count(*) AS n
FROM cleaned WHERE tweet_created IS NOT NULL GROUP BY 1 ORDER BY 1"""


def top_users(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    return value_counts(_posts(spark, data_dir), "name", name="name",
                        count_name="n", drop_null=False, limit=limit)


TOP_USERS_SQL = CLEANED_POSTS_SQL + """
SELECT name, count(*) AS n FROM cleaned GROUP BY name
ORDER BY n DESC, name NULLS FIRST LIMIT 10"""


def sentiment_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_counts(_posts(spark, data_dir),
                        {"airline": F.col("airline"),
                         "sentiment": F.col("airline_sentiment")})


SENTIMENT_BY_AIRLINE_SQL = CLEANED_POSTS_SQL + """
SELECT airline, airline_sentiment AS sentiment, count(*) AS n FROM cleaned GROUP BY 1, 2"""


def negative_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    negative = _posts(spark, data_dir).where(F.col("airline_sentiment") == "negative")
    return value_counts(negative, "negativereason", name="reason", count_name="n")


NEGATIVE_REASONS_SQL = CLEANED_POSTS_SQL + """
SELECT negativereason AS reason, count(*) AS n FROM cleaned
WHERE airline_sentiment = 'negative' AND negativereason IS NOT NULL
GROUP BY 1 ORDER BY n DESC, reason"""


def daily_sentiment_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = _posts(spark, data_dir).where(F.col("tweet_created").isNotNull())
    return group_counts(posts, {"day": utc_day(F.col("tweet_created")),
                                "airline": F.col("airline"),
                                "sentiment": F.col("airline_sentiment")})


DAILY_SENTIMENT_BY_AIRLINE_SQL = CLEANED_POSTS_SQL + """
SELECT CAST(tweet_created AS DATE) AS day, airline, airline_sentiment AS sentiment, count(*) AS n
FROM cleaned WHERE tweet_created IS NOT NULL GROUP BY 1, 2, 3"""


# ---------------------------------------------------------------- airline and author summaries

def top_reason_per_airline(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    negative = _posts(spark, data_dir).where(F.col("airline_sentiment") == "negative")
    counts = group_counts(negative, {"airline": F.col("airline"),
                                     "reason": F.col("negativereason")})
    top = top_n_per_group(counts, ["airline"],
                          [F.desc("n"), F.asc_nulls_first("reason")], k)
    return top.select("airline", F.col("rank").cast("int"), "reason", "n")


TOP_REASON_PER_AIRLINE_SQL = CLEANED_POSTS_SQL + """,
counts AS (
  SELECT airline, negativereason AS reason, count(*) AS n FROM cleaned
  WHERE airline_sentiment = 'negative' GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY airline ORDER BY n DESC, reason NULLS FIRST) AS INTEGER) AS rank
  FROM counts)
SELECT airline, rank, reason, n FROM ranked WHERE rank <= 3"""


def airline_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per airline: volume, negative share, means, top complaint, authors."""
    posts = _posts(spark, data_dir)
    negative = F.col("airline_sentiment") == "negative"
    main = posts.groupBy("airline").agg(
        F.count(F.lit(1)).alias("posts"),
        (F.count_if(negative) / F.count(F.lit(1))).alias("negative_share"),
        F.avg("airline_sentiment_confidence").alias("avg_confidence"),
        F.avg("retweet_count").alias("avg_retweets"),
        F.count_distinct("name").alias("authors"))
    reasons = group_counts(posts.where(negative),
                           {"r_airline": F.col("airline"),
                            "reason": F.col("negativereason")})
    top = reasons.groupBy("r_airline").agg(
        F.min_by("reason", F.struct((-F.col("n")).alias("neg_n"),
                                    F.col("reason").alias("r"))).alias("top_reason"))
    joined = main.join(top, main["airline"].eqNullSafe(top["r_airline"]), "left")
    return joined.select("airline", "posts", "negative_share", "avg_confidence",
                         "avg_retweets", "top_reason", "authors")


AIRLINE_SCORECARD_SQL = CLEANED_POSTS_SQL + """,
reasons AS (
  SELECT airline, negativereason AS reason, count(*) AS n FROM cleaned
  WHERE airline_sentiment = 'negative' GROUP BY 1, 2),
top AS (
  SELECT airline, reason FROM (
    SELECT *, row_number() OVER (PARTITION BY airline ORDER BY n DESC, reason NULLS FIRST) AS rn FROM reasons)
  WHERE rn = 1)
SELECT c.airline, count(*) AS posts,
       count(*) FILTER (WHERE airline_sentiment = 'negative') / count(*) AS negative_share,
       avg(airline_sentiment_confidence) AS avg_confidence, avg(retweet_count) AS avg_retweets,
       any_value(t.reason) AS top_reason, count(DISTINCT name) AS authors
FROM cleaned c LEFT JOIN top t ON c.airline IS NOT DISTINCT FROM t.airline
GROUP BY c.airline"""


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: volume, negative volume, first/last post, airlines, retweets."""
    posts = _posts(spark, data_dir)
    return posts.groupBy("name").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("airline_sentiment") == "negative").alias("negative_posts"),
        F.min("tweet_created").alias("first_seen"),
        F.max("tweet_created").alias("last_seen"),
        F.array_sort(F.collect_set("airline")).alias("airlines"),
        F.sum("retweet_count").alias("total_retweets"))


USER_ACTIVITY_SQL = CLEANED_POSTS_SQL + """
SELECT name, count(*) AS posts,
       count(*) FILTER (WHERE airline_sentiment = 'negative') AS negative_posts,
       min(tweet_created) AS first_seen, max(tweet_created) AS last_seen,
       list_sort(list_distinct(list(airline))) AS airlines,
       sum(retweet_count) AS total_retweets
FROM cleaned GROUP BY name"""


SENTIMENT_LABELS = ["negative", "neutral", "positive"]


def sentiment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned posts per airline in one column per sentiment label (and one
    for any other stored label), the wide table behind a grouped bar chart."""
    from feedlens.operators.aggregates import wide_counts
    return wide_counts(_posts(spark, data_dir), "airline", "airline_sentiment",
                       SENTIMENT_LABELS)


SENTIMENT_MATRIX_SQL = CLEANED_POSTS_SQL + """
SELECT airline,
       count(*) FILTER (WHERE airline_sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE airline_sentiment = 'neutral') AS neutral,
       count(*) FILTER (WHERE airline_sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE airline_sentiment IS NULL
                        OR airline_sentiment NOT IN ('negative', 'neutral', 'positive')) AS other
FROM cleaned GROUP BY airline"""


def hub_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned posts per airline and hour of day in the airline's hub time
    zone, for staffing by local peak hours.  Airlines not in the airline
    list, unknown hub zones and posts without a time are left out."""
    from feedlens.functions.times import local_hour, zone_of
    hubs = (read_table(spark, data_dir, "airlines")
                      .select(F.col("name").alias("airline"), "hub_timezone",
                              zone_of(F.col("hub_timezone")).alias("zone"))
                      .where(F.col("zone").isNotNull()))
    posts = _posts(spark, data_dir).where(F.col("tweet_created").isNotNull())
    return (posts.join(hubs, "airline")
            .groupBy("airline", "hub_timezone",
                     local_hour(F.col("tweet_created"), F.col("zone")).alias("local_hour"))
            .agg(F.count(F.lit(1)).alias("posts")))


def _hub_sql() -> str:
    from feedlens.functions.times import ZONE_LABELS
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in ZONE_LABELS.items())
    return CLEANED_POSTS_SQL + f""",
hubs AS (
  SELECT name AS airline, hub_timezone, CASE trim(hub_timezone) {cases} END AS zone FROM airlines)
SELECT c.airline, h.hub_timezone,
       CAST(hour(timezone(h.zone, timezone('UTC', c.tweet_created))) AS INTEGER) AS local_hour,
       count(*) AS posts
FROM cleaned c JOIN hubs h ON c.airline = h.airline
WHERE c.tweet_created IS NOT NULL AND h.zone IS NOT NULL
GROUP BY 1, 2, 3"""


HUB_HOUR_ACTIVITY_SQL = _hub_sql()
