"""Following complaints: new topics, cases, surges, and what agents' actions led to.

One author can hold a tenth of all posts, so nothing here orders all posts of an
author in one task: posts are ordered within an hour, and hours, whose number
follows the time covered and not the posts, are ordered among themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.stopwords import word_cloud_stop_words
from feedlens.functions.times import ZONE_LABELS, local_hour, utc_day, zone_of
from feedlens.operators.aggregates import top_n_per_group
from feedlens.operators.terms import distinct_words
from feedlens.plans import staging
from feedlens.plans.documents import latest_reviews
from feedlens.plans.posts import CLEANED_POSTS_SQL
from feedlens.plans.reviews import LATEST_REVIEWS_SQL
from feedlens.plans.tables import airline_spellings
from feedlens.sources.tables import read_table

AUTHOR = ["name", "airline"]
UNKNOWN = "Unknown"
HUB_LABEL_END = "Time (US & Canada)"


def _hour(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / 3600)


def rising_complaint_words(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Per week from Monday (UTC), the words whose share of negative posts rose
    most over the week before.  Weeks that follow one without negative posts
    are left out."""
    day = utc_day(F.col("tweet_created"))
    posts = (staging.cleaned_posts(spark, data_dir)
             .where((F.col("airline_sentiment") == "negative") & F.col("tweet_created").isNotNull())
             .select(F.date_sub(day, F.weekday(day)).alias("week"), "text"))
    weeks = posts.groupBy("week").agg(F.count(F.lit(1)).alias("posts"))
    words = (posts.select("week", F.explode(distinct_words(F.col("text"))).alias("word"))
             .groupBy("week", "word").agg(F.count(F.lit(1)).alias("n")))
    next_week = F.date_add("week", 7).alias("week")
    counted = (words.join(weeks, "week")
               .join(weeks.select(next_week, F.col("posts").alias("posts_before")), "week")
               .join(words.select(next_week, "word", F.col("n").alias("n_before")), ["week", "word"], "left")
               .fillna(0, ["n_before"]))
    # the rise times both weeks' posts, which are the same for all words of a week
    exact = F.col("n").cast("decimal(19,0)")
    rise = exact * F.col("posts_before") - F.col("n_before").cast("decimal(19,0)") * F.col("posts")
    rising = counted.withColumn("rise", rise).where(F.col("rise") > 0)
    return top_n_per_group(rising, ["week"], [F.desc("rise"), F.asc("word")], top).select(
        "week", "word", (F.col("n") / F.col("posts")).alias("share"),
        (F.col("n_before") / F.col("posts_before")).alias("previous_share"))


_STOP_WORDS = ", ".join("'" + w.replace("'", "''") + "'" for w in word_cloud_stop_words())

RISING_COMPLAINT_WORDS_SQL = CLEANED_POSTS_SQL + f""",
posts AS (
  SELECT CAST(date_trunc('week', tweet_created) AS DATE) AS week, text FROM cleaned
  WHERE airline_sentiment = 'negative' AND tweet_created IS NOT NULL),
weeks AS (SELECT week, count(*) AS posts FROM posts GROUP BY 1),
words AS (
  SELECT week, word, count(*) AS n
  FROM (SELECT week, unnest(list_distinct(string_split(text, ' '))) AS word FROM posts)
  WHERE word != '' AND NOT regexp_full_match(word, '[0-9]+') AND word NOT IN ({_STOP_WORDS})
  GROUP BY 1, 2),
counted AS (
  SELECT w.week, w.word, w.n, t.posts, coalesce(p.n, 0) AS n_before, b.posts AS posts_before
  FROM words w JOIN weeks t ON w.week = t.week JOIN weeks b ON b.week = w.week - 7
  LEFT JOIN words p ON p.week = w.week - 7 AND p.word = w.word),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY week ORDER BY n * posts_before - n_before * posts DESC, word) AS rn
  FROM counted WHERE n * posts_before > n_before * posts)
SELECT week, word, n / posts AS share, n_before / posts_before AS previous_share
FROM ranked WHERE rn <= 10"""


def complaint_cases(spark: SparkSession, data_dir: str, gap_hours: int = 24) -> DataFrame:
    """An author's complaints to one airline, joined into a case while each comes
    at most ``gap_hours`` after the one before, and when agents first decided on it."""
    posts = (staging.cleaned_posts(spark, data_dir)
             .where((F.col("airline_sentiment") == "negative") & F.col("tweet_created").isNotNull()
                    & (F.col("name") != UNKNOWN))
             .select(*AUTHOR, "tweet_id", "tweet_created", _hour(F.col("tweet_created")).alias("hour")))
    hours = posts.groupBy(*AUTHOR, "hour").agg(F.min("tweet_created").alias("first"),
                                               F.max("tweet_created").alias("last"))
    order = Window.partitionBy(*AUTHOR).orderBy("hour")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    opens = F.when(pause.isNull() | (pause > gap_hours * 3_600_000_000), F.col("first"))
    cases = (hours.withColumn("opens", opens)
             .select(*AUTHOR, "hour", F.last("opens", ignorenulls=True).over(order).alias("started_at")))
    ids = (posts.join(cases, [*AUTHOR, "hour"]).groupBy(*AUTHOR, "started_at", "tweet_id")
           .agg(F.max("tweet_created").alias("ended_at")))
    reviews = read_table(spark, data_dir, "tweet_reviews").select("tweet_id", "reviewed_at").distinct()
    decided = F.when(F.col("reviewed_at") >= F.col("started_at"), F.col("reviewed_at"))
    first = (ids.join(reviews, "tweet_id").groupBy(*AUTHOR, "started_at", "tweet_id")
             .agg(F.min(decided).alias("decided_at")))
    return (ids.join(first, [*AUTHOR, "started_at", "tweet_id"], "left").groupBy(*AUTHOR, "started_at")
            .agg(F.max("ended_at").alias("ended_at"), F.count(F.lit(1)).alias("posts"),
                 F.min("decided_at").alias("first_decision_at")))


COMPLAINT_CASES_SQL = CLEANED_POSTS_SQL + """,
steps AS (
  SELECT name, airline, tweet_id, tweet_created,
         tweet_created - lag(tweet_created) OVER w <= INTERVAL 24 HOUR AS goes_on
  FROM cleaned
  WHERE airline_sentiment = 'negative' AND tweet_created IS NOT NULL AND name != 'Unknown'
  WINDOW w AS (PARTITION BY name, airline ORDER BY tweet_created)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (
    PARTITION BY name, airline ORDER BY tweet_created) AS number
  FROM steps),
cases AS (
  SELECT name, airline, number, min(tweet_created) AS started_at, max(tweet_created) AS ended_at,
         count(DISTINCT tweet_id) AS posts
  FROM numbered GROUP BY 1, 2, 3),
decided AS (
  SELECT c.name, c.airline, c.number, min(timezone('UTC', r.reviewed_at)) AS first_decision_at
  FROM cases c JOIN numbered n ON c.name = n.name AND c.airline = n.airline AND c.number = n.number
  JOIN tweet_reviews r ON r.tweet_id = n.tweet_id AND timezone('UTC', r.reviewed_at) >= c.started_at
  GROUP BY 1, 2, 3)
SELECT c.name, c.airline, c.started_at, c.ended_at, c.posts, d.first_decision_at
FROM cases c LEFT JOIN decided d ON c.name = d.name AND c.airline = d.airline AND c.number = d.number"""


def action_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agents' action: complaints it settled, authors' returns to the airline
    after it, and returns whose next post is positive."""
    posts = staging.cleaned_posts(spark, data_dir).where(F.col("name") != UNKNOWN)
    decisions = latest_reviews(read_table(spark, data_dir, "tweet_reviews"))
    complaints = (posts.where(F.col("airline_sentiment") == "negative").select(*AUTHOR, "tweet_id").distinct()
                  .join(decisions, "tweet_id")
                  .select(*AUTHOR, F.col("reviewed_at").alias("at"),
                          F.coalesce(F.lower(F.trim("action_taken")), F.lit("none")).alias("action"),
                          F.lit(None).cast("boolean").alias("positive")))
    times = (posts.where(F.col("tweet_created").isNotNull())
             .groupBy(*AUTHOR, F.col("tweet_created").alias("at"))
             .agg(F.max(F.col("airline_sentiment") == "positive").alias("positive"))
             .select(*AUTHOR, "at", F.lit(None).cast("string").alias("action"), "positive"))
    events = complaints.unionByName(times).withColumn("hour", _hour(F.col("at")))
    # backwards in time, the last post seen is the next one; a post at the very moment is not later
    back = (Window.partitionBy(*AUTHOR, "hour").orderBy(F.desc("at"), F.col("positive").isNotNull())
            .rowsBetween(Window.unboundedPreceding, 0))
    answered = (events.withColumn("soon", F.last("positive", ignorenulls=True).over(back))
                .where(F.col("action").isNotNull()))
    hours = events.groupBy(*AUTHOR, "hour").agg(
        F.min_by("positive", F.when(F.col("positive").isNotNull(), F.col("at"))).alias("opening"))
    later = (Window.partitionBy(*AUTHOR).orderBy(F.desc("hour"))
             .rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select(*AUTHOR, "hour", F.last("opening", ignorenulls=True).over(later).alias("later"))
    following = F.coalesce("soon", "later")
    return (answered.join(hours, [*AUTHOR, "hour"]).groupBy("action")
            .agg(F.count(F.lit(1)).alias("complaints"), F.count(following).alias("returned"),
                 F.count_if(following).alias("recovered")))


ACTION_OUTCOMES_SQL = CLEANED_POSTS_SQL + "," + LATEST_REVIEWS_SQL + """,
complaints AS (
  SELECT DISTINCT c.name, c.airline, c.tweet_id, timezone('UTC', l.reviewed_at) AS decided_at,
         coalesce(lower(trim(l.action_taken)), 'none') AS action
  FROM cleaned c JOIN latest l ON c.tweet_id = l.tweet_id
  WHERE c.airline_sentiment = 'negative' AND c.name != 'Unknown'),
times AS (
  SELECT name, airline, tweet_created, bool_or(airline_sentiment = 'positive') AS positive
  FROM cleaned WHERE tweet_created IS NOT NULL GROUP BY 1, 2, 3)
SELECT c.action, count(*) AS complaints, count(t.positive) AS returned,
       count(*) FILTER (WHERE t.positive) AS recovered
FROM complaints c ASOF LEFT JOIN times t
  ON c.name = t.name AND c.airline = t.airline AND c.decided_at < t.tweet_created
GROUP BY 1"""


def local_peak_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airline, date and hour at its hub with more posts than the airline's mean at
    that hour on earlier dates.  Hubs outside the four mainland US zones are left out."""
    hubs = (read_table(spark, data_dir, "airlines")
            .where(F.trim("hub_timezone").endswith(HUB_LABEL_END))
            .select(F.col("name").alias("canonical"), zone_of(F.col("hub_timezone")).alias("zone")))
    spellings = airline_spellings(spark, data_dir).join(hubs, "canonical")
    # these zones are whole hours from UTC, so posts can be counted by hour first
    counts = (staging.cleaned_posts(spark, data_dir).where(F.col("tweet_created").isNotNull())
              .groupBy(F.lower(F.trim("airline")).alias("key"), _hour(F.col("tweet_created")).alias("utc_hour"))
              .agg(F.count(F.lit(1)).alias("n")))
    at = F.timestamp_seconds(F.col("utc_hour") * 3600)
    hourly = (counts.join(spellings, "key")
              .groupBy(F.col("canonical").alias("airline"),
                       utc_day(F.from_utc_timestamp(at, F.col("zone"))).alias("local_date"),
                       local_hour(at, F.col("zone")).alias("hour"))
              .agg(F.sum("n").alias("posts")))
    dates = hourly.select("airline", "local_date").distinct().withColumn(
        "earlier", F.row_number().over(Window.partitionBy("airline").orderBy("local_date")) - 1)
    before = (Window.partitionBy("airline", "hour").orderBy("local_date")
              .rowsBetween(Window.unboundedPreceding, -1))
    usual = F.coalesce(F.sum("posts").over(before), F.lit(0))
    return (hourly.withColumn("so_far", usual).join(dates, ["airline", "local_date"])
            .where(F.col("earlier") > 0).withColumn("usual", F.col("so_far") / F.col("earlier"))
            .where(F.col("posts") > F.col("usual"))
            .select("airline", "local_date", "hour", "posts", "usual",
                    (F.col("posts") - F.col("usual")).alias("excess")))


_ZONES = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in ZONE_LABELS.items() if k.endswith(HUB_LABEL_END))

LOCAL_PEAK_ALERTS_SQL = CLEANED_POSTS_SQL + f""",
spellings AS (
  SELECT DISTINCT lower(trim(s)) AS key, name
  FROM (SELECT name, unnest(list_concat([name], aliases)) AS s FROM airlines)),
claimed AS (SELECT key, min(name) AS name FROM spellings GROUP BY key HAVING count(*) = 1),
hubs AS (SELECT name, CASE trim(hub_timezone) {_ZONES} END AS zone FROM airlines),
posts AS (
  SELECT h.name AS airline, timezone(h.zone, timezone('UTC', c.tweet_created)) AS local_time
  FROM cleaned c JOIN claimed k ON lower(trim(c.airline)) = k.key JOIN hubs h ON h.name = k.name
  WHERE c.tweet_created IS NOT NULL AND h.zone IS NOT NULL),
hourly AS (
  SELECT airline, CAST(local_time AS DATE) AS local_date, CAST(hour(local_time) AS INTEGER) AS hour, count(*) AS posts
  FROM posts GROUP BY 1, 2, 3),
compared AS (
  SELECT x.*, (SELECT coalesce(sum(y.posts), 0) FROM hourly y
               WHERE y.airline = x.airline AND y.hour = x.hour AND y.local_date < x.local_date)
            / (SELECT nullif(count(DISTINCT y.local_date), 0) FROM hourly y
               WHERE y.airline = x.airline AND y.local_date < x.local_date) AS usual
  FROM hourly x)
SELECT airline, local_date, hour, posts, CAST(usual AS DOUBLE) AS usual, CAST(posts - usual AS DOUBLE) AS excess
FROM compared WHERE posts > usual"""
