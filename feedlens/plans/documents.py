"""Jobs over the stored post documents.

The cleaned posts are nested into documents and stored once per
application (:mod:`feedlens.plans.staging`); the finds, aggregates and
mutations below read that stored table.  Mutations write their result to a
fresh folder under the work folder and never over the stored documents.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import mutations
from feedlens.operators.aggregates import (bucket_label, sorted_distinct_with_nulls,
                                           top_n_per_group, value_counts)
from feedlens.operators.find import contains_ignore_case, find, find_first, paginate as _paginate
from feedlens.operators.mutations import MutationResult
from feedlens.plans import staging
from feedlens.plans.posts import CLEANED_POSTS_SQL
from feedlens.session import fresh_path, tables_dir
from feedlens.sources.documents import publish_documents as _publish, scan_documents as _scan, write_table
from feedlens.sources.layout import lookup_report, write_by_key
from feedlens.sources.named_table import NamedTable
from feedlens.sources.pages import open_page, store_pages
from feedlens.sources.tables import read_table

log = logging.getLogger("feedlens")

AIRLINE = "airline_info.name"
SENTIMENT = "airline_info.sentiment"
CONFIDENCE = "airline_info.confidence"
REASON = "feedback.negative_reason"

# DuckDB: the documents as nested records over the cleaned posts.
DOCUMENTS_SQL = CLEANED_POSTS_SQL + """,
documents AS (
  SELECT tweet_id, text, tweet_created, retweet_count,
         {'name': airline, 'sentiment': airline_sentiment,
          'confidence': airline_sentiment_confidence} AS airline_info,
         {'negative_reason': negativereason} AS feedback,
         {'name': name, 'timezone': user_timezone} AS "user"
  FROM cleaned)
"""


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stored_documents(spark, data_dir)


# ---------------------------------------------------------------- storing

def publish_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest the cleaned posts and replace the stored document table."""
    published = staging.published(spark, data_dir)
    log.info("publish_documents: inserted %d", published.inserted)
    return published.documents


def scan_documents(spark: SparkSession, data_dir: str,
                   paths=("tweet_id", "text", "airline_info.name", "user")) -> DataFrame:
    """Stored documents reduced to the chosen fields, nesting kept."""
    return _scan(_docs(spark, data_dir), list(paths))


SCAN_DOCUMENTS_SQL = DOCUMENTS_SQL + """
SELECT tweet_id, text, {'name': airline_info.name} AS airline_info, "user" FROM documents"""


def partitioned_lookup(spark: SparkSession, data_dir: str,
                       airline: str = "Delta") -> DataFrame:
    """Store documents plain and split by airline; report one lookup."""
    docs = _docs(spark, data_dir)
    plain_path = fresh_path(spark, "documents-plain")
    keyed_path = fresh_path(spark, "documents-by-airline")
    write_table(docs, plain_path)
    write_by_key(docs, F.col(AIRLINE), "airline", keyed_path)
    return lookup_report(spark, plain_path, keyed_path, F.col(AIRLINE), "airline", airline)


# ---------------------------------------------------------------- finds

def find_equals(spark: SparkSession, data_dir: str, airline: str = "United",
                sentiment: str = "negative", limit: int | None = None) -> DataFrame:
    return find(_docs(spark, data_dir),
                (F.col(AIRLINE) == airline) & (F.col(SENTIMENT) == sentiment),
                [F.col("tweet_id"), F.col("text"), F.col(SENTIMENT).alias("sentiment"),
                 F.col("user")], limit)


FIND_EQUALS_SQL = DOCUMENTS_SQL + """
SELECT tweet_id, text, airline_info.sentiment AS sentiment, "user" FROM documents
WHERE airline_info.name = 'United' AND airline_info.sentiment = 'negative'"""


def find_greater(spark: SparkSession, data_dir: str, sentiment: str = "positive",
                 limit: int | None = None) -> DataFrame:
    return find(_docs(spark, data_dir),
                (F.col("retweet_count") > 0) & (F.col(SENTIMENT) == sentiment),
                [F.col("tweet_id"), F.col("text"), F.col("retweet_count"),
                 F.col(SENTIMENT).alias("sentiment"), F.col("user")], limit)


FIND_GREATER_SQL = DOCUMENTS_SQL + """
SELECT tweet_id, text, retweet_count, airline_info.sentiment AS sentiment, "user"
FROM documents WHERE retweet_count > 0 AND airline_info.sentiment = 'positive'"""


def find_in_list(spark: SparkSession, data_dir: str,
                 airlines=("Delta", "US Airways"), threshold: float = 0.9,
                 limit: int | None = None) -> DataFrame:
    return find(_docs(spark, data_dir),
                F.col(AIRLINE).isin(list(airlines)) & (F.col(CONFIDENCE) > threshold),
                [F.col("tweet_id"), F.col(AIRLINE).alias("airline"),
                 F.col(CONFIDENCE).alias("confidence"), F.col("text")], limit)


FIND_IN_LIST_SQL = DOCUMENTS_SQL + """
SELECT tweet_id, airline_info.name AS airline, airline_info.confidence AS confidence, text
FROM documents WHERE airline_info.name IN ('Delta', 'US Airways') AND airline_info.confidence > 0.9"""


def find_either(spark: SparkSession, data_dir: str, min_retweets: int = 5,
                sentiment: str = "positive", limit: int | None = None) -> DataFrame:
    return find(_docs(spark, data_dir),
                (F.col("retweet_count") > min_retweets) | (F.col(SENTIMENT) == sentiment),
                [F.col("tweet_id"), F.col("text"), F.col("retweet_count"),
                 F.col(SENTIMENT).alias("sentiment")], limit)


FIND_EITHER_SQL = DOCUMENTS_SQL + """
SELECT tweet_id, text, retweet_count, airline_info.sentiment AS sentiment FROM documents
WHERE retweet_count > 5 OR airline_info.sentiment = 'positive'"""


def find_nested_regex(spark: SparkSession, data_dir: str,
                      zone: str = "eastern time", sentiment: str = "negative",
                      limit: int | None = None) -> DataFrame:
    return find(_docs(spark, data_dir),
                contains_ignore_case(F.col("user.timezone"), zone) & (F.col(SENTIMENT) == sentiment),
                [F.col("tweet_id"), F.col("user.name").alias("user_name"),
                 F.col("user.timezone").alias("timezone"),
                 F.col(REASON).alias("negative_reason")], limit)


FIND_NESTED_REGEX_SQL = DOCUMENTS_SQL + """
SELECT tweet_id, "user".name AS user_name, "user".timezone AS timezone,
       feedback.negative_reason AS negative_reason FROM documents
WHERE contains(lower("user".timezone), 'eastern time') AND airline_info.sentiment = 'negative'"""


def find_keywords(spark: SparkSession, data_dir: str,
                  words=("baggage", "lost", "luggage"),
                  limit: int | None = None) -> DataFrame:
    return find(_docs(spark, data_dir), contains_ignore_case(F.col("text"), *words),
                [F.col("tweet_id"), F.col(AIRLINE).alias("airline"), F.col("text")], limit)


FIND_KEYWORDS_SQL = DOCUMENTS_SQL + """
SELECT tweet_id, airline_info.name AS airline, text FROM documents
WHERE contains(lower(text), 'baggage') OR contains(lower(text), 'lost')
   OR contains(lower(text), 'luggage')"""


def find_long_text(spark: SparkSession, data_dir: str, min_length: int = 100,
                   sentiment: str = "negative", limit: int | None = None) -> DataFrame:
    return find(_docs(spark, data_dir),
                (F.col(SENTIMENT) == sentiment) & (F.length("text") > min_length),
                [F.col("tweet_id"), F.col("text"), F.col(AIRLINE).alias("airline")], limit)


FIND_LONG_TEXT_SQL = DOCUMENTS_SQL + """
SELECT tweet_id, text, airline_info.name AS airline FROM documents
WHERE airline_info.sentiment = 'negative' AND length(text) > 100"""


def find_time_range(spark: SparkSession, data_dir: str,
                    lo: datetime = datetime(2024, 3, 8, tzinfo=timezone.utc),
                    hi: datetime = datetime(2024, 3, 11, tzinfo=timezone.utc),
                    word: str = "delay", limit: int | None = None) -> DataFrame:
    """Documents created in ``[lo, hi)`` mentioning ``word``, newest first."""
    ts = F.col("tweet_created")
    cond = ((ts >= F.lit(lo)) & (ts < F.lit(hi))
            & contains_ignore_case(F.col("text"), word))
    order = [F.desc("tweet_created"), F.asc("tweet_id"), F.asc("_row_id")]
    hits = _docs(spark, data_dir).where(cond).orderBy(*order)
    if limit is not None:
        hits = hits.limit(limit)
    return hits.select("tweet_created", F.col(AIRLINE).alias("airline"), "text", "tweet_id")


FIND_TIME_RANGE_SQL = DOCUMENTS_SQL + """
SELECT tweet_created, airline_info.name AS airline, text, tweet_id FROM documents
WHERE tweet_created >= TIMESTAMP '2024-03-08 00:00:00'
  AND tweet_created < TIMESTAMP '2024-03-11 00:00:00'
  AND contains(lower(text), 'delay')
ORDER BY tweet_created DESC, tweet_id"""


def find_first_document(spark: SparkSession, data_dir: str,
                        airline: str = "Virgin America",
                        sentiment: str = "negative") -> DataFrame:
    return find_first(_docs(spark, data_dir),
                      (F.col(AIRLINE) == airline) & (F.col(SENTIMENT) == sentiment))


def paginate(spark: SparkSession, data_dir: str, skip: int = 1,
             limit: int = 10) -> DataFrame:
    order = [F.desc_nulls_last("retweet_count"), F.asc("tweet_id"), F.asc("_row_id")]
    return _paginate(_docs(spark, data_dir), order, skip, limit,
                     [F.col("tweet_id"), F.col("text"), F.col("retweet_count"),
                      F.col(AIRLINE).alias("airline")])


def page_documents(spark: SparkSession, data_dir: str, page_size: int = 10) -> DataFrame:
    """All documents in numbered pages, most retweeted first, from a stored table.

    :func:`feedlens.sources.pages.open_page` opens one page of it.
    """
    order = [F.desc_nulls_last("retweet_count"), F.asc("tweet_id"), F.asc("_row_id")]
    columns = [F.col("tweet_id"), F.col("text"), F.col("retweet_count"), F.col(AIRLINE).alias("airline")]
    pages = store_pages(_docs(spark, data_dir), order, columns, page_size, fresh_path(spark, "pages"))
    last = pages.agg(F.max("page")).first()[0]
    if last is not None and open_page(pages, last).isEmpty():
        raise RuntimeError(f"page {last} can't be opened from the stored pages")
    return pages


# ---------------------------------------------------------------- aggregates

def avg_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_docs(spark, data_dir).groupBy(F.col(AIRLINE).alias("airline"))
            .agg(F.avg(F.col(CONFIDENCE)).alias("avg_confidence"))
            .orderBy(F.desc("avg_confidence"), F.asc("airline")))


AVG_CONFIDENCE_SQL = DOCUMENTS_SQL + """
SELECT airline_info.name AS airline, avg(airline_info.confidence) AS avg_confidence
FROM documents GROUP BY 1 ORDER BY avg_confidence DESC, airline"""


def top_complaints(spark: SparkSession, data_dir: str, airline: str = "US Airways",
                   sentiment: str = "negative", limit: int = 10) -> DataFrame:
    docs = _docs(spark, data_dir).where((F.col(AIRLINE) == airline) & (F.col(SENTIMENT) == sentiment))
    return value_counts(docs, F.col(REASON), name="reason", count_name="complaint_count",
                        drop_null=False, limit=limit)


TOP_COMPLAINTS_SQL = DOCUMENTS_SQL + """
SELECT feedback.negative_reason AS reason, count(*) AS complaint_count FROM documents
WHERE airline_info.name = 'US Airways' AND airline_info.sentiment = 'negative'
GROUP BY 1 ORDER BY complaint_count DESC, reason NULLS FIRST LIMIT 10"""


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_docs(spark, data_dir).groupBy(F.col(SENTIMENT).alias("sentiment"))
            .agg(F.count(F.lit(1)).alias("tweet_count")))


SENTIMENT_DISTRIBUTION_SQL = DOCUMENTS_SQL + """
SELECT airline_info.sentiment AS sentiment, count(*) AS tweet_count FROM documents GROUP BY 1"""

# Confidence buckets: [lower, upper) and the label (the lower bound).
CONFIDENCE_BUCKETS = [(0.0, 0.5, "0.0"), (0.5, 0.8, "0.5"), (0.8, 1.01, "0.8")]
OTHER_BUCKET = "NoN"


def confidence_histogram_of(docs: DataFrame) -> DataFrame:
    bucket = bucket_label(F.col(CONFIDENCE), CONFIDENCE_BUCKETS, OTHER_BUCKET)
    return (docs.groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("tweet_count"),
                 sorted_distinct_with_nulls(F.col(AIRLINE)).alias("airlines")))


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return confidence_histogram_of(_docs(spark, data_dir))


CONFIDENCE_HISTOGRAM_SQL = DOCUMENTS_SQL + """
SELECT CASE WHEN airline_info.confidence >= 0 AND airline_info.confidence < 0.5 THEN '0.0'
            WHEN airline_info.confidence >= 0.5 AND airline_info.confidence < 0.8 THEN '0.5'
            WHEN airline_info.confidence >= 0.8 AND airline_info.confidence < 1.01 THEN '0.8'
            ELSE 'NoN' END AS bucket,
       count(*) AS tweet_count,
       list_sort(list_distinct(list(airline_info.name))) AS airlines
FROM documents GROUP BY 1"""


def facet_report(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top airlines by positive documents and top reasons by negative ones,
    from a single scan: each document contributes to at most one facet."""
    docs = _docs(spark, data_dir)
    facet = (F.when(F.col(SENTIMENT) == "positive", F.lit("airlines"))
             .when(F.col(SENTIMENT) == "negative", F.lit("complaints")))
    label = F.when(F.col(SENTIMENT) == "positive", F.col(AIRLINE)).otherwise(F.col(REASON))
    counts = (docs.where(facet.isNotNull())
              .groupBy(facet.alias("facet"), label.alias("label"))
              .agg(F.count(F.lit(1)).alias("n")))
    top = top_n_per_group(counts, ["facet"],
                          [F.desc("n"), F.asc_nulls_first("label")], k)
    lists = top.groupBy("facet").agg(F.array_sort(F.collect_list(
        F.struct("rank", "label", "n"))).alias("items"))

    def items(name: str, label_name: str, count_name: str):
        picked = F.max(F.when(F.col("facet") == name, F.col("items")))
        return F.coalesce(F.transform(picked, lambda s: F.struct(
            s["label"].alias(label_name), s["n"].alias(count_name))),
            F.array().cast(f"array<struct<{label_name}:string,{count_name}:bigint>>"))

    return lists.agg(items("airlines", "airline", "positive_count").alias("top_airlines"),
                     items("complaints", "reason", "complaint_count").alias("top_complaints"))


# ---------------------------------------------------------------- mutations

def mark_first(docs: DataFrame, target: str, airline: str = "Virgin America", sentiment: str = "negative",
               note: str = "Forwarded to customer service.") -> MutationResult:
    """Mark the first document of an airline and sentiment as reviewed, pending action."""
    return mutations.update_first(
        docs, (F.col(AIRLINE) == airline) & (F.col(SENTIMENT) == sentiment),
        {"is_reviewed": F.lit(True), "reviewer_note": F.lit(note), "action_taken": F.lit("Pending")}, target)


def add_retweets(docs: DataFrame, target: str, sentiment: str = "positive", increment: int = 5) -> MutationResult:
    """Add ``increment`` retweets to every document of one sentiment, NULL counting as 0."""
    return mutations.update_all(
        docs, F.col(SENTIMENT) == sentiment,
        {"retweet_count": F.coalesce(F.col("retweet_count"), F.lit(0.0)) + F.lit(float(increment))}, target)


def drop_unsure(docs: DataFrame, target: str, threshold: float = 0.5) -> MutationResult:
    """Delete documents with label confidence below ``threshold``."""
    return mutations.delete_all(docs, F.col(CONFIDENCE) < threshold, target)


def drop_first(docs: DataFrame, target: str, sentiment: str = "neutral") -> MutationResult:
    """Delete the first document of one sentiment."""
    return mutations.delete_first(docs, F.col(SENTIMENT) == sentiment, target)


def _changed(name: str, result: MutationResult) -> DataFrame:
    log.info("%s: matched %d, modified %d, deleted %d", name, result.matched, result.modified, result.deleted)
    return result.table


def update_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, the first complaint about one airline marked as reviewed."""
    return _changed("update_one", mark_first(_docs(spark, data_dir), fresh_path(spark, "documents-update-one")))


def update_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, the positive ones with five more retweets."""
    return _changed("update_many", add_retweets(_docs(spark, data_dir), fresh_path(spark, "documents-update-many")))


def delete_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without those whose label is unsure."""
    return _changed("delete_many", drop_unsure(_docs(spark, data_dir), fresh_path(spark, "documents-delete-many")))


def delete_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without the first neutral one."""
    return _changed("delete_one", drop_first(_docs(spark, data_dir), fresh_path(spark, "documents-delete-one")))


def curate(table: NamedTable, cleaned: DataFrame) -> None:
    """Publish posts as a named document table, then change it four times.

    Each change works on what the one before left and is visible to every later
    reader of the name.  Publishing again replaces the table and drops the
    changes made before.
    """
    inserted = table.replace(lambda target: _publish(cleaned, target)).inserted
    log.info("%s: inserted %d", table.path, inserted)
    _changed("mark_first", table.change(mark_first))
    marked = table.read().where("is_reviewed").select("tweet_id", "reviewer_note", "action_taken").first()
    log.info("%s: the marked document now reads %s", table.path, marked)
    for change in (add_retweets, drop_unsure, drop_first):
        _changed(change.__name__, table.change(change))


def curate_documents(spark: SparkSession, data_dir: str, name: str = "curated-documents",
                     folder: str | None = None) -> DataFrame:
    """The documents that a later job finds under ``name`` after publishing and four changes.

    The table lies in ``folder``, by default the shared folder for lasting tables.
    """
    folder = folder or tables_dir(spark)
    curate(NamedTable(spark, folder, name), staging.cleaned_posts(spark, data_dir))
    return NamedTable(spark, folder, name).read()


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """The latest review of each post: greatest reviewed_at, then review_id."""
    return mutations.latest_per_key(
        reviews, "tweet_id", ["reviewed_at", "review_id"],
        ["is_reviewed", "reviewer_note", "action_taken"])


def apply_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each post's latest review decision into its documents."""
    docs = _docs(spark, data_dir)
    latest = latest_reviews(read_table(spark, data_dir, "tweet_reviews"))
    upd = mutations.updated
    result = mutations.upsert_fields(
        docs, latest, "tweet_id",
        {"is_reviewed": upd("is_reviewed"), "reviewer_note": upd("reviewer_note"),
         "action_taken": upd("action_taken"), "last_reviewed_at": upd("reviewed_at")},
        fresh_path(spark, "documents-reviewed"))
    if log.isEnabledFor(logging.INFO):  # counting takes a join of its own
        log.info("apply_reviews: %d documents updated, %d reviews name no document",
                 result.matched, orphan_review_count(spark, data_dir))
    return result.table


def orphan_review_count(spark: SparkSession, data_dir: str) -> int:
    """Distinct reviews naming a post that has no document."""
    reviews = read_table(spark, data_dir, "tweet_reviews")
    known = _docs(spark, data_dir).select("tweet_id")
    return (reviews.select("review_id", "tweet_id").dropDuplicates(["review_id"])
            .join(known, "tweet_id", "left_anti").count())


def latest_counts(observations: DataFrame) -> DataFrame:
    """The latest usable observation of each post."""
    usable = observations.where(F.col("retweet_count").isNotNull())
    return mutations.latest_per_key(usable, "tweet_id", ["observed_at", "obs_id"],
                                    ["retweet_count"])


def refresh_retweet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each post's latest polled retweet count into its documents."""
    docs = _docs(spark, data_dir)
    latest = latest_counts(read_table(spark, data_dir, "retweet_counts"))
    upd = mutations.updated
    result = mutations.upsert_fields(
        docs, latest, "tweet_id",
        {"retweet_count": upd("retweet_count").cast("double"),
         "counts_observed_at": upd("observed_at")},
        fresh_path(spark, "documents-refreshed"))
    log.info("refresh_retweet_counts: %d documents updated", result.matched)
    return result.table


FACET_REPORT_SQL = DOCUMENTS_SQL + """,
pos AS (
  SELECT airline_info.name AS airline, count(*) AS positive_count FROM documents
  WHERE airline_info.sentiment = 'positive' GROUP BY 1
  ORDER BY positive_count DESC, airline NULLS FIRST LIMIT 5),
neg AS (
  SELECT feedback.negative_reason AS reason, count(*) AS complaint_count FROM documents
  WHERE airline_info.sentiment = 'negative' GROUP BY 1
  ORDER BY complaint_count DESC, reason NULLS FIRST LIMIT 5)
SELECT
  (SELECT coalesce(list({'airline': airline, 'positive_count': positive_count}
                        ORDER BY positive_count DESC, airline NULLS FIRST), []) FROM pos)
    AS top_airlines,
  (SELECT coalesce(list({'reason': reason, 'complaint_count': complaint_count}
                        ORDER BY complaint_count DESC, reason NULLS FIRST), []) FROM neg)
    AS top_complaints"""
