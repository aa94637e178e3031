"""Hand-worked expectations on a seven-row table of made-up posts.

The rows plant a repeated row, a mostly-empty column, NULL numbers, a bad
date, a NULL text, link and mention quirks, accented words and a time on
the day boundary in UTC.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from feedlens.operators import mutations
from feedlens.plans import documents, posts, staging
from feedlens.session import fresh_path

SCHEMA = ("tweet_id bigint, airline_sentiment string, airline_sentiment_confidence double, "
          "negativereason string, airline string, name string, retweet_count bigint, "
          "text string, tweet_created string, user_timezone string, sparse_note string")

# Made-up posts for the test.
ROWS = [
    (1, "negative", 1.0, "Late Flight", "United", "ann", 0,
     "@united DELAYED again!! http://t.co/x #fail", "2015-02-24 23:35:52 -0800",
     "Eastern Time (US & Canada)", None),
    (1, "negative", 1.0, "Late Flight", "United", "ann", 0,
     "@united DELAYED again!! http://t.co/x #fail", "2015-02-24 23:35:52 -0800",
     "Eastern Time (US & Canada)", None),
    (2, "negative", 0.5, "Lost Luggage", "US Airways", "bob", 6,
     'Lost   my "baggage",\nHTTP://X.CO', "2015-02-21 16:00:00 -0800", None, None),
    (3, "positive", 0.9, None, "Delta", "ann", 1, "@joséx awwww café's great",
     "2015-02-22 09:00:00 -0800", "London", "x"),
    (4, "neutral", None, None, "Delta", "cy", None, "@delta #hi !!!", "not a date", None, None),
    (5, "negative", 0.3, None, "Virgin America", "dee", 6, None, None, "eastern time", None),
    (6, "negative", 0.8, "Late Flight", "United", "bob", 2, "Delayed again",
     "2015-02-21 16:00:00 -0800", None, None),
]


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="feedlens-edge-")
    spark.createDataFrame(ROWS, SCHEMA).coalesce(1).write.parquet(
        os.path.join(path, "tweets_raw.parquet"))
    return path


def by_id(df, column):
    return {r["tweet_id"]: r[column] for r in df.collect()}


def test_repeats_removed_and_sparse_column_dropped(spark, folder):
    result = staging.cleaning(spark, folder)
    assert result.cleaned.count() == 6
    assert result.dropped_columns == ["sparse_note"]
    assert "negativereason" in result.cleaned.columns
    assert "user_timezone" in result.cleaned.columns


def test_medians_taken_after_deduplication(spark, folder):
    cleaned = staging.cleaned_posts(spark, folder)
    assert by_id(cleaned, "airline_sentiment_confidence")[4] == 0.8
    assert by_id(cleaned, "retweet_count")[4] == 2.0
    assert dict(cleaned.dtypes)["retweet_count"] == "double"


def test_text_cleaning_quirks(spark, folder):
    text = by_id(staging.cleaned_posts(spark, folder), "text")
    assert text == {1: "delayed again", 2: "lost my baggage httpxco", 3: "a cafs great",
                    4: "", 5: "unknown", 6: "delayed again"}


def test_creation_times(spark, folder):
    created = by_id(staging.cleaned_posts(spark, folder), "tweet_created")
    assert created[4] is None and created[5] is None
    assert created[1] == dt.datetime(2015, 2, 25, 7, 35, 52)


def test_quality_scores(spark, folder):
    r = posts.cleaning_report(spark, folder).first()
    assert (r["rows_before"], r["rows_after"], r["rows_removed"]) == (7, 6, 1)
    assert r["dropped_columns"] == ["sparse_note"]
    assert r["completeness_before"] == pytest.approx(100 * 61 / 77)
    assert r["completeness_after"] == pytest.approx(100 * 58 / 60)
    assert r["consistency"] == pytest.approx(100 * 4 / 6)
    assert r["accuracy"] == pytest.approx(100 * 5 / 6)


def test_finds(spark, folder):
    assert documents.find_in_list(spark, folder).count() == 0
    assert sorted(by_id(documents.find_nested_regex(spark, folder), "user_name")) == [1, 5]
    hits = documents.find_time_range(spark, folder, lo=dt.datetime(2015, 2, 22),
                                     hi=dt.datetime(2015, 2, 25))
    assert [r["tweet_id"] for r in hits.collect()] == [6]


def test_histogram_and_daily_counts(spark, folder):
    hist = {r["bucket"]: r["tweet_count"] for r in documents.confidence_histogram(spark, folder).collect()}
    assert hist == {"0.0": 1, "0.5": 1, "0.8": 4}
    days = {r["day"]: r["n"] for r in posts.daily_counts(spark, folder, tz="-08:00").collect()}
    assert days == {dt.date(2015, 2, 21): 2, dt.date(2015, 2, 22): 1, dt.date(2015, 2, 24): 1}


def test_reason_counts(spark, folder):
    rows = [tuple(r) for r in posts.negative_reasons(spark, folder).collect()]
    assert rows == [("Late Flight", 2), ("Lost Luggage", 1), ("Unknown", 1)]


def test_rankings(spark, folder):
    page = documents.paginate(spark, folder, skip=1, limit=2)
    assert [r["tweet_id"] for r in page.collect()] == [5, 4]
    assert [r["tweet_id"] for r in posts.top_unique_texts(spark, folder).collect()] == [2, 5, 4, 6, 3]
    assert [r["tweet_id"] for r in posts.top_per_group(spark, folder).collect()] == [2, 5, 4, 6]


def test_update_one_then_repeat(spark, folder):
    docs = staging.stored_documents(spark, folder)
    pred = (F.col("airline_info.name") == "Virgin America") & (F.col("airline_info.sentiment") == "negative")
    values = {"is_reviewed": F.lit(True), "reviewer_note": F.lit("note"),
              "action_taken": F.lit("Pending")}
    first = mutations.update_first(docs, pred, values, fresh_path(spark, "t-upd1"))
    assert (first.matched, first.modified) == (1, 1)
    assert [r["tweet_id"] for r in first.table.where("is_reviewed").collect()] == [5]
    again = mutations.update_first(first.table, pred, values, fresh_path(spark, "t-upd2"))
    assert (again.matched, again.modified) == (1, 0)
    assert sorted(map(tuple, again.table.collect())) == sorted(map(tuple, first.table.collect()))


def test_update_many_and_deletes(spark, folder):
    docs = staging.stored_documents(spark, folder)
    bumped = documents.update_many(spark, folder)
    assert by_id(bumped, "retweet_count")[3] == 6.0
    kept = documents.delete_many(spark, folder)
    assert sorted(by_id(kept, "text")) == [1, 2, 3, 4, 6]
    assert sorted(by_id(documents.delete_one(spark, folder), "text")) == [1, 2, 3, 5, 6]
    # Documents built from uncleaned rows keep their NULL confidence.
    from feedlens.sources.documents import nest_documents
    raw_docs = (nest_documents(spark.createDataFrame(ROWS, SCHEMA))
                .withColumn("_row_id", F.monotonically_increasing_id()))
    gone = mutations.delete_all(raw_docs, F.col("airline_info.confidence") < 0.5,
                                fresh_path(spark, "t-del"))
    assert gone.deleted == 1 and gone.table.count() == 6
    hist = {r["bucket"]: r["tweet_count"] for r in documents.confidence_histogram_of(raw_docs).collect()}
    assert hist["NoN"] == 1


def test_refuses_to_overwrite_its_input(spark, folder):
    docs = staging.stored_documents(spark, folder)
    target = docs.inputFiles()[0].rsplit("/", 1)[0]
    with pytest.raises(ValueError):
        mutations.delete_all(docs, F.lit(False), target)


def at(hour, minute=0):
    return dt.datetime(2024, 3, 1, hour, minute, tzinfo=dt.timezone.utc)


def test_latest_review_is_applied(spark, folder):
    # Made-up reviews: a tie in time, a repeated delivery, a late one and one of an unknown post.
    rows = [(10, 1, "kim", True, "first", "replied", at(9)), (12, 1, "kim", False, None, "refunded", at(10)),
            (12, 1, "kim", False, None, "refunded", at(10)), (11, 1, "lee", True, "tie", "closed", at(10)),
            (20, 2, "lee", True, "ok", None, at(8)), (30, 99, "lee", True, "lost", "closed", at(8))]
    spark.createDataFrame(rows, "review_id bigint, tweet_id bigint, reviewer string, is_reviewed boolean, "
                          "reviewer_note string, action_taken string, reviewed_at timestamp").write.parquet(
        os.path.join(folder, "tweet_reviews.parquet"))
    got = documents.apply_reviews(spark, folder)
    assert by_id(got, "action_taken") == {1: "refunded", 2: None, 3: None, 4: None, 5: None, 6: None}
    assert by_id(got, "reviewer_note")[1] is None and by_id(got, "reviewer_note")[2] == "ok"
    assert by_id(got, "is_reviewed")[1] is False and by_id(got, "is_reviewed")[2] is True


def test_latest_usable_retweet_count_is_applied(spark, folder):
    # Made-up polls: a tie in time, a later one without a count and one of an unknown post.
    rows = [(1, 2, at(9), 50), (3, 2, at(9), 40), (4, 2, at(10), None), (5, 99, at(9), 7), (6, 3, at(9), None)]
    spark.createDataFrame(rows, "obs_id bigint, tweet_id bigint, observed_at timestamp, retweet_count bigint"
                          ).write.parquet(os.path.join(folder, "retweet_counts.parquet"))
    got = by_id(documents.refresh_retweet_counts(spark, folder), "retweet_count")
    assert got == {1: 0.0, 2: 40.0, 3: 1.0, 4: 2.0, 5: 6.0, 6: 2.0}


def test_first_match_is_the_lowest_post_id(spark, folder):
    found = documents.find_first_document(spark, folder, "United", "negative")
    assert [(r.tweet_id, r.text, r.user.name) for r in found.collect()] == [(1, "delayed again", "ann")]
    assert found.columns == staging.stored_documents(spark, folder).columns
    assert documents.find_first_document(spark, folder, "United", "positive").count() == 0
