"""Streams resume after a stop without losing or repeating anything."""

import datetime as dt
import os
import tempfile
from feedlens.streaming.upsert import KeyedUpsert, read_upserted

REVIEWS = "review_id bigint, tweet_id bigint, is_reviewed boolean, reviewer_note string, " \
          "action_taken string, reviewed_at timestamp"


def t(hour):
    return dt.datetime(2024, 3, 1, hour)


# Made-up review deliveries in three arrival batches: a late, older review,
# a repeated delivery and a tie on reviewed_at broken by review_id.
BATCHES = [
    [(1, 10, True, "a", "Pending", t(5)), (2, 11, False, None, None, t(6))],
    [(3, 10, True, "b", "Resolved", t(7)), (2, 11, False, None, None, t(6)),
     (4, 12, None, "", "Escalated", t(8))],
    [(5, 10, True, "late", "No Action", t(1)), (6, 12, True, "tie", " pending ", t(8))],
]


def _write_batch(spark, folder, i, rows):
    spark.createDataFrame(rows, REVIEWS).coalesce(1).write.parquet(f"{folder}/batch-{i}")


RAW = ("tweet_id bigint, airline string, airline_sentiment string, text string, "
       "tweet_created string, airline_sentiment_confidence double")


def test_a_replayed_batch_after_a_stop_loses_nothing(spark):
    target = tempfile.mkdtemp(prefix="feedlens-upsert-") + "/table"
    sink = KeyedUpsert(target, ["k"])
    first = spark.createDataFrame([(k, 0) for k in range(40)] + [(None, 0)], "k int, v int")
    second = spark.createDataFrame([(3, 1), (None, 1)], "k int, v int")
    sink(first, 0)
    sink(second, 1)
    os.rename(f"{target}/_batch=1", f"{target}-lost")  # stopped after the old folder went
    sink(second, 1)
    got = {r.k: r.v for r in read_upserted(spark, target).collect()}
    assert got == {k: int(k in (3, None)) for k in [*range(40), None]}
