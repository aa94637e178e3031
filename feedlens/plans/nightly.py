"""The nightly refresh of the stored documents.

Each night brings new posts, review decisions and polled retweet counts.
Posts are appended to a stored table, each distinct row once.  Of reviews and
counts only the latest per post is stored, whether or not the post has
arrived yet; taking the latest of the stored and the new ones gives the same
whatever the order of nights and however often one is repeated.

The documents are then rebuilt from all posts, since fill values and dropped
columns follow from all of them, and the stored decisions and counts are
applied again, so a rebuild loses neither.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.cleaning import clean_posts
from feedlens.operators.mutations import latest_per_key, updated, with_sparse_updates
from feedlens.session import fresh_path
from feedlens.sources.documents import ROW_ID, nest_documents, write_table
from feedlens.sources.incremental import IncrementalTable
from feedlens.sources.named_table import NamedTable

log = logging.getLogger("feedlens")

#: What decides the latest review and the latest usable count of a post, and what is kept of them.
REVIEW_ORDER, REVIEW_FIELDS = ["reviewed_at", "review_id"], ["is_reviewed", "reviewer_note", "action_taken"]
COUNT_ORDER, COUNT_FIELDS = ["observed_at", "obs_id"], ["retweet_count"]


def review_assignments() -> dict[str, Column]:
    return {c: updated(c) for c in REVIEW_FIELDS} | {"last_reviewed_at": updated("reviewed_at")}


def count_assignments() -> dict[str, Column]:
    return {"retweet_count": updated("retweet_count").cast("double"), "counts_observed_at": updated("observed_at")}


class NightlyDocuments:
    """The stored posts, decisions, counts and documents under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.posts = IncrementalTable(spark, f"{folder}/posts")
        self.reviews = NamedTable(spark, folder, "latest-reviews")
        self.counts = NamedTable(spark, folder, "latest-counts")
        self.documents = NamedTable(spark, folder, "documents")

    def _merge(self, table: NamedTable, events: DataFrame, order: list[str], fields: list[str]) -> DataFrame:
        """Store the latest event of each post among those stored and the new ones."""
        events = events.select("tweet_id", *order, *fields)
        if table.exists():
            events = table.read().unionByName(events)
        latest = latest_per_key(events, "tweet_id", order, fields)
        return table.replace(lambda target: write_table(latest, target))

    def refresh(self, night: str, posts: DataFrame, reviews: DataFrame, counts: DataFrame) -> DataFrame:
        """Take in one night's deliveries and rebuild the documents.

        A night may be repeated, also after a stop at any point: posts stored
        before are not stored again, and the documents of the night before
        stay current until the new ones are complete.
        """
        self.posts.load(night, posts)
        latest_reviews = self._merge(self.reviews, reviews, REVIEW_ORDER, REVIEW_FIELDS)
        latest_counts = self._merge(self.counts, counts.where(F.col("retweet_count").isNotNull()),
                                    COUNT_ORDER, COUNT_FIELDS)
        cleaned = clean_posts(self.posts.rows(), fresh_path(self.spark, "nightly-cleaned")).cleaned
        docs = with_sparse_updates(nest_documents(cleaned).withColumn(ROW_ID, F.monotonically_increasing_id()),
                                   [(latest_reviews, review_assignments()), (latest_counts, count_assignments())],
                                   "tweet_id", fresh_path(self.spark, "nightly-updated"))
        seen = Observation("documents")
        stored = self.documents.replace(
            lambda target: write_table(docs.observe(seen, F.count(F.lit(1)).alias("n")), target))
        log.info("night %s: %d documents stored", night, seen.get["n"])
        return stored
