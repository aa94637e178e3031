"""Shared intermediate tables of one application.

Most jobs start from the cleaned posts or from the stored documents.  Both
are written once per application and state of the raw posts under the shared work
folder and read back from there, so later jobs scan a materialised,
column-prunable Parquet table instead of repeating the cleaning shuffle.
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators.cleaning import CleaningResult, clean_posts
from feedlens.session import files_version, fresh_path, table_path
from feedlens.sources.documents import Published, publish_documents
from feedlens.sources.tables import read_table

_lock = threading.RLock()
_cleaned: dict[tuple, CleaningResult] = {}
_documents: dict[tuple, Published] = {}


def _key(spark: SparkSession, data_dir: str) -> tuple:
    where = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    version = files_version(spark, table_path(data_dir, "tweets_raw"))
    return spark.sparkContext.applicationId, where, version


def cleaning(spark: SparkSession, data_dir: str) -> CleaningResult:
    """Clean ``tweets_raw`` of ``data_dir`` once per application."""
    key = _key(spark, data_dir)
    with _lock:
        if key not in _cleaned:
            raw = read_table(spark, data_dir, "tweets_raw")
            _cleaned[key] = clean_posts(raw, fresh_path(spark, "cleaned-posts"))
        return _cleaned[key]


def cleaned_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning(spark, data_dir).cleaned


def published(spark: SparkSession, data_dir: str) -> Published:
    """Publish the cleaned posts as documents once per application."""
    key = _key(spark, data_dir)
    with _lock:
        if key not in _documents:
            flat = cleaning(spark, data_dir).cleaned
            _documents[key] = publish_documents(flat, fresh_path(spark, "documents"))
        return _documents[key]


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return published(spark, data_dir).documents


_indexes: dict[tuple, "SearchIndex"] = {}


def search_index(spark: SparkSession, data_dir: str):
    """The full-text index of the cleaned posts, built once per application.

    One document per distinct ``tweet_id``; a post exported in several
    versions is indexed under the smallest of its cleaned texts.
    """
    from pyspark.sql import functions as F

    from feedlens.operators.search import build_index

    key = _key(spark, data_dir)
    with _lock:
        if key not in _indexes:
            docs = (cleaning(spark, data_dir).cleaned.groupBy("tweet_id")
                    .agg(F.min("text").alias("text")))
            _indexes[key] = build_index(docs, fresh_path(spark, "search-index"))
        return _indexes[key]


_staged: dict[tuple, str] = {}


def staged_csv(spark: SparkSession, data_dir: str) -> str:
    """Folder of the cleaned posts staged as CSV, written once per application."""
    from feedlens.sources.csv_io import write_staged

    key = _key(spark, data_dir)
    with _lock:
        if key not in _staged:
            target = fresh_path(spark, "staged-csv")
            write_staged(cleaning(spark, data_dir).cleaned, target)
            _staged[key] = target
        return _staged[key]
