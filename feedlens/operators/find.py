"""Predicate search over stored documents.

A find is a filter and a projection; Catalyst pushes both into the Parquet
scan (nested fields included).  An optional limit keeps the first rows
under a total order, which Spark runs as a per-partition top-k followed by
a merge of at most ``limit`` rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_ORDER = ("tweet_id", "_row_id")


def find(docs: DataFrame, predicate: Column, columns: list[Column],
         limit: int | None = None, order=DOCUMENT_ORDER) -> DataFrame:
    """Matching documents projected to ``columns``.

    Without a limit every match is returned in storage order; with one,
    the first ``limit`` matches under ``order``.
    """
    hits = docs.where(predicate)
    if limit is not None:
        hits = hits.orderBy(*order).limit(limit)
    return hits.select(*columns)


def find_first(docs: DataFrame, predicate: Column,
               order=DOCUMENT_ORDER) -> DataFrame:
    """The whole first matching document, or no row."""
    return docs.where(predicate).orderBy(*order).limit(1)


def paginate(docs: DataFrame, order: list[Column], skip: int, limit: int,
             columns: list[Column]) -> DataFrame:
    """Rows ``skip + 1`` to ``skip + limit`` under a total order."""
    return docs.orderBy(*order).offset(skip).limit(limit).select(*columns)


def contains_ignore_case(c: Column, *words: str) -> Column:
    """True when ``c`` contains any of the words as a substring, any case."""
    lowered = F.lower(c)
    cond = None
    for w in words:
        hit = F.contains(lowered, F.lit(w.lower()))
        cond = hit if cond is None else (cond | hit)
    return F.coalesce(cond, F.lit(False))
