"""Nested post documents: build, store, scan.

A document nests the flat post into three records::

    tweet_id, text, tweet_created, retweet_count,
    airline_info struct<name, sentiment, confidence>,
    feedback     struct<negative_reason>,
    user         struct<name, timezone>,
    _row_id      a distinct id per stored document

Documents are stored as Parquet; nested fields keep their own columns, so a
filter on ``airline_info.name`` is pushed into the scan and a projection of
one field reads only that field.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.times import parse_created

# Flat column -> (record, field, type) of the document layout.
DOCUMENT_FIELDS = (
    ("airline", "airline_info", "name", "string"),
    ("airline_sentiment", "airline_info", "sentiment", "string"),
    ("airline_sentiment_confidence", "airline_info", "confidence", "double"),
    ("negativereason", "feedback", "negative_reason", "string"),
    ("name", "user", "name", "string"),
    ("user_timezone", "user", "timezone", "string"),
)
TOP_LEVEL_FIELDS = (
    ("tweet_id", "bigint"),
    ("text", "string"),
    ("tweet_created", "timestamp"),
    ("retweet_count", "double"),
)
ROW_ID = "_row_id"


def _source(df: DataFrame, name: str, type_name: str) -> Column:
    """The flat column in its document type, or a typed NULL if absent.

    Uncleaned rows carry creation times as text; those are parsed as
    cleaning parses them, and other values that do not convert become NULL.
    """
    if name not in df.columns:
        return F.lit(None).cast(type_name)
    c = F.col(f"`{name}`")
    if type_name == "timestamp" and isinstance(df.schema[name].dataType, T.StringType):
        return parse_created(c)
    return c.try_cast(type_name)


def nest_documents(flat: DataFrame) -> DataFrame:
    """Flat post rows to documents (without the stored row id)."""
    records: dict[str, list[Column]] = {}
    for column, record, fld, type_name in DOCUMENT_FIELDS:
        records.setdefault(record, []).append(
            _source(flat, column, type_name).alias(fld))
    return flat.select(
        *[_source(flat, c, t).alias(c) for c, t in TOP_LEVEL_FIELDS],
        *[F.struct(*fields).alias(record) for record, fields in records.items()])


def _normalise_path(path: str) -> str:
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    elif "://" not in path:
        path = os.path.abspath(path)
    return path.rstrip("/")


def assert_not_input(df: DataFrame, target: str) -> None:
    """Refuse to write over a path the DataFrame reads.

    Overwriting the Parquet folder a plan is reading deletes it before the
    read happens and leaves an empty table behind.
    """
    t = _normalise_path(target)
    for f in df.inputFiles():
        f = _normalise_path(f)
        if f == t or f.startswith(t + "/"):
            raise ValueError(f"refusing to write {target}: it is an input")


def write_table(df: DataFrame, target: str, *, partition_by=None) -> DataFrame:
    """Replace the Parquet table at ``target`` and read it back."""
    assert_not_input(df, target)
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return df.sparkSession.read.parquet(target)


@dataclass
class Published:
    documents: DataFrame
    inserted: int


def publish_documents(flat: DataFrame, target: str) -> Published:
    """Nest the rows, stamp each with a distinct ``_row_id`` and replace
    the document table at ``target``.  Reports the inserted count.

    ``monotonically_increasing_id`` is only stable once stored, so the ids
    callers rely on are the ones read back from ``target``.
    """
    obs = Observation("published")
    docs = (nest_documents(flat)
            .withColumn(ROW_ID, F.monotonically_increasing_id())
            .observe(obs, F.count(F.lit(1)).alias("inserted")))
    stored = write_table(docs, target)
    return Published(stored, obs.get["inserted"])


def _keep_paths(schema: T.StructType, paths: list[list[str]], prefix: str
                ) -> list[Column]:
    cols: list[Column] = []
    for f in schema.fields:
        wanted = [p for p in paths if p[0] == f.name]
        if not wanted:
            continue
        full = f"{prefix}`{f.name}`"
        if any(len(p) == 1 for p in wanted) or not isinstance(f.dataType, T.StructType):
            cols.append(F.col(full).alias(f.name))
        else:
            inner = _keep_paths(f.dataType, [p[1:] for p in wanted], full + ".")
            cols.append(F.when(F.col(full).isNotNull(), F.struct(*inner))
                        .alias(f.name))
    return cols


def scan_documents(docs: DataFrame, paths: list[str]) -> DataFrame:
    """Keep only the listed fields; a dotted path keeps its nesting.

    ``["tweet_id", "airline_info.name", "user"]`` gives ``tweet_id``, an
    ``airline_info`` record holding only ``name``, and the whole ``user``.
    Fields come out in document order.
    """
    split = [p.split(".") for p in paths]
    return docs.select(*_keep_paths(docs.schema, split, ""))
